"""Approximate jobs against exact DuckDB answers, within their error bounds."""

import math
import os

import pytest

from compare import duck
from strata.plans import reports

EXACT_CARDS_BY_MERCHANT = "SELECT merchant, count(DISTINCT cc_num) AS cards FROM txn_bronze GROUP BY merchant"
EXACT_DAILY_CARDS = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT cc_num) AS cards FROM txn_bronze
WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND trans_num IS NOT NULL
  AND event_ts IS NOT NULL GROUP BY 1
"""
WINNER_AMOUNTS = f"""
SELECT category, amt FROM ({reports.BRONZE_WINNERS_SQL})
WHERE amt IS NOT NULL AND amt = amt AND amt::VARCHAR NOT LIKE '%nan%'
"""


def _check_estimates(got: dict, exact: dict, each: float, mean: float):
    assert set(got) == set(exact)
    errors = []
    for k, true in exact.items():
        est = got[k]
        if true == 0:
            assert est == 0
            continue
        err = abs(est - true) / true
        assert err <= each, (k, est, true)
        errors.append(err)
    assert sum(errors) / max(len(errors), 1) <= mean


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_cards(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck(folder)
    got = {r["merchant"]: r["cards"] for r in reports.approx_distinct_cards_by_merchant(spark, folder).collect()}
    exact = dict(con.execute(EXACT_CARDS_BY_MERCHANT).fetchall())
    _check_estimates(got, exact, 0.15, 0.05)
    got = {r["day"]: r["cards"] for r in reports.approx_daily_distinct_cards(spark, folder).collect()}
    exact = dict(con.execute(EXACT_DAILY_CARDS).fetchall())
    _check_estimates(got, exact, 0.15, 0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_rank_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    amounts = {}
    for cat, amt in duck(folder).execute(WINNER_AMOUNTS).fetchall():
        amounts.setdefault(cat, []).append(amt)
    rows = {r["category"]: r for r in reports.amount_quantiles_by_category(spark, folder).collect()}
    for cat, r in rows.items():
        values = sorted(amounts.get(cat, []))
        n = len(values)
        assert r["n"] == n
        if n == 0:
            assert r["p50"] is None
            continue
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1, (cat, col)
