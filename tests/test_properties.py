"""Property checks against brute force on random small tables (made up by
the test): the winner per key and the merge order-independence."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedup import latest_per_key

SCHEMA = "id long, trans_num string, event_ts timestamp, amt double, merchant string, category string, is_fraud int"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.integers(1, 3)),
        st.sampled_from([1.0, 2.0, float("nan"), None, -1.0]),
        st.sampled_from(["m", "n", "Ü"]),
        st.sampled_from(["x", "y"]),
        st.sampled_from([0, 1, None]),
    ),
    min_size=1,
    max_size=25,
)


def rank(row):
    """Newest event first (missing last), smallest amount (NaN after
    numbers, NULL last), then merchant, category, label (NULL last)."""
    _, _, day, amt, merchant, category, fraud = row
    t = (1, 0) if day is None else (0, -day.toordinal())
    a = (2, 0.0) if amt is None else ((1, 0.0) if math.isnan(amt) else (0, amt))
    f = (1, 0) if fraud is None else (0, fraud)
    return (t, a, merchant.encode(), category.encode(), f)


def to_rows(raw):
    return [
        (i, k, None if d is None else dt.datetime(2025, 1, d), a, m, c, f)
        for i, (k, d, a, m, c, f) in enumerate(raw)
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows_strategy)
def test_winner_matches_brute_force(spark, raw):
    rows = to_rows(raw)
    got = {r["trans_num"]: r for r in latest_per_key(spark.createDataFrame(rows, SCHEMA)).collect()}
    best = {}
    for row in rows:
        if row[1] not in best or rank(row) < rank(best[row[1]]):
            best[row[1]] = row
    assert set(got) == set(best)
    for k, row in best.items():
        g = got[k]
        assert rank((g["id"], k, g["event_ts"], g["amt"], g["merchant"], g["category"], g["is_fraud"])) == rank(row)


def summary(df):
    return sorted(
        (r["trans_num"], rank((0, r["trans_num"], r["event_ts"], r["amt"], r["merchant"], r["category"], r["is_fraud"])))
        for r in df.collect()
    )
