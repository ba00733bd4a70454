"""Withdrawn landing files and erased cards on made-up rows."""

import datetime as dt
import os
import random
import uuid

import pytest

from compare import assert_same, duck, spark_rows
from strata.plans import removal
from strata.plans.removal import BRONZE, FRAUD_GOLD, SILVER, erase_cards, withdraw_files
from strata.plans.silver import winners
from strata.sources.tables import Lake

SCHEMA = (
    "id long, trans_num string, cc_num long, event_ts timestamp, amt double, merchant string, category string, is_fraud int, "
    "ingestion_ts timestamp, source_file string"
)


def landed(day):
    return dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)


def made_up_rows():
    pick = random.Random(3).choice
    rows = []
    for _ in range(300):
        day = pick(range(1, 6))
        rows.append(
            (pick([1, 1, None]), pick(["a", "b", "c", "d", "e", None]), pick([7, 8, 9, None]), pick([landed(1), landed(2), None]),
             pick([1.0, 2.0, float("nan"), None]), pick(["m", "n", None]), "c", pick([0, 1, None]), landed(day), f"f{day}")
        )
    return rows + [(1, "only-third", 9, landed(2), 1.0, "m", "c", 0, landed(3), "f3")]


@pytest.fixture(params=["plain", "buckets"])
def lake(spark, workdir, request):
    lake = Lake(spark, workdir, namespace=f"r{uuid.uuid4().hex[:8]}")
    lake.replace(BRONZE, spark.createDataFrame(made_up_rows(), SCHEMA))
    refined = winners(lake.read(BRONZE), ["trans_num"], audit_ts=landed(9))
    if request.param == "buckets":
        lake.create_bucketed(SILVER, refined, ["trans_num"], 4)
    else:
        lake.replace(SILVER, refined)
    return lake


def rows_of(df, *without):
    return sorted(spark_rows(df.drop(Lake.BUCKET, *without))[1], key=str)


RANKED = ["trans_num", "event_ts", "amt", "merchant", "category", "is_fraud"]


def test_withdrawal_equals_refining_the_rest(spark, lake):
    all_rows = lake.read(BRONZE)
    files = all_rows.filter("source_file in ('f2', 'f3')")
    before = rows_of(lake.read(SILVER).select(*RANKED))
    changed = {r.trans_num: r.outcome for r in withdraw_files(lake, files).collect()}
    rest = spark.createDataFrame([r for r in made_up_rows() if r[-1] not in ("f2", "f3")], SCHEMA)
    assert changed["only-third"] == "removed"
    assert rows_of(lake.read(BRONZE)) == rows_of(rest)
    assert rows_of(lake.read(SILVER).select(*RANKED)) == rows_of(winners(rest, ["trans_num"]).select(*RANKED))
    assert lake.read(SILVER).filter("source_file in ('f2', 'f3')").isEmpty()
    assert lake.read(FRAUD_GOLD.target).agg({"total_txn_count": "sum"}).first()[0] == lake.read(SILVER).count()
    assert withdraw_files(lake, files).isEmpty()  # a second time nothing is left to do
    lake.append(BRONZE, files)
    assert rows_of(winners(lake.read(BRONZE), ["trans_num"]).select(*RANKED)) == before


def test_erased_cards_leave_no_row_and_no_file(spark, lake, workdir):
    cards = spark.createDataFrame([(8,), (8,), (404,), (None,)], "cc_num long")
    had = {name: rows_of(lake.read(name)) for name in (BRONZE, SILVER)}
    at = lake.read(BRONZE).columns.index("cc_num")
    receipt = {r.cc_num: tuple(r)[1:] for r in erase_cards(lake, cards).collect()}
    gone = {name: [r for r in rows if r[at] == 8] for name, rows in had.items()}
    keys = {r[1] for rows in gone.values() for r in rows} - {None}
    assert receipt == {8: (len(gone[BRONZE]), len(gone[SILVER]), len(keys)), 404: (0, 0, 0)}
    for name, rows in had.items():
        assert rows_of(lake.read(name)) == [r for r in rows if r[at] != 8]
    files = [os.path.join(at, f) for at, _, names in os.walk(workdir) for f in names if f.endswith(".parquet") and "txn_" in at]
    assert files and spark.read.schema(SCHEMA).parquet(*files).filter("cc_num = 8").isEmpty()
    assert {tuple(r)[1:] for r in erase_cards(lake, cards).collect()} == {(0, 0, 0)}


def test_layout_survives_an_erasure(spark, lake):
    spec = lake.bucket_spec(SILVER)
    erase_cards(lake, spark.createDataFrame([(7,)], "cc_num long"))
    assert lake.bucket_spec(SILVER) == spec


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawn_week_matches_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(removal.withdraw_landed_files(spark, folder), duck(folder), removal.WITHDRAW_LANDED_FILES_SQL)
