"""Incremental refinement over a small lake: batches, replays, late files,
rejected batches and new columns. Rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.silver import RefineSpec, refine
from strata.sources.tables import Lake

UTC = dt.timezone.utc
BRONZE = "lake.bronze.txn"
SILVER = "lake.silver.txn"
STATE = "lake.control.marks"
SPEC = RefineSpec("1", BRONZE, SILVER, ("trans_num",), "event_ts")
COLS = "id long, trans_num string, event_ts timestamp, amt double, merchant string, category string, is_fraud int, ingestion_ts timestamp, source_file string"


def landed(day):
    return dt.datetime(2024, 2, day, tzinfo=UTC)


def batch(spark, day, rows, extra=None):
    """Rows (key, event day, amount[, merchant]) landed on 2024-02-<day>."""
    data = []
    for i, r in enumerate(rows):
        key, ev, amount = r[:3]
        merchant = r[3] if len(r) > 3 else "m"
        data.append((day * 100 + i, key, dt.datetime(2024, 1, ev, tzinfo=UTC), amount, merchant, "c", 0, landed(day), f"/f{day}.csv"))
    df = spark.createDataFrame(data, COLS)
    if extra:
        df = df.withColumn(extra, F.lit("x"))
    return df


def silver_amounts(lake):
    return {r["trans_num"]: r["amt"] for r in lake.read(SILVER).collect()}


@pytest.fixture()
def lake(spark, workdir):
    import uuid

    return Lake(spark, workdir, namespace=f"t{uuid.uuid4().hex[:8]}")


def test_bucketed_silver_refines_like_the_plain_table(spark, lake, workdir):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    first = batch(spark, 1, [("a", 5, 10.0), ("b", 5, 20.0), ("c", 5, 30.0), ("d", 5, 1.0)])
    lake.replace(BRONZE, first)
    refine(spark, lake, SPEC, STATE, audit_ts=t)
    plain = Lake(spark, workdir + "/plain", namespace=lake.namespace + "p")
    plain.replace(BRONZE, lake.read(BRONZE))
    plain.replace(SILVER, lake.read(SILVER))
    plain.replace(STATE, lake.read(STATE))
    bucketed = "lake.silver.txn_b"
    lake.create_bucketed(bucketed, lake.read(SILVER), ["trans_num"], 3)
    spec_b = RefineSpec("1", BRONZE, bucketed, ("trans_num",), "event_ts")
    more = batch(spark, 2, [("a", 2, 12.0), ("e", 6, 40.0)])
    lake.append(BRONZE, more)
    plain.append(BRONZE, more)
    refine(spark, lake, spec_b, STATE, audit_ts=t)
    refine(spark, plain, SPEC, STATE, audit_ts=t)
    got = sorted((r["trans_num"], r["amt"]) for r in lake.read(bucketed).collect())
    want = sorted((r["trans_num"], r["amt"]) for r in plain.read(SILVER).collect())
    assert got == want == [("a", 12.0), ("b", 20.0), ("c", 30.0), ("d", 1.0), ("e", 40.0)]
    assert lake.bucket_spec(bucketed) == (3, ["trans_num"])


def test_catch_up_logs_small_batches_and_ends_with_a_plain_table(spark, lake, monkeypatch):
    from strata.plans.silver import catch_up

    lake.replace(BRONZE, batch(spark, 1, [(f"k{i}", 5, float(i)) for i in range(40)]))
    for day in range(2, 8):
        lake.append(BRONZE, batch(spark, day, [("k0", 3, 100.0 + day), (f"new{day}", 3, 1.0), ("bad", 3, 1.0, None)]))
    replace, whole, seen = lake.replace, [], []

    def counting(name, df):
        if name == STATE:
            seen.append(lake.read(SILVER).filter("trans_num = 'k0'").first()["amt"])
        whole.extend([name] * (name == SILVER))
        return replace(name, df)

    monkeypatch.setattr(lake, "replace", counting)
    catch_up(spark, lake, SPEC, STATE)
    assert seen == [0.0, *[100.0 + day for day in range(2, 8)]]  # every batch shows at once
    assert len(whole) == 2  # for the first batch and at the end
    assert silver_amounts(lake) == {**{f"k{i}": float(i) for i in range(1, 40)}, "k0": 107.0, **{f"new{d}": 1.0 for d in range(2, 8)}}
    assert "strata.log" not in lake.properties(SILVER)


def test_a_table_with_a_change_log_takes_appends_and_columns(spark, lake):
    lake.replace("a.t", spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k long, v string"))
    for change, value in ((7, "new"), (8, "newer")):
        lake.log_upsert("a.t", spark.createDataFrame([(1, value)], "k long, v string"), ["k"], change)
    assert sorted(map(tuple, lake.read("a.t").collect()), key=str) == [(1, "newer"), (None, "z")]
    lake.append("a.t", spark.createDataFrame([(1, "again", 5)], "k long, v string, w int"))
    assert sorted(map(tuple, lake.read("a.t").collect()), key=str) == [(1, "again", 5), (1, "newer", None), (None, "z", None)]
