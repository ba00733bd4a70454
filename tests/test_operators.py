"""Operators on small rows built in the test, including odd ones."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.exprs import draw_hash, draw_threshold, parse_event_text, sigmoid, softplus
from strata.operators import features as feat
from strata.operators import mlp
from strata.operators.dedup import latest_per_key
from strata.operators.faults import corrupt, inject_skew, with_rid
from strata.operators.metrics import aggregate_metrics, fraud_metrics
from strata.operators.quality import quarantine, require_not_null
from strata.operators.sampling import sample_n

UTC = dt.timezone.utc
SCHEMA = "id long, trans_num string, event_ts timestamp, amt double, merchant string, category string, is_fraud int"


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_per_key_orders_time_amount_nan_and_null(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [
            (1, "a", ts(5), 10.0, "m", "c", 0),
            (2, "a", ts(5), 9.0, "m", "c", 0),  # same time, smaller amount wins
            (3, "a", ts(3), 1.0, "m", "c", 0),
            (4, "b", ts(5), nan, "m", "c", 0),
            (5, "b", ts(5), 100.0, "m", "c", 0),  # numbers sort before NaN
            (6, "c", None, 1.0, "m", "c", 0),
            (7, "c", ts(1), 50.0, "m", "c", 0),  # a missing time loses
            (8, "d", ts(2), None, "m", "c", 0),
            (9, "d", ts(2), nan, "m", "c", 0),  # NaN before NULL
            (10, "e", ts(2), 5.0, "z", "c", 0),
            (11, "e", ts(2), 5.0, "a", "c", 0),  # merchant breaks the tie
        ],
        SCHEMA,
    )
    best = {r["trans_num"]: r["id"] for r in latest_per_key(df).collect()}
    assert best == {"a": 2, "b": 5, "c": 7, "d": 9, "e": 11}


def test_latest_per_key_idempotent_and_partition_free(spark):
    data = [(i, f"k{i % 7}", ts(1 + i % 5), float(i % 3), "m", "c", i % 2) for i in range(200)]
    df = spark.createDataFrame(data, SCHEMA)
    once = latest_per_key(df)
    cols = ("trans_num", "id")
    assert rows_of(latest_per_key(once), *cols) == rows_of(once, *cols)
    assert rows_of(latest_per_key(df.repartition(13)), *cols) == rows_of(once, *cols)
    assert rows_of(latest_per_key(df.union(df)), "trans_num", "amt") == rows_of(once, "trans_num", "amt")


def test_require_not_null_and_quarantine_reason(spark):
    # Blank and empty text are values, not NULL.
    df = spark.createDataFrame(
        [(1, "t", ts(1), 1.0, "", " ", 0), (None, None, ts(1), 1.0, "m", None, 0), (2, "u", ts(1), 1.0, "m", "c", 1)],
        SCHEMA,
    )
    assert require_not_null(df, ["id", "merchant", "category", "trans_num"]).count() == 2
    q = quarantine(df, ["id", "merchant", "category", "trans_num"]).collect()
    assert [r["missing"] for r in q] == ["id,category,trans_num"]


def test_metrics_whole_table_gives_one_row_even_when_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    out = aggregate_metrics(empty, [], [("n", "count(*)"), ("m", "max(amt)")]).collect()
    assert len(out) == 1 and out[0]["n"] == 0 and out[0]["m"] is None


def test_fraud_metrics_nan_makes_sum_nan(spark):
    df = spark.createDataFrame(
        [(1, "a", ts(1), float("nan"), "m", "c", 1), (2, "b", ts(1), 2.0, "m", "c", 0), (3, "c", ts(1), None, "m", "c", 1)],
        SCHEMA,
    )
    r = fraud_metrics(df).first()
    assert r["total_txn_count"] == 3 and r["fraud_txn_count"] == 2
    assert math.isnan(r["total_amount"]) and math.isnan(r["fraud_amount"])


def test_parse_event_text(spark):
    # Made-up time texts: trailing blanks, a T separator, and junk.
    texts = ["2025-01-08 18:33:16  ", "2025-01-11T16:36:03", "not available", "2025-02-30 00:00:00", None, "\t2025-01-01 00:00:01\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_text("t")).collect()]
    assert got[0] == dt.datetime(2025, 1, 8, 18, 33, 16)
    assert got[1] == dt.datetime(2025, 1, 11, 16, 36, 3)
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == dt.datetime(2025, 1, 1, 0, 0, 1)


def test_draw_hash_matches_md5(spark):
    rid = "12345/d0"
    expected = int(hashlib.md5(f"42:skew:{rid}".encode()).hexdigest()[:8], 16)
    got = spark.createDataFrame([(rid,)], "rid string").select(draw_hash("skew", "rid")).first()[0]
    assert got == expected
    assert draw_threshold(0.1) == int(0.1 * 2**32)


def test_fault_steps_keep_originals_and_add_copies(spark):
    base = spark.createDataFrame([(i, f"t{i}", ts(2), float(i), "m", "c", 0) for i in range(300)], SCHEMA)
    skewed = inject_skew(with_rid(base), p=0.5, copies=3)
    originals = skewed.filter(~F.col("rid").contains("/"))
    assert originals.count() == 300
    copies = skewed.filter(F.col("rid").contains("/s"))
    assert copies.count() % 3 == 0 and copies.count() > 0
    dirty = corrupt(base, duplicate_rows=20)
    assert dirty.filter(~F.col("rid").contains("/")).count() == 300
    assert dirty.select("rid").distinct().count() == dirty.count()


def test_sample_n_takes_exactly_n_even_with_repeated_ids(spark):
    df = with_rid(spark.createDataFrame([(i % 40, f"t{i}", ts(1), 1.0, "m", "c", 0) for i in range(120)], SCHEMA))
    for n in (1, 7, 50, 119, 500):
        assert sample_n(df, n, "dup0").count() == min(n, 120)


def test_softplus_and_sigmoid_extremes(spark):
    df = spark.createDataFrame([(800.0,), (-800.0,), (0.0,)], "z double")
    r = df.select(softplus("z").alias("sp"), sigmoid("z").alias("sg")).collect()
    assert r[0]["sp"] == pytest.approx(800.0) and r[1]["sp"] == pytest.approx(0.0, abs=1e-300)
    assert r[0]["sg"] == 1.0 and r[1]["sg"] == pytest.approx(0.0, abs=1e-300) and r[2]["sg"] == 0.5


FEATURE_SCHEMA = (
    "id long, trans_num string, event_ts timestamp, is_fraud int, amt double, lat double, long double, "
    "city_pop long, unix_time long, merch_lat double, merch_long double"
)


def test_usable_rows_bounds_and_nan(spark):
    rows = [
        (1, "a", ts(1), 0, 5.0, 90.0, -180.0, 10, 1, -90.0, 180.0),  # bounds are included
        (2, "b", ts(1), 0, 0.0, 10.0, 10.0, 10, 1, 10.0, 10.0),  # amt 0
        (3, "c", ts(1), 0, float("nan"), 10.0, 10.0, 10, 1, 10.0, 10.0),
        (4, "d", ts(1), 0, 5.0, 95.0, 10.0, 10, 1, 10.0, 10.0),
        (5, "e", ts(1), 0, 5.0, 10.0, 10.0, 10, 1, 10.0, 181.0),
        (6, "f", ts(1), 0, 5.0, 10.0, 10.0, 10, 0, 10.0, 10.0),  # unix_time 0
        (7, "g", ts(1), None, 5.0, 10.0, 10.0, 10, 1, 10.0, 10.0),
    ]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    assert [r["id"] for r in feat.usable_rows(df).collect()] == [1]


def test_scaler_constant_feature_and_class_weight_without_positives(spark):
    rows = [(i, f"t{i}", ts(1 + i % 9), 0, 1.0 + i, 10.0, 10.0, 100, 1000 + i, 10.0, 10.0) for i in range(20)]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    scaler = dict((c, (m, s)) for c, m, s in feat.fit_scaler(df))
    assert scaler["lat"] == (10.0, 1.0)
    assert scaler["unix_time"][1] == pytest.approx(np.std(np.arange(20)))
    w = feat.positive_class_weight(df.withColumnRenamed("is_fraud", "label"), "label").first()
    assert w["train_positives"] == 0 and w["pos_weight"] is None


def test_chronological_split_ties_at_the_cut(spark):
    # Ten rows share one time; the split still takes exactly floor(0.8 n).
    rows = [(i, f"t{i:02d}", ts(1), i % 2, 1.0, 1.0, 1.0, 1, 1, 1.0, 1.0) for i in range(10)]
    rows += [(100 + i, None, ts(2), 0, 1.0, 1.0, 1.0, 1, 1, 1.0, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    out = feat.chronological_split(df, 0.8, feat.split_order("event_ts", ("trans_num", "id"))).collect()
    positions = sorted(r["position"] for r in out)
    assert positions == list(range(1, 16))
    train = [r for r in out if r["split"] == "train"]
    assert len(train) == 12
    assert {r["id"] for r in train} >= set(range(10))


def _tiny_model(seed=3):
    return mlp.FraudModel.initial(7, seed, np.zeros(7), np.ones(7))


def test_gradient_matches_finite_differences():
    model = _tiny_model()
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6, 7))
    y = np.array([1.0, 0.0, 0.0, 1.0, 0.0, 0.0])
    _, g = mlp._gradients(model, x, y, 3.0)
    flat = model.flat()
    for idx in rng.choice(len(flat), size=12, replace=False):
        e = np.zeros_like(flat)
        e[idx] = 1e-6
        up = mlp.row_losses(model.with_flat(flat + e).logits(x), y, 3.0).mean()
        down = mlp.row_losses(model.with_flat(flat - e).logits(x), y, 3.0).mean()
        assert (up - down) / 2e-6 == pytest.approx(g[idx], rel=1e-4, abs=1e-8)


def test_spark_scores_equal_numpy_and_null_for_bad_features(spark):
    model = mlp.FraudModel.initial(7, 5, np.array([1.0, 2, 3, 4, 5, 6, 7]), np.array([2.0, 1, 1, 3, 1, 1, 1]))
    rows = [
        (1, "a", ts(1), 0, 10.0, 40.0, -100.0, 5000, 1700000000, 40.5, -100.5),
        (2, "b", ts(1), 1, -1.0, 40.0, -100.0, 5000, 1700000000, 40.5, -100.5),  # ln(1 + amt) undefined
        (3, "c", ts(1), 1, float("nan"), 40.0, -100.0, 5000, 1700000000, 40.5, -100.5),
    ]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    out = {r["id"]: r for r in mlp.score(df, model).collect()}
    x = np.array([[math.log1p(10.0), 40.0, -100.0, math.log1p(5000), 1700000000, 40.5, -100.5]])
    z = model.logits(model.standardize(x))[0]
    assert out[1]["logit"] == pytest.approx(z, rel=1e-9)
    assert out[1]["fraud_probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9)
    assert out[2]["logit"] is None and out[3]["logit"] is None


def test_model_bundle_round_trip(spark, workdir):
    model = _tiny_model(9)
    path = f"{workdir}/bundle"
    mlp.save_model(spark, model, path)
    back = mlp.load_model(spark, path)
    assert back.features == model.features
    assert np.array_equal(back.flat(), model.flat())
    assert np.array_equal(back.scaler_mean, model.scaler_mean)


def test_duplicate_rounds_take_exactly_n_when_ids_repeat_at_the_cut(spark):
    from strata.operators.faults import inject_duplicates

    # Ids repeat three times, so a cut can fall inside a group of equal keys.
    df = spark.createDataFrame([(i % 40, f"t{i}", ts(1), float(i), "m", "c", 0) for i in range(120)], SCHEMA)
    for n in (7, 50, 119):
        out = inject_duplicates(df, n=n, rounds=3)
        per_round = {r["r"]: r["c"] for r in out.filter(F.col("rid").contains("/d")).groupBy(
            F.substring_index("rid", "/d", -1).alias("r")).count().withColumnRenamed("count", "c").collect()}
        assert per_round == {"0": n, "1": n, "2": n}
    assert inject_duplicates(df, n=500, rounds=2).count() == 120 * 3


def test_log_transform_order_and_emptiness(spark):
    from strata.operators.features import log_transform, order_by_time
    from strata.operators.metrics import is_empty

    df = spark.createDataFrame([(1, "b", ts(2), 0, 0.0, 1.0, 1.0, 0, 1, 1.0, 1.0),
                                (2, "a", ts(2), 0, -2.0, 1.0, 1.0, 9, 1, 1.0, 1.0),
                                (3, "c", None, 0, 1.0, 1.0, 1.0, 9, 1, 1.0, 1.0)], FEATURE_SCHEMA)
    logged = {r["id"]: (r["amt"], r["city_pop"]) for r in log_transform(df).collect()}
    assert logged[1] == (0.0, 0.0) and logged[2][0] is None and logged[2][1] == pytest.approx(math.log(10))
    assert [r["id"] for r in order_by_time(df).collect()] == [2, 1, 3]
    assert not is_empty(df) and is_empty(df.filter("id > 5"))


def test_register_config_round_trips_gold_specs(spark, workdir):
    import uuid

    from strata.plans.configs import parse_spec_text, register_config
    from strata.sources.tables import Lake

    lake = Lake(spark, workdir, namespace=f"c{uuid.uuid4().hex[:8]}")
    spec = {
        "pipeline_id": 1, "source_table_name": "s", "target_table_name": "g", "is_active": 1,
        "group_by_columns": ["merchant", "category"],
        "metrics": {"n": "count(*)", "travel": "sum(case when category = 'travel' then amt else 0 end)"},
    }
    out = register_config(spark, lake, "gold", [spec], "lake.config.gold", mode="overwrite").first()
    groups, metrics = parse_spec_text(out["group_by_columns"], out["metrics"])
    assert groups == ["merchant", "category"] and metrics == list(spec["metrics"].items())
