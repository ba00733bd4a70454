"""Model jobs: feature preparation, scoring, evaluation and training.

The refined layer is the training source. Usable rows are split in time
order (first 80% train), features are log-transformed and standardized,
the class weight comes from training rows, and the network is trained with
data-parallel Adam (see :mod:`strata.operators.mlp`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import features as feat
from strata.operators import mlp
from strata.operators.quality import filter_valid_ranges as keep_valid_ranges
from strata.operators.behaviour import with_card_behaviour
from strata.operators.drift import monthly_drift
from strata.operators.ranking import ranking_quality
from strata.plans.common import load, prepare, staged_lake
from strata.plans.refinement import SILVER, refreshed_lake
from strata.plans.silver import TIE_BREAK, winners
from strata.schema import FEATURES, LABEL
from strata.session import scratch_dir, shared_root
from strata.sources.files import read_csv, write_csv

SPLIT_TIE_BREAK = ("trans_num", "id")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return load(spark, folder, "txn_silver")


def filter_valid_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose model inputs are present and physically possible."""
    return keep_valid_ranges(_silver(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Usable silver rows as ordered feature vectors and labels."""
    return feat.select_features(_silver(spark, folder))


def split_rows(silver: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Usable rows with their time-order position and split label, keeping
    the raw feature columns."""
    usable = feat.usable_rows(silver)
    cols = usable.select("id", "trans_num", "event_ts", F.col(LABEL).alias("label"), *FEATURES)
    return feat.chronological_split(cols, fraction, feat.split_order("event_ts", SPLIT_TIE_BREAK))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable silver rows labelled 'train' (earliest 80%) or 'validation'."""
    return split_rows(_silver(spark, folder)).select("id", "trans_num", "event_ts", "position", "split")


def positive_class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Training negatives divided by training positives."""
    train = split_rows(_silver(spark, folder)).filter(F.col("split") == "train")
    return feat.positive_class_weight(train, "label")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of each feature over usable
    rows (scale 1 for a constant feature)."""
    silver = _silver(spark, folder)
    scaler = feat.fit_scaler(feat.usable_rows(silver))
    rows = [(i + 1, name, mean, scale) for i, (name, mean, scale) in enumerate(scaler)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Logit and fraud probability of every silver row under the stored model."""
    silver = _silver(spark, folder)
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    return mlp.score(silver, model).select("id", "trans_num", "event_ts", "logit", "fraud_probability")


def fraud_model_validation_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted loss of the stored model on the training and
    validation rows of the chronological split."""
    silver = _silver(spark, folder)
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    split = split_rows(silver)
    weight = feat.positive_class_weight(split.filter(F.col("split") == "train"), "label").first()["pos_weight"]
    scored = mlp.score(split.select("split", "label", *FEATURES), model, probability=None)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("bigint").alias("positives"),
        F.first(F.lit(weight).cast("double")).alias("pos_weight"),
        F.avg(mlp.weighted_log_loss("logit", "label", weight)).alias("loss"),
    )


def fraud_model_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well the stored model ranks fraud above other transactions, on the
    training and validation rows of the chronological split."""
    split = split_rows(_silver(spark, folder))
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    scored = mlp.score(split.select("split", "label", *FEATURES), model, probability=None)
    measured = ranking_quality(scored, "split", "logit", "label")
    both = spark.createDataFrame([("train",), ("validation",)], "split string").join(measured, "split", "left")
    return both.fillna(0, ["rows", "positives"]).select("split", "rows", "positives", "roc_auc", "average_precision")


def score_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Calibration of the stored model on labelled silver rows: per
    probability bin (equal widths), rows, mean predicted probability and
    observed fraud rate. A well-calibrated scorer has the two close; one
    aggregation with map-side combining, whatever the table size."""
    silver = _silver(spark, folder)
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    scored = mlp.score(silver.filter(F.col(LABEL).isNotNull()), model).filter(F.col("logit").isNotNull())
    b = F.least(F.floor(F.col("fraud_probability") * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("fraud_probability").alias("mean_probability"),
            F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
        )
        .withColumn("low", F.col("bin") / F.lit(float(bins)))
        .withColumn("high", (F.col("bin") + 1) / F.lit(float(bins)))
        .select("bin", "low", "high", "rows", "mean_probability", "fraud_rate")
    )


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the stored model as a bundle and load it back."""
    prepare(spark)
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    path = f"{scratch_dir(spark, 'model')}/bundle"
    mlp.save_model(spark, model, path)
    return mlp.load_bundle(spark, path).filter(F.col("tensor") != "feature_order").select("tensor", "shape", "vals")


def export_silver_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver as headed CSV files and read them back with its types."""
    silver = _silver(spark, folder)
    path = f"{scratch_dir(spark, 'export')}/txn_silver_csv"
    write_csv(silver, path)
    return read_csv(spark, path, silver.schema)


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------
@dataclass
class TrainingRun:
    history: DataFrame
    model: mlp.FraudModel
    bundle_path: str
    pos_weight: float


def train_classifier(
    spark: SparkSession,
    silver: DataFrame,
    fit_on: str = "all",
    cfg: mlp.TrainConfig | None = None,
    out_root: str | None = None,
) -> TrainingRun:
    """Train the class-weighted classifier from silver rows.

    ``fit_on='all'`` fits the scaler on every usable row; ``'train'`` fits it
    on training rows only, keeping validation rows unseen.
    """
    cfg = cfg or mlp.TrainConfig()
    shared_root(spark)
    # The positioned rows are checkpointed inside the split; what follows
    # (a join with per-partition offsets) is cheap to recompute.
    split = split_rows(silver)
    fit_rows = split if fit_on == "all" else split.filter(F.col("split") == "train")
    scaler = feat.fit_scaler(fit_rows)
    logged = feat.feature_columns()
    scaled = split.select(
        "split",
        "label",
        *[((x - F.lit(mean)) / F.lit(scale)).alias(f"f{i}") for i, (x, (_, mean, scale)) in enumerate(zip(logged, scaler))],
    )
    counts = feat.positive_class_weight(scaled.filter(F.col("split") == "train"), "label").first()
    if not counts["train_positives"]:
        raise ValueError("no positive labels among the training rows; the class weight is undefined")
    pos_weight = float(counts["pos_weight"])
    rows = scaled.select(*[f"f{i}" for i in range(len(FEATURES))], "label", (F.col("split") == "validation").alias("holdout"))
    shards = mlp.shard_rows(rows, cfg)
    val = shards.filter("holdout")
    model = mlp.FraudModel.initial(len(FEATURES), cfg.seed, [m for _, m, _ in scaler], [s for _, _, s in scaler])
    m = np.zeros(model.n_params)
    v = np.zeros(model.n_params)
    t = 0
    train_losses, val_losses = [], []
    for epoch in range(1, cfg.epochs + 1):
        step = mlp.epoch_update(shards, model, m, v, t, cfg, pos_weight, epoch)
        if epoch > 1:
            val_losses.append(step.incoming_val_loss)
        model, m, v, t = step.model, step.m, step.v, step.t
        train_losses.append(step.train_loss)
    val_losses.append(mlp.mean_loss(val, model, pos_weight))
    history = [(e + 1, train_losses[e], val_losses[e]) for e in range(cfg.epochs)]
    root = out_root or scratch_dir(spark, "training")
    bundle = f"{root}/model"
    mlp.save_model(spark, model, bundle)
    hist = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")
    lake = staged_lake(spark, root, {}, "training")
    lake.replace("lake.ml.training_history", hist.coalesce(1))
    return TrainingRun(lake.read("lake.ml.training_history"), model, bundle, pos_weight)


def train_fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch training and validation losses; the model bundle and the
    loss history are saved."""
    return train_classifier(spark, _silver(spark, folder), fit_on="all").history


def train_fraud_classifier_train_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`train_fraud_classifier` with the scaler fitted on training
    rows only."""
    return train_classifier(spark, _silver(spark, folder), fit_on="train").history


def retrain_and_select_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver with new bronze rows, retrain on it, and keep whichever of
    the stored and the retrained model has the lower loss on the latest fifth
    of the transactions. The chosen bundle becomes the current model table."""
    lake = refreshed_lake(spark, folder, "retrain", tie_break=(*TIE_BREAK, *[f for f in FEATURES if f != "amt"]))
    silver = lake.read(SILVER)
    run = train_classifier(spark, silver)
    models = {"stored": mlp.model_from_table(load(spark, folder, "model_params")), "retrained": run.model}
    split = split_rows(silver).select("split", "label", *FEATURES)
    scored = split.filter(F.col("split") == "validation")
    for name, model in models.items():
        scored = mlp.score(scored, model, logit=name, probability=None)
    losses = [F.avg(mlp.weighted_log_loss(name, "label", run.pos_weight)).alias(name) for name in models]
    measured = scored.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives"), *losses).first()
    train_rows = split.filter(F.col("split") == "train").count()
    best = "retrained" if measured["retrained"] < measured["stored"] else "stored"
    lake.replace("lake.ml.current_model", mlp.bundle_frame(spark, models[best]))
    rows = [(name, train_rows, measured["rows"], measured["positives"], measured[name], name == best) for name in models]
    columns = "model string, train_rows long, validation_rows long, positives long, val_loss double, selected boolean"
    return spark.createDataFrame(rows, columns)


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of newly landed transactions has moved, by month,
    from the silver rows that the model was trained on."""
    silver = keep_valid_ranges(_silver(spark, folder))
    tie_break = (*TIE_BREAK, *[f for f in FEATURES if f != "amt"])
    newest = winners(load(spark, folder, "txn_bronze"), ("trans_num",), tie_break=tie_break)
    return monthly_drift(silver, keep_valid_ranges(newest), FEATURES)


def card_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions with their card's recent behaviour."""
    return with_card_behaviour(_silver(spark, folder)).select(
        "trans_num", "cc_num", "event_ts", "amt", "txns_24h", "amount_24h", "txns_7d", "amount_7d", "seconds_since_previous", "new_merchant"
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs return (tables registered as views under their names).
# ---------------------------------------------------------------------------
USABLE_SILVER_SQL = """
SELECT * FROM txn_silver
WHERE is_fraud IS NOT NULL AND event_ts IS NOT NULL
  AND amt IS NOT NULL AND NOT isnan(amt) AND lat IS NOT NULL AND NOT isnan(lat)
  AND long IS NOT NULL AND NOT isnan(long) AND city_pop IS NOT NULL AND unix_time IS NOT NULL
  AND merch_lat IS NOT NULL AND NOT isnan(merch_lat) AND merch_long IS NOT NULL AND NOT isnan(merch_long)
  AND amt > 0 AND unix_time > 0 AND lat BETWEEN -90 AND 90 AND merch_lat BETWEEN -90 AND 90
  AND long BETWEEN -180 AND 180 AND merch_long BETWEEN -180 AND 180
"""

FILTER_VALID_RANGES_SQL = USABLE_SILVER_SQL

SELECT_FEATURES_SQL = f"""
SELECT trans_num, event_ts,
       [ln(1 + amt), lat, long, ln(1 + city_pop::DOUBLE), unix_time::DOUBLE, merch_lat, merch_long] AS features,
       is_fraud AS label
FROM ({USABLE_SILVER_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH u AS ({USABLE_SILVER_SQL}),
     p AS (SELECT id, trans_num, event_ts,
                  row_number() OVER (ORDER BY event_ts, trans_num NULLS LAST, id NULLS LAST)::BIGINT AS position,
                  count(*) OVER () AS n
           FROM u)
SELECT id, trans_num, event_ts, position, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split
FROM p
"""

POSITIVE_CLASS_WEIGHT_SQL = f"""
WITH p AS (SELECT is_fraud,
                  row_number() OVER (ORDER BY event_ts, trans_num NULLS LAST, id NULLS LAST) AS position,
                  count(*) OVER () AS n
           FROM ({USABLE_SILVER_SQL})),
     t AS (SELECT is_fraud FROM p WHERE position <= floor(0.8 * n))
SELECT count(*)::BIGINT AS train_rows, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS train_positives,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) > 0
            THEN (count(*) - count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) FILTER (WHERE is_fraud = 1) END
         AS pos_weight
FROM t
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH u AS (SELECT ln(1 + amt) AS amt, lat, long, ln(1 + city_pop::DOUBLE) AS city_pop, unix_time::DOUBLE AS unix_time,
                  merch_lat, merch_long FROM ({USABLE_SILVER_SQL})),
     s AS (UNPIVOT u ON amt, lat, long, city_pop, unix_time, merch_lat, merch_long INTO NAME feature VALUE x)
SELECT (CASE feature WHEN 'amt' THEN 1 WHEN 'lat' THEN 2 WHEN 'long' THEN 3 WHEN 'city_pop' THEN 4
        WHEN 'unix_time' THEN 5 WHEN 'merch_lat' THEN 6 ELSE 7 END)::INTEGER AS position,
       feature, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM s GROUP BY feature
"""

EXPORT_SILVER_CSV_SQL = "SELECT * FROM txn_silver"

CARD_BEHAVIOUR_FEATURES_SQL = """
SELECT trans_num, cc_num, event_ts, amt, count(*) OVER d AS txns_24h, coalesce(sum(amt) OVER d, 0) AS amount_24h,
       count(*) OVER w AS txns_7d, coalesce(sum(amt) OVER w, 0) AS amount_7d,
       (epoch_us(event_ts) - max(epoch_us(event_ts)) OVER e) // 1000000 AS seconds_since_previous,
       min(event_ts) OVER (PARTITION BY cc_num, merchant) = event_ts AS new_merchant
FROM txn_silver WHERE cc_num IS NOT NULL AND event_ts IS NOT NULL
WINDOW d AS (PARTITION BY cc_num ORDER BY epoch_us(event_ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       w AS (PARTITION BY cc_num ORDER BY epoch_us(event_ts) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
       e AS (PARTITION BY cc_num ORDER BY epoch_us(event_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_VALUES_SQL = "unnest([{}]) AS feature, unnest([{}]) AS value".format(
    ", ".join(f"'{f}'" for f in FEATURES), ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)
)

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH n AS (SELECT * FROM (
       SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY event_ts DESC NULLS LAST, amt NULLS LAST, merchant, category,
                is_fraud NULLS LAST, lat NULLS LAST, long NULLS LAST, city_pop NULLS LAST, unix_time NULLS LAST,
                merch_lat NULLS LAST, merch_long NULLS LAST) AS rn
       FROM txn_bronze WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND trans_num IS NOT NULL) WHERE rn = 1),
     b AS (SELECT {_VALUES_SQL} FROM ({USABLE_SILVER_SQL})),
     c AS (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, {_VALUES_SQL}
           FROM ({USABLE_SILVER_SQL.replace("txn_silver", "n")}) WHERE CAST(amt AS VARCHAR) <> 'nan'),  -- DuckDB skips isnan() after a window
     e AS (SELECT feature, quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
           FROM b GROUP BY 1),
     bins AS (SELECT unnest(range(10)) AS bin),
     q AS (SELECT feature, bin, greatest(count(*) FILTER (len(list_filter(edges, lambda x: x < value)) = bin) / count(*), 0.0001) AS q
           FROM b JOIN e USING (feature), bins GROUP BY 1, 2),
     p AS (SELECT month, feature, bin, count(*) AS rows, avg(value) AS mean,
                  greatest(count(*) FILTER (len(list_filter(edges, lambda x: x < value)) = bin) / count(*), 0.0001) AS p
           FROM c JOIN e USING (feature), bins GROUP BY 1, 2, 3)
SELECT month, feature, any_value(rows)::BIGINT AS rows, any_value(mean) AS mean, sum((p - q) * ln(p / q)) AS psi
FROM p JOIN q USING (feature, bin) GROUP BY 1, 2
"""
