"""Model inputs: usable rows, feature vectors, scaling, time split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quality import usable_condition
from strata.schema import FEATURES, LABEL, LOG_FEATURES
from strata.session import shared_root


def feature_columns(features: Sequence[str] = FEATURES, log_features: Sequence[str] = LOG_FEATURES) -> list[Column]:
    """The feature values as doubles, ``ln(1 + x)`` for the log features. A logarithm of x <= -1 is undefined and gives NULL."""
    out = []
    for c in features:
        x = F.col(c).cast("double")
        if c in log_features:
            x = F.when(x > -1.0, F.log1p(x))
        out.append(x.alias(c))
    return out


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows the model can learn from: see :func:`usable_condition`."""
    return df.filter(usable_condition(features, label))


def select_features(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Usable rows as ``trans_num, event_ts, features array<double>, label``."""
    return usable_rows(df, features, label).select(
        "trans_num", "event_ts", F.array(*feature_columns(features)).alias("features"), F.col(label).alias("label")
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> list[tuple[str, float, float]]:
    """Mean and population standard deviation of each (log-transformed)
    feature, one aggregation job. A constant feature gets scale 1."""
    projected = df.select(*feature_columns(features))
    row = projected.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)],
    ).first()
    out = []
    for i, c in enumerate(features):
        mean, std = row[f"m_{i}"], row[f"s_{i}"]
        scale = 1.0 if (std is None or std == 0.0) else float(std)
        out.append((c, float(mean) if mean is not None else 0.0, scale))
    return out


def standardize(df: DataFrame, scaler: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Replace each feature by ``(x - mean) / scale``."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in scaler})


def global_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """1-based position of every row under a total ``order``, plus ``_n``,
    the row count.

    Rows are range-partitioned on the order (sampled bounds balance the
    partitions), sorted within each partition, and numbered locally by
    ``monotonically_increasing_id``; a per-partition count gives each
    partition its offset. No window runs over all rows in one task, and the
    offsets table has one row per partition. The numbered rows are
    checkpointed once, so the counts and the positions come from the same
    partitioning even if a task is retried.
    """
    spark = df.sparkSession
    shared_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ranged = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn("position", F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset")


def split_order(event_ts: str = "event_ts", tie_break: Sequence[str] = ("trans_num", "id")) -> list[Column]:
    """Time order with a deterministic tie-break."""
    return [F.col(event_ts).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def chronological_split(
    df: DataFrame, fraction: float = 0.8, order: Sequence[Column] | None = None
) -> DataFrame:
    """Label rows 'train' for the first ``floor(fraction * n)`` positions in
    time order and 'validation' for the rest."""
    positioned = global_position(df, order or split_order())
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return positioned.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("validation")).drop("_n")


def positive_class_weight(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Training rows, positives and negatives / positives (NULL without
    positives)."""
    return train.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("train_positives"),
    ).withColumn(
        "pos_weight",
        F.try_divide((F.col("train_rows") - F.col("train_positives")).cast("double"), F.col("train_positives").cast("double")),
    ).withColumn(
        "pos_weight", F.when(F.col("train_positives") > 0, F.col("pos_weight"))
    )


def log_transform(df: DataFrame, cols: Sequence[str] = LOG_FEATURES) -> DataFrame:
    """Replace each column by ``ln(1 + x)``; NULL where undefined."""
    return df.withColumns({c: F.when(F.col(c) > -1, F.log1p(F.col(c).cast("double"))) for c in cols})


def order_by_time(df: DataFrame, event_ts: str = "event_ts", tie_break: Sequence[str] = ("trans_num", "id")) -> DataFrame:
    """Ascending event order, missing times last, with a tie-break.

    A global sort (range-partitioned by Spark); use :func:`global_position`
    when positions are needed rather than an ordered output.
    """
    return df.orderBy(*split_order(event_ts, tie_break))
