"""Data-quality and activity profiles of the transaction layers.

Each profile is one aggregation plan; partial aggregation runs before every
shuffle, so a hot merchant, card or file is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import all_present, parse_event_text
from strata.operators.metrics import aggregate_metrics
from strata.schema import REQUIRED_COLUMNS

_DAY_US = 86_400_000_000


def file_quality(bronze: DataFrame) -> DataFrame:
    """Per landed file (path and modification time): rows, distinct keys,
    rows missing required fields, exact repeats and the event-time range.

    Rows are first grouped by all their columns (Spark groups NULL with NULL
    and NaN with NaN), which counts repeats; the per-file figures are then
    sums over the distinct rows.
    """
    cols = bronze.columns
    distinct_rows = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    invalid = ~all_present(REQUIRED_COLUMNS)
    return distinct_rows.groupBy("source_file", "ingestion_ts").agg(
        F.sum("_n").alias("rows"),
        F.countDistinct("trans_num").alias("keys"),
        F.sum(F.when(invalid, F.col("_n")).otherwise(0)).alias("invalid_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )


def duplicate_profile(bronze: DataFrame, key: str = "trans_num") -> DataFrame:
    """Histogram of copies per key: how many keys have n rows."""
    per_key = bronze.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_key.groupBy("copies")
        .agg(F.count(F.lit(1)).alias("keys"))
        .withColumn("rows", F.col("copies") * F.col("keys"))
        .select("copies", "keys", "rows")
    )


def conflicting_latest_versions(valid: DataFrame, key: str = "trans_num") -> DataFrame:
    """Keys whose rows at the latest event time disagree on the amount.

    ``versions`` counts distinct amounts, NaN equal to NaN and NULL a value
    of its own; min and max skip NULL and NaN. Rows are first collapsed to
    distinct (key, time, amount) combinations with map-side aggregation, so
    a key with a burst of identical copies costs one row per map task.
    """
    combos = (
        valid.filter(F.col("event_ts").isNotNull())
        .groupBy(key, "event_ts", "amt")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(key).orderBy(F.col("event_ts").desc())
    latest = combos.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
    clean_amt = F.when(~F.isnan("amt"), F.col("amt"))
    out = latest.groupBy(key).agg(
        F.max("event_ts").alias("latest_event_ts"),
        F.count(F.lit(1)).alias("versions"),
        F.min(clean_amt).alias("min_amt"),
        F.max(clean_amt).alias("max_amt"),
    )
    return out.filter(F.col("versions") > 1).withColumn("versions", F.col("versions").cast("bigint"))


def late_arrival_profile(bronze: DataFrame) -> DataFrame:
    """Rows and fraud rows per whole-day landing delay (file time minus
    event time, floored; NULL when the event time is missing)."""
    lag = F.floor(
        (F.unix_micros("ingestion_ts") - F.unix_micros("event_ts")) / F.lit(_DAY_US)
    ).cast("bigint")
    return bronze.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("bigint").alias("fraud_rows"),
    )


def hot_keys(df: DataFrame, col: str = "merchant", top: int = 10) -> DataFrame:
    """The ``top`` groups with most rows and their share of all rows.

    The top-k is a TakeOrderedAndProject (each partition keeps ``top``
    groups); the total is a scalar subquery over the same scan.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col(col).asc_nulls_first()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        col,
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def card_activity(silver: DataFrame, card: str = "cc_num") -> DataFrame:
    """Per card: transactions, frauds, amount, distinct merchants and span.

    Two-level aggregation: (card, merchant) first, then card; a heavy card
    is combined map-side at both levels.
    """
    per_merchant = silver.groupBy(card, "merchant").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_fraud").alias("_f"),
        F.sum("amt").alias("_a"),
        F.min("event_ts").alias("_lo"),
        F.max("event_ts").alias("_hi"),
    )
    return per_merchant.groupBy(card).agg(
        F.sum("_n").alias("txns"),
        F.sum("_f").alias("fraud_txns"),
        F.sum("_a").alias("total_amount"),
        F.count("merchant").alias("merchants"),
        F.min("_lo").alias("first_event_ts"),
        F.max("_hi").alias("last_event_ts"),
    )


def daily_fraud_by_category(winners: DataFrame) -> DataFrame:
    """Fraud counts and amounts per UTC event day and category."""
    timed = winners.filter(F.col("event_ts").isNotNull()).withColumn("day", F.to_date("event_ts"))
    metrics = [
        ("txns", "count(*)"),
        ("fraud_txns", "sum(is_fraud)"),
        ("amount", "sum(amt)"),
        ("fraud_amount", "sum(case when is_fraud = 1 then amt else 0 end)"),
    ]
    return aggregate_metrics(timed, ("day", "category"), metrics)


def approx_distinct(df: DataFrame, group: str, col: str = "cc_num", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per group (NULL not counted)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("cards"))


def amount_quantiles(winners: DataFrame, group: str = "category", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of non-NULL, non-NaN amounts per group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most n / accuracy), so a hot category costs no more memory than others.
    """
    amt = F.when(~F.isnan("amt"), F.col("amt"))
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy)
    return (
        winners.groupBy(group)
        .agg(F.count(amt).alias("n"), q.alias("_q"))
        .select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def parse_check(bronze: DataFrame) -> DataFrame:
    """Event-time text parsed and compared with the recorded event time."""
    parsed = parse_event_text("trans_date_trans_time")
    return bronze.select(
        "id",
        "trans_num",
        "trans_date_trans_time",
        "event_ts",
        parsed.alias("parsed_ts"),
        (parsed == F.col("event_ts")).alias("agrees"),
    )


def key_reconciliation(valid_bronze: DataFrame, silver: DataFrame, key: str = "trans_num") -> DataFrame:
    """Distinct keys found only in bronze, only in silver, or in both."""
    b = valid_bronze.select(key).distinct().withColumn("_b", F.lit(1))
    s = silver.filter(F.col(key).isNotNull()).select(key).distinct().withColumn("_s", F.lit(1))
    both = b.join(s, key, "full_outer")
    side = (
        F.when(F.col("_s").isNull(), "bronze_only")
        .when(F.col("_b").isNull(), "silver_only")
        .otherwise("both")
    )
    counts = both.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("keys"))
    sides = both.sparkSession.createDataFrame(
        [("bronze_only",), ("silver_only",), ("both",)], "side string"
    )
    return sides.join(counts, "side", "left").select("side", F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"))


def corrections(winners: DataFrame, silver: DataFrame, key: str = "trans_num") -> DataFrame:
    """Stored transactions that a re-sent winner would change in amount.

    Only keys with exactly one stored row are compared; amounts are equal
    when both are NULL or both NaN.
    """
    single = (
        silver.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("amt").alias("silver_amt"),
            F.first("event_ts").alias("silver_event_ts"),
        )
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    b = winners.select(key, F.col("amt").alias("bronze_amt"), F.col("event_ts").alias("bronze_event_ts"))
    joined = single.join(b, key)
    return joined.filter(~F.col("silver_amt").eqNullSafe(F.col("bronze_amt"))).select(
        key,
        "silver_amt",
        "bronze_amt",
        "silver_event_ts",
        "bronze_event_ts",
        (F.col("bronze_event_ts") > F.col("silver_event_ts")).alias("newer"),
    )


__all__ = [
    "amount_quantiles",
    "approx_distinct",
    "card_activity",
    "conflicting_latest_versions",
    "corrections",
    "daily_fraud_by_category",
    "duplicate_profile",
    "file_quality",
    "hot_keys",
    "key_reconciliation",
    "late_arrival_profile",
    "parse_check",
]
