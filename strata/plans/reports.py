"""Reporting jobs over the bronze and silver layers.

Every job takes a session and the folder holding the tables (as
``<name>.parquet``) and returns a DataFrame; nothing is collected except
small control values (marks, configuration rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import profiles
from strata.operators.dedup import latest_per_key
from strata.operators.metrics import fraud_metrics
from strata.operators.quality import quarantine, require_not_null
from strata.plans.common import load, prepare, staged_lake
from strata.plans.watermarks import read_increment, read_mark
from strata.schema import EPOCH_MARK, REQUIRED_COLUMNS


def valid_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows carrying every required field."""
    return require_not_null(bronze, REQUIRED_COLUMNS)


def bronze_winners(bronze: DataFrame) -> DataFrame:
    """The refinement's choice over all of bronze: valid rows, one winner
    per transaction."""
    return latest_per_key(valid_bronze(bronze))


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid bronze row per transaction key (reproducible ties)."""
    prepare(spark)
    return bronze_winners(load(spark, folder, "txn_bronze"))


def fraud_metrics_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud metrics per merchant and category over bronze winners."""
    prepare(spark)
    return fraud_metrics(bronze_winners(load(spark, folder, "txn_bronze")))


def daily_fraud_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fraud counts and amounts per category over bronze winners."""
    prepare(spark)
    return profiles.daily_fraud_by_category(bronze_winners(load(spark, folder, "txn_bronze")))


def amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles per category over bronze winners."""
    prepare(spark)
    return profiles.amount_quantiles(bronze_winners(load(spark, folder, "txn_bronze")))


def approx_distinct_cards_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards per merchant over all bronze rows."""
    prepare(spark)
    return profiles.approx_distinct(load(spark, folder, "txn_bronze"), "merchant")


def approx_daily_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active cards per UTC event day (valid rows)."""
    prepare(spark)
    rows = valid_bronze(load(spark, folder, "txn_bronze")).filter(F.col("event_ts").isNotNull())
    return profiles.approx_distinct(rows.withColumn("day", F.to_date("event_ts")), "day")


def bronze_file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, keys, invalid rows, repeats, event-time range."""
    prepare(spark)
    return profiles.file_quality(load(spark, folder, "txn_bronze"))


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of bronze rows per transaction key."""
    prepare(spark)
    return profiles.duplicate_profile(load(spark, folder, "txn_bronze"))


def conflicting_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose newest valid rows disagree on the amount."""
    prepare(spark)
    return profiles.conflicting_latest_versions(valid_bronze(load(spark, folder, "txn_bronze")))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of whole-day landing delays."""
    prepare(spark)
    return profiles.late_arrival_profile(load(spark, folder, "txn_bronze"))


def hot_merchant_share(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten merchants by bronze rows and their share of all rows."""
    prepare(spark)
    return profiles.hot_keys(load(spark, folder, "txn_bronze"), "merchant", 10)


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card activity in silver."""
    prepare(spark)
    return profiles.card_activity(load(spark, folder, "txn_silver"))


def parse_event_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time text parsed and checked against the recorded event time."""
    prepare(spark)
    return profiles.parse_check(load(spark, folder, "txn_bronze"))


def silver_bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction keys only in valid bronze, only in silver, or in both."""
    prepare(spark)
    bronze = valid_bronze(load(spark, folder, "txn_bronze"))
    return profiles.key_reconciliation(bronze, load(spark, folder, "txn_silver"))


def silver_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions that bronze re-sends with a different amount."""
    prepare(spark)
    winners = bronze_winners(load(spark, folder, "txn_bronze"))
    return profiles.corrections(winners, load(spark, folder, "txn_silver"))


def pending_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed data files that bronze has not ingested yet."""
    prepare(spark)
    listing = load(spark, folder, "landing_files")
    bronze = load(spark, folder, "txn_bronze").select("source_file", "ingestion_ts").distinct()
    data = listing.filter((F.col("file_format") == "csv") & (F.col("size_bytes") > 0))
    cond = (data["source_file"] == bronze["source_file"]) & (data["modification_ts"] == bronze["ingestion_ts"])
    return data.join(bronze, cond, "left_anti").select("source_file", "modification_ts", "size_bytes")


def read_increment_job(spark: SparkSession, folder: str, pipeline_id: str = "1") -> DataFrame:
    """Bronze rows that landed after the stored mark of a refinement."""
    prepare(spark)
    mark = read_mark(load(spark, folder, "watermark_state"), pipeline_id)
    return read_increment(load(spark, folder, "txn_bronze"), mark)


def require_not_null_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid bronze rows with the names of their missing fields. The
    quarantine is written as a table; valid rows go on to refinement."""
    prepare(spark)
    bronze = load(spark, folder, "txn_bronze")
    lake = staged_lake(spark, folder, {}, "quarantine")
    lake.replace("lake.bronze.txn_quarantine", quarantine(bronze, REQUIRED_COLUMNS))
    return lake.read("lake.bronze.txn_quarantine")


def watermark_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per refinement spec: stored mark, bronze high-water mark and the
    backlog of rows and files not yet refined.

    The specs and marks are configuration and control rows (a few each);
    the backlog of every spec reading bronze comes from one pass over the
    two lineage columns, with one conditional aggregate per spec, and is
    unfolded into one row per spec.
    """
    prepare(spark)
    config = load(spark, folder, "refine_config")
    state = load(spark, folder, "watermark_state")
    bronze = load(spark, folder, "txn_bronze").select("ingestion_ts", "source_file")
    specs = config.select(
        F.col("pipeline_id").cast("string").alias("pipeline_id"),
        F.coalesce(F.col("is_active") == 1, F.lit(False)).alias("active"),
        "source_table_name",
    ).collect()
    marks = {
        r["pipeline_id"]: r["mark"]
        for r in state.groupBy("pipeline_id").agg(F.max("last_ingestion_ts").alias("mark")).collect()
    }
    aggs = [F.max("ingestion_ts").alias("bronze_max")]
    rows = []
    for i, s in enumerate(specs):
        mark = marks.get(s["pipeline_id"]) or EPOCH_MARK
        reads_bronze = s["source_table_name"] == "txn_bronze"
        if reads_bronze:
            after = F.col("ingestion_ts") > F.lit(mark)
            aggs.append(F.count(F.when(after, 1)).alias(f"r{i}"))
            aggs.append(F.countDistinct(F.when(after, F.col("source_file"))).alias(f"f{i}"))
        rows.append(
            F.struct(
                F.lit(s["pipeline_id"]).alias("pipeline_id"),
                F.lit(s["active"]).alias("active"),
                F.lit(mark).cast("timestamp").alias("mark"),
                (F.col("bronze_max") if reads_bronze else F.lit(None).cast("timestamp")).alias("bronze_max"),
                (F.col(f"r{i}") if reads_bronze else F.lit(None)).cast("bigint").alias("pending_rows"),
                (F.col(f"f{i}") if reads_bronze else F.lit(None)).cast("bigint").alias("pending_files"),
            )
        )
    totals = bronze.agg(*aggs)
    return totals.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs return (tables registered as views under their names).
# Each states what the job of the same name returns.
# ---------------------------------------------------------------------------
BRONZE_WINNERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trans_num
    ORDER BY event_ts DESC NULLS LAST, amt ASC NULLS LAST, merchant ASC NULLS LAST,
             category ASC NULLS LAST, is_fraud ASC NULLS LAST) AS rn
  FROM txn_bronze
  WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND trans_num IS NOT NULL
) WHERE rn = 1
"""

FRAUD_METRICS_FROM_BRONZE_SQL = f"""
WITH w AS ({BRONZE_WINNERS_SQL})
SELECT merchant, category, count(*)::BIGINT AS total_txn_count, sum(is_fraud)::BIGINT AS fraud_txn_count,
       sum(amt) AS total_amount, sum(CASE WHEN is_fraud = 1 THEN amt ELSE 0 END) AS fraud_amount
FROM w GROUP BY merchant, category
"""

DAILY_FRAUD_BY_CATEGORY_SQL = f"""
WITH w AS ({BRONZE_WINNERS_SQL})
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, category, count(*)::BIGINT AS txns,
       sum(is_fraud)::BIGINT AS fraud_txns, sum(amt) AS amount,
       sum(CASE WHEN is_fraud = 1 THEN amt ELSE 0 END) AS fraud_amount
FROM w WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_PROFILE_SQL = """
SELECT copies, count(*)::BIGINT AS keys, (copies * count(*))::BIGINT AS rows
FROM (SELECT trans_num, count(*)::BIGINT AS copies FROM txn_bronze WHERE trans_num IS NOT NULL GROUP BY trans_num)
GROUP BY copies
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT floor((epoch_us(ingestion_ts) - epoch_us(event_ts)) / 86400000000.0)::BIGINT AS lag_days,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_rows
FROM txn_bronze GROUP BY 1
"""

HOT_MERCHANT_SHARE_SQL = """
WITH g AS (SELECT merchant, count(*)::BIGINT AS rows FROM txn_bronze GROUP BY merchant)
SELECT rank::INTEGER AS rank, merchant, rows, share FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, merchant ASC NULLS FIRST) AS rank, merchant, rows,
         rows / (SELECT count(*) FROM txn_bronze)::DOUBLE AS share
  FROM g) WHERE rank <= 10
"""

CARD_ACTIVITY_SUMMARY_SQL = """
SELECT cc_num, count(*)::BIGINT AS txns, sum(is_fraud)::BIGINT AS fraud_txns, sum(amt) AS total_amount,
       count(DISTINCT merchant)::BIGINT AS merchants, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM txn_silver GROUP BY cc_num
"""

PENDING_LANDING_FILES_SQL = """
SELECT l.source_file, l.modification_ts, l.size_bytes FROM landing_files l
WHERE l.file_format = 'csv' AND l.size_bytes > 0 AND NOT EXISTS (
  SELECT 1 FROM txn_bronze b WHERE b.source_file = l.source_file AND b.ingestion_ts = l.modification_ts)
"""

SILVER_BRONZE_RECONCILIATION_SQL = """
WITH b AS (SELECT DISTINCT trans_num FROM txn_bronze
           WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND trans_num IS NOT NULL),
     s AS (SELECT DISTINCT trans_num FROM txn_silver WHERE trans_num IS NOT NULL)
SELECT 'bronze_only' AS side, (SELECT count(*) FROM b WHERE trans_num NOT IN (SELECT trans_num FROM s))::BIGINT AS keys
UNION ALL SELECT 'silver_only', (SELECT count(*) FROM s WHERE trans_num NOT IN (SELECT trans_num FROM b))::BIGINT
UNION ALL SELECT 'both', (SELECT count(*) FROM b WHERE trans_num IN (SELECT trans_num FROM s))::BIGINT
"""

BRONZE_FILE_QUALITY_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM txn_bronze GROUP BY ALL)
SELECT source_file, ingestion_ts, sum(n)::BIGINT AS rows, count(DISTINCT trans_num)::BIGINT AS keys,
       sum(CASE WHEN id IS NULL OR merchant IS NULL OR category IS NULL OR trans_num IS NULL THEN n ELSE 0 END)::BIGINT
         AS invalid_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM d GROUP BY source_file, ingestion_ts
"""

CONFLICTING_LATEST_VERSIONS_SQL = """
WITH v AS (SELECT * FROM txn_bronze WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL
             AND trans_num IS NOT NULL AND event_ts IS NOT NULL),
     l AS (SELECT v.* FROM v JOIN (SELECT trans_num, max(event_ts) AS m FROM v GROUP BY trans_num) t
             ON v.trans_num = t.trans_num AND v.event_ts = t.m)
SELECT trans_num, max(event_ts) AS latest_event_ts,
       (count(DISTINCT amt) + max(CASE WHEN amt IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions,
       min(CASE WHEN amt = amt AND amt::VARCHAR NOT LIKE '%nan%' THEN amt END) AS min_amt,
       max(CASE WHEN amt = amt AND amt::VARCHAR NOT LIKE '%nan%' THEN amt END) AS max_amt
FROM l GROUP BY trans_num
HAVING count(DISTINCT amt) + max(CASE WHEN amt IS NULL THEN 1 ELSE 0 END) > 1
"""

READ_INCREMENT_SQL = """
SELECT * FROM txn_bronze WHERE ingestion_ts > (
  SELECT coalesce(max(last_ingestion_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00')
  FROM watermark_state WHERE pipeline_id = '1')
"""

PARSE_EVENT_TS_SQL = """
WITH t AS (SELECT *, regexp_replace(trans_date_trans_time, '^\\s+|\\s+$', '', 'g') AS x FROM txn_bronze),
     p AS (SELECT *, CASE WHEN regexp_full_match(x, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
                          THEN timezone('UTC', try_strptime(replace(x, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS parsed_ts
           FROM t)
SELECT id, trans_num, trans_date_trans_time, event_ts, parsed_ts, parsed_ts = event_ts AS agrees FROM p
"""

REQUIRE_NOT_NULL_QUARANTINE_SQL = """
SELECT *, concat_ws(',', CASE WHEN id IS NULL THEN 'id' END, CASE WHEN merchant IS NULL THEN 'merchant' END,
                    CASE WHEN category IS NULL THEN 'category' END, CASE WHEN trans_num IS NULL THEN 'trans_num' END)
          AS missing
FROM txn_bronze WHERE id IS NULL OR merchant IS NULL OR category IS NULL OR trans_num IS NULL
"""

SILVER_CORRECTIONS_REPORT_SQL = f"""
WITH w AS ({BRONZE_WINNERS_SQL}),
     s AS (SELECT trans_num, any_value(amt) AS amt, any_value(event_ts) AS event_ts FROM txn_silver
           WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) = 1)
SELECT s.trans_num, s.amt AS silver_amt, w.amt AS bronze_amt, s.event_ts AS silver_event_ts,
       w.event_ts AS bronze_event_ts, w.event_ts > s.event_ts AS newer
FROM s JOIN w ON s.trans_num = w.trans_num
WHERE s.amt IS DISTINCT FROM w.amt
"""

WATERMARK_LAG_REPORT_SQL = """
WITH m AS (SELECT pipeline_id, max(last_ingestion_ts) AS mark FROM watermark_state GROUP BY pipeline_id),
     c AS (SELECT CAST(c.pipeline_id AS VARCHAR) AS pipeline_id, coalesce(c.is_active = 1, false) AS active,
                  coalesce(m.mark, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark, c.source_table_name
           FROM refine_config c LEFT JOIN m ON m.pipeline_id = CAST(c.pipeline_id AS VARCHAR))
SELECT c.pipeline_id, c.active, c.mark,
       CASE WHEN c.source_table_name = 'txn_bronze' THEN (SELECT max(ingestion_ts) FROM txn_bronze) END AS bronze_max,
       CASE WHEN c.source_table_name = 'txn_bronze'
            THEN (SELECT count(*) FROM txn_bronze b WHERE b.ingestion_ts > c.mark) END::BIGINT AS pending_rows,
       CASE WHEN c.source_table_name = 'txn_bronze'
            THEN (SELECT count(DISTINCT source_file) FROM txn_bronze b WHERE b.ingestion_ts > c.mark) END::BIGINT
         AS pending_files
FROM c
"""
