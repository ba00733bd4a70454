"""Taking data out again: faulty landing files and erased cardholders.

Both jobs change bronze, silver and gold together. Each can be run again after
a stop: what is already gone is not found a second time, and the rest follows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.metrics import FRAUD_GROUP, FRAUD_METRICS
from strata.plans.common import prepare, run_time, staged_lake
from strata.plans.gold import GoldSpec, build_gold
from strata.plans.silver import winners
from strata.schema import BUSINESS_KEY, INGESTION_TS, REQUIRED_COLUMNS, SOURCE_FILE
from strata.session import scratch_dir, shared_root
from strata.sources.tables import Lake, buckets_for

BRONZE = "lake.bronze.txn_bronze"
SILVER = "lake.silver.txn_silver"
FRAUD_GOLD = GoldSpec(1, SILVER, "lake.gold.fraud_metrics", FRAUD_GROUP, FRAUD_METRICS)

#: What the report of a withdrawal shows before and after.
REPORTED = ("event_ts", "amt", "merchant", "category")


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder. Its size is then known, so Spark
    broadcasts it in joins only when it is small."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _from_files(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Rows that came (``left_semi``) or did not come (``left_anti``) from
    ``files``; a missing file name or time equals a missing one."""
    listed = files.select(F.col(SOURCE_FILE).alias("_file"), F.col(INGESTION_TS).alias("_landed"))
    same = F.col(SOURCE_FILE).eqNullSafe(F.col("_file")) & F.col(INGESTION_TS).eqNullSafe(F.col("_landed"))
    return rows.join(listed, same, how)


def withdraw_files(
    lake: Lake,
    files: DataFrame,
    gold: GoldSpec = FRAUD_GOLD,
    bronze: str = BRONZE,
    keys: Sequence[str] = (BUSINESS_KEY,),
    required: Sequence[str] = REQUIRED_COLUMNS,
    audit_ts: dt.datetime | None = None,
) -> DataFrame:
    """Take landing files out of bronze and repair silver and gold.

    ``files`` lists ``source_file`` and ``ingestion_ts``. Only keys whose silver
    row came from one of them are refined again, from all other bronze rows; in
    a silver table of key-hash buckets, only their buckets are written. Gives
    the keys whose silver row is gone (``removed``) or differs (``replaced``)
    with its old and new values.

    Corrected files land later and are refined as usual. To take the same files
    back, set the pipeline's mark to before their landing time.
    """
    keys, silver = list(keys), gold.source
    audit = audit_ts or run_time()
    shared_root(lake.spark)
    files = _stored(files.select(SOURCE_FILE, INGESTION_TS).distinct(), "withdrawn")
    rest = _from_files(lake.read(bronze), files, "left_anti")
    stale = _from_files(lake.read(silver), files, "left_semi").select(*keys, *[F.col(c).alias(f"old_{c}") for c in REPORTED])
    stale = stale.checkpoint()
    again = winners(rest.join(stale.select(*keys), keys, "left_semi"), keys, required=required, audit_ts=audit).checkpoint()

    def repaired(stored: DataFrame, _: DataFrame) -> DataFrame:
        kept = _from_files(stored, files, "left_anti")
        return kept.unionByName(again, allowMissingColumns=True)

    bucketed = lake.bucket_spec(silver)
    if bucketed and bucketed[1] == keys:
        lake.merge_buckets(silver, stale, repaired)
    else:
        lake.replace(silver, repaired(lake.read(silver), stale))
    lake.replace(bronze, rest)
    lake.replace(gold.target, build_gold(lake.read(silver), gold, audit))

    after = again.select(*keys, F.lit(True).alias("_there"), *[F.col(c).alias(f"new_{c}") for c in REPORTED])
    changed = F.col("_there").isNull()
    for c in REPORTED:
        changed = changed | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return (
        stale.join(after, keys, "left")
        .filter(changed)
        .select(
            *keys,
            F.when(F.col("_there").isNull(), "removed").otherwise("replaced").alias("outcome"),
            *[f"old_{c}" for c in REPORTED],
            *[f"new_{c}" for c in REPORTED],
        )
    )


def erase_cards(
    lake: Lake,
    cards: DataFrame,
    gold: GoldSpec = FRAUD_GOLD,
    bronze: str = BRONZE,
    card: str = "cc_num",
    audit_ts: dt.datetime | None = None,
) -> DataFrame:
    """Delete every row of the given cards from bronze and silver and rebuild gold.

    Gives a receipt per card: rows deleted from each table, and the distinct
    transactions among them. It is stored before anything is deleted. Earlier
    versions of the three tables cannot be read afterwards, and their files are
    deleted where this ``lake`` wrote them; files attached from elsewhere
    remain for their owner to delete.
    """
    silver = gold.source
    cards = _stored(cards.select(card).filter(F.col(card).isNotNull()).distinct(), "erased_cards")

    def found(table: str, in_bronze: int) -> DataFrame:
        counts = [F.lit(in_bronze).alias("b"), F.lit(1 - in_bronze).alias("s")]
        return lake.read(table).join(cards, card, "left_semi").select(card, BUSINESS_KEY, *counts)

    # Grouped by transaction first, so copies collapse before transactions are counted.
    totals = (
        found(bronze, 1)
        .unionByName(found(silver, 0))
        .groupBy(card, BUSINESS_KEY)
        .agg(F.sum("b").alias("b"), F.sum("s").alias("s"))
        .groupBy(card)
        .agg(F.sum("b").alias("bronze_rows"), F.sum("s").alias("silver_rows"), F.count(BUSINESS_KEY).alias("transactions"))
    )
    receipt = _stored(cards.join(totals, card, "left").na.fill(0, ["bronze_rows", "silver_rows", "transactions"]), "erasure_receipt")
    for table in (bronze, silver):
        lake.rewrite(table, lake.read(table).join(cards, card, "left_anti").select(*lake.read(table).columns))
    rebuilt = build_gold(lake.read(silver), gold, audit_ts or run_time())
    if lake.exists(gold.target):
        lake.rewrite(gold.target, rebuilt)
    else:
        lake.replace(gold.target, rebuilt)
    return receipt


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------
def _refined_lake(spark: SparkSession, folder: str, label: str) -> Lake:
    """Bronze as given, and silver in buckets refined from all of it."""
    prepare(spark)
    lake = staged_lake(spark, folder, {BRONZE: "txn_bronze"}, label)
    refined = winners(lake.read(BRONZE), (BUSINESS_KEY,), audit_ts=run_time())
    buckets = buckets_for(lake.read(BRONZE).count(), rows_per_bucket=1_000_000)
    lake.create_bucketed(SILVER, refined, [BUSINESS_KEY], buckets)
    return lake


def withdraw_landed_files(
    spark: SparkSession,
    folder: str,
    since: dt.datetime = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc),
    before: dt.datetime = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Withdraw all files that landed in a faulty week: the transactions whose
    silver row is removed or replaced."""
    lake = _refined_lake(spark, folder, "withdraw")
    faulty = (F.col(INGESTION_TS) >= F.lit(since)) & (F.col(INGESTION_TS) < F.lit(before))
    return withdraw_files(lake, lake.read(BRONZE).filter(faulty))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs return (tables registered as views under their names).
# ---------------------------------------------------------------------------
def _winners_sql(rows: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY event_ts DESC NULLS LAST, amt NULLS LAST, merchant, category,
                               is_fraud NULLS LAST) AS rn
  FROM txn_bronze
  WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND trans_num IS NOT NULL AND {rows})
WHERE rn = 1"""


_FAULTY_WEEK = "ingestion_ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND ingestion_ts < TIMESTAMPTZ '2025-03-17 00:00:00+00'"

WITHDRAW_LANDED_FILES_SQL = f"""
WITH o AS ({_winners_sql("true")}),
     n AS ({_winners_sql(f"({_FAULTY_WEEK}) IS NOT TRUE")})
SELECT o.trans_num, CASE WHEN n.trans_num IS NULL THEN 'removed' ELSE 'replaced' END AS outcome,
       {", ".join(f"o.{c} AS old_{c}" for c in REPORTED)}, {", ".join(f"n.{c} AS new_{c}" for c in REPORTED)}
FROM o LEFT JOIN n ON o.trans_num = n.trans_num
WHERE n.trans_num IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in REPORTED)}
"""
