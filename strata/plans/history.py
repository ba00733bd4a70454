"""Bronze -> history: every version of a transaction with its validity.

The history is laid out in key-hash buckets, of which a run rewrites only those
that its rows touch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.history import TRACKED, merge_versions, versions
from strata.operators.metrics import max_value
from strata.operators.quality import require_not_null
from strata.plans.common import load, prepare, staged_lake
from strata.plans.silver import DEFAULT_STATE_TABLE, RefineResult, RefineSpec, refine_specs
from strata.plans.watermarks import STATE_SCHEMA, advance, read_increment, read_mark_and_rows
from strata.schema import INGESTION_TS, REQUIRED_COLUMNS
from strata.session import shared_root
from strata.sources.tables import Lake, buckets_for

HISTORY_TYPE = "scd_type_2"


def keep_history(
    lake: Lake,
    spec: RefineSpec,
    state_table: str = DEFAULT_STATE_TABLE,
    required: Sequence[str] = REQUIRED_COLUMNS,
    upto: dt.datetime | None = None,
) -> RefineResult:
    """One incremental run: adds what landed after the pipeline's mark (and by
    ``upto``) to its history table. The mark moves after the history is
    written; a run that stopped in between gives the same history again."""
    lake.ensure(state_table, STATE_SCHEMA)
    state = lake.read(state_table)
    mark, mark_rows = read_mark_and_rows(state, spec.pipeline_id)
    pending = read_increment(lake.read(spec.source), mark, upto)
    hi = max_value(pending, INGESTION_TS)
    if hi is None:
        return RefineResult(spec.pipeline_id, mark, None, False)
    shared_root(lake.spark)
    increment = read_increment(lake.read(spec.source), mark, hi)
    valid = require_not_null(increment, list(dict.fromkeys([*required, *spec.keys])))
    landed = latest_per_key(valid, [*spec.keys, INGESTION_TS], spec.event_ts)
    landed = landed.select(*spec.keys, INGESTION_TS, *TRACKED).checkpoint(eager=True)
    if not lake.exists(spec.target):
        lake.create_bucketed(spec.target, versions(landed.limit(0), spec.keys), spec.keys, buckets_for(landed.count()))
    lake.merge_buckets(spec.target, landed, lambda stored, rows: merge_versions(stored, rows, spec.keys))
    lake.replace(state_table, advance(state, spec.pipeline_id, hi, has_row=mark_rows > 0).coalesce(1))
    return RefineResult(spec.pipeline_id, mark, hi, True)


def history_specs(refine_config: DataFrame) -> list[RefineSpec]:
    """The specs that ask for version history. They run when called for, so
    the flag that schedules the other refinements doesn't matter."""
    wanted = refine_config.filter(F.col("scd_type") == HISTORY_TYPE).withColumn("is_active", F.lit(1))
    return refine_specs(wanted, (HISTORY_TYPE,))


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table after a first run over all bronze rows."""
    prepare(spark)
    spec = history_specs(load(spark, folder, "refine_config"))[0]
    lake = staged_lake(spark, folder, {spec.source: "txn_bronze"}, "history")
    keep_history(lake, spec)
    return lake.read(spec.target).drop(Lake.BUCKET)


SILVER_HISTORY_SQL = """
WITH c AS (SELECT * FROM (
       SELECT *, row_number() OVER (PARTITION BY trans_num, ingestion_ts ORDER BY event_ts DESC NULLS LAST,
                                    amt NULLS LAST, merchant, category, is_fraud NULLS LAST) AS rn
       FROM txn_bronze
       WHERE id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND trans_num IS NOT NULL) WHERE rn = 1),
     d AS (SELECT *, row_number() OVER w AS place, lag(event_ts) OVER w AS e, lag(amt) OVER w AS a, lag(merchant) OVER w AS m,
                  lag(category) OVER w AS g, lag(is_fraud) OVER w AS f
           FROM c WINDOW w AS (PARTITION BY trans_num ORDER BY ingestion_ts)),
     v AS (SELECT * FROM d WHERE place = 1 OR event_ts IS DISTINCT FROM e OR amt IS DISTINCT FROM a
             OR merchant IS DISTINCT FROM m OR category IS DISTINCT FROM g OR is_fraud IS DISTINCT FROM f)
SELECT trans_num, ingestion_ts AS valid_from, lead(ingestion_ts) OVER w AS valid_to,
       lead(ingestion_ts) OVER w IS NULL AS is_current, event_ts, amt, merchant, category, is_fraud
FROM v WINDOW w AS (PARTITION BY trans_num ORDER BY ingestion_ts)
"""
