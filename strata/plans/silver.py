"""Bronze -> silver: incremental refinement with watermarks.

One run of a pipeline:

1. read its mark and fix the batch's upper bound ``hi`` (the highest landing
   time after the mark) in one small aggregate over the pushed-down scan;
2. keep valid rows of the increment ``(mark, hi]`` and the winning row per
   business key;
3. merge the winners into silver and write the new silver version;
4. only then advance the mark to ``hi``.

A run stopped after step 3 and started again recomputes the same batch and
writes the same table; a run with nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.exprs import utc_time
from strata.operators.dedup import latest_per_key
from strata.operators.merge import upsert, upsert_newer
from strata.operators.metrics import max_value
from strata.operators.quality import require_not_null, split_valid, with_audit_ts
from strata.plans.configs import SUPPORTED_DEDUPE, SUPPORTED_SCD, active_configs, with_pipeline_id
from strata.plans.watermarks import STATE_SCHEMA, advance, read_increment, read_mark, read_mark_and_rows
from strata.schema import INGESTION_TS, REQUIRED_COLUMNS, SILVER_TS
from strata.session import scratch_dir, shared_root
from strata.sources.tables import Lake

#: Columns that decide between rows with equal event time and amount.
TIE_BREAK = ("merchant", "category", "is_fraud")
DEFAULT_STATE_TABLE = "lake.control.watermarks"
EPOCH_UTC = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class RefineSpec:
    pipeline_id: str
    source: str
    target: str
    keys: tuple[str, ...]
    event_ts: str


@dataclass
class RefineResult:
    pipeline_id: str
    mark: dt.datetime
    hi: dt.datetime | None
    written: bool


def refine_specs(refine_config: DataFrame, scd_types: Sequence[str] = SUPPORTED_SCD) -> list[RefineSpec]:
    """Active refinement specs as typed values; an active spec that asks for
    anything but ``scd_types`` stops the layer with a clear error."""
    rows = with_pipeline_id(active_configs(refine_config)).collect()
    specs = []
    for r in rows:
        if r["dedupe_strategy"] not in SUPPORTED_DEDUPE or r["scd_type"] not in scd_types:
            raise ValueError(
                f"pipeline {r['pipeline_id']}: dedupe_strategy={r['dedupe_strategy']!r}, "
                f"scd_type={r['scd_type']!r} is not supported (use latest_event_ts and {' or '.join(scd_types)})"
            )
        if not r["business_key"] or not r["event_ts_column"]:
            raise ValueError(f"pipeline {r['pipeline_id']}: business_key and event_ts_column are required")
        src = ".".join(p for p in (r["source_catalog"], r["source_schema"], r["source_table_name"]) if p)
        dst = ".".join(p for p in (r["target_catalog"], r["target_schema"], r["target_table_name"]) if p)
        keys = tuple(k.strip() for k in r["business_key"].split(",") if k.strip())
        specs.append(RefineSpec(str(r["pipeline_id"]), src, dst, keys, r["event_ts_column"]))
    return specs


def winners(
    increment: DataFrame,
    keys: Sequence[str],
    event_ts: str = "event_ts",
    required: Sequence[str] = REQUIRED_COLUMNS,
    audit_ts: dt.datetime | None = None,
    tie_break: Sequence[str] = TIE_BREAK,
) -> DataFrame:
    """Valid rows (required columns and keys present) reduced to the
    winning row per key, stamped with the refinement time."""
    need = list(dict.fromkeys([*required, *keys]))
    best = latest_per_key(require_not_null(increment, need), keys, event_ts, tie_break=tie_break)
    return with_audit_ts(best, SILVER_TS, audit_ts)


def _state(lake: Lake, name: str) -> DataFrame:
    lake.ensure(name, STATE_SCHEMA)
    return lake.read(name)


def refine(
    spark: SparkSession,
    lake: Lake,
    spec: RefineSpec,
    state_table: str = DEFAULT_STATE_TABLE,
    audit_ts: dt.datetime | None = None,
    newer_by: bool = False,
    required: Sequence[str] = REQUIRED_COLUMNS,
    only_ingestion_ts: dt.datetime | None = None,
    quarantine_table: str | None = None,
    upto: dt.datetime | None = None,
    tie_break: Sequence[str] = TIE_BREAK,
) -> RefineResult:
    """One incremental run of a pipeline, over rows landed by ``upto`` if given.

    ``newer_by`` turns on the event-time guard: a batch row replaces a stored
    row only when it ranks before it. ``only_ingestion_ts`` restricts
    the run to rows of one landing time (one landed batch).
    ``quarantine_table`` keeps the rows that lack a required field, with the
    names of those fields; each pipeline needs a table of its own.

    A target laid out in key-hash buckets (``Lake.create_bucketed``) has only
    the touched buckets rewritten; any other target is written as a new
    version and repointed (atomic).
    """
    state = _state(lake, state_table)
    mark, mark_rows = read_mark_and_rows(state, spec.pipeline_id)
    bronze = lake.read(spec.source)
    pending = read_increment(bronze, mark, upto)
    if only_ingestion_ts is not None:
        pending = pending.filter(F.col(INGESTION_TS) == F.lit(only_ingestion_ts))
    # The upper bound is fixed first: rows landing during the run wait.
    hi = max_value(pending, INGESTION_TS)
    if hi is None:
        return RefineResult(spec.pipeline_id, mark, None, False)
    increment = read_increment(bronze, mark, hi)
    if only_ingestion_ts is not None:
        increment = increment.filter(F.col(INGESTION_TS) == F.lit(only_ingestion_ts))
    audit = audit_ts if audit_ts is not None else dt.datetime.now(dt.timezone.utc)
    # The merge reads the batch twice (its keys and its rows); checkpointing
    # it in the shared folder computes the deduplication once.
    shared_root(spark)
    batch = winners(increment, spec.keys, spec.event_ts, required, audit, tie_break).checkpoint(eager=True)
    if not lake.exists(spec.target):
        lake.ensure(spec.target, batch.schema)

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        if newer_by:
            return upsert_newer(stored, incoming, spec.keys, spec.event_ts, dealt_by=lake.dealing(spec.target) if by_bucket else None)
        return upsert(stored, incoming, spec.keys)

    bucketed = lake.bucket_spec(spec.target)
    by_bucket = bool(bucketed) and list(bucketed[1]) == list(spec.keys)
    if by_bucket:
        # Only the buckets holding the batch's keys are rewritten.
        lake.merge_buckets(spec.target, batch, merge)
    else:
        lake.replace(spec.target, merge(lake.read(spec.target), batch))
    if quarantine_table:
        _, rejected = split_valid(increment, list(dict.fromkeys([*required, *spec.keys])))
        _keep_rejected(lake, quarantine_table, rejected, mark)
    # The mark moves only after the data writes succeeded.
    lake.replace(state_table, advance(state, spec.pipeline_id, hi, has_row=mark_rows > 0).coalesce(1))
    return RefineResult(spec.pipeline_id, mark, hi, True)


def _keep_rejected(lake: Lake, name: str, rejected: DataFrame, mark: dt.datetime) -> None:
    """Add a run's rejected rows. Rows already there that landed after the
    mark come from a run that stopped before moving it; they are replaced."""
    later = F.col(INGESTION_TS) > F.lit(mark)
    if lake.exists(name) and not lake.read(name).filter(later).isEmpty():
        lake.replace(name, lake.read(name).filter(~later).unionByName(rejected, allowMissingColumns=True))
    else:
        lake.append(name, rejected)


def run_silver(
    spark: SparkSession,
    lake: Lake,
    refine_config: DataFrame,
    state_table: str = DEFAULT_STATE_TABLE,
    audit_ts: dt.datetime | None = None,
    newer_by: bool = False,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> list[RefineResult]:
    """Refine every active pipeline once, one after another. Beside the
    ``required`` columns, each needs its own key."""
    return [
        refine(spark, lake, spec, state_table, audit_ts, newer_by, required)
        for spec in refine_specs(refine_config)
    ]


def catch_up(
    spark: SparkSession,
    lake: Lake,
    spec: RefineSpec,
    state_table: str = DEFAULT_STATE_TABLE,
    required: Sequence[str] = REQUIRED_COLUMNS,
    mark_every: int = 1,
) -> list[RefineResult]:
    """Refine each landed batch after the mark in landing order, one run per
    batch, each stamped with its landing time (unconditional upserts, so a
    later batch wins even with an older event).

    Silver is written after every batch, and then the mark, so a stop
    repeats one batch at most. A larger ``mark_every`` writes the mark less
    often (and after the last batch): a resumed run then replays the batches
    after the mark in order, which ends in the same table but shows older
    values until then.

    The winners of every pending batch are computed in one pass (a window
    partitioned by landing time and key) and staged in the shared folder,
    partitioned by landing time, so each run reads only its batch's
    partition. Staged winners are recomputed on restart.

    A batch that is small beside silver goes to silver's change log, which
    readers see at once. Silver is written whole when the log has grown to half
    of it, and at the end, so the work grows with the rows and not with silver's
    size times the number of batches.
    """
    state = _state(lake, state_table)
    mark = read_mark(state, spec.pipeline_id)
    bronze = lake.read(spec.source)
    landed = read_increment(bronze, mark).groupBy(F.unix_micros(INGESTION_TS).alias("landed")).count()
    sizes = {r["landed"]: r["count"] for r in landed.orderBy("landed").collect()}
    if not sizes:
        return []
    pending = require_not_null(read_increment(bronze, mark), list(dict.fromkeys([*required, *spec.keys])))
    staged_path = f"{scratch_dir(spark, 'catch_up')}/winners"
    # Batches are keyed by their landing time in microseconds.
    keyed = pending.withColumn("_batch", F.unix_micros(INGESTION_TS))
    staged = latest_per_key(keyed, ["_batch", *spec.keys], spec.event_ts).withColumn(SILVER_TS, F.col(INGESTION_TS))
    # Few files per batch: its rows meet in one task, or in several if they are many.
    staged.hint("rebalance", F.col("_batch")).write.partitionBy("_batch").parquet(staged_path)
    layout = StructType([f for f in staged.schema.fields if f.name != "_batch"])
    # The control table is a few rows; its next version is built from the
    # previous one without re-reading it after every batch.
    state_rows = [(r[0], utc_time(r[1])) for r in state.select("pipeline_id", F.unix_micros("last_ingestion_ts")).collect()]
    # Batches of rejected rows only have no folder.
    filled = {r[0] for r in spark.read.schema(staged.schema).parquet(staged_path).select("_batch").distinct().collect()}
    stored_rows = lake.read(spec.target).count() if lake.exists(spec.target) else 0
    logged, columns, alike = 0, None, False
    lake.ensure(spec.target, layout)
    results = []
    for micros, rows in sizes.items():
        b = utc_time(micros)
        if micros in filled:
            batch = spark.read.schema(layout).parquet(f"{staged_path}/_batch={micros}")
        else:
            batch = spark.createDataFrame([], layout)
        logged += rows
        if columns and 2 * logged <= stored_rows:
            lake.log_upsert(spec.target, batch if alike else lake.align(batch, columns), spec.keys, micros)
        else:
            lake.replace(spec.target, upsert(lake.read(spec.target), batch, spec.keys))
            stored_rows, logged = lake.read(spec.target).count(), 0
            # From now on silver has all of the batches' columns, in types that hold them.
            columns = lake.schema(spec.target)
            alike = all(columns[f.name].dataType == f.dataType for f in layout.fields)
        state_rows = _advanced_rows(state_rows, spec.pipeline_id, b)
        results.append(RefineResult(spec.pipeline_id, mark, b, True))
        mark = b
        if len(results) % mark_every == 0 or len(results) == len(sizes):
            lake.replace(state_table, _state_table(spark, state_rows))
    lake.settle(spec.target)
    return results


def _state_table(spark: SparkSession, rows) -> DataFrame:
    """A collected control table as a table again; Arrow data needs no Python worker."""
    ids, marks = pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.timestamp("us", "UTC"))
    return spark.createDataFrame(pa.table({"pipeline_id": ids, "last_ingestion_ts": marks}), STATE_SCHEMA).coalesce(1)


def _advanced_rows(rows, pipeline_id: str, hi: dt.datetime):
    """Python twin of :func:`advance` for a collected control table."""
    out, seen = [], False
    for pid, ts in rows:
        if pid == pipeline_id:
            seen = True
            ts = hi if ts is None or ts < hi else ts
        out.append((pid, ts))
    if not seen:
        out.append((pipeline_id, hi))
    return out
