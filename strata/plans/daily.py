"""The whole flow as one scheduled run: landing files -> bronze -> silver -> gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.plans.bronze import run_bronze
from strata.plans.common import run_time
from strata.plans.gold import build_gold, gold_specs
from strata.plans.silver import DEFAULT_STATE_TABLE, run_silver
from strata.sources.tables import Lake


def run_daily(
    spark: SparkSession,
    lake: Lake,
    ingest_config: DataFrame,
    refine_config: DataFrame,
    metric_config: DataFrame,
    root: str,
    schema: StructType | None = None,
    state_table: str = DEFAULT_STATE_TABLE,
    gold_pipelines: Sequence[int] | None = None,
) -> list[str]:
    """Load new files into bronze, refine what they brought into silver and
    rebuild the gold tables (of ``gold_pipelines``, by default of all active
    specs). Returns the gold tables' names.

    Each step is committed before the next begins, so a run that stopped is
    simply started again. Without new files, bronze and silver stay as they are.
    """
    audit = run_time()
    run_bronze(spark, lake, ingest_config, root, schema, skip_known=True)
    run_silver(spark, lake, refine_config, state_table, audit)
    specs = [s for s in gold_specs(metric_config) if gold_pipelines is None or s.pipeline_id in gold_pipelines]
    for spec in specs:
        lake.replace(spec.target, build_gold(lake.read(spec.source), spec, audit))
    return [spec.target for spec in specs]
