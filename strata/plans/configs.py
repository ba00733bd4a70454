"""Pipeline configuration: typed specs, validation and derived ids."""

from __future__ import annotations

import ast
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only these strategies are implemented by the refinement.
SUPPORTED_DEDUPE = ("latest_event_ts",)
SUPPORTED_SCD = ("scd_type_1",)
WRITE_MODES = ("append", "overwrite")

# Typed layouts of the three configuration tables.
INGEST_CONFIG_DDL = (
    "table_name string, source_format string, source_path string, target_catalog string, "
    "target_schema string, target_table string, write_mode string, is_active int"
)
REFINE_CONFIG_DDL = (
    "pipeline_id int, source_table_name string, source_catalog string, source_schema string, "
    "target_catalog string, target_schema string, target_table_name string, business_key string, "
    "dedupe_strategy string, event_ts_column string, scd_type string, is_active int"
)
METRIC_CONFIG_DDL = (
    "pipeline_id int, source_table_name string, source_catalog string, source_schema string, "
    "target_catalog string, target_schema string, target_table_name string, group_by_columns string, "
    "metrics string, is_active int"
)
CONFIG_DDL = {"bronze": INGEST_CONFIG_DDL, "silver": REFINE_CONFIG_DDL, "gold": METRIC_CONFIG_DDL}

_PARSED_SCHEMA = (
    "pipeline_id int, target_table_name string, is_active int, parse_ok boolean, "
    "group_by array<string>, metrics array<struct<metric:string, expression:string>>"
)


def register_config(spark, lake, layer: str, specs: list[dict], name: str, mode: str = "append"):
    """Store pipeline definitions of one layer as typed rows.

    ``specs`` are dicts with the layer's columns; gold specs may give
    ``group_by_columns`` as a list and ``metrics`` as an ordered dict, which
    are stored as their literal text. ``mode`` is 'append' or 'overwrite'.
    """
    ddl = CONFIG_DDL[layer]
    names = [c.split(" ")[0] for c in ddl.split(", ")]
    rows = []
    for spec in specs:
        row = dict(spec)
        if layer == "gold":
            for key in ("group_by_columns", "metrics"):
                if not isinstance(row.get(key), str):
                    row[key] = repr(row[key] if key == "metrics" else list(row[key]))
        rows.append(tuple(row.get(n) for n in names))
    df = spark.createDataFrame(rows, ddl)
    lake.write(name, df, mode)
    return lake.read(name)


def is_active(col: str = "is_active"):
    """Active only when the flag is exactly 1; NULL is inactive."""
    return F.coalesce(F.col(col) == 1, F.lit(False))


def active_configs(config: DataFrame) -> DataFrame:
    """Keep active configuration rows."""
    return config.filter(is_active())


def qualified(catalog: str, schema: str, table: str):
    """``catalog.schema.table`` skipping NULL parts."""
    return F.concat_ws(".", F.col(catalog), F.col(schema), F.col(table))


def with_pipeline_id(config: DataFrame) -> DataFrame:
    """Derive ``source_to_target`` ids when the configuration has no id
    column; NULL name parts are skipped with their separator."""
    if "pipeline_id" in config.columns:
        return config
    src = qualified("source_catalog", "source_schema", "source_table_name")
    dst = qualified("target_catalog", "target_schema", "target_table_name")
    return config.withColumn("pipeline_id", F.concat_ws("_to_", src, dst))


def parse_spec_text(group_text: str | None, metrics_text: str | None):
    """Decode the stored group list and metric mapping.

    Both are Python literals: a list of column names and a dict from output
    name to SQL aggregate text, in output order. Returns ``(groups,
    metrics)`` or ``None`` when either does not have that shape.
    """
    try:
        groups = ast.literal_eval(group_text) if group_text is not None else None
        metrics = ast.literal_eval(metrics_text) if metrics_text is not None else None
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(groups, (list, tuple)) or not all(isinstance(g, str) and g for g in groups):
        return None
    if not isinstance(metrics, dict) or not metrics:
        return None
    if not all(isinstance(k, str) and k and isinstance(v, str) and v.strip() for k, v in metrics.items()):
        return None
    return list(groups), list(metrics.items())


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            parsed = parse_spec_text(row.group_by_columns, row.metrics)
            out.append(
                {
                    "pipeline_id": row.pipeline_id,
                    "target_table_name": row.target_table_name,
                    "is_active": row.is_active,
                    "parse_ok": parsed is not None,
                    "group_by": parsed[0] if parsed else None,
                    "metrics": [{"metric": k, "expression": v} for k, v in parsed[1]] if parsed else None,
                }
            )
        yield pd.DataFrame(out, columns=["pipeline_id", "target_table_name", "is_active", "parse_ok", "group_by", "metrics"])


def parsed_spec(group_by: Column, metrics: Column) -> Column:
    """Struct of the typed ``group_by`` and ``metrics`` of one spec's texts;
    both are NULL when a text cannot be parsed."""

    def parse(groups: pd.Series, texts: pd.Series) -> pd.DataFrame:
        specs = [parse_spec_text(g, t) for g, t in zip(groups, texts)]
        return pd.DataFrame(
            {
                "group_by": [s and s[0] for s in specs],
                "metrics": [s and [{"metric": k, "expression": v} for k, v in s[1]] for s in specs],
            },
            dtype=object,
        )

    kind = "group_by array<string>, metrics array<struct<metric string, expression string>>"
    return F.pandas_udf(parse, kind)(group_by, metrics)


def parse_metric_config(config: DataFrame) -> DataFrame:
    """Typed gold specs: ``group_by array<string>`` and ordered
    ``metrics array<struct<metric, expression>>`` per configuration row."""
    cols = config.select(
        F.col("pipeline_id").cast("int"),
        "target_table_name",
        F.col("is_active").cast("int"),
        "group_by_columns",
        "metrics",
    )
    return cols.mapInPandas(_parse_batches, _PARSED_SCHEMA)


def metric_specs_long(config: DataFrame) -> DataFrame:
    """One row per configuration row and metric, with its 1-based position."""
    parsed = parse_metric_config(config).filter("parse_ok")
    return parsed.select(
        "pipeline_id",
        "target_table_name",
        "group_by",
        F.posexplode("metrics").alias("pos", "m"),
        "is_active",
    ).select(
        "pipeline_id",
        "target_table_name",
        "group_by",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.metric").alias("metric"),
        F.col("m.expression").alias("expression"),
        "is_active",
    )


def validate_configs(ingest: DataFrame, refine: DataFrame, metric: DataFrame) -> DataFrame:
    """One row per configuration row of the three layers: layer, name,
    target, whether it is active and whether the engine accepts it."""
    bronze = ingest.select(
        F.lit("bronze").alias("layer"),
        F.col("table_name").alias("name"),
        qualified("target_catalog", "target_schema", "target_table").alias("target"),
        is_active().alias("active"),
        F.coalesce(
            F.col("write_mode").isin(*WRITE_MODES)
            & F.col("source_format").isNotNull()
            & F.col("source_path").isNotNull(),
            F.lit(False),
        ).alias("accepted"),
    )
    silver = with_pipeline_id(refine).select(
        F.lit("silver").alias("layer"),
        F.col("pipeline_id").cast("string").alias("name"),
        qualified("target_catalog", "target_schema", "target_table_name").alias("target"),
        is_active().alias("active"),
        F.coalesce(
            F.col("dedupe_strategy").isin(*SUPPORTED_DEDUPE)
            & F.col("scd_type").isin(*SUPPORTED_SCD)
            & F.col("business_key").isNotNull()
            & F.col("event_ts_column").isNotNull(),
            F.lit(False),
        ).alias("accepted"),
    )
    gold = metric.select(
        F.lit("gold").alias("layer"),
        F.col("pipeline_id").cast("string").alias("name"),
        qualified("target_catalog", "target_schema", "target_table_name").alias("target"),
        is_active().alias("active"),
        F.coalesce(_parse_ok_column(), F.lit(False)).alias("accepted"),
    )
    return bronze.unionByName(silver).unionByName(gold)


def _parse_ok_column():
    @F.pandas_udf("boolean")
    def ok(groups: pd.Series, metrics: pd.Series) -> pd.Series:
        return pd.Series([parse_spec_text(g, m) is not None for g, m in zip(groups, metrics)])

    return ok(F.col("group_by_columns"), F.col("metrics"))


def require_accepted(checked: DataFrame, layer: str) -> None:
    """Stop a layer with a clear error when an active spec is not accepted."""
    bad = checked.filter((F.col("layer") == layer) & F.col("active") & ~F.col("accepted")).collect()
    if bad:
        names = ", ".join(f"{r['name']} -> {r['target']}" for r in bad)
        raise ValueError(f"active {layer} specs the engine does not support: {names}")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------
def register_job_configs(spark, folder: str):
    """Validate the three configuration tables, store them as typed specs
    (group columns as a list, metrics as ordered name/text pairs) and return
    the validation: layer, name, target, active, accepted."""
    from strata.plans.common import load, prepare, staged_lake

    prepare(spark)
    ingest = load(spark, folder, "ingest_config")
    refine = load(spark, folder, "refine_config")
    metric = load(spark, folder, "metric_config")
    lake = staged_lake(spark, folder, {}, "configs")
    typed_refine = with_pipeline_id(refine).withColumn("pipeline_id", F.col("pipeline_id").cast("string"))
    spec = parsed_spec(F.col("group_by_columns"), F.col("metrics"))
    typed_metric = metric.withColumn("_spec", spec).drop("group_by_columns", "metrics").select("*", "_spec.*").drop("_spec")
    lake.replace("lake.config.ingest_specs", ingest.coalesce(1))
    lake.replace("lake.config.refine_specs", typed_refine.coalesce(1))
    lake.replace("lake.config.metric_specs", typed_metric.coalesce(1))
    lake.replace("lake.config.spec_validation", validate_configs(ingest, refine, metric).coalesce(1))
    return lake.read("lake.config.spec_validation")


def metric_spec_parse(spark, folder: str):
    """Every metric spec decoded: one row per spec and metric, in order."""
    from strata.plans.common import load, prepare

    prepare(spark)
    return metric_specs_long(load(spark, folder, "metric_config"))
