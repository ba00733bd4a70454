"""Group-by metrics from named SQL aggregate text (A1-A3)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from strata.functions.exprs import utc_time

# The fraud metrics of the card feed, by output name, in output order.
FRAUD_METRICS = (
    ("total_txn_count", "count(*)"),
    ("fraud_txn_count", "sum(is_fraud)"),
    ("total_amount", "sum(amt)"),
    ("fraud_amount", "sum(case when is_fraud = 1 then amt else 0 end)"),
)
FRAUD_GROUP = ("merchant", "category")


def aggregate_metrics(
    df: DataFrame, group_by: Sequence[str], metrics: Sequence[tuple[str, str]]
) -> DataFrame:
    """Group by the given columns and evaluate each named SQL aggregate, in
    order. No group columns gives one row for the whole input, even
    when it is empty. Any aggregate registered in the session is allowed;
    Spark plans partial aggregation before the shuffle, so hot groups are
    combined map-side."""
    if not metrics:
        raise ValueError("at least one metric is required")
    aggs = [F.expr(sql).alias(name) for name, sql in metrics]
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def fraud_metrics(df: DataFrame) -> DataFrame:
    """Transaction and fraud counts and amounts per merchant and category."""
    return aggregate_metrics(df, FRAUD_GROUP, FRAUD_METRICS)


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One row holding the greatest value of ``col``; NULL on empty input."""
    return df.agg(F.max(col).alias(col))


def max_value(df: DataFrame, col: str):
    """The greatest value of ``col`` as a Python value (one small job); times
    come in UTC, whatever the local clock."""
    if isinstance(df.schema[col].dataType, TimestampType):
        return utc_time(df.agg(F.unix_micros(F.max(col))).first()[0])
    return df.agg(F.max(col)).first()[0]



def is_empty(df: DataFrame) -> bool:
    """Whether a plan yields no rows; Spark stops at the first row."""
    return df.isEmpty()
