"""Row-level quality rules: required fields, physical ranges, time parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.exprs import all_present, missing_list, parse_event_text
from strata.schema import FEATURES, LABEL, REQUIRED_COLUMNS


def require_not_null(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    return df.filter(all_present(cols))


def quarantine(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS, reason: str = "missing") -> DataFrame:
    """Rows failing :func:`require_not_null`, with the names of the missing
    columns joined by ',' in list order."""
    return df.filter(~all_present(cols)).withColumn(reason, missing_list(cols))


def split_valid(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reason)."""
    return require_not_null(df, cols), quarantine(df, cols)


# Physical ranges of the model inputs (inclusive bounds).
RANGE_RULES = {
    "lat": (-90.0, 90.0),
    "merch_lat": (-90.0, 90.0),
    "long": (-180.0, 180.0),
    "merch_long": (-180.0, 180.0),
}
POSITIVE = ("amt", "unix_time")


def usable_condition(features: Sequence[str] = FEATURES, label: str = LABEL, event_ts: str = "event_ts"):
    """Features, label and event time present and not NaN; amounts and epoch
    times positive; coordinates within their physical ranges."""
    cond = F.col(label).isNotNull() & F.col(event_ts).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    for c in POSITIVE:
        if c in features:
            cond = cond & (F.col(c) > 0)
    for c, (lo, hi) in RANGE_RULES.items():
        if c in features:
            cond = cond & F.col(c).between(lo, hi)
    return cond


def filter_valid_ranges(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Keep rows whose model inputs are usable."""
    return df.filter(usable_condition(features, label))


def with_event_ts(df: DataFrame, source: str = "trans_date_trans_time", target: str = "parsed_ts") -> DataFrame:
    """Parse event-time text into a timestamp column; bad text is NULL."""
    return df.withColumn(target, parse_event_text(source))


def with_audit_ts(df: DataFrame, name: str, at=None) -> DataFrame:
    """Stamp processing time; ``at`` fixes it (one value per run)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)
