"""Version history of keyed rows (slowly changing dimension, type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.schema import INGESTION_TS

#: A change in any of these opens a new version.
TRACKED = ("event_ts", "amt", "merchant", "category", "is_fraud")


def versions(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str] = TRACKED, landed: str = INGESTION_TS) -> DataFrame:
    """The versions of each key, with their period of validity.

    Of the rows of a key that landed together, the winner counts (see
    :func:`latest_per_key`). In landing order, a row opens a version if it is
    the key's first or differs from the one before in a ``tracked`` column;
    NULL equals NULL and NaN equals NaN. ``valid_from`` is its landing time,
    ``valid_to`` that of the next version, NULL for the current one.
    """
    in_order = Window.partitionBy(*keys).orderBy(landed)
    winners = latest_per_key(rows.select(*keys, landed, *tracked), [*keys, landed])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in tracked])
    opened = winners.withColumn("_opens", (F.row_number().over(in_order) == 1) | ~same).filter("_opens")
    ends = F.lead(landed).over(in_order)
    return opened.select(
        *keys, F.col(landed).alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"), *tracked
    )


def merge_versions(
    history: DataFrame, rows: DataFrame, keys: Sequence[str], tracked: Sequence[str] = TRACKED, landed: str = INGESTION_TS
) -> DataFrame:
    """The history after later ``rows``: changed keys get new versions, and the
    versions these replace are closed, never deleted. Rows must not have
    landed before those already in the history; the same rows again change
    nothing."""
    stored = history.select(*keys, F.col("valid_from").alias(landed), *tracked)
    return versions(stored.unionByName(rows.select(*keys, landed, *tracked)), keys, tracked, landed)
