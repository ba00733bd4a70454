"""Latest-row-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import winner_order


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    Written as ``row_number() == 1`` so Catalyst plans a WindowGroupLimit:
    each map task keeps only its top row per key before the shuffle, which
    also absorbs hot keys (bursts of identical copies).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("trans_num",),
    event_ts: str = "event_ts",
    amount: str = "amt",
    tie_break: Sequence[str] = ("merchant", "category", "is_fraud"),
) -> DataFrame:
    """Newest row per key; NULL times lose; ties broken reproducibly by the
    smallest amount and then ``tie_break``."""
    return keep_first(df, keys, winner_order(event_ts, amount, tie_break))
