"""A card's recent behaviour as features of each of its transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def with_card_behaviour(txns: DataFrame) -> DataFrame:
    """Adds figures over the card's earlier transactions to each row.

    ``txns_24h``, ``amount_24h``, ``txns_7d`` and ``amount_7d`` cover the time
    before the row's, ``seconds_since_previous`` is NULL for a card's first, and
    ``new_merchant`` tells whether the card was never used there before. Rows at
    the same instant don't count for each other, so no row sees its future.
    Rows without a card or time are left out.

    All figures need one shuffle, by card.
    """
    rows = txns.filter(F.col("cc_num").isNotNull() & F.col("event_ts").isNotNull()).withColumn("_at", F.unix_micros("event_ts"))
    card = Window.partitionBy("cc_num").orderBy("_at")
    earlier = card.rangeBetween(Window.unboundedPreceding, -1)
    since_last = F.floor((F.col("_at") - F.max("_at").over(earlier)) / 1_000_000)
    figures = {"seconds_since_previous": since_last.cast("long")}
    for name, span in (("24h", 24 * HOUR), ("7d", 168 * HOUR)):
        recent = card.rangeBetween(-span, -1)
        figures[f"txns_{name}"] = F.count("*").over(recent)
        figures[f"amount_{name}"] = F.coalesce(F.sum("amt").over(recent), F.lit(0.0))
    figures["new_merchant"] = F.min("_at").over(Window.partitionBy("cc_num", "merchant")) == F.col("_at")
    return rows.withColumns(figures).drop("_at")
