"""How well a score ranks positive rows above others, exactly and at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root


def with_running_totals(counts: DataFrame, group: str, value: str, sums: Sequence[str], descending: bool = False) -> DataFrame:
    """Adds ``<name>_upto`` for each of ``sums``: its total over the rows of the
    group with the same or an earlier ``value``. ``counts`` has one row per
    group and value.

    Rows are dealt to ranges of values. The totals of earlier ranges are added
    to the running sums within each, so no task sorts a whole group.
    """
    shared_root(counts.sparkSession)
    order = F.desc(value) if descending else F.asc(value)
    ranged = counts.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in sums])  # one row per range
    offsets = totals.select(group, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in sums])
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    upto = [(F.col(f"_{c}_before") + F.sum(c).over(within)).alias(f"{c}_upto") for c in sums]
    return ranged.join(F.broadcast(offsets), [group, "_range"]).select(*counts.columns, *upto)


def ranking_quality(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Per ``group``: ``rows``, ``positives`` (label 1), ``roc_auc`` and
    ``average_precision``. Rows without a score are left out.

    ``roc_auc`` is the share of pairs of a positive and another row in which
    the positive scores higher, equal scores counting half.
    ``average_precision`` is the precision among rows that score as high or
    higher, averaged over the positives. Either is NULL where undefined.

    Rows are counted per distinct score first (see :func:`with_running_totals`).
    """
    positive = F.col(label) == 1
    counts = (
        scored.filter(F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(group, score)
        .agg(F.count_if(positive).alias("p"), F.count_if(~F.coalesce(positive, F.lit(False))).alias("o"))
    )
    running = with_running_totals(counts, group, score, ("p", "o"), descending=True)
    # Twice the pairs in order, so that halves stay whole numbers.
    ordered = F.col("o").cast("decimal(19,0)") * (2 * F.col("p_upto") - F.col("p")).cast("decimal(19,0)")
    precision = F.col("p") * (F.col("p_upto") / (F.col("p_upto") + F.col("o_upto")))
    sums = running.groupBy(group).agg(
        F.sum("p").alias("positives"), F.sum("o").alias("others"), F.sum(ordered).alias("ordered"), F.sum(precision).alias("precision")
    )
    pairs = 2.0 * F.col("positives") * F.col("others")
    return sums.select(
        group,
        (F.col("positives") + F.col("others")).alias("rows"),
        "positives",
        F.try_divide(F.col("ordered").cast("double"), pairs).alias("roc_auc"),
        F.try_divide("precision", F.col("positives").cast("double")).alias("average_precision"),
    )
