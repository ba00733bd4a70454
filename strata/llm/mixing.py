"""Mixes sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has given by
then, divided by the source's target. Taking documents in the order of these
times serves all sources at their weights at once, and at time 1 each has given
its target. Within a source the order is a hash of the document, and a source
whose target exceeds its size starts over, a limited number of times.

No source is summed up in one task: sums per source and hash range come first,
then running totals over the ranges, and only documents of one range are
ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import packed, unpacked

#: Documents aimed at per hash range.
RANGE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, repeats: int = 3) -> DataFrame:
    """How many words each source is to give.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code point order (null last) weigh ``weights``, repeating. They split
    ``share`` of all words by weight; no target exceeds ``repeats`` times its
    source's size, and what that leaves over goes to the others by weight.
    With sources sorted by size per weight, those at their limit come first,
    so the split follows from running sums. One row per source is sorted in
    one task; there is no row per document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    limit = (F.col("source_size") * repeats).cast("double")
    everything = Window.partitionBy()
    filling = Window.orderBy("_fill", F.col("source").isNull(), F.col("source").cast("binary"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_fill", F.col("_limit") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * share)
        .withColumn("_rest", F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_rest") / F.sum("_weight").over(onwards))
        .withColumn("_full", F.col("_fill") <= F.col("_level"))
        .withColumn("_common", F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything))
    )
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_common") * F.col("_weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _running(df: DataFrame, groups: Sequence[str], ranges: str, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds the running total of ``value`` within ``groups``, in the order of
    ``ranges`` (whole numbers) and then ``order``."""
    sums = df.groupBy(*groups, ranges).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*groups, ranges, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(*groups, ranges).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(sums, [*groups, ranges]).withColumn(name, F.col("_earlier") + F.sum(value).over(within)).drop("_earlier")


def mixed_sources(
    documents: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, repeats: int = 3
) -> DataFrame:
    """Decides how often the mix takes each document.

    ``size`` is a document's length in words, a native expression. Returns one
    row per different document (``doc_id``, ``text_hash``): its ``source``,
    ``size``, ``rows`` (how often the row occurs in ``documents``),
    ``source_size``, ``target``, ``copies`` (how often the mix takes it, all
    rows together) and ``finish``, the virtual time of its first copy.
    Documents of size 0 are never taken. An empty table gives an empty mix.
    """
    rows = (
        documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.cast("long").alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("rows"))
        .checkpoint()
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")), weights, share, repeats)
    named = F.coalesce("source", F.lit("")), F.col("source").isNull()
    targets = targets.select(named[0].alias("_source"), named[1].alias("_unnamed"), "source_size", "target").checkpoint()
    total, count = rows.agg(F.sum(F.col("size") * F.col("rows")), F.count("*")).first()
    ranges = max(1, count // RANGE_ROWS)
    shuffled = (
        rows.withColumn("_source", named[0])
        .withColumn("_unnamed", named[1])
        .withColumn("_order", F.xxhash64("doc_id", "text_hash", F.lit("mix")))
        .withColumn("_range", F.floor((F.shiftrightunsigned("_order", 11) / float(1 << 53)) * ranges))
        .withColumn("_words", F.col("size") * F.col("rows"))
    )
    source = ["_source", "_unnamed"]
    inside = (F.shiftrightunsigned("_order", 1), F.col("doc_id"), F.col("text_hash"))
    queued = _running(shuffled, source, "_range", inside, "_words", "_given").join(targets, source)
    # Copy k of a document starts after its source was given out k times.
    start = F.col("_given") - F.col("_words") + F.col("_epoch") * F.col("source_size")
    copies = (
        queued.filter("size > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.least(F.lit(repeats - 1), F.floor(F.col("target") / F.col("source_size")).cast("int")))))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .withColumn("_finish", (start + F.col("_copy") * F.col("size")) / F.col("target"))
        .withColumn("_slot", F.floor(F.least("_finish", F.lit(4.0)) * ranges).cast("long"))
    )
    served = _running(copies, [], "_slot", (F.col("_finish"), F.col("_order"), F.col("_epoch"), F.col("_copy")), "size", "_served")
    taken = served.filter(F.col("_served") <= F.lit(float((total or 0) * share))).groupBy("doc_id", "source", "text_hash").agg(
        F.count("*").alias("copies"), F.min("_finish").alias("finish")
    )
    keys = ["doc_id", "source", "text_hash"]
    return (
        queued.alias("q")
        .join(taken.alias("t"), [F.col(f"q.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "left")
        .select(*[f"q.{k}" for k in keys], "size", "rows", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"), "finish")
    )


def mixed_documents(
    documents: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, repeats: int = 3
) -> DataFrame:
    """The mix itself: each document as often as ``mixed_sources`` takes it."""
    taken = mixed_sources(documents, size, weights, share, repeats).filter("copies > 0")
    taken = taken.select("doc_id", "source", "text_hash", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"))
    plain = ("doc_id", "source", "text")
    hashed = packed(documents, *plain).withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "source", "text_hash"])
    same = [F.col(f"d.{key}").eqNullSafe(F.col(f"t.{key}")) for key in ("doc_id", "source", "text_hash")]
    return unpacked(hashed.alias("d").join(taken.alias("t"), same), documents.columns, {name: F.col(f"d.{name}") for name in plain})
