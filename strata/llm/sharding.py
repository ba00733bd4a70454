"""Deals records to shards of near equal size, keeping equal texts together.

Records are ordered by a hash of their text. Keys drawn in proportion to size
give splitters, which cut that order into many ranges of about the same size.
Ranges that turn out overfull are split again from keys drawn within them, down
to a single text if need be. Whole ranges then go to shards, the largest first,
each to the emptiest shard. Only a text whose copies exceed a whole shard is
divided, by a hash of its records.

Spark's driver sees drawn keys, splitters and one total per range, never records.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.session import scratch_dir

#: Ranges per shard. A shard's size is off by about one range at most.
RANGES_PER_SHARD = 64
#: Records aimed at per range, which are numbered in one task.
RANGE_RECORDS = 1_000_000
#: Keys drawn per range.
DRAWS = 32


def _range_of(splitters: np.ndarray) -> Column:
    """Number of the range that holds a record's ``_key``."""

    def run(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return arrow_udf(run, "int")("_key")


def _drawn_keys(records: DataFrame, per_unit: Column) -> DataFrame:
    """Keys drawn ``per_unit`` of size on average, the same ones every time."""
    uniform = F.pmod(F.xxhash64("_row", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.floor(F.col("_size") * per_unit + uniform).cast("int")
    return records.select("_key", times.alias("times")).filter("times > 0").select(F.explode(F.array_repeat("_key", F.col("times"))).alias("_key"))


def splitters_for(records: DataFrame, ranges: int, total: int) -> tuple[np.ndarray, list]:
    """Splitters of ``records`` (``_key``, ``_row``, ``_size``) and the total
    of each range: (range, size, number, whether it is a single text)."""
    drawn = _drawn_keys(records, F.lit(ranges * DRAWS / max(total, 1))).toPandas()["_key"].to_numpy()
    splitters = _quantiles(drawn, DRAWS)
    while True:
        totals = (
            records.groupBy(_range_of(splitters).alias("_range"))
            .agg(F.sum("_size"), F.count("*"), F.min("_key") == F.max("_key"))
            .collect()
        )
        overfull = {row[0]: row[1] for row in totals if row[1] > 2 * total / ranges and not row[3]}
        if not overfull:
            return splitters, totals
        per_unit = F.element_at(F.create_map(*[F.lit(x) for r, size in overfull.items() for x in (r, 4.0 * DRAWS / size)]), F.col("_range"))
        within = records.withColumn("_range", _range_of(splitters)).filter(F.col("_range").isin(list(overfull)))
        drawn = _drawn_keys(within, per_unit).toPandas()["_key"].to_numpy()
        middle = np.concatenate([_quantiles(drawn, DRAWS), _quantiles(drawn, 1)[:: DRAWS]])
        splitters = np.unique(np.concatenate([splitters, middle, np.minimum(middle, np.iinfo(np.int64).max - 1) + 1]))


def _quantiles(drawn: np.ndarray, step: int) -> np.ndarray:
    """Every ``step``-th drawn key in order."""
    return np.unique(np.sort(drawn.astype(np.int64))[step // 2 :: step])


def _packed(units: list[list[tuple]], shards: int) -> list[tuple]:
    """Puts units on shards, the largest first, each on the emptiest.

    A unit is a list of parts (range, piece, size, number of records) that stay
    together. Gives each part's shard and the number of records before it there.
    """
    load = [(0, shard) for shard in range(shards)]
    filled, placed = [0] * shards, []
    for unit in sorted(units, key=lambda parts: (-sum(part[2] for part in parts), parts)):
        used, shard = heapq.heappop(load)
        for range_, piece, _, number in unit:
            placed.append((range_, piece, shard, filled[shard]))
            filled[shard] += number
        heapq.heappush(load, (used + sum(part[2] for part in unit), shard))
    return placed


def sharded(
    records: DataFrame, shards: int, size: Column, text: Column, order: Column, keep: Sequence[str] | None = None
) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, the place in it without gaps.

    ``size`` is what shards are to share evenly, 1 or more. Records with equal
    ``text`` share a shard unless all of them together exceed a shard's share;
    null counts as empty text. ``order`` tells records apart; fully equal records
    are interchangeable. The result has the columns ``keep``, by default all;
    every kept one is shuffled. Columns named ``shard`` or ``slot`` are replaced. The
    result is the same every time. A single record is never divided, so one that
    exceeds a share makes its shard larger. An empty table gives no rows.
    """
    spark = records.sparkSession
    folder = scratch_dir(spark, "shards")
    kept = [F.col(f"`{name}`") for name in keep or records.columns if name not in ("shard", "slot")]
    keyed = records.select(
        F.struct(*kept).alias("_record"), size.cast("long").alias("_size"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("_key"), F.xxhash64(order).alias("_row"),
    )
    keyed.write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    total, number = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-number // RANGE_RECORDS))
    splitters, totals = splitters_for(keyed, ranges, total)
    share = -(-total // shards)
    # What still is overfull holds one text, whose records are numbered in pieces.
    full = 2 * total / ranges
    pieces = {row[0]: int(row[1] // full) + 1 for row in totals if row[1] > full}
    ranged = keyed.withColumn("_range", _range_of(splitters)).withColumn("_piece", F.lit(0))
    units = [[(row[0], 0, row[1], row[2])] for row in totals if row[0] not in pieces]
    if pieces:
        count = F.element_at(F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair]), F.col("_range"))
        ranged = ranged.withColumn("_piece", F.coalesce(F.pmod("_row", count), F.lit(0)).cast("int"))
        large = ranged.filter(F.col("_range").isin(list(pieces))).groupBy("_range", "_piece").agg(F.sum("_size"), F.count("*"))
        texts = defaultdict(list)
        for row in large.collect():
            texts[row[0]].append(tuple(row))
        for parts in texts.values():
            whole = sum(part[2] for part in parts) <= share
            units += [sorted(parts)] if whole else [[part] for part in parts]
    places = spark.createDataFrame(_packed(units, shards), "_range int, _piece int, shard int, _before long")
    place = F.row_number().over(Window.partitionBy("_range", "_piece").orderBy("_key", "_row", "_size"))
    return (
        ranged.withColumn("_place", place)
        .join(F.broadcast(places), ["_range", "_piece"])
        .select("_record.*", "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))
    )


def write_shards(records: DataFrame, path: str) -> None:
    """Writes the result of :func:`sharded` as one folder per shard. Each holds
    files of successive ``slot`` ranges, so no task writes a whole shard."""
    records.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
