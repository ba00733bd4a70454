"""Approximate nearest neighbours with a forest of hash-prefix trees.

A tree gives every vector a long string of bits, each telling on which side of
a random plane it lies, and keeps the strings sorted; vectors under a common
prefix are one range of that array. A query descends to its longest matching
prefix in every tree and then ascends in all trees together, one bit at a time,
until the ranges hold enough candidates, whose cosine is then computed exactly.

Rows are indexed in blocks of bounded size, and queries visit the blocks in
blocks of their own, so a task holds one pair of blocks at any input size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _strings(unit: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Bit strings of one tree as whole numbers; the same planes everywhere."""
    planes = np.random.default_rng([seed, tree, unit.shape[1]]).standard_normal((unit.shape[1], BITS))
    return (unit @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
    nearest: int, trees: int, candidates: float, seed: int = 7,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows found for each query: query ids, row ids, cosines.

    ``candidates`` is the number of entries, over all trees, at which the
    ascent stops, as a multiple of the block's rows."""
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    unit, query_unit = vectors / norms[:, None], queries / query_norms[:, None]
    orders, low, high = [], [], []
    levels = np.arange(BITS + 1)
    for tree in range(trees):
        strings, wanted = _strings(unit, tree, seed), _strings(query_unit, tree, seed)
        order = np.argsort(strings, kind="stable")
        first = (wanted[:, None] >> levels) << levels  # after going up so many bits
        orders.append(order)
        low.append(np.searchsorted(strings[order], first))
        high.append(np.searchsorted(strings[order], first + (1 << levels)))
    low, high = np.stack(low), np.stack(high)
    enough = (high - low).sum(axis=0) >= max(candidates * len(ids), 4 * nearest * trees)
    level = np.where(enough.any(axis=1), enough.argmax(axis=1), BITS)
    found_queries, found_rows, found_scores = [], [], []
    for q in range(len(queries)):
        seen = np.zeros(len(ids), dtype=bool)
        for tree in range(trees):
            seen[orders[tree][low[tree, q, level[q]] : high[tree, q, level[q]]]] = True
        rows = np.flatnonzero(seen & (ids != query_ids[q]))
        if not len(rows):
            continue
        rough = unit[rows] @ query_unit[q]
        if len(rows) > nearest:  # keep ties with the last place for the exact comparison
            rows = rows[rough >= np.partition(rough, -nearest)[-nearest] - 1e-9]
        scores = (vectors[rows] * queries[q]).sum(axis=1) / (norms[rows] * query_norms[q])
        best = np.lexsort((ids[rows], -scores))[:nearest]
        found_queries.append(np.full(len(best), query_ids[q]))
        found_rows.append(ids[rows[best]])
        found_scores.append(scores[best])
    if not found_rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    return np.concatenate(found_queries), np.concatenate(found_rows), np.concatenate(found_scores)


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, nearest: int = 5, trees: int = 40, candidates: float = 1.2,
    block_rows: int = 16_384, query_rows: int = 4_096,
) -> DataFrame:
    """The ``nearest`` rows by cosine for every row that ``is_query`` selects.

    ``embeddings`` has ``vec_id`` and ``embedding``. Vectors that are null,
    empty, all zero, or hold a null or a number that is not finite take no
    part; nor do rows without an id. Of rows with one id the smallest vector
    counts. Vectors of different lengths are never compared. Ties go to the
    smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (
        embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("_query", is_query)
        .withColumn("_width", F.size("embedding"))
        .checkpoint()
    )
    rows, asked = usable.agg(F.count("*"), F.count_if("_query")).first()
    blocks, query_blocks = -(-max(rows, 1) // block_rows), -(-max(asked, 1) // query_rows)
    index = usable.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    queries = (
        usable.filter("_query")
        .withColumn("_part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int"))
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        if len(block) and len(wanted):
            found = search_block(
                block["vec_id"].to_numpy(), _matrix(block["embedding"]), wanted["vec_id"].to_numpy(),
                _matrix(wanted["embedding"]), nearest, trees, candidates,
            )
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    keys = ["_width", "_block", "_part"]
    found = (
        index.select(*keys, "vec_id", "embedding")
        .groupBy(*keys)
        .cogroup(queries.select(*keys, "vec_id", "embedding").groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
