"""Set operations and reproducible sampling (U1-U4).

Draws are hashes of a seed, a tag and a row's lineage id, so they are the
same on any cluster layout and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import draw_hash, draw_threshold


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def replicate(df: DataFrame, times: int, index: str = "copy") -> DataFrame:
    """Each row ``times`` times, numbered 0..times-1 in ``index``."""
    return df.withColumn(index, F.explode(F.sequence(F.lit(0), F.lit(times - 1))))


def sample_fraction(df: DataFrame, p: float, tag: str, rid: str = "rid", seed: int = 42) -> DataFrame:
    """Each row independently with probability ``p``."""
    return df.filter(draw_hash(tag, rid, seed) < F.lit(draw_threshold(p)))


def sample_n(df: DataFrame, n: int, tag: str, rid: str = "rid", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement: the first
    ``n`` rows ordered by their draw hash, then ``rid``.

    The cut is found on a two-column projection (a top-``n`` of narrow rows,
    bounded by ``n``), and the rows are then selected in one pass. Rows
    tied with the cut in both hash and ``rid`` are taken only as many times
    as the cut needs.
    """
    h = draw_hash(tag, rid, seed)
    keyed = df.withColumn("_h", h)
    top = keyed.select("_h", F.col(rid).alias("_rid")).orderBy("_h", "_rid").limit(n)
    stats = top.agg(
        F.count(F.lit(1)).alias("taken"),
        F.max(F.struct("_h", "_rid")).alias("cut"),
    ).first()
    if stats["taken"] < n or stats["cut"] is None:
        return keyed.drop("_h")
    cut_h, cut_rid = stats["cut"]["_h"], stats["cut"]["_rid"]
    tied_needed = top.filter((F.col("_h") == cut_h) & (F.col("_rid") == cut_rid)).count()
    key_before = (F.col("_h") < cut_h) | ((F.col("_h") == cut_h) & (F.col(rid) < cut_rid))
    at_cut = (F.col("_h") == cut_h) & (F.col(rid) == cut_rid)
    before = keyed.filter(key_before)
    # The tied group is one (hash, rid) value: a handful of rows.
    tied = (
        keyed.filter(at_cut)
        .withColumn("_t", F.row_number().over(Window.partitionBy("_h", rid).orderBy(*[F.col(c) for c in df.columns])))
        .filter(F.col("_t") <= tied_needed)
        .drop("_t")
    )
    return before.unionByName(tied).drop("_h")


def drawn(tag: str, p: float, rid: str = "rid", seed: int = 42) -> Column:
    """Boolean draw with probability ``p`` for the current row."""
    return draw_hash(tag, rid, seed) < F.lit(draw_threshold(p))
