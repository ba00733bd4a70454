"""Connected components of a link table, without gathering links anywhere.

Links are rewired to ever smaller neighbours, alternately from the larger and
the smaller end, until every component is a star around its smallest node.
The number of turns grows with the logarithm of the longest chain, and a node
with very many links is reduced to one minimum before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(ends: DataFrame) -> DataFrame:
    """Adds to each row the smallest node that its ``a`` touches."""
    return ends.join(ends.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``links`` has nodes ``a`` and ``b``; gives one row (``node``, ``root``)
    per linked node, ``root`` being the smallest node of its component.
    Links of a node with itself and repeated links change nothing; links with
    a null end are ignored."""
    edges = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _towards_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = outer.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        inner = _towards_smallest(down)
        edges = (
            inner.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(inner.select("a", F.col("least").alias("b")))
            .filter("a <> b")
            .distinct()
            .checkpoint()
        )
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
