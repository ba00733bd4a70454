"""Reproducible fault injection for testing the cleaning rules (C1-C6).

Every step keeps its input rows unchanged and adds defective copies. Each
row carries a lineage id ``rid``; copies get a suffix, so every copy makes
its own later draws. Steps that add copies emit the original and its copies
from one ``explode`` over the input: a single pass, no self-union and no
shuffle, so a chain of steps runs as one pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import draw_hash
from strata.operators.sampling import drawn
from strata.schema import DEFAULT_SEED


def with_rid(df: DataFrame, id_col: str = "id", rid: str = "rid") -> DataFrame:
    """Add the lineage id (the row id as text) unless already present."""
    return df if rid in df.columns else df.withColumn(rid, F.col(id_col).cast("string"))


def _expand(df: DataFrame, copies, rid: str = "rid") -> tuple[DataFrame, str]:
    """Each row followed by ``copies`` (a Column) copies; ``_k`` is 0 for the
    original and 1..copies for the copies."""
    out = df.withColumn("_k", F.explode(F.sequence(F.lit(0), copies.cast("int"))))
    return out, "_k"


def inject_duplicates(
    df: DataFrame, n: int = 10_000, rounds: int = 5, seed: int = DEFAULT_SEED, rid: str = "rid"
) -> DataFrame:
    """Add ``rounds`` independent samples of ``min(n, N)`` exact copies.

    Round ``i`` takes the first rows by ``h('dup<i>')`` and ``rid``; a row may
    be taken in several rounds. Copies get ``rid + '/d<i>'``.

    The cut of every round comes from one job: a top-``n`` of narrow
    ``(hash, rid)`` pairs per round (bounded by ``n``, not by the data).
    The copies are then selected in a single pass over the input; rows tied
    with a cut in both hash and ``rid`` are taken only as often as needed.
    """
    df = with_rid(df, rid=rid)
    hashes = {i: draw_hash(f"dup{i}", rid, seed) for i in range(rounds)}
    tops = [
        df.select(F.lit(i).alias("_round"), hashes[i].alias("_h"), F.col(rid).alias("_rid"))
        .orderBy("_h", "_rid")
        .limit(n)
        for i in range(rounds)
    ]
    top = tops[0]
    for t in tops[1:]:
        top = top.unionByName(t)
    key = F.struct("_h", "_rid")
    cut = F.max(key).over(Window.partitionBy("_round"))
    stats = {
        r["_round"]: r
        for r in top.withColumn("_cut", cut)
        .groupBy("_round")
        .agg(
            F.count(F.lit(1)).alias("taken"),
            F.first("_cut").alias("cut"),
            F.sum(F.when(key == F.col("_cut"), 1).otherwise(0)).alias("at_cut"),
        )
        .collect()
    }
    before, ties = [], []
    for i in range(rounds):
        st = stats.get(i)
        if st is None:
            continue
        if st["taken"] < n:
            before.append(F.lit(i))
            continue
        h_cut, rid_cut = st["cut"]["_h"], st["cut"]["_rid"]
        below = (hashes[i] < h_cut) | ((hashes[i] == h_cut) & (F.col(rid) < rid_cut))
        before.append(F.when(below, F.lit(i)))
        ties.append((i, (hashes[i] == h_cut) & (F.col(rid) == rid_cut), st["at_cut"]))
    rounds_taken = F.filter(F.array(*before), lambda x: x.isNotNull()) if before else F.array().cast("array<int>")
    copies = df.withColumn("_round", F.explode(rounds_taken))
    for i, at_cut, needed in ties:
        # The tied group is one (hash, rid) value: a handful of rows.
        tied = (
            df.filter(at_cut)
            .withColumn("_t", F.row_number().over(Window.partitionBy(rid).orderBy(*[F.col(c) for c in df.columns])))
            .filter(F.col("_t") <= needed)
            .drop("_t")
            .withColumn("_round", F.lit(i))
        )
        copies = copies.unionByName(tied)
    copies = copies.withColumn(rid, F.concat(F.col(rid), F.lit("/d"), F.col("_round").cast("string"))).drop("_round")
    return df.unionByName(copies)


def inject_nulls(
    df: DataFrame, cols=("merchant", "category"), p: float = 0.2, seed: int = DEFAULT_SEED, rid: str = "rid"
) -> DataFrame:
    """Add one copy of a random ``p`` share of rows with ``cols`` NULL."""
    df = with_rid(df, rid=rid)
    out, k = _expand(df, F.when(drawn("null", p, rid, seed), 1).otherwise(0), rid)
    copy = F.col(k) == 1
    sets = {c: F.when(copy, F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType) for c in cols}
    sets[rid] = F.when(copy, F.concat(F.col(rid), F.lit("/n"))).otherwise(F.col(rid))
    return out.withColumns(sets).drop(k)


def inject_skew(df: DataFrame, p: float = 0.02, copies: int = 50, seed: int = DEFAULT_SEED, rid: str = "rid") -> DataFrame:
    """Add ``copies`` identical copies of a random ``p`` share of rows."""
    df = with_rid(df, rid=rid)
    out, k = _expand(df, F.when(drawn("skew", p, rid, seed), copies).otherwise(0), rid)
    suffix = F.concat(F.col(rid), F.lit("/s"), (F.col(k) - 1).cast("string"))
    return out.withColumn(rid, F.when(F.col(k) > 0, suffix).otherwise(F.col(rid))).drop(k)


def inject_conflicts(
    df: DataFrame,
    col: str = "amt",
    p: float = 0.1,
    factor: float = 50.0,
    copies: int = 10,
    seed: int = DEFAULT_SEED,
    rid: str = "rid",
) -> DataFrame:
    """Add ``copies`` copies of a random ``p`` share of rows with ``col``
    multiplied by ``factor``: same key and event time, different amount."""
    df = with_rid(df, rid=rid)
    out, k = _expand(df, F.when(drawn("conflict", p, rid, seed), copies).otherwise(0), rid)
    is_copy = F.col(k) > 0
    suffix = F.concat(F.col(rid), F.lit("/c"), (F.col(k) - 1).cast("string"))
    return out.withColumns(
        {
            col: F.when(is_copy, F.col(col) * F.lit(factor)).otherwise(F.col(col)),
            rid: F.when(is_copy, suffix).otherwise(F.col(rid)),
        }
    ).drop(k)


def inject_late_events(
    df: DataFrame,
    ts: str = "event_ts",
    p: float = 0.1,
    max_days: int = 3,
    seed: int = DEFAULT_SEED,
    rid: str = "rid",
) -> DataFrame:
    """Add one copy of a random ``p`` share of rows with the event time moved
    ``1 + h('days') mod max_days`` whole days earlier. Other columns,
    including the time text and epoch seconds, are unchanged."""
    df = with_rid(df, rid=rid)
    out, k = _expand(df, F.when(drawn("late", p, rid, seed), 1).otherwise(0), rid)
    is_copy = F.col(k) == 1
    days = (F.lit(1) + F.pmod(draw_hash("days", rid, seed), F.lit(max_days))).cast("int")
    moved = F.col(ts) - F.make_dt_interval(days=days)
    return out.withColumns(
        {
            ts: F.when(is_copy, moved).otherwise(F.col(ts)),
            rid: F.when(is_copy, F.concat(F.col(rid), F.lit("/l"))).otherwise(F.col(rid)),
        }
    ).drop(k)


def corrupt(df: DataFrame, seed: int = DEFAULT_SEED, duplicate_rows: int = 10_000) -> DataFrame:
    """Duplicates, nulls, bursts, conflicting amounts and late events, in
    that order, each drawing from the previous step's output."""
    return (
        with_rid(df)
        .transform(lambda d: inject_duplicates(d, n=duplicate_rows, seed=seed))
        .transform(lambda d: inject_nulls(d, seed=seed))
        .transform(lambda d: inject_skew(d, seed=seed))
        .transform(lambda d: inject_conflicts(d, seed=seed))
        .transform(lambda d: inject_late_events(d, seed=seed))
    )
