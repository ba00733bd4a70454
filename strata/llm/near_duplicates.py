"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Each document is the set of its distinct word n-grams. Sets are ordered by the
n-grams' hashes, and a prefix of that order is indexed by combinations of two
neighbouring n-grams. Two sets as similar as asked differ in so few n-grams
that some two shared ones are neighbours in both prefixes, so no link is lost
(see ``prefix_length``). A combination also tells apart documents that only
share a common passage: its n-grams are rarely neighbours among all others.

Equal sets are one class throughout. In a group of near copies, members are
first compared with one of them; only classes that stay apart are compared
further, so the work on a large group is in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.components import components
from strata.llm.text import mixed, packed, shingle_codes, texts, unpacked, word_codes
from strata.session import scratch_dir

#: A list of ids up to this many rows (16 MB) is broadcast; a longer one is
#: joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Similar sets have at least so many keys in common; those with fewer than
#: ``SMALL_SET`` n-grams may have just one.
COMMON_KEYS = 3
SMALL_SET = 20


def prefix_length(size: int, percent: int) -> int:
    """How many n-grams of a set of ``size`` are indexed.

    Let x be the set and u of its n-grams be missing from a set y with a
    similarity of at least t. Then x and y differ in at most (1 - t) / t *
    (size - u) n-grams, and u is at most (1 - t) * size. Every difference can
    part one pair of neighbouring shared n-grams, so the first unparted pair
    ends within (1 - t) / t * (size - u) + u + 2 <= 2 * (1 - t) * size + 2, and
    every further n-gram in the prefix leaves one more pair unparted.
    """
    return -(-2 * (100 - percent) * size // 100) + 1 + COMMON_KEYS


def enough_keys(keys: Column, size: Column) -> Column:
    """Whether a count of common keys allows for similar sets of such a size."""
    return keys >= F.when(size >= SMALL_SET, COMMON_KEYS).otherwise(1)


def ngram_set(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct n-gram codes of a text, A-Z in lower case. A text with
    fewer words is one n-gram; without words the set is empty."""
    return np.unique(shingle_codes(word_codes(data.lower())[0], words))


def set_code(grams: np.ndarray) -> int | None:
    """One code for a whole set; equal sets have equal codes."""
    if not len(grams):
        return None
    with np.errstate(over="ignore"):
        return int(mixed(mixed(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(values.view(np.int64)))


def signature(text: Column, words: int, percent: int) -> Column:
    """Struct of the set's size, its code and its index keys."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, codes, keys = [], [], []
            for data in texts(batch):
                grams = ngram_set(data, words)
                first = grams[: prefix_length(len(grams), percent)]
                sizes.append(len(grams))
                codes.append(set_code(grams))
                keys.append(mixed(first[:-1] * np.uint64(0x9E3779B97F4A7C15) + first[1:]))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, type=pa.int64()), pa.array(codes, type=pa.int64()), _lists(keys)],
                names=["n_shingles", "code", "keys"],
            )

    return arrow_udf(run, "n_shingles long, code long, keys array<long>")(text)


def gram_sets(text: Column, words: int) -> Column:
    """Struct of the set's code and all its n-gram codes."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            grams = [ngram_set(data, words) for data in texts(batch)]
            codes = pa.array([set_code(g) for g in grams], type=pa.int64())
            yield pa.StructArray.from_arrays([codes, _lists(grams)], names=["code", "grams"])

    return arrow_udf(run, "code long, grams array<long>")(text)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes a step's result to the shared folder and reads it back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _only(df: DataFrame, ids: DataFrame, *names: str) -> DataFrame:
    """The rows of ``df`` whose ``names`` occur in ``ids``. Its size decides
    whether ``ids`` is broadcast, which spares a shuffle of ``df``."""
    ids = ids.select(*names).distinct().checkpoint()
    small = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    same = [F.col(f"rows.{name}").eqNullSafe(F.col(f"ids.{name}")) for name in names]
    return df.alias("rows").join(small.alias("ids"), same, "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of codes (``a``, ``b``) whose sets are similar enough."""
    left = _only(sets.select(F.col("code").alias("a"), F.col("grams").alias("grams_a")), pairs, "a")
    right = _only(sets.select(F.col("code").alias("b"), F.col("grams").alias("grams_b")), pairs, "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b")).cast("long")
    union = F.size("grams_a") + F.size("grams_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(shared * 100 >= union * percent).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Groups documents linked by a similarity of at least ``percent`` / 100.

    Returns one row per row of ``documents``: ``doc_id``, ``text_hash``,
    ``n_shingles`` (size of its set), ``component_id``, the smallest doc_id that
    links reach, and ``first``, true for that document. Documents without words
    are linked with nothing. Rows with a null doc_id take part; a group of only
    such rows has a null component_id.
    ``percent`` must be 75 or more, which the index relies on.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    folder = scratch_dir(documents.sparkSession, "near-duplicates")
    signed = _stored(
        documents.select("doc_id", F.xxhash64(text).alias("text_hash"), signature(F.col(text), words, percent).alias("s"))
        .select("doc_id", "text_hash", "s.*"),
        folder, "signatures",
    )
    classes = signed.filter("code IS NOT NULL").groupBy("code").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    entries = classes.select("code", "n", F.explode("keys").alias("key"))
    spread = entries.groupBy("key").count().filter("count > 1").select("key")
    met = _stored(entries.join(spread, "key"), folder, "met-keys")
    able = met.groupBy("code").agg(F.count("*").alias("keys"), F.first("n").alias("n")).filter(enough_keys(F.col("keys"), F.col("n")))
    shared = _stored(_only(met, able, "code"), folder, "shared-keys")
    ids = signed.join(shared.select("code").distinct(), "code").groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    sets = _only(documents.select("doc_id", text), ids, "doc_id").select(gram_sets(F.col(text), words).alias("s")).select("s.*")
    return _labelled(signed, _linked_classes(shared, _stored(sets, folder, "sets"), percent))


def _pairs(placed: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of a head and a class outside its component that
    have enough common keys, and sizes that allow for the similarity."""
    heads = heads.select("key", F.col("code").alias("head"), F.col("n").alias("head_n"), F.col("root").alias("head_root"))
    smaller = F.least("n", "head_n")
    return (
        placed.join(heads, "key")
        .filter((F.col("root") != F.col("head_root")) & (smaller * 100 >= F.greatest("n", "head_n") * percent))
        .groupBy(F.least("head", "code").alias("a"), F.greatest("head", "code").alias("b"))
        .agg(F.countDistinct("key").alias("keys"), F.min(smaller).alias("n"))
        .filter(enough_keys(F.col("keys"), F.col("n")))
    )


def _prefix_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of classes in different components that can be
    similar by the place of a common n-gram.

    If a common n-gram is the first one, all that both sets share comes from it
    on. So the shorter rest bounds what they share, and the row of the first
    common n-gram of a similar pair always passes. Sets with many n-grams of
    their own, which come first, meet nobody."""
    other = placed.select("key", *[F.col(name).alias(f"other_{name}") for name in ("code", "n", "root", "before")])
    shared = F.least(F.col("n") - F.col("before"), F.col("other_n") - F.col("other_before"))
    able = shared * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    return (
        placed.join(other, "key")
        .filter((F.col("code") < F.col("other_code")) & (F.col("root") != F.col("other_root")) & able)
        .select(F.col("code").alias("a"), F.col("other_code").alias("b"))
        .distinct()
    )


def _first_of_each_key(placed: DataFrame) -> DataFrame:
    """One class of the smallest component that has the key."""
    return placed.groupBy("key").agg(F.min(F.struct("root", "code", "n")).alias("h")).select("key", "h.*")


def _linked_classes(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compares classes that share keys until every such pair was compared or
    lies in one component; returns each linked class with its root."""
    # First, each class meets the one of the keys' first classes it shares most with.
    placed = shared.withColumn("root", F.col("code"))
    met = _pairs(placed, _first_of_each_key(placed), percent)
    tried = met.groupBy("b").agg(F.max_by("a", F.struct("keys", "a")).alias("a")).select("a", "b").checkpoint()
    links = _similar(tried, sets, percent).checkpoint()
    roots = components(links)
    for everyone in (False, True):  # then components meet by one class each, and last what is still apart
        rooted = shared.join(roots.withColumnRenamed("node", "code"), "code", "left")
        placed = _apart(rooted.select("key", "code", "n", F.coalesce("root", "code").alias("root")))
        if everyone:
            placed = _apart(_longer_keys(placed, sets, percent))
            able = placed.groupBy("code").agg(F.count("*").alias("keys"), F.first("n").alias("n")).filter(enough_keys(F.col("keys"), F.col("n")))
            placed = _apart(_rarest_ngrams(_only(placed, able, "code"), sets, percent))
        met = _prefix_pairs(placed, percent) if everyone else _pairs(placed, _first_of_each_key(placed), percent)
        pairs = met.select("a", "b").join(tried, ["a", "b"], "left_anti").checkpoint()
        if not pairs.isEmpty():
            tried = tried.unionByName(pairs)
            links = links.unionByName(_similar(pairs, sets, percent)).checkpoint()
            roots = components(links)
    return roots


def _apart(placed: DataFrame) -> DataFrame:
    """The rows whose key occurs in several components."""
    several = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least <> most")
    return placed.join(several.select("key"), "key").checkpoint()


def _longer_keys(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keys of ``run`` neighbouring n-grams instead of two, for classes that
    still share frequent keys with other components.

    Documents that only share a passage have few such runs in common. One
    difference parts at most ``run`` - 1 pairs of runs more than before, so the
    prefix grows with ``run``; a set must have ``SMALL_SET`` n-grams to leave
    enough whole runs. Smaller ones, and the sizes similar to them, keep pairs.
    """
    run = 6 if percent >= 90 else 3
    grown = F.least(F.size("grams") - run + 1, F.ceil(run * (100 - percent) * F.size("grams") / 100) + run + COMMON_KEYS)

    def keys(length: int, count: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), count.cast("int")), lambda i: F.xxhash64(F.lit(length), F.slice("grams", i, length)))

    none = F.array().cast("array<long>")
    both = F.concat(
        F.when(F.size("grams") >= SMALL_SET, keys(run, grown)).otherwise(none),
        F.when(F.size("grams").between(2, 2 * SMALL_SET), keys(2, F.size("grams") - 1)).otherwise(none),
    )
    classes = placed.select("code", "n", "root").distinct()
    return _only(sets, classes, "code").join(classes, "code").select(F.explode(F.array_distinct(both)).alias("key"), "code", "n", "root")


def _rarest_ngrams(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each class as keys, as many as a similar set may
    lack and one more, so that similar sets have one of them in common.
    ``before`` counts the rarer ones of the class.

    Large groups of copies that resemble each other, but not enough, differ in
    n-grams that are rarer than the common ones, so they share no such key."""
    classes = placed.select("code", "n", "root").distinct().checkpoint()
    ngrams = _only(sets, classes, "code").join(classes, "code").select("code", "n", "root", F.explode("grams").alias("key"))
    counts = ngrams.groupBy("key").count()
    rarest = Window.partitionBy("code").orderBy("count", "key")
    wanted = F.floor(F.col("n") * (100 - percent) / 100) + 1
    ranked = ngrams.join(counts, "key").withColumn("rank", F.dense_rank().over(rarest))  # repeated rows share a rank
    return ranked.filter((F.col("rank") <= wanted) & (F.col("count") > 1)).select("key", "code", "n", "root", (F.col("rank") - 1).alias("before")).distinct()


def _labelled(signed: DataFrame, roots: DataFrame) -> DataFrame:
    documents = signed.select("doc_id", "text_hash", "n_shingles", "code")
    placed = documents.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    smallest = placed.filter("root IS NOT NULL").groupBy("root").agg(F.min(rank).alias("smallest"))
    alone = F.col("root").isNull()
    return placed.join(smallest, "root", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("smallest.doc_id")).alias("component_id"),
        (alone | (rank == F.col("smallest"))).alias("first"),
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id. Rows with
    equal doc_id and text count as one document."""
    kept = near_duplicates(documents, words, percent).filter("first").select("doc_id", F.col("text_hash").alias("_hash")).distinct()
    hashed = packed(documents, "doc_id", "text").withColumn("_hash", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d._hash") == F.col("k._hash"))
    rows = hashed.join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "_hash"])
    return unpacked(rows, documents.columns, {"doc_id": F.col("doc_id"), "text": F.col("text")})
