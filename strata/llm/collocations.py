"""Phrases of two to four words that occur more often than their parts suggest.

Longer units are built from shorter ones: two neighbouring frequent words may be
a frequent pair, two overlapping frequent pairs a frequent triple, and so on. At
each length the frequent units are ranked by frequency, and a task counts
neighbours by their ranks. The table of rank pairs is cut into tiles. Tiles that
a task fills well are counted by direct address, all others by sorting. Spark
adds up what the tasks found.

Ranks are kept for a fixed number of units. Should more be frequent, the rest
takes part by code, so counts stay exact and only the filtering gets weaker.

Units are known by 64-bit codes that include the language.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.text import mixed, word_codes
from strata.session import scratch_dir

#: Ranked units of each length (16 MB with their ranks).
RANKED = 1 << 20
#: Ranks per side of a tile.
TILE = 1 << 10
#: Bytes of text whose words are looked at together.
BLOCK = 4 << 20
#: Neighbours that a task gathers before counting them.
GATHERED = 4_000_000

_WORDS = "lang string, code long, word string, n long"
_PAIRS = "left long, right long, n long"
#: A-Z in lower case, blanks and tabs as blanks, ends of pieces as line feeds.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined or cut to about ``BLOCK`` bytes.
    Cuts lie between pieces, which no phrase spans."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            data = (text.as_py() or b"").translate(_READ)
            while len(data) > BLOCK:
                cut = data.rfind(b"\n", 0, BLOCK) + 1 or data.find(b"\n", BLOCK) + 1 or len(data)
                yield lang, data[:cut]
                data = data[cut:]
            waiting[lang].append(data)
            size += len(data)
            if size > BLOCK:
                yield from ((name, b"\n".join(parts)) for name, parts in waiting.items())
                waiting, size = defaultdict(list), 0
    yield from ((name, b"\n".join(parts)) for name, parts in waiting.items())


def words_of(lang: str, data: bytes):
    """Code, start and length of each word, and whether the next word follows
    in the same piece."""
    codes, starts, lengths = word_codes(data)
    if not len(codes):
        return codes, starts, lengths, np.zeros(0, dtype=bool)
    language = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
    pieces = np.searchsorted(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10), starts)
    return mixed(codes + language), starts, lengths, np.append(pieces[1:] == pieces[:-1], False)


def joined_code(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The code of a unit made of two."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, data in blocks(batches):
        codes, starts, lengths, _ = words_of(lang, data)
        found, first, counts = np.unique(codes, return_index=True, return_counts=True)
        words = [data[s : s + n].decode(errors="replace") for s, n in zip(starts[first].tolist(), lengths[first].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(words, pa.string()), pa.array(counts)],
            names=["lang", "code", "word", "n"],
        )


class Ranks:
    """Frequent units of one length by rank, the most frequent first."""

    def __init__(self, codes: np.ndarray, complete: bool):
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.complete = complete  # then any other unit is rare

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Rank of each code, -1 without one."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.order[at], -1)


def counted_pairs(left: np.ndarray, right: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs."""
    side = int(max(left.max(initial=0), right.max(initial=0))) // tile + 1
    tiles = (left // tile) * side + right // tile
    found, sizes = np.unique(tiles, return_counts=True)
    parts, rest = [], np.ones(len(left), dtype=bool)
    for number in found[sizes * 8 >= tile * tile]:
        here = tiles == number
        rest &= ~here
        cells = np.bincount((left[here] % tile) * tile + right[here] % tile, minlength=tile * tile)
        filled = np.flatnonzero(cells)
        parts.append((number // side * tile + filled // tile, number % side * tile + filled % tile, cells[filled]))
    pairs, counts = np.unique((left[rest] << 32) | right[rest], return_counts=True)
    parts.append((pairs >> 32, pairs & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _pair_counts(ranked: list[Ranks]):
    """Counts neighbouring units of one length; ``ranked`` has the frequent
    units of each length up to that one."""

    def counts(gathered: list[tuple]) -> pa.RecordBatch:
        codes, ranks, places = (np.concatenate(column) for column in zip(*gathered))
        unranked = ranks < 0
        others, numbers = np.unique(codes[unranked], return_inverse=True)
        ranks[unranked] = len(ranked[-1].codes) + numbers
        by_rank = np.empty(len(ranked[-1].codes) + len(others), dtype=np.uint64)
        by_rank[ranks] = codes
        first = np.flatnonzero(places)
        left, right, n = counted_pairs(ranks[first], ranks[first + 1])
        return pa.RecordBatch.from_arrays(
            [pa.array(by_rank[left].view(np.int64)), pa.array(by_rank[right].view(np.int64)), pa.array(n.astype(np.int64))],
            names=["left", "right", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for lang, data in blocks(batches):
            codes, _, _, follows = words_of(lang, data)
            for length, frequent in enumerate(ranked, 1):
                ranks = frequent.of(codes)
                able = (ranks >= 0) | (not frequent.complete)
                follows = follows & able & np.append(able[1:], False)
                if length < len(ranked):  # on to the next length
                    starts = np.flatnonzero(follows)
                    codes = joined_code(codes[starts], codes[starts + 1])
                    follows = follows[starts] & np.append(np.diff(starts) == 1, False)
            used = follows | np.append(False, follows[:-1])
            gathered.append((codes[used], ranks[used], follows[used]))
            size += int(used.sum())
            if size > GATHERED:
                yield counts(gathered)
                gathered, size = [], 0
        if size:
            yield counts(gathered)

    return run


def _ranks(units: DataFrame) -> Ranks:
    """The most frequent units; this table's size is bounded by ``RANKED``."""
    frequent = units.select("code", "n").orderBy(F.desc("n"), "code").limit(RANKED + 1).toPandas()["code"].to_numpy(dtype=np.int64)
    return Ranks(frequent[:RANKED].view(np.uint64), complete=len(frequent) <= RANKED)


def _code(left: str, right: str) -> Column:
    def run(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        codes = [column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for column in (lefts, rights)]
        return pa.array(joined_code(*codes).view(np.int64))

    return arrow_udf(run, "long")(left, right)


def frequent_phrases(documents: DataFrame, least: int, longest: int) -> tuple[list[DataFrame], DataFrame]:
    """One table per length, from single words on, of all phrases that occur
    ``least`` times or more, and the number of words per language.

    ``documents`` has ``lang`` and ``text``. A phrase has its ``words``, its
    count ``n``, and the counts of its beginnings (``first``) and endings
    (``last``), both by position.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = documents.mapInArrow(_word_counts, _WORDS).groupBy("lang", "code", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "words")
    none = F.lit(None).cast("long")
    units = counts.filter(F.col("n") >= least).select(
        "lang", "code", F.array("word").alias("words"), "n", F.array("n").alias("first"), F.array("n").alias("last"),
        none.alias("left"), none.alias("right"),
    )
    lengths, ranked = [units], []
    while len(lengths) < longest:
        ranked.append(_ranks(lengths[-1]))
        pairs = documents.mapInArrow(_pair_counts(ranked), _PAIRS).groupBy("left", "right").agg(F.sum("n").alias("n"))
        begin = lengths[-1].select(F.col("code").alias("left"), "lang", F.col("words").alias("begin"), "first")
        end = lengths[-1].select(F.col("code").alias("right"), F.element_at("words", -1).alias("word"), "last")
        units = pairs.filter(F.col("n") >= least).join(begin, "left").join(end, "right").select(
            "lang", _code("left", "right").alias("code"), F.array_append("begin", F.col("word")).alias("words"), "n",
            F.array_append("first", F.col("n")).alias("first"), F.array_prepend("last", F.col("n")).alias("last"),
            "left", "right",
        )
        lengths.append(stored(units, f"phrases-{len(lengths) + 1}"))
    return lengths, counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(
    documents: DataFrame, least: int = 30, longest: int = 4, contained: int = 80, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Phrases of two to ``longest`` words with their score, by language.

    A word is a run of characters other than blank and tab, A-Z in lower case;
    phrases don't pass any of ``.,;:!?`` or a line end. A null text is empty, a
    null language ``und``. Cutting a phrase in two gives the counts ``l`` and
    ``r`` of its parts; ``score`` is 2,000,000 * a / (l + r), rounded down, for
    its own count ``a`` and the cut that makes it smallest (the first of equal
    ones). Phrases with ``a`` below ``least`` are left out, and those that
    ``contained`` percent or more of the time are part of one longer phrase.
    Repeated rows count each; an empty table has no phrases.
    """
    read = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    lengths, totals = frequent_phrases(read, least, longest)
    found = []
    for length, units in enumerate(lengths[1:], 2):
        if length < longest:
            around = lengths[length].select(F.explode(F.array("left", "right")).alias("code"), "n").groupBy("code").agg(F.max("n").alias("around"))
            units = units.join(around, "code", "left").filter(F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * contained))
        found.append(units.select("lang", "words", "n", "first", "last"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    wide = "decimal(20,0)"
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), F.element_at("first", k).alias("l"), F.element_at("last", k + 1).alias("r")),
    )
    scored = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(cuts).alias("cut")).withColumn(
        "score", F.expr(f"CAST(2000000 AS {wide}) * CAST(a AS {wide}) DIV (CAST(cut.l AS {wide}) + CAST(cut.r AS {wide}))")
    )
    lowest = scored.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a").agg(F.min(F.struct("score", "cut")).alias("s"))
    return lowest.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "s.cut.l", "s.cut.r", "n", "s.score")


def best_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` highest scores of each language with their ``rank``; equal
    scores go by count, then by phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
