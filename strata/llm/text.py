"""Shared text handling: what a word is, word codes, and Arrow text columns.

A word is a longest run of characters other than blank, tab, newline, vertical
tab, form feed and carriage return; ``bytes.split()`` cuts UTF-8 text at
exactly these. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.plans.common import prepare as prepare_session

#: The same words for Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text jobs. Texts vary in length by orders of
    magnitude, so batches sent to Python are bounded by bytes, not only rows.
    Jobs of many steps write each step's result, so its shuffle files go when
    the step ends and don't add up on the executors' disks."""
    prepare_session(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return spark


def packed(rows: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns as they are and all others in the struct ``others``,
    where their names cannot clash with those a job adds."""
    others = [F.col(f"`{name}`").alias(name) for name in rows.columns if name not in used]
    return rows.select(*used, F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, names: Sequence[str], given: Mapping[str, Column]) -> DataFrame:
    """Columns ``names`` of packed rows: the ``given`` ones, and the others as they were."""
    return rows.select(*[given.get(name, F.col("others").getField(name)).alias(name) for name in names])


def word_count(text: Column) -> Column:
    """Number of words as a native expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit code over all bits (one-to-one)."""
    x = codes ^ (codes >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(b" \t\n\v\f\r")] = False
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x9FB21C651E98DF25)
_powers = np.cumprod(np.full(256, _BASE))


def _powers_to(length: int) -> np.ndarray:
    """Powers of the hash base for words of up to ``length`` bytes."""
    global _powers
    if length > len(_powers):
        _powers = np.cumprod(np.full(2 * length, _BASE))
    return _powers


def word_codes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit code of each word of a text, and its start and length in bytes.
    The code is a polynomial in the word's bytes, computed for all at once."""
    values = np.frombuffer(data, dtype=np.uint8)
    inside = _IN_WORD[values]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64), edges, lengths
    starts = np.cumsum(lengths) - lengths
    offsets = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    terms = _BYTE_CODES[values[inside]] * _powers_to(int(lengths.max()))[offsets]
    return mixed(np.add.reduceat(terms, starts)), edges[::2], lengths


def shingle_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One code per run of ``size`` words; a shorter text is one run."""
    if not len(codes):
        return codes
    size = min(size, len(codes))
    factors = _BYTE_CODES[:size] | np.uint64(1)
    out = codes[: len(codes) - size + 1] * factors[0]
    for i in range(1, size):
        out += codes[i : i + len(out)] * factors[i]
    return mixed(out)


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; null gives empty bytes."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def text_udf(compute: Callable[[bytes], tuple], schema: str, types: Sequence[pa.DataType], names: Sequence[str]):
    """Arrow UDF that turns each text into a struct, one text at a time, so a
    task holds one batch of texts and nothing that grows with the input."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [compute(data) for data in texts(batch)]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(values, type=kind) for values, kind in zip(columns, types)], names=list(names)
            )

    return arrow_udf(run, schema)
