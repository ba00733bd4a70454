"""Byte-level BPE: texts to token ids and back, for a given table of ranks.

Token sequences form a monoid: the tokens of two neighbouring byte strings are
joined by encoding again only a window around the border. The window grows
until its first and last tokens stand firmly beside their outer neighbours. A
sequence is the encoding of its bytes exactly when every two neighbouring
tokens are the encoding of their own bytes, so nothing further out can change.
A long stretch of letters is therefore halved, encoded and joined like a tree,
in time nearly proportional to its length.

Ids are kept packed: little-endian unsigned 32-bit integers in one binary
value, the layout that training jobs read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.text import texts

#: How texts are cut before merging; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte strings up to this length are merged directly.
LEAF_BYTES = 32
NO_RANK = 1 << 60


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank per
    line; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    The table is small and fixed: it is read once here and sent to the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder(dict):
    """Maps a piece of text (between two cuts) to its packed token ids.

    Pieces seen lately are remembered, so common words cost one lookup."""

    REMEMBERED = 200_000

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.firm: dict[tuple[bytes, bytes], bool] = {}
        self.pairs: tuple[np.ndarray, np.ndarray] | None = None
        self.cuts = regex.compile(SPLIT_PATTERN)

    def __reduce__(self):
        return Encoder, (self.ranks,)

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a short byte string by the definition: merge the pair of
        lowest rank, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank_of = self.ranks.get
        ranks = [rank_of(data[i : i + 2], NO_RANK) for i in range(len(data) - 1)]
        while ranks:
            rank = min(ranks)
            if rank == NO_RANK:
                break
            at = ranks.index(rank)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], NO_RANK)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], NO_RANK)
        return parts

    def stands(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are when side by side."""
        known = self.firm.get((left, right))
        if known is None:
            if len(self.firm) >= self.REMEMBERED:
                self.firm.clear()
            known = self.firm[left, right] = self.merge(left + right) == [left, right]
        return known

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of the joined byte strings from the tokens of both."""
        if not left or not right or self.stands(left[-1], right[0]):
            return left + right
        i, j = len(left) - 1, 1
        while True:
            window = self.merge(b"".join(left[i:] + right[:j]))
            ends_left = i == 0 or self.stands(left[i - 1], window[0])
            ends_right = j == len(right) or self.stands(window[-1], right[j])
            if ends_left and ends_right:
                return left[:i] + window + right[j:]
            i, j = (i if ends_left else max(0, i - 2)), (j if ends_right else min(len(right), j + 2))

    def tokens(self, data: bytes) -> list[bytes]:
        """Tokens of a byte string of any length, pairs of neighbours joined
        level by level."""
        level = [self.merge(data[i : i + LEAF_BYTES]) for i in range(0, len(data), LEAF_BYTES)]
        while len(level) > 1:
            level = [self.join(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return level[0] if level else []

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many short byte strings, merged in step: each turn
        merges one pair in every string that still has one."""
        if self.pairs is None:
            self.pairs = self.mergeable_pairs()
        keys, merged = self.pairs

        def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            wanted = left << 32 | right
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, merged[at], NO_RANK)

        out: list[bytes] = [b""] * len(pieces)
        names = np.arange(len(pieces))
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        of_byte = np.array([self.ranks.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        ids = of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = rank(ids, np.append(ids[1:], 0))  # of each id with its right neighbour
        ranks[np.cumsum(lengths) - 1] = NO_RANK
        while len(names):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks, starts)
            done = best == NO_RANK
            if done.any():
                for k in np.flatnonzero(done):
                    out[names[k]] = ids[starts[k] : starts[k] + lengths[k]].astype("<u4").tobytes()
                stays = np.repeat(~done, lengths)
                ids, ranks, names, lengths, best = ids[stays], ranks[stays], names[~done], lengths[~done], best[~done]
                if not len(names):
                    break
                starts = np.cumsum(lengths) - lengths
            lowest = np.flatnonzero(ranks == np.repeat(best, lengths))
            at = lowest[np.searchsorted(lowest, starts)]  # the leftmost of each string
            ids[at] = best
            ranks[at] = ranks[at + 1]
            stays = np.ones(len(ids), dtype=bool)
            stays[at + 1] = False
            ids, ranks, lengths = ids[stays], ranks[stays], lengths - 1
            at -= np.arange(len(at))
            ends = np.cumsum(lengths)
            for i in (at[at < ends - 1], at[at > ends - lengths] - 1):
                ranks[i] = rank(ids[i], ids[i + 1])
        return out

    def mergeable_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted id pairs whose bytes together are a token, and that token."""
        rank_of = self.ranks.get
        found = sorted(
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := rank_of(token[:i])) is not None and (right := rank_of(token[i:])) is not None
        )
        table = np.array(found or [(-1, 0)], dtype=np.int64)
        return table[:, 0].copy(), table[:, 1].copy()

    def __missing__(self, piece: str) -> bytes:
        return np.array([self.ranks[token] for token in self.tokens(piece.encode())], dtype="<u4").tobytes()

    def encode(self, documents: list[bytes]) -> list[bytes]:
        """Packed ids of each text. Pieces are independent of each other, so
        joining them is plain concatenation."""
        cut = [self.cuts.findall(data.decode("utf-8", "replace")) for data in documents]
        at_hand = set().union(*cut)
        new = at_hand.difference(self)
        if len(self) + len(new) > self.REMEMBERED:
            self.clear()
            new = at_hand
        short = [piece for piece in new if len(piece) <= LEAF_BYTES]
        if short:
            self.update(zip(short, self.merge_all([piece.encode() for piece in short])))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in cut]


def grouped(documents: Iterator[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Runs of texts of about ``size`` bytes together."""
    group: list[bytes] = []
    total = 0
    for data in documents:
        group.append(data)
        total += len(data)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def encoded(text: Column, ranks: dict[bytes, int]) -> Column:
    """Packed token ids of each text; null and empty texts have none."""
    encoder = Encoder(ranks)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = [packed for group in grouped(texts(batch)) for packed in encoder.encode(group)]
            yield pa.array(ids, type=pa.binary())

    return arrow_udf(run, "binary")(text)


def decoded(packed: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed ids stand for. Unknown ids raise."""
    by_id = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [b"".join(map(by_id.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())) for ids in texts(batch)],
                type=pa.binary(),
            )

    return arrow_udf(run, "binary")(packed)


def token_count(packed: Column) -> Column:
    """Number of ids in a packed value."""
    return F.coalesce(F.octet_length(packed) / 4, F.lit(0)).cast("long")
