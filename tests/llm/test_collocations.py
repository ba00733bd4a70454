"""Phrases against counts kept in plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import collocations as mining

SCHEMA = "lang string, text string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, limit, longest=4, contained=80):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            for size in range(1, longest + 1):
                for i in range(len(run) - size + 1):
                    counts[lang or "und"][tuple(run[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        around = Counter()
        for p, a in f.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a if a >= least else 0)
        kept = []
        for p, a in f.items():
            if a >= least and len(p) > 1 and 100 * around[p] < contained * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    draw = random.Random(seed)
    vocabulary = ["a", "The", "the", "Été", "été", "x y", "don't", "#", "b"] + [f"w{i}" for i in range(40)]
    rows = []
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(0, 60)):
            parts.append("New york Stock exchange" if draw.random() < 0.08 else draw.choice(vocabulary[: draw.choice([3, 9, 49])]))
            parts.append(draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]))
        rows.append((draw.choice(["en", "de", None]), "".join(parts)))
    return rows + [("en", None), ("fr", ""), (None, "?!"), ("en", "the the " * 400)] + rows[:20]


@pytest.mark.parametrize("ranked", [1 << 20, 7, 0])
def test_equals_plain_counting(spark, monkeypatch, ranked):
    monkeypatch.setattr(mining, "RANKED", ranked)
    rows = made_up_rows(ranked)
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], SCHEMA).repartition(3)
    found = mining.best_phrases(mining.collocations(table, least=5), 50)
    result = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert result == plain_phrases(rows, 5, 50)


def test_tiles_count_as_sorting_does():
    draw = np.random.default_rng(1)
    left, right = (np.minimum(draw.zipf(1.3, 20_000), 99) for _ in range(2))
    found = dict(zip(zip(*(column.tolist() for column in mining.counted_pairs(left, right, 8)[:2])), mining.counted_pairs(left, right, 8)[2]))
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_blocks_are_cut_between_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(mining, "BLOCK", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array(["one two. three four five six seven. x", None])], names=["lang", "text"])
    pieces = [p.strip() for _, data in mining.blocks(iter([batch])) for p in data.split(b"\n") if p.strip()]
    assert pieces == [b"one two", b"three four five six seven", b"x"]


def test_empty_table(spark):
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
