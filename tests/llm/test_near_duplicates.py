"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from strata.llm.components import components
from strata.llm.near_duplicates import _rarest_ngrams, near_duplicates, without_near_duplicates


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        parts = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w).encode() for w in (text or "").split()]
        sets.append({tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return {doc_id: (len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows)}


def made_up_documents(seed):
    """Families of edited copies around the similarity limit, texts that share
    a common opening, tiny texts, exact copies and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    opening = [rng.choice(vocabulary) for _ in range(15)]
    rows = []
    for _ in range(14):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 9, 12, 30, 60, 200]))]
        for _ in range(rng.choice([1, 2, 6, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(opening + copy if rng.random() < 0.3 else copy))
    rows += [None, "", " \n", "one", "One", "one two", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("words, percent, seed", [(3, 90, 1), (5, 80, 2), (2, 80, 3)])
def test_groups_equal_all_pairs(spark, words, percent, seed):
    rows = made_up_documents(seed)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, percent)


def test_repeated_rows_leave_as_many_rare_ngrams(spark):
    # Two sets of 100 with 95 in common, so 11 n-grams each make sure that they meet.
    sets = spark.createDataFrame([(1, list(range(100))), (2, list(range(5, 105)))], "code long, grams array<long>")
    placed = spark.createDataFrame([(9, 1, 100, 1), (9, 2, 100, 2)], "key long, code long, n long, root long")
    once = set(map(tuple, _rarest_ngrams(placed, sets, 90).collect()))
    assert len(once) == 12 and {key for key, code, *_ in once if code == 1} == {key for key, code, *_ in once if code == 2}
    # N-grams that only the repeated rows of one text have may come on top; they meet nothing.
    assert once <= set(map(tuple, _rarest_ngrams(placed, sets.union(sets), 90).collect()))


def test_one_document_of_each_group_stays(spark):
    copy = " ".join(f"w{i}" for i in range(40))
    rows = [(2, copy, "x"), (1, copy + " end", "y"), (1, copy + " end", "y"), (3, "other text", None), (4, None, None), (None, copy, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, code string")
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id for r in kept.collect())) == [1, 3, 4]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (100, 101)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}
