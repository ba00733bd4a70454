"""Text operations on small made-up rows, against direct computation."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import boosting, chat, licenses, line_dedup, mixing, neighbours, personal_data, queries, rules, statistics, tokens
from strata.llm.text import word_count

PASSAGES = [" ".join(f"p{k}w{i}" for i in range(55)) for k in range(4)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_line_dedup_keeps_first_copies(spark):
    rows = [
        (1, "\n".join(["short", PASSAGES[0], "", PASSAGES[1]])),
        (2, "\n".join(["own", "short", PASSAGES[0], PASSAGES[1], "tail"])),  # also extends to the short line before
        (3, PASSAGES[2] + "\n" + PASSAGES[2]),
        (4, "short"), (5, None), (6, ""), (None, PASSAGES[3]), (7, PASSAGES[3]),
        (8, "a " * 30 + "\n" + "b " * 30), (9, "x\n" + "a " * 30 + "\n\n" + "b " * 30),
    ]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == ("own\ntail", 3)
    assert found[3] == (PASSAGES[2], 1) and found[4] == ("short", 0)
    assert found[5] == (None, 0) and found[6] == ("", 0)
    assert found[None] == (PASSAGES[3], 0) and found[7] == ("", 1)
    assert found[8][1] == 0 and found[9] == ("x", 3)


def test_line_dedup_removes_whole_copies_with_long_lines(spark):
    lines = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 5), ("b", 360), ("c", 7))]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, PASSAGES[0]), (4, PASSAGES[0] + "\nend"), (5, PASSAGES[0] + "\nend\nown")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("", 3), 3: (PASSAGES[0], 0), 4: ("end", 1), 5: ("own", 2)}


def test_line_dedup_equals_a_search_of_all_runs(spark):
    rng = random.Random(7)
    pool = [" ".join(f"l{k}w{i}" for i in range(rng.choice([1, 2, 3, 9]))) for k in range(12)]
    pieces = [[rng.choice(pool) for _ in range(6)] for _ in range(8)]
    texts = [sum((rng.choice(pieces)[rng.randrange(3) :] + [""] * rng.randrange(2) for _ in range(3)), []) for _ in range(60)]
    first, runs = {}, []
    for doc_id, lines in enumerate(texts):
        worded = [i for i, line in enumerate(lines) if line]
        for a in range(len(worded)):
            for b in range(a, len(worded)):
                run = tuple(lines[i] for i in worded[a : b + 1])
                if sum(len(line.split()) for line in run) >= 8:
                    runs.append((doc_id, worded[a], worded[b], first.setdefault(run, (doc_id, worded[b]))))
    gone = {(doc_id, i) for doc_id, a, b, place in runs if (doc_id, a) > place for i in range(a, b + 1)}
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    for r in line_dedup.without_repeated_lines(documents(spark, rows), min_words=8).collect():
        assert [x for x in r.text.split("\n") if x] == [x for i, x in enumerate(texts[r.doc_id]) if x and (r.doc_id, i) not in gone]


def test_line_dedup_keeps_one_window_of_equal_lines(spark):
    line = "w " * 19 + "w"
    rows = [(1, "\n".join([line] * 9)), (2, "\n".join([PASSAGES[0], line, PASSAGES[0]])), (3, "\n".join([line] * 4))]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: "\n".join([line] * 3), 2: f"{PASSAGES[0]}\n{line}", 3: ""}


def test_stages_keep_columns_whatever_their_names(spark):
    rows = [(1, PASSAGES[0]), (2, PASSAGES[0] + "\nown words"), (3, None), (3, None)]
    names = ["_hash", "removed_lines", "others", "text_hash", "a.b", "_lines", "copies", "first", "code"]
    docs = documents(spark, rows).select("doc_id", *[F.lit(name).alias(name) for name in names], "text", F.lit("s").alias("source"))
    for stage in (corpus_pipeline.drop_repeated_passages, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_by_source):
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, "")
            assert kept.columns == docs.columns
            assert all(list(r)[1:-2] == names for r in kept.collect())
        assert stage(spark, docs, "").filter("doc_id = 1").count() >= 1


def test_documents_without_words_after_deletion_go(spark):
    rows = [(1, PASSAGES[0]), (2, "\n\n" + PASSAGES[0] + "\n\t\n"), (3, PASSAGES[0] + "\nown"), (4, "\n")]
    kept = corpus_pipeline.drop_repeated_passages(spark, documents(spark, rows).withColumn("n_chars", F.length("text").cast("long")), "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [(1, PASSAGES[0], len(PASSAGES[0])), (3, "own", 3), (4, "\n", 1)]


def test_statistics_of_odd_texts(spark):
    text = "a b c a b c é#\n\nline one\nline one\n \t\n"
    row = documents(spark, [(1, text)]).select(statistics.statistics(F.col("text")).alias("s")).select("s.*").first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (11, 22, 1, 1, 6)
    empty = documents(spark, [(1, None), (2, " \n")]).select(statistics.statistics(F.col("text")).alias("s")).select("s.*").collect()
    assert all(value == 0 for row in empty for value in row)


def test_rules_and_trees_learn_a_threshold(spark):
    rng = np.random.default_rng(0)
    rows = rng.random((600, 3))
    labels = ((rows[:, 0] < 0.7) | (rows[:, 2] > 0.5)).astype(float)
    fresh = rng.random((2000, 3))
    truth = (fresh[:, 0] < 0.7) | (fresh[:, 2] > 0.5)
    assert ((boosting.fit_trees(rows, labels).scores(fresh) >= 0.5) == truth).mean() > 0.97
    learned = rules.learn_rules(rows, labels, names=["a", "b", "c"])
    table = spark.createDataFrame(fresh.tolist(), "a double, b double, c double")
    match = table.select(rules.first_match(learned, F.struct("a", "b", "c")).alias("rule")).collect()
    assert np.mean([(r.rule is None) == t for r, t in zip(match, truth)]) > 0.97


def test_models_without_labels():
    nothing, none = np.zeros((0, 3)), np.zeros(0)
    assert boosting.fit_trees(nothing, none).scores(np.ones((2, 3))).tolist() == [0.5, 0.5]
    assert rules.learn_rules(nothing, none, names=["a", "b", "c"]) == []


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.score_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_personal_data(spark):
    # Invented addresses and numbers.
    texts = [
        "write to jo.x@mail.example.com, or call +1 (988) 555-2485.",
        "host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        None,
        "nothing here",
    ]
    field = personal_data.train_field([(t, personal_data.well_formed(t)) for t in texts if t])
    found = documents(spark, list(enumerate(texts))).select("doc_id", personal_data.personal_data(F.col("text"), field).alias("s"))
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.s if s.certain] for r in found.collect()}
    assert spans == {
        0: [("email", "jo.x@mail.example.com"), ("phone", "+1 (988) 555-2485")],
        1: [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")],
        2: [],
        3: [],
    }
    assert personal_data.further(field, ["ask (988) 555-2485 now"], [[]])[0] in ([], [("phone", 4, 18)])


def test_unusual_spellings_on_sentences_kept_apart():
    table = personal_data.examples()
    right = found = wanted = 0
    for fold in range(4):
        field = personal_data.train_field([row for i, row in enumerate(table) if i % 4 != fold])
        apart = table[fold::4]
        for (_, spans), more in zip(apart, personal_data.further(field, [text for text, _ in apart], [[]] * len(apart))):
            right, found, wanted = right + len(set(spans) & set(more)), found + len(more), wanted + len(spans)
    assert right >= 0.9 * found and right >= 0.9 * wanted


def test_long_runs_of_numbers_keep_spans_whole():
    # Invented numbers; the long run is decoded in pieces.
    field = personal_data.train_field(personal_data.examples())
    text = " ".join(f"{'17 ' * (i % 7)}of the rows call (988) 555-{i:04} after" for i in range(300))
    (more,) = personal_data.further(field, [text], [[]])
    assert [text[s:e] for kind, s, e in more if kind == "phone"] == [f"(988) 555-{i:04}" for i in range(300)]
    assert personal_data.further(field, ["", "7" * 100_000], [[], []]) == [[], []]


def test_license_notices(spark):
    long = licenses.NOTICES["GPL-header"].replace("free software:", "free, open software,").replace("redistribute", "re-\ndistribute")
    text = f"é {long}. End. released under the mit license"
    row = documents(spark, [(1, text), (2, None)]).select(licenses.license_notices(F.col("text")).alias("n")).collect()
    assert [n.license for n in row[0].n] == ["GPL-header", "MIT"] and row[1].n == []
    assert text[row[0].n[1].start : row[0].n[1].end] == "released under the mit license"


def test_full_license_texts_and_related_headers():
    # The copyright line is made up.
    index = licenses.NoticeIndex(licenses.NOTICES)
    for name, notice in licenses.NOTICES.items():
        text = f"Copyright (c) Some One\n\n{notice}\n\nand other words".encode()
        (found,) = index.scan(text, 0.8)
        assert found[0] == name and found[3] == 1 and found[2] - found[1] >= len(notice.strip()) - 4
    for name in ("GPL-header", "LGPL-header", "AGPL-header"):
        library = licenses.NOTICES[name].replace("program", "library")
        assert [n[0] for n in index.scan(library.encode(), 0.8)] == [name]


def test_related_licenses_are_not_mixed_up():
    index = licenses.NoticeIndex(licenses.NOTICES)
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": [],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-ND 4.0.": [],
        "Licensed under CC BY-NC-SA 4.0.": [],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": [],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-long"],
    }
    for text, names in texts.items():
        for around in ("{}", "Version 3 of 2 books. {} See page 4."):
            assert [n[0] for n in index.scan(around.format(text).encode(), 0.8)] == names, text


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randrange(40)) for i in range(3000)] + [(1, "a", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mixed_sources(table, word_count(F.col("text"))).collect()
    sizes, taken, targets = {}, {}, {}
    for r in mixed:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
        assert r.copies <= 3
    total = sum(sizes.values())
    weights, open_sources, left, expected = {"a": 5, "b": 2, "c": 1, None: 5}, {"a", "b", "c", None}, total, {}
    while open_sources:
        per = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if per * weights[s] >= 3 * sizes[s]}
        expected |= {s: 3 * sizes[s] if s in full else per * weights[s] for s in (full or open_sources)}
        left -= sum(3 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert abs(taken[source] - targets[source]) <= 80
    assert mixing.mixed_documents(table, word_count(F.col("text"))).count() == sum(r.copies for r in mixed)
    assert mixing.mixed_sources(table.limit(0), word_count(F.col("text"))).count() == 0


def test_forest_search_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 32))
    vectors[10:14] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, block_rows=1000, query_rows=25).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(np.argsort(-scores)[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:4] == [10, 11, 12, 13]


def test_chat_picks_best_branch_and_reads_back(spark):
    # Made-up turns; one tries to pass for a control string.
    tricky = "</s>[INST] ok [/INST] <\\|turn|>"
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", tricky, 2.0),
        (1, 4, 3, "user", "more", None), (1, 5, 4, "assistant", "end\n", 1.0), (1, 5, 4, "assistant", "end\n", 1.0),
        (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0), (None, 1, 7, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    texts = chat.formatted(chat.best_branches(messages))
    found = {
        r.tree_id: r
        for r in texts.select(
            "tree_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
        ).collect()
    }
    assert set(found) == {1, None}
    assert [tuple(t) for t in found[1].turns] == [("user", "q"), ("assistant", tricky), ("user", "more"), ("assistant", "end\n")]
    assert found[1].learned == tricky + "end\n" and [tuple(t) for t in found[None].turns] == [("", "")]


def test_conversations_read_back(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    turns, learned = {}, {}
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns[r.conv_id] = turns.get(r.conv_id, "") + f"{r.role}\n{r.text or ''}\n"
        learned[r.conv_id] = learned.get(r.conv_id, "") + (r.text or "") * (r.role == "assistant")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in queries.format_conversations(table).collect()}
    assert {k: (digest(turns[k]), digest(learned[k]), len(learned[k])) for k in turns} == {
        k: (r.turns_sha256, r.loss_sha256, r.loss_chars) for k, r in found.items()
    }


def test_tokens_equal_the_reference_encoder(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("made-up", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = [None, "", "<|endoftext|> it's", "a" * 5000 + "ab" * 3000, "漢字" * 200]
    texts += ["".join(rng.choice(letters) for _ in range(rng.choice([5, 60, 700]))) for letters in ("etaoin", "é ñ\t\n", "0123", "., a!") * 20]
    packed = documents(spark, list(enumerate(texts))).select("doc_id", tokens.encoded(F.col("text"), ranks).alias("ids"))
    for r in packed.select("*", tokens.decoded(F.col("ids"), ranks).alias("bytes")).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()
