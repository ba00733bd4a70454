"""The text operations as jobs over a folder of tables.

Each job reads ``<folder>/<table>.parquet`` whole and returns one row per
document, conversation or hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import boosting, chat, clustering, collocations, licenses, line_dedup, mixing, near_duplicates, neighbours
from strata.llm import personal_data, rules, sharding, tokens
from strata.llm.statistics import COUNTS, statistics
from strata.llm.text import prepare, word_count
from strata.plans.common import load


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document
    (or line) already holds: doc_id, removed_lines, text."""
    prepare(spark)
    return line_dedup.without_repeated_lines(load(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass fixed limits and a learned decision list: the
    counts they rest on, ``base_failed``, ``kept``, and the ``rule`` (from 1)
    that rejected a document."""
    prepare(spark)
    documents = load(spark, folder, "documents")
    learned = rules.fit_rules(documents, load(spark, folder, "labels"))
    measured = documents.select("doc_id", statistics(F.col("text")).alias("s"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.select("doc_id", *[f"s.{name}" for name in COUNTS], rules.first_match(learned, F.col("s")).alias("rule"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A third of the documents, chosen by a
    checksum of their id, is held out from training to measure the model."""
    prepare(spark)
    documents = load(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = boosting.fit_quality(documents, load(spark, folder, "labels").filter(~held_out))
    return boosting.with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of well-formed cases by kind, a
    digest of their places, and all spans as kind:start:end."""
    prepare(spark)
    documents = load(spark, folder, "documents")
    field = personal_data.train_field(personal_data.examples())
    found = documents.select("doc_id", personal_data.personal_data(F.col("text"), field).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("found", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document: their number, names, places and
    coverage, and the share of the text they take up."""
    prepare(spark)
    found = load(spark, folder, "documents").select(
        "doc_id", F.length("text").alias("_chars"), licenses.license_notices(F.col("text")).alias("notices")
    )
    covered = F.aggregate("notices", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        "notices",
        F.when(F.col("_chars") > 0, covered / F.col("_chars")).otherwise(0.0).alias("licensed_share"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    prepare(spark)
    mix = mixing.mixed_sources(load(spark, folder, "documents"), word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "finish")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    prepare(spark)
    groups = near_duplicates.near_duplicates(load(spark, folder, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth vector."""
    prepare(spark)
    return neighbours.nearest_neighbours(load(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and reads them back from the result:
    digests of all turns and of the text a loss is computed on."""
    prepare(conversations.sparkSession)
    texts = chat.formatted(chat.best_branches(chat.linear_messages(conversations)))
    texts = texts.withColumn("turns", chat.turns_of(F.col("formatted"))).withColumn(
        "learned", chat.learned_text(F.col("formatted"), F.col("loss_spans"))
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to, as digests."""
    prepare(spark)
    ranks = tokens.read_ranks()
    packed = load(spark, folder, "documents").select("doc_id", tokens.encoded(F.col("text"), ranks).alias("ids"))
    return packed.select(
        "doc_id",
        tokens.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    prepare(spark)
    phrases = collocations.best_phrases(collocations.collocations(load(spark, folder, "documents")), 2000)
    return phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes; copies of a text share a shard."""
    prepare(spark)
    text = F.coalesce("text", F.lit(""))
    records = load(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "text"
    )
    placed = sharding.sharded(records, 8, F.col("size"), F.col("text"), F.col("doc_id"), keep=("doc_id", "size", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the 64-component vectors after three rounds."""
    prepare(spark)
    clustered = clustering.with_inertia(*clustering.cluster_vectors(load(spark, folder, "embeddings")))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
