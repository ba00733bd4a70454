"""A training corpus from raw documents, in stages.

Each stage takes the documents that the one before has kept and returns
documents again; the last returns token ids. ``run`` writes every stage's result
as Parquet to the shared folder, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import boosting, line_dedup, mixing, near_duplicates, tokens
from strata.llm.text import packed, prepare, unpacked, word_count
from strata.plans.common import load
from strata.session import scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    prepare(spark)
    model = boosting.fit_quality(docs, load(spark, folder, "labels"))
    return docs.filter(boosting.quality_score(model, F.col("text")) >= 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages that occurred earlier, and documents of which no word
    is left, since all their text stands elsewhere."""
    prepare(spark)
    cleaned = line_dedup.without_repeated_lines(packed(docs, "doc_id", "text"))
    left = (F.col("removed_lines") == 0) | (word_count(F.col("text")) > 0)
    given = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        given["n_chars"] = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return unpacked(cleaned.filter(left), docs.columns, given)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents so that sources reach their target shares of words."""
    prepare(spark)
    return mixing.mixed_documents(docs, word_count(F.col("text")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; ``round_trip`` tells whether they decode to
    exactly its text."""
    prepare(spark)
    ranks = tokens.read_ranks()
    packed = docs.select("doc_id", "source", "text", tokens.encoded(F.col("text"), ranks).alias("tokens"))
    same = tokens.decoded(F.col("tokens"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return packed.select("doc_id", "source", "tokens", tokens.token_count(F.col("tokens")).alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    folder = scratch_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
