"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.statistics import COUNTS, MEASURES, statistics

#: Most labelled rows a model is fitted on. The sample is the rows with the
#: smallest hash of their id, so it is the same in every run.
MAX_ROWS = 20_000


def labelled_statistics(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Text statistics and 0/1 labels of at most ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null in either are
    left out. The sample has a fixed bound, so it is broadcast to the documents
    and only the texts it names are measured.
    """
    sample = (
        labels.select("doc_id", F.col(label).cast("double").alias("_label"))
        .filter("doc_id IS NOT NULL AND _label IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(max_rows)
    )
    measured = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("_label", statistics(F.col("text")).alias("_s"))
        .select("_label", *[F.col(f"_s.{name}").cast("double").alias(name) for name in COUNTS + MEASURES])
        .toArrow()
    )
    columns = [measured.column(name).to_numpy() for name in COUNTS + MEASURES]
    table = np.stack(columns, axis=1) if len(measured) else np.zeros((0, len(COUNTS + MEASURES)))
    answers = measured.column("_label").to_numpy()
    order = np.lexsort((answers, *table.T))  # the fit must not depend on the order rows arrive in
    return table[order], answers[order]
