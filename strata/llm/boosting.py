"""Quality classifier: gradient-boosted trees over text statistics.

Trees are grown on histograms: each statistic is cut into at most ``bins``
quantile bins, and one pass over a level's rows sums gradients per node,
statistic and bin. All trees lie in five flat arrays, so a batch of documents
walks down a tree with one array operation per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.labelled import MAX_ROWS, labelled_statistics
from strata.llm.statistics import measure
from strata.llm.text import texts


@dataclass(frozen=True)
class BoostedTrees:
    """Node ``i`` sends a row to ``child[i]`` if its statistic ``feature[i]``
    is at most ``threshold[i]``, else to ``child[i] + 1``; leaves point to
    themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                right = rows[each, self.feature[node]] > self.threshold[node]
                node = self.child[node] + right
            margin += self.value[node]
        return 1.0 / (1.0 + np.exp(-margin))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
    rate: float = 0.15, l2: float = 1.0, min_weight: float = 2.0,
) -> BoostedTrees:
    """Fits logistic loss by Newton steps. Without rows, or with one class
    only, the model answers the (smoothed) share of label 1 for every text."""
    share = (labels.sum() + 1.0) / (len(labels) + 2.0)
    base = float(np.log(share / (1 - share)))
    n, width = rows.shape
    feature, threshold, child, value, roots = [], [], [], [], []
    if n and 0 < labels.sum() < n:
        cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
        binned = np.stack([np.searchsorted(cuts[j], rows[:, j], side="left") for j in range(width)], axis=1)
        keys = binned + np.arange(width) * bins
        margin = np.full(n, base)
        for _ in range(trees):
            chance = 1.0 / (1.0 + np.exp(-margin))
            gradient, weight = labels - chance, chance * (1 - chance)
            roots.append(len(feature))
            node = np.full(n, len(feature))
            feature.append(0), threshold.append(np.inf), child.append(len(feature) - 1), value.append(0.0)
            level = [roots[-1]]
            for at in range(depth + 1):
                slot = np.zeros(level[-1] + 1, dtype=np.int64)
                slot[level] = np.arange(len(level))
                active = node >= level[0]
                where = slot[node[active]]
                total_g = np.bincount(where, gradient[active], len(level))
                total_w = np.bincount(where, weight[active], len(level))
                for k, name in enumerate(level):
                    value[name] = rate * total_g[k] / (total_w[k] + l2)
                if at == depth:
                    break
                flat = (where[:, None] * (width * bins) + keys[active]).ravel()
                shape = (len(level), width, bins)
                sums = [
                    np.bincount(flat, np.repeat(part[active], width), np.prod(shape)).reshape(shape).cumsum(axis=2)
                    for part in (gradient, weight)
                ]
                left_g, left_w = sums
                right_g, right_w = total_g[:, None, None] - left_g, total_w[:, None, None] - left_w
                gain = left_g**2 / (left_w + l2) + right_g**2 / (right_w + l2)
                gain[(left_w < min_weight) | (right_w < min_weight)] = -np.inf
                best = gain.reshape(len(level), -1).argmax(axis=1)
                grown = []
                for k, name in enumerate(level):
                    j, cut = divmod(int(best[k]), bins)
                    if gain[k, j, cut] <= total_g[k] ** 2 / (total_w[k] + l2) + 1e-9 or cut >= len(cuts[j]):
                        continue
                    feature[name], threshold[name], child[name] = j, float(cuts[j][cut]), len(feature)
                    for _ in range(2):
                        grown.append(len(feature))
                        feature.append(0), threshold.append(np.inf), child.append(len(feature) - 1), value.append(0.0)
                    here = np.flatnonzero(node == name)
                    node[here] = child[name] + (binned[here, j] > cut)
                if not grown:
                    break
                level = grown
            margin += np.asarray(value)[node]
    return BoostedTrees(
        np.array(roots, dtype=np.int64), np.array(feature, dtype=np.int64), np.array(threshold, dtype=float),
        np.array(child, dtype=np.int64), np.array(value, dtype=float), base, depth,
    )


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_ROWS) -> BoostedTrees:
    """Fits the classifier on at most ``max_rows`` labelled documents."""
    return fit_trees(*labelled_statistics(documents, labels, label, max_rows))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Probability (0 to 1) that a text has label 1; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [measure(data) for data in texts(batch)]
            yield pa.array(model.scores(np.array(rows, dtype=float)) if rows else [], type=pa.float64())

    return arrow_udf(run, "double")(text)


def with_quality(documents: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """Every document with its ``score`` and ``predicted`` (1 from 0.5 up).

    Columns of these names are replaced; repeated rows get equal scores."""
    scored = documents.withColumn("score", quality_score(model, F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
