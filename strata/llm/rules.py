"""Quality rules: a learned, readable decision list over text statistics.

Sequential covering: grow one conjunction of thresholds that singles out
documents labelled bad, prune it on rows kept apart, set aside what it covers,
and go on until no further rule is precise enough. The list is emitted as one
ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import MAX_ROWS, labelled_statistics
from strata.llm.statistics import COUNTS, MEASURES


@dataclass(frozen=True)
class Condition:
    """``statistic`` above (or at most) ``threshold``."""

    statistic: str
    above: bool
    threshold: float

    def column(self, source: Column) -> Column:
        value = source[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covered(rows: np.ndarray, names: Sequence[str], rule: Rule) -> np.ndarray:
    hit = np.ones(len(rows), dtype=bool)
    for c in rule:
        values = rows[:, names.index(c.statistic)]
        hit &= values > c.threshold if c.above else values <= c.threshold
    return hit


def _grow(rows: np.ndarray, bad: np.ndarray, names: Sequence[str], cuts: int, longest: int) -> Rule:
    """Adds the condition with the best information gain until the rule
    covers no good document or has ``longest`` conditions."""
    rule: Rule = ()
    inside = np.ones(len(rows), dtype=bool)
    while len(rule) < longest and (inside & ~bad).any():
        now, labels = rows[inside], bad[inside]
        before = np.log2(labels.mean())
        best: tuple[float, Condition] | None = None
        for j, name in enumerate(names):
            for cut in np.unique(np.quantile(now[:, j], np.linspace(0, 1, cuts + 2)[:-1], method="lower")):
                over = now[:, j] > cut
                for above, hit in ((True, over), (False, ~over)):
                    kept = (hit & labels).sum()
                    if kept:
                        gain = kept * (np.log2(kept / hit.sum()) - before)
                        if best is None or gain > best[0] + 1e-9:
                            best = gain, Condition(name, above, float(cut))
        if best is None or best[0] <= 1e-9:
            break
        chosen = best[1]
        values = now[:, names.index(chosen.statistic)]
        halfway = (chosen.threshold + values[values > chosen.threshold].min(initial=np.inf)) / 2
        if np.isfinite(halfway):  # midway between the rows on both sides, so that unseen texts fall right
            chosen = Condition(chosen.statistic, chosen.above, float(halfway))
        rule += (chosen,)
        inside &= _covered(rows, names, rule[-1:])
    return rule


def _worth(rows: np.ndarray, bad: np.ndarray, names: Sequence[str], rule: Rule) -> float:
    hit = _covered(rows, names, rule)
    good_hits = (hit & ~bad).sum()
    return ((hit & bad).sum() - good_hits) / max(hit.sum(), 1)


def learn_rules(
    rows: np.ndarray, labels: np.ndarray, names: Sequence[str] = COUNTS + MEASURES,
    min_precision: float = 0.95, min_support: int = 5, cuts: int = 24, longest: int = 4, most: int = 24,
) -> list[Rule]:
    """Rules for label 0, most useful first. Every third row only prunes.

    Without rows of both labels the list is empty and rejects nothing."""
    names = list(names)
    prune = np.arange(len(rows)) % 3 == 2
    left, bad = np.ones(len(rows), dtype=bool), labels == 0
    rules: list[Rule] = []
    while len(rules) < most:
        grow, check = left & ~prune, left & prune
        if (grow & bad).sum() < min_support or not (grow & ~bad).any():
            break
        rule = _grow(rows[grow], bad[grow], names, cuts, longest)
        options = [rule[:k] for k in range(len(rule), 0, -1)]
        if not options:
            break
        rule = max(options, key=lambda r: _worth(rows[check], bad[check], names, r))
        hit = _covered(rows, names, rule) & left
        if (hit & bad).sum() < min_support or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_ROWS) -> list[Rule]:
    """Learns the list from at most ``max_rows`` labelled documents."""
    return learn_rules(*labelled_statistics(documents, labels, label, max_rows))


def first_match(rules: Sequence[Rule], source: Column) -> Column:
    """Number (from 1) of the first rule that rejects a document, else null.
    ``source`` is a struct from ``statistics``."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(source)
        out = F.when(test, F.lit(number)).otherwise(out)
    return out
