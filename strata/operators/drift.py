"""Whether new values of a feature are still distributed as they were."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import with_running_totals

BINS = 10
LEAST_SHARE = 0.0001


def _features(df: DataFrame, features: Sequence[str], *keep: Column) -> DataFrame:
    """One row per row of ``df`` and feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*keep, F.inline(pairs))


def quantile_edges(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature the exact ``edges`` between ten bins of about as many
    baseline rows each: edge k is the lowest value with k tenths of all rows at
    or below it."""
    counts = _features(baseline, features).groupBy("feature", "value").agg(F.count("*").alias("n"))
    running = with_running_totals(counts, "feature", "value", ["n"])
    totals = running.groupBy("feature").agg(F.max("n_upto").alias("n_all"))
    reached = running.join(F.broadcast(totals), "feature")  # one row per feature
    edges = [F.min(F.when(F.col("n_upto") * BINS >= F.col("n_all") * k, F.col("value"))) for k in range(1, BINS)]
    return reached.groupBy("feature").agg(F.array(*edges).alias("edges"))


def _bin_shares(rows: DataFrame, edges: DataFrame, *groups: str) -> DataFrame:
    """Rows, mean and the share of rows in each bin, per group."""
    place = F.size(F.filter("edges", lambda e: e < F.col("value")))
    share = [F.greatest(F.count_if(F.col("bin") == b) / F.count("*"), F.lit(LEAST_SHARE)) for b in range(BINS)]
    binned = rows.join(F.broadcast(edges), "feature").withColumn("bin", place)
    return binned.groupBy(*groups).agg(F.count("*").alias("rows"), F.avg("value").alias("mean"), F.array(*share).alias("shares"))


def monthly_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str], event_ts: str = "event_ts") -> DataFrame:
    """Per month of ``current`` and feature: rows, mean, and the population
    stability index against ``baseline`` (0: as before; from about 0.25 on a
    model is usually retrained)."""
    edges = quantile_edges(baseline, features).checkpoint()
    month = F.date_trunc("month", event_ts).cast("date").alias("month")
    before = _bin_shares(_features(baseline, features), edges, "feature").select("feature", F.col("shares").alias("expected"))
    now = _bin_shares(_features(current, features, month), edges, "month", "feature")
    terms = F.zip_with("shares", "expected", lambda p, q: (p - q) * F.log(p / q))
    psi = F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)
    return now.join(F.broadcast(before), "feature").select("month", "feature", "rows", "mean", psi.alias("psi"))
