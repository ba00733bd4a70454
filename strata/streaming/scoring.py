"""Scores each transaction once, when it first lands.

A keyed streaming aggregate remembers the row of a key's first landing: the
smallest row in the order of landing time, newest event, and then all model
features. Later landings never change it, so a micro-batch has to score only
the keys whose first landing lies after everything scored before. That needs
landing times that grow from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.exprs import all_present
from strata.operators.mlp import FraudModel, score
from strata.schema import AMOUNT, BUSINESS_KEY, EVENT_TS, FEATURES, INGESTION_TS, LABEL, REQUIRED_COLUMNS
from strata.streaming.sinks import latest_version, read_batches, write_batch


def _first_landing(label: str = "first"):
    """The row to score, as a struct whose smallest value is wanted. A flag
    before each field puts NULL last, where structs would put it first."""
    ties = (AMOUNT, "merchant", "category", LABEL, *[f for f in FEATURES if f != AMOUNT])
    fields = [F.col(INGESTION_TS), F.col(EVENT_TS).isNull().alias("no_event"), (-F.unix_micros(EVENT_TS)).alias("event")]
    for name in ties:
        fields += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.min(F.struct(*fields)).alias(label)


def start_scoring(
    stream: DataFrame,
    model: FraudModel,
    sink: str,
    marks: str,
    checkpoint: str,
    key: str = BUSINESS_KEY,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a score per new key to ``sink``. Rows that lack a required field
    do not count. ``marks`` keeps, per micro-batch, the latest landing time
    scored so far; a replayed micro-batch starts from the mark before it."""
    firsts = stream.filter(all_present([*REQUIRED_COLUMNS, key])).groupBy(key).agg(_first_landing())

    def commit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest_version(spark, marks, before=batch_id)
        mark = before.select("mark").first()[0] if before is not None else None
        rows = batch.select(key, "first.*").withColumn(EVENT_TS, F.timestamp_micros(-F.col("event")))
        if mark is not None:
            rows = rows.filter(F.unix_micros(INGESTION_TS) > mark)
        scored = score(rows, model).select(key, INGESTION_TS, EVENT_TS, AMOUNT, "logit", "fraud_probability")
        write_batch(scored, sink, batch_id)
        written = read_batches(spark, sink).filter(F.col("batch_id") == batch_id)
        latest = written.agg(F.max(F.unix_micros(INGESTION_TS)).alias("mark"))
        write_batch(latest.select(F.coalesce("mark", F.lit(mark).cast("long")).alias("mark")), marks, batch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scores(spark: SparkSession, sink: str) -> DataFrame:
    """All scores so far, one row per key."""
    return read_batches(spark, sink).drop("batch_id")
