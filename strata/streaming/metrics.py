"""Continuously maintained fraud metrics over deduplicated valid bronze rows.

A key's winning row can change as copies arrive, moving the key from one
(merchant, category) group to another. A keyed streaming aggregate keeps the
current winner of every key in Spark's state store: the smallest row in the
winner order. Each micro-batch groups all current winners anew and writes the
result as its own version, so nothing has to be taken back from a group, sums
never drift, and a replayed micro-batch rewrites the same version.

A micro-batch passes once over the stored winners (six narrow columns per key),
whatever the number of rows behind them. Streams of many small micro-batches
over a large state should therefore be given more files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.metrics import fraud_metrics
from strata.operators.quality import require_not_null
from strata.schema import REQUIRED_COLUMNS
from strata.streaming.sinks import latest_version, write_batch


def current_winners(stream: DataFrame, key: str = "trans_num") -> DataFrame:
    """The winning row of each key so far: newest event, then smallest amount,
    merchant, category and label. A flag before each column that may be NULL
    puts NULL last, where structs would put it first."""
    valid = require_not_null(stream, [*REQUIRED_COLUMNS, key])
    ranked = F.struct(
        F.col("event_ts").isNull().alias("no_event"), (-F.unix_micros("event_ts")).alias("event"),
        F.col("amt").isNull().alias("no_amt"), "amt", "merchant", "category",
        F.col("is_fraud").isNull().alias("no_is_fraud"), "is_fraud",
    )
    return valid.groupBy(key).agg(F.min(ranked).alias("winner"))


def start_fraud_metrics(stream: DataFrame, results: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; each micro-batch rewrites the result table."""

    def commit(winners: DataFrame, batch_id: int) -> None:
        write_batch(fraud_metrics(winners.select("winner.*")), results, batch_id)

    writer = current_winners(stream).writeStream.outputMode("complete").foreachBatch(commit)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, results: str) -> DataFrame:
    """The metrics as of the last micro-batch."""
    found = latest_version(spark, results)
    if found is None:
        raise ValueError("the stream has not committed a batch yet")
    return found
