"""Streaming first-seen deduplication of transaction keys.

Two streaming queries share the source:

* ``dropDuplicates`` on the key keeps every key in the state store forever
  (no watermark), so only the first arrival of a key is passed on to the
  sink;
* a keyed streaming aggregate keeps, per key, the earliest landing time and
  the number of rows seen; in update mode each micro-batch emits the new
  totals of the keys it touched, logged per batch.

The current per-key totals are the newest logged row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.streaming.sinks import read_batches, write_batch


def start_first_seen(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    key: str = "trans_num",
    available_now: bool = True,
    forget_after: str | None = None,
    arrival: str = "ingestion_ts",
) -> StreamingQuery:
    """Pass on the first arrival of each (non-NULL) key.

    Keys are remembered forever. With ``forget_after`` (such as ``"30 days"``)
    a key leaves the state once the stream's ``arrival`` times are that far past
    it, which bounds the state; a copy that comes later still passes again.
    """
    keyed = stream.filter(F.col(key).isNotNull())
    if forget_after:
        firsts = keyed.withWatermark(arrival, forget_after).dropDuplicatesWithinWatermark([key])
    else:
        firsts = keyed.dropDuplicates([key])

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = firsts.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_key_totals(
    stream: DataFrame,
    log: str,
    checkpoint: str,
    key: str = "trans_num",
    arrival: str = "ingestion_ts",
    available_now: bool = True,
) -> StreamingQuery:
    """Per key: earliest arrival time and rows seen, updated per batch."""
    totals = (
        stream.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(arrival).alias(f"first_{arrival}"), F.count(F.lit(1)).alias("rows_seen"))
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, log: str, key: str = "trans_num") -> DataFrame:
    """The newest logged totals of each key."""
    rows = read_batches(spark, log)
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


def passed_rows(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).drop("batch_id")
