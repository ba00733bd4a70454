"""Streaming ingestion of landed files into bronze.

New files under the landing folder are read once each (the file source
records processed files in its checkpoint), tagged with lineage and
written per micro-batch. A stop and restart from the checkpoint neither
skips nor repeats files. Columns go by name, as in a batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.session import ship_library
from strata.sources.files import with_precise_times
from strata.sources.landing import read_files, stored_list, with_lineage
from strata.streaming.sinks import batch_limit, read_batches, write_batch

_FILE = "path string, modificationTime timestamp, length long, content binary"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The new files of a landing folder as a stream: path and modification
    time. Their contents are not read here. Micro-batches are cut by size, or by
    a number of files if one is given."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE)
        .options(**batch_limit(max_files_per_trigger, 1 << 30))
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime")
    )


def start_bronze_ingest(
    spark: SparkSession,
    landing_folder: str,
    root: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingestion stream. ``available_now`` processes what has
    landed and stops (scheduled runs); otherwise it polls every
    ``processing_time``."""
    ship_library(spark)
    stream = landing_stream(spark, landing_folder, max_files_per_trigger)

    def commit(batch: DataFrame, batch_id: int) -> None:
        files = stored_list(with_precise_times(batch, root))
        paths = [r["path"] for r in files.select("path").collect()]
        write_batch(with_lineage(read_files(spark, fmt, paths, schema), files, len(paths)), sink, batch_id)

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_bronze_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The bronze rows written by the stream (without the batch folder id)."""
    return read_batches(spark, sink).drop("batch_id")
