"""Shared plumbing of the jobs: table loading and per-run lakes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import configure, scratch_dir, ship_library
from strata.sources.tables import Lake


def prepare(spark: SparkSession) -> SparkSession:
    """Jobs work in UTC (calendar days and file times are UTC) and need the
    package on the Python workers."""
    ship_library(spark)
    return configure(spark)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_time() -> dt.datetime:
    """The audit time of a run: one fixed value for all its rows."""
    return dt.datetime.now(dt.timezone.utc)


def staged_lake(spark: SparkSession, folder: str, tables: dict[str, str], label: str) -> Lake:
    """A lake for one run whose named tables start as the given files.

    ``tables`` maps a table name (``catalog.schema.table``) to a table file
    under ``folder``. The files are attached, not copied; writes go to new
    folders under the shared scratch root, so the inputs are never changed.
    """
    root = scratch_dir(spark, label)
    lake = Lake(spark, root, namespace=f"{label}_{uuid.uuid4().hex[:8]}")
    for name, file_name in tables.items():
        lake.attach(name, f"{folder.rstrip('/')}/{file_name}.parquet")
    return lake
