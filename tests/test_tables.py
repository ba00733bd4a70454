"""Table store and CSV export on rows built in the test."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from strata.sources.tables import Lake


@pytest.fixture()
def lake(spark, workdir):
    return Lake(spark, workdir, namespace=f"t{uuid.uuid4().hex[:8]}")


def test_failed_replace_leaves_old_table(spark, lake):
    lake.replace("a.b.t", spark.createDataFrame([(1, 0)], "x int, y int"))
    bad = spark.createDataFrame([(1, 0)], "x int, y int").select(
        (F.col("x") / F.col("y")).cast("int").alias("x"), "y"
    )
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        lake.replace("a.b.t", bad)
    assert [tuple(r) for r in lake.read("a.b.t").collect()] == [(1, 0)]


def test_append_widens_and_older_rows_read_null(spark, lake):
    lake.append("a.b.t", spark.createDataFrame([(1,)], "x long"))
    lake.append("a.b.t", spark.createDataFrame([("n", 2)], "device_type string, x long"))
    rows = sorted((r["x"], r["device_type"]) for r in lake.read("a.b.t").collect())
    assert rows == [(1, None), (2, "n")]
    assert lake.read("a.b.t").columns == ["x", "device_type"]


def test_append_to_a_table_attached_from_one_file(spark, lake, workdir):
    path = f"{workdir}/one.parquet"
    spark.createDataFrame([(1,)], "x long").coalesce(1).write.parquet(path)
    lake.attach("a.b.f", path)
    lake.append("a.b.f", spark.createDataFrame([(2, "n")], "x long, device_type string"))
    lake.append("a.b.f", spark.createDataFrame([(3, None)], "x long, device_type string"))
    rows = sorted((r["x"], r["device_type"]) for r in lake.read("a.b.f").collect())
    assert rows == [(1, None), (2, "n"), (3, None)]
