"""Loads of landing folders: columns by header, types from values, and files
that land while a load is running. The files are made up for the tests."""

import os
import re
import uuid

import pytest
from strata.sources.tables import Lake
from strata.streaming.bronze import read_bronze_sink, start_bronze_ingest
SCHEMA = "id long, a string, b double, c string"


@pytest.fixture()
def lake(spark, workdir):
    return Lake(spark, f"{workdir}/lake", namespace=f"l{uuid.uuid4().hex[:8]}")


def land(workdir, **files):
    os.makedirs(f"{workdir}/in/feed", exist_ok=True)
    for name, text in files.items():
        with open(f"{workdir}/in/feed/{name}.csv", "w") as f:
            f.write(text)


def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


ROWS = [(1, "x", 1.5, "y"), (2, None, 2.5, ""), (3, "two\nlines", None, " z "), (4, None, None, "only c")]


def differing_files(workdir):
    land(workdir, first='Unnamed: 0,a,b,c\n1,x,1.5,y\n', no_a='Unnamed: 0,b,c\n2,2.5,""\n',
         moved='c,Unnamed: 0,"a"\n" z ",3,"two\nlines"\n', few='c,Unnamed: 0\nonly c,4\n', header_only="a,b\n", empty="")


def test_stream_reads_columns_by_header_too(spark, workdir):
    differing_files(workdir)
    start_bronze_ingest(spark, f"{workdir}/in/feed", f"{workdir}/in", schema(spark), f"{workdir}/sink", f"{workdir}/ckpt").awaitTermination()
    rows = read_bronze_sink(spark, f"{workdir}/sink")
    assert sorted(tuple(r) for r in rows.select("id", "a", "b", "c").collect()) == ROWS
    assert {r.source_file for r in rows.select("source_file").collect()} == {f"/feed/{n}.csv" for n in ("first", "no_a", "moved", "few")}


VALUES = {
    "int": ["0", "-5", "2147483647", None],
    "bigint": ["7", "-2147483649", "9000000000001000304"],
    "double": ["1", "1.50", "-0.0", "NaN", "Inf", "2.5E-7", "0.30000000000000004"],
    "date": ["2025-01-31", " 2024-02-29 "],
    "timestamp": ["2025-01-31 10:00:00", "2025-01-31T10:00:00.123456 "],
    "string": ["2025-01-31 10:00:00", "not available"],
    "zip": ["123", "01234"],
    "long_number": ["12345678901234567890123"],
    "no_day": ["2025-02-30"],
    "blank": ["1", ""],
    "padded": ["1", " 2"],
    "nothing": [None],
}
