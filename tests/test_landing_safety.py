"""Landing files of any name, overwriting loads, line breaks, clocks outside
UTC, damaged stream totals and repeated metric specs."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from strata.plans import configs


def land(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, rows in files.items():
        with open(f"{folder}/{name.replace('__', '.')}", "w") as f:
            f.write("Unnamed: 0,trans_num\n" + "".join(f"{i},t{i}\n" for i in rows))


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def driver_clock(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_repeated_metric_specs_stay_single_rows(spark):
    specs = spark.createDataFrame([("['a']", "{'n': 'count(*)'}")] * 2 + [("oops", "{")], "g string, m string")
    typed = specs.select(configs.parsed_spec(F.col("g"), F.col("m")).alias("s")).select("s.*").collect()
    assert [r.group_by for r in typed].count(["a"]) == 2 and len(typed) == 3
