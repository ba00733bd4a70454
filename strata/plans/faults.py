"""Fault-injection jobs: dirty copies of the refined layer for testing the
cleaning rules at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import faults
from strata.plans.common import load, prepare


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return faults.with_rid(load(spark, folder, "txn_silver"))


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Five rounds of 10,000 exact copies."""
    return faults.inject_duplicates(_silver(spark, folder))


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of a fifth of rows with merchant and category NULL."""
    return faults.inject_nulls(_silver(spark, folder))


def inject_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty identical copies of 2% of rows."""
    return faults.inject_skew(_silver(spark, folder))


def inject_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten copies of a tenth of rows with the amount times fifty."""
    return faults.inject_conflicts(_silver(spark, folder))


def inject_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of a tenth of rows moved one to three days earlier."""
    return faults.inject_late_events(_silver(spark, folder))


def corrupt_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """All five defects in order, each drawing from the previous output."""
    return faults.corrupt(_silver(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs return. ``h(tag)`` is the first eight hex digits of
# md5('42:<tag>:<rid>') read as an unsigned integer.
# ---------------------------------------------------------------------------
def _h(tag_sql: str, rid: str = "rid") -> str:
    return f"('0x' || substr(md5('42:' || {tag_sql} || ':' || {rid}), 1, 8))::BIGINT"


SILVER_WITH_RID_SQL = "SELECT *, CAST(id AS VARCHAR) AS rid FROM txn_silver"

INJECT_NULLS_SQL = f"""
WITH s AS ({SILVER_WITH_RID_SQL})
SELECT * FROM s
UNION ALL
SELECT * REPLACE (NULL::VARCHAR AS merchant, NULL::VARCHAR AS category, rid || '/n' AS rid)
FROM s WHERE {_h("'null'")} < {int(0.2 * 2**32)}
"""

INJECT_SKEW_SQL = f"""
WITH s AS ({SILVER_WITH_RID_SQL})
SELECT * FROM s
UNION ALL
SELECT s.* REPLACE (s.rid || '/s' || k AS rid)
FROM s, range(50) r(k) WHERE {_h("'skew'", "s.rid")} < {int(0.02 * 2**32)}
"""

INJECT_CONFLICTS_SQL = f"""
WITH s AS ({SILVER_WITH_RID_SQL})
SELECT * FROM s
UNION ALL
SELECT s.* REPLACE (s.amt * 50 AS amt, s.rid || '/c' || k AS rid)
FROM s, range(10) r(k) WHERE {_h("'conflict'", "s.rid")} < {int(0.1 * 2**32)}
"""

INJECT_LATE_EVENTS_SQL = f"""
WITH s AS ({SILVER_WITH_RID_SQL})
SELECT * FROM s
UNION ALL
SELECT * REPLACE (event_ts - to_days((1 + {_h("'days'")} % 3)::INTEGER) AS event_ts, rid || '/l' AS rid)
FROM s WHERE {_h("'late'")} < {int(0.1 * 2**32)}
"""

INJECT_DUPLICATES_SQL = f"""
WITH s AS ({SILVER_WITH_RID_SQL}),
     ranked AS (SELECT s.*, i, row_number() OVER (PARTITION BY i ORDER BY {_h("'dup' || i", "s.rid")}, s.rid) AS rn
                FROM s, range(5) r(i))
SELECT * FROM s
UNION ALL
SELECT * EXCLUDE (i, rn) REPLACE (rid || '/d' || i AS rid) FROM ranked WHERE rn <= 10000
"""
