"""Column names and constants of the card-transaction data model."""

from __future__ import annotations

import datetime as _dt

# Columns of a landed transaction row, in landing order (bronze adds lineage).
TXN_COLUMNS = (
    "id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat",
    "merch_long", "is_fraud", "event_ts", "device_type",
)
LINEAGE_COLUMNS = ("ingestion_ts", "source_file")
BRONZE_COLUMNS = TXN_COLUMNS + LINEAGE_COLUMNS
SILVER_COLUMNS = BRONZE_COLUMNS + ("silver_ingestion_ts",)

# Types of the landed columns, used when reading landing files.
TXN_DDL = (
    "id bigint, trans_date_trans_time string, cc_num bigint, merchant string, "
    "category string, amt double, first string, last string, gender string, "
    "street string, city string, state string, zip bigint, lat double, "
    "long double, city_pop bigint, job string, dob string, trans_num string, "
    "unix_time bigint, merch_lat double, merch_long double, is_fraud int, "
    "event_ts timestamp, device_type string"
)

# The exported index column of the landing CSV, renamed to id on ingestion.
LANDING_INDEX_COLUMN = "Unnamed: 0"

# A row is refinable only when these are present.
REQUIRED_COLUMNS = ("id", "merchant", "category", "trans_num")

BUSINESS_KEY = "trans_num"
EVENT_TS = "event_ts"
INGESTION_TS = "ingestion_ts"
SOURCE_FILE = "source_file"
SILVER_TS = "silver_ingestion_ts"
GOLD_TS = "gold_ingestion_ts"
LABEL = "is_fraud"
AMOUNT = "amt"

# Model features in the order the network expects them.
FEATURES = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long")
# Features replaced by ln(1 + x) before scaling.
LOG_FEATURES = ("amt", "city_pop")

# The mark used when a pipeline has never run.
EPOCH_MARK = _dt.datetime(1900, 1, 1, tzinfo=_dt.timezone.utc)

# Default seed of the fault injectors.
DEFAULT_SEED = 42
