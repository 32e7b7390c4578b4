"""Declared schemas of the warehouse tables and the default sales feed.

Schemas are fixed and never inferred: every input stays text until the
validation rules have run, and every output table has one declared
``StructType`` so that an empty table reads the same as a full one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Default sales feed: file-name pattern and the exact header its files carry.
SALES_PATTERN = r"^sales_day_\d+\.csv$"
SALES_HEADER = "transaction_id,timestamp,store_id,sku,sku_name,quantity,price"
SALES_DESCRIPTION = "Daily point-of-sale export"

# Day N of the sales feed is BASE_DATE plus N-1 days.
BASE_DATE = _dt.date(2026, 1, 1)
# File names that carry a day number, and the capture group holding it.
FILE_DAY_PATTERN = r"^sales_day_(\d+)\.csv$"

# Money: unit prices as stored, and revenue sums (sum of price x quantity).
PRICE_TYPE = T.DecimalType(10, 2)
REVENUE_TYPE = T.DecimalType(31, 2)

# Ledger statuses.
PROCESSING = "PROCESSING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Validation reasons, in the order the rules are applied (the width rule,
# whose text carries the counts, comes before all of them).
NULL_TRANSACTION_ID = "NULL_TRANSACTION_ID"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
SKU_TOO_LONG = "SKU_TOO_LONG"
NULL_SKU_NAME = "NULL_SKU_NAME"
INVALID_QUANTITY = "INVALID_QUANTITY"
INVALID_PRICE = "INVALID_PRICE"
MAX_SKU_LENGTH = 50

# Longest error text kept in the ledger.
MAX_ERROR_LENGTH = 300


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_REGISTRY = _struct(
    ("pattern", T.StringType()),
    ("expected_cols", T.StringType()),
    ("description", T.StringType()),
)

FEED_FILES = _struct(
    ("file_path", T.StringType()),
    ("file_name", T.StringType()),
    ("file_size", T.LongType()),
    ("modified_at", T.TimestampType()),
)

FEED_LINES = _struct(
    ("file_path", T.StringType()),
    ("line_no", T.IntegerType()),
    ("raw_line", T.StringType()),
)

# Every delivery of files that are kept in all their versions, and their lines as bytes.
FILE_ARCHIVE = _struct(
    ("archive_path", T.StringType()),
    ("file_path", T.StringType()),
    ("file_size", T.LongType()),
    ("delivered_at", T.TimestampType()),
)

ARCHIVE_LINES = _struct(
    ("archive_path", T.StringType()),
    ("line_no", T.IntegerType()),
    ("raw_line", T.BinaryType()),
)

LOAD_RUNS = _struct(
    ("started_at", T.TimestampType()),
    ("finished_at", T.TimestampType()),
)

FILE_LEDGER = _struct(
    ("file_path", T.StringType()),
    ("file_name", T.StringType()),
    ("file_size", T.LongType()),
    ("row_count", T.LongType()),
    ("status", T.StringType()),
    ("error_message", T.StringType()),
    ("started_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
)

STAGED_LINES = _struct(
    ("source_file", T.StringType()),
    ("line_no", T.IntegerType()),
    ("raw_line", T.StringType()),
)

SALES_FACT = _struct(
    ("transaction_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("business_date", T.DateType()),
    ("store_id", T.StringType()),
    ("sku", T.StringType()),
    ("sku_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", PRICE_TYPE),
    ("processed_at", T.TimestampType()),
    ("source_file", T.StringType()),
)

# A warehouse's finished runs with the days of the fact table that each changed and wrote whole, the removed
# sales that readers of the other days skip, and the rows it changed.
COMMITS = _struct(
    ("fact_version", T.LongType()),
    ("committed_at", T.TimestampType()),
    ("days", T.ArrayType(T.DateType())),
    ("whole", T.ArrayType(T.DateType())),
    ("removed", T.LongType()),
    ("batch_id", T.IntegerType()),
)

WITHDRAWN = _struct(("source_file", T.StringType()), ("batch_id", T.IntegerType()))

FACT_CHANGES = T.StructType([*SALES_FACT.fields, *_struct(("change", T.StringType()), ("batch_id", T.IntegerType())).fields])

QUARANTINE = _struct(
    ("source_file", T.StringType()),
    ("line_no", T.IntegerType()),
    ("raw_data", T.StringType()),
    ("error_reason", T.StringType()),
    ("quarantined_at", T.TimestampType()),
)

RUN_COUNTS = _struct(
    ("source_file", T.StringType()),
    ("raw_count", T.LongType()),
    ("valid_count", T.LongType()),
    ("error_count", T.LongType()),
    ("duplicate_count", T.LongType()),
    ("late_record_count", T.LongType()),
    ("run_at", T.TimestampType()),
)

# The six warehouse tables, in setup order.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "feed_registry": FEED_REGISTRY,
    "file_ledger": FILE_LEDGER,
    "staged_lines": STAGED_LINES,
    "sales_fact": SALES_FACT,
    "quarantine_log": QUARANTINE,
    "run_counts": RUN_COUNTS,
}

FACT_COLUMNS = [f.name for f in SALES_FACT.fields]
# Fact columns without the processing clock.
FACT_DATA_COLUMNS = [c for c in FACT_COLUMNS if c != "processed_at"]
