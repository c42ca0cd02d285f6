"""Schemas of the pipeline's tables.

Raw layer: ``feed_rows`` (landed feed lines, all text but the shop numbers),
``feed_files`` (arrival log), ``raw_customer_rows`` and ``raw_sale_rows``.
Curated layer: ``customer_dim`` and ``sale_history`` (type-2 versions).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FEED_ROWS = _schema(
    ("feed_file", StringType()),
    ("line_no", LongType()),
    ("customer_ref", LongType()),
    ("sale_ref", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("sale_date", StringType()),
    ("amount", StringType()),
    ("status", StringType()),
)

FEED_FILES = _schema(
    ("file_name", StringType()),
    ("received_at", TimestampNTZType()),
    ("encoding", StringType()),
)

RAW_CUSTOMERS = _schema(
    ("raw_customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("flag_valid", BooleanType()),
)

RAW_SALES = _schema(
    ("raw_sale_id", LongType()),
    ("raw_customer_id", LongType()),
    ("sale_ref", LongType()),
    ("sale_date", DateType()),
    ("amount", AMOUNT),
    ("status", StringType()),
    ("flag_valid", BooleanType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("state", StringType()),
)

SALE_HISTORY = _schema(
    ("sale_id", LongType()),
    ("customer_id", LongType()),
    ("sale_date", DateType()),
    ("amount", AMOUNT),
    ("status", StringType()),
    ("sale_key", StringType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("is_current", BooleanType()),
)

# Feed files that a weekly run has staged, so that no later run takes them again.
TAKEN_FILES = _schema(
    ("file_name", StringType()),
    ("run_date", DateType()),
)

TABLE_SCHEMAS = {
    "feed_rows": FEED_ROWS,
    "feed_files": FEED_FILES,
    "raw_customer_rows": RAW_CUSTOMERS,
    "raw_sale_rows": RAW_SALES,
    "customer_dim": CUSTOMERS,
    "sale_history": SALE_HISTORY,
    "taken_files": TAKEN_FILES,
}

HISTORY_COLUMNS = [f.name for f in SALE_HISTORY.fields]
RAW_CUSTOMER_COLUMNS = [f.name for f in RAW_CUSTOMERS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
