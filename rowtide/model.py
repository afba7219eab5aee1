"""Schemas and table specs for CDC messages and the source and target customers tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowtide.tables.spec import TableSpec, by_day, by_range, by_value

COMMIT_INTERVAL_SECONDS = 120
MESSAGES_PER_COMMIT = 20_000_000

# Columns that identify a message's position in the log. Sorting by them gives log order.
LOG_PARTITION_KEY = ("topic", "msg_partition")
POSITION_KEY = (*LOG_PARTITION_KEY, "msg_offset")

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_time", TimestampNTZType()),
        StructField("msg_time_type", IntegerType()),
    ]
)

# Duplicates of a message share its timestamp, so msg_time can safely be part of the key, where it
# identifies the day partition.
MESSAGE_ARCHIVE_SPEC = TableSpec(
    MESSAGE_SCHEMA,
    key=(*POSITION_KEY, "msg_time"),
    partitioning=[by_value("topic"), by_day("msg_time")],
)

QUARANTINE_SPEC = TableSpec(MESSAGE_SCHEMA, key=POSITION_KEY).with_columns(
    StructField("reason", StringType())
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("date_of_joining", DateType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("address", StringType()),
    ]
)
CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.fieldNames())
VALUES = CUSTOMER_COLUMNS[1:]
MAX_NAME_LENGTH = 100
VALUE_COLUMNS_DDL = (
    "name string, date_of_joining date, updated_at timestamp_ntz, address string"
)
ROW_CHANGE_SCHEMA = f"""lsn bigint, tx_id bigint, committed_at timestamp_ntz, op string, id bigint,
    prior_id bigint, old_row struct<{VALUE_COLUMNS_DDL}>, new_row struct<{VALUE_COLUMNS_DDL}>"""

# Placeholder that the CDC connector sends for a large value that did not change.
UNAVAILABLE_PLACEHOLDER = "__unavailable_value"

SOURCE_SPEC = TableSpec(CUSTOMER_SCHEMA, key=["id"], partitioning=[by_range("id")])

# Snapshot chunks (id ranges, with the LSN before and after each read) and the rows they contain.
SNAPSHOT_CHUNK_SCHEMA = (
    "chunk_id bigint, id_from bigint, id_to bigint, low_lsn bigint, high_lsn bigint"
)
SNAPSHOT_ROW_SCHEMA = f"id bigint, chunk_id bigint, {VALUE_COLUMNS_DDL}"

# The target stores one row per customer version (id, updated_at). All columns are non-nullable.
TARGET_TABLE_NAME = "default_database.customers"
VERSION_KEY = ("id", "updated_at")
TARGET = TableSpec(
    StructType(
        [StructField(c.name, c.dataType, nullable=False) for c in CUSTOMER_SCHEMA]
    ),
    key=VERSION_KEY,
    partitioning=[by_day("updated_at")],
    properties={"format-version": "2", "write.upsert.enabled": "true"},
)
