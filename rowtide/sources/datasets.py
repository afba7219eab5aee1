"""Loaders for input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import (
    CUSTOMER_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    ROW_CHANGE_SCHEMA,
    SNAPSHOT_CHUNK_SCHEMA,
    SNAPSHOT_ROW_SCHEMA,
    VALUE_COLUMNS_DDL,
)
from rowtide.session import repartition_if_small

SCHEMAS = {
    "change_messages": MESSAGE_SCHEMA,
    "transaction_messages": MESSAGE_SCHEMA,
    "lake_customers": CUSTOMER_SCHEMA,
    "source_customers": CUSTOMER_SCHEMA,
    "customer_dumps": f"id bigint, dump_date date, {VALUE_COLUMNS_DDL}",
    "customer_intake": f"line_no bigint, {VALUE_COLUMNS_DDL}",
    "row_changes": ROW_CHANGE_SCHEMA,
    "update_requests": """request_id bigint, issued_at timestamp_ntz, id_from bigint, id_to bigint,
        set_columns array<string>, new_name string, new_date_of_joining date,
        new_updated_at timestamp_ntz, new_address string""",
    "saved_offsets": """group_id string, topic string, msg_partition int, next_offset bigint,
        saved_at timestamp_ntz""",
    "snapshot_chunks": SNAPSHOT_CHUNK_SCHEMA,
    "snapshot_rows": SNAPSHOT_ROW_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, using its schema from `SCHEMAS` if one is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, repartitioning it if small so that parsing uses all cores."""
    messages_df = load(spark, data_dir, "change_messages")
    return repartition_if_small(messages_df, messages_df.count(), POSITION_KEY)
