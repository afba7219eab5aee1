"""Encode a table's rows and changes as keyed JSON messages.

An event has an ``op``, a ``key`` struct, ``before`` and ``after`` images as structs of the table's
columns, an ``lsn`` and a ``committed_at`` timestamp. Snapshot events have a null ``lsn``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions.evaluation import with_column_no_pushdown
from rowtide.functions.json_values import encode_json_field
from rowtide.functions.times import moment, to_millis
from rowtide.model import CUSTOMER_COLUMNS
from rowtide.operators.changes import select_dml_changes
from rowtide.operators.timeline import number_rows

_WRITE_NULLS = {"ignoreNullFields": "false"}


def topic_name(prefix: str, table: str, schema: str = "public") -> str:
    return f"{prefix}.{schema}.{table}"


def snapshot_events(
    df: DataFrame, key: Sequence[str], snapshot_time: datetime
) -> DataFrame:
    """Build a snapshot read (``r``) event for each row."""
    return df.select(
        lit("r").alias("op"),
        struct(*key).alias("key"),
        when(lit(False), struct("*")).alias("before"),
        struct("*").alias("after"),
        lit(None).cast("long").alias("lsn"),
        moment(snapshot_time).alias("committed_at"),
    )


def change_events(row_changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build an event for each row change. A delete without an old row has only its key set."""
    # Deduplicating on all columns would normalize -0.0 to 0.0.
    changes = select_dml_changes(row_changes).dropDuplicates(["lsn", *key])
    has_before = "op = 'd' OR op = 'u' AND old_row IS NOT NULL"
    key_sql = ", ".join(f"`{name}`" for name in key)
    return changes.selectExpr(
        "op",
        f"struct({key_sql}) AS key",
        f"if({has_before}, struct({key_sql}, old_row.*), NULL) AS before",
        f"if(op = 'd', NULL, struct({key_sql}, after.*)) AS after",
        "lsn",
        "committed_at",
    )


def _nullable_struct(events: DataFrame, name: str) -> Column:
    struct_type: StructType = events.schema[name].dataType
    encoded_fields = (
        encode_json_field(col(name)[f.name], f.dataType).alias(f.name)
        for f in struct_type
    )
    return when(isnotnull(name), struct(*encoded_fields))


def to_messages(
    events: DataFrame,
    topic: str,
    partitions: int,
    next_offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Encode events as messages for a topic, with a tombstone after every delete.

    Messages are hash-partitioned by key. Within a partition, offsets are contiguous and in LSN
    order, starting from the partition's entry in ``next_offsets`` (default 0).
    """
    records = events.selectExpr(
        "*",
        f"pmod(hash(key), {partitions}) AS msg_partition",
        "explode(if(op = 'd', array(false, true), array(false))) AS is_tombstone",
    )
    order_by = ["lsn", "key", "is_tombstone"]
    numbered = number_rows(
        records, "place", key=["msg_partition"], order=order_by, start=0
    )

    # Envelopes are several times larger than events, so they are built after the shuffle.
    source = struct("lsn", to_millis(col("committed_at")).alias("ts_ms"))
    payload = struct(
        _nullable_struct(events, "before").alias("before"),
        _nullable_struct(events, "after").alias("after"),
        source.alias("source"),
        "op",
    )
    start_offsets = lit(
        [(next_offsets or {}).get(partition, 0) for partition in range(partitions)]
    )
    return numbered.select(
        (col("place") + get(start_offsets, "msg_partition")).alias("msg_offset"),
        lit(topic).alias("topic"),
        "msg_partition",
        _envelope(_nullable_struct(events, "key")).alias("msg_key"),
        when(~col("is_tombstone"), _envelope(payload)).alias("msg_value"),
        col("committed_at").alias("msg_time"),
        lit(0).alias("msg_time_type"),
    )


def _envelope(payload: Column) -> Column:
    return to_json(struct(payload.alias("payload")), _WRITE_NULLS).cast("binary")


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Decode published customer messages, keeping before and after fields in wire format.

    ``id`` comes from the message key, and ``seq`` numbers each id's messages in offset order.
    """
    image_schema = "struct<id bigint, name string, date_of_joining int, updated_at bigint, address string>"
    envelope_schema = (
        f"payload struct<op string, before {image_schema}, after {image_schema}>"
    )
    aliases = {"date_of_joining": "days", "updated_at": "micros"}
    field_exprs = (
        f"value.payload.{image}.{name} AS {image}_{aliases.get(name, name)}"
        for image in ("before", "after")
        for name in CUSTOMER_COLUMNS
    )
    key = from_json(col("msg_key").cast("string"), "payload struct<id bigint>")
    value = from_json(col("msg_value").cast("string"), envelope_schema)
    parsed = with_column_no_pushdown(messages, "value", value)
    parsed = parsed.select("topic", "msg_offset", key.payload.id.alias("id"), "value")
    numbered = number_rows(parsed, "seq", key=["id"], order=["msg_offset"])
    return numbered.selectExpr("topic", "id", "seq", "value.payload.op", *field_exprs)
