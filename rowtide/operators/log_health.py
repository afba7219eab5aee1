"""Message log health reports covering offsets, consumers and envelope contents.

A message is identified by its position (topic, partition, offset), so duplicate rows count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    struct,
    transform_values,
)
from pyspark.sql.types import StructType

from rowtide.functions.evaluation import with_column_no_pushdown, apply_without_codegen
from rowtide.functions.json_values import (
    STRICT_DECODER,
    get_decode_error,
    json_type,
    member,
    members,
)
from rowtide.functions.times import moment
from rowtide.model import CUSTOMER_SCHEMA, LOG_PARTITION_KEY, POSITION_KEY, VERSION_KEY
from rowtide.operators import envelopes
from rowtide.operators.envelopes import IMAGE_COLUMN, OP_COLUMN, REASON_COLUMN
from rowtide.operators.keyed import broadcast_if_small, latest_per_key
from rowtide.operators.offsets import collect_max_offsets
from rowtide.operators.timeline import Timeline, highest
from rowtide.tables.commits import Offsets
from rowtide.workspace import materialize


def _build_offset_bitmaps(
    messages: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pack each group's offsets into 64-bit bitmaps (``bits``), where bit 0 is offset ``base``.

    This deduplicates rows within each task and shuffles one row per 64 offsets.
    """
    grouped = messages.groupBy(*group_by, expr("msg_offset & ~63L AS base"))
    return grouped.agg(
        expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"), *aggregates
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""

    def build_set_bits_expr(bitmap_expr: str) -> str:
        return f"filter(sequence(0, 63), place -> getbit({bitmap_expr}, place) = 1)"

    run_starts = build_set_bits_expr("bits & ~shiftleft(bits, 1)")
    run_ends = build_set_bits_expr("bits & ~(bits >>> 1)")
    bitmaps = materialize(_build_offset_bitmaps(messages, LOG_PARTITION_KEY))
    bit_ranges = bitmaps.selectExpr(
        "*", f"inline(arrays_zip({run_starts}, {run_ends})) AS (low, high)"
    )
    offset_ranges = bit_ranges.selectExpr(
        *LOG_PARTITION_KEY, "base + low AS base", "base + high AS last"
    )
    timeline = Timeline.of(
        offset_ranges, LOG_PARTITION_KEY, ["base"], sample_from=bitmaps
    )
    with_previous = timeline.scan(back={"previous": highest("last")}).rows
    return with_previous.filter("previous + 1 < base").selectExpr(
        *LOG_PARTITION_KEY,
        "previous + 1 AS first_missing",
        "base - 1 AS last_missing",
        "base - 1 - previous AS missing_count",
    )


def compute_consumer_lag(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Compute the restart offset and lag for each consumer group and partition.

    A group whose saved offset is missing or out of range for the partition starts at the
    earliest message.
    """
    offset_bounds = messages.groupBy(*LOG_PARTITION_KEY).agg(
        F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")
    )
    consumer_key = ["group_id", *LOG_PARTITION_KEY]
    status_expr = """CASE
        WHEN next_offset IS NULL THEN 'unsaved'
        WHEN next_offset < lowest OR next_offset - 1 > highest THEN 'out_of_range'
        ELSE 'saved' END AS status"""
    start_offsets = materialize(
        offset_bounds.withColumn(
            "groups", saved_offsets.agg(collect_set("group_id")).scalar()
        )
        .withColumn("group_id", explode("groups"))
        .join(saved_offsets, consumer_key, "left")
        .selectExpr(
            *consumer_key,
            status_expr,
            "if(status = 'saved', next_offset, lowest) AS start_offset",
        )
    )
    unread = messages.join(broadcast_if_small(start_offsets), list(LOG_PARTITION_KEY))
    unread = unread.filter("msg_offset >= start_offset")
    bitmaps = _build_offset_bitmaps(
        unread, consumer_key, F.min("msg_time").alias("oldest")
    )
    lag = bitmaps.groupBy(*consumer_key).agg(
        F.sum(bit_count("bits")).alias("pending_messages"),
        F.min("oldest").alias("oldest_pending"),
    )
    return start_offsets.join(lag, consumer_key, "left").fillna({"pending_messages": 0})


def get_offsets_for_times(
    messages: DataFrame, timestamps: Sequence[datetime], topics: Sequence[str] = ()
) -> DataFrame:
    """Return the start offset per timestamp and partition that covers all messages sent since.

    Message times may not be monotonic, so this is the lowest offset sent at or after the
    timestamp, or the partition's end offset if there is none. ``pending_messages`` counts all
    messages from that offset onward. An empty ``topics`` selects all topics.
    """
    messages = messages.filter(col("topic").isin(*topics)) if topics else messages
    group_key = ["moment", *LOG_PARTITION_KEY]
    with_timestamps = messages.withColumn(
        "moment", explode(array(*map(moment, set(timestamps))))
    )
    first_offsets = with_timestamps.groupBy(*group_key).agg(
        expr("min(if(msg_time >= moment, msg_offset, NULL)) AS first_offset"),
        expr(
            "min_by(msg_time, if(msg_time >= moment, msg_offset, NULL)) AS start_time"
        ),
        F.max("msg_offset").alias("highest"),
    )
    start_expr = "coalesce(first_offset, highest + 1) AS start_offset"
    start_offsets = materialize(
        first_offsets.selectExpr(*group_key, start_expr, "start_time")
    )
    unread = messages.join(broadcast_if_small(start_offsets), list(LOG_PARTITION_KEY))
    bitmaps = _build_offset_bitmaps(
        unread.filter("msg_offset >= start_offset"), group_key
    )
    lag = bitmaps.groupBy(*group_key).agg(
        F.sum(bit_count("bits")).alias("pending_messages")
    )
    return start_offsets.join(lag, group_key, "left").fillna({"pending_messages": 0})


def get_starting_offsets(
    messages: DataFrame, since: datetime, topics: Sequence[str] = ()
) -> Offsets:
    """Collect `get_offsets_for_times` for one timestamp, for use as the ``start`` of an ingest."""
    start_offsets = get_offsets_for_times(messages, [since], topics)
    return collect_max_offsets(
        start_offsets.select(*LOG_PARTITION_KEY, "start_offset").collect()
    )


def find_blocking_messages(messages: DataFrame) -> DataFrame:
    """Find the first invalid message in each partition and count the messages it blocks."""
    invalid = envelopes.parse_envelopes(messages).filter(f"{REASON_COLUMN} IS NOT NULL")
    halt_offsets = invalid.groupBy(*LOG_PARTITION_KEY).agg(
        F.min("msg_offset").alias("halt_offset"),
        count_distinct("msg_offset").alias("invalid"),
    )
    joined = messages.join(
        broadcast_if_small(materialize(halt_offsets)), list(LOG_PARTITION_KEY), "left"
    )
    joined = joined.withColumn(
        "is_blocked", expr("(msg_offset >= halt_offset) IS TRUE")
    )
    bitmaps = _build_offset_bitmaps(joined, [*halt_offsets.columns, "is_blocked"])
    return bitmaps.groupBy(*LOG_PARTITION_KEY, "halt_offset").agg(
        expr("sum(if(is_blocked, 0, bit_count(bits))) AS messages_before"),
        expr("sum(if(is_blocked, bit_count(bits), 0)) AS messages_blocked"),
        expr("coalesce(max(invalid), 0) AS invalid_count"),
    )


def compacted(messages: DataFrame) -> DataFrame:
    """Keep the latest message per partition and key, and all keyless messages; drop tombstones."""
    keyed = messages.filter("msg_key IS NOT NULL")
    latest = latest_per_key(keyed, [*LOG_PARTITION_KEY, "msg_key"], ["msg_offset"])
    keyless = messages.filter("msg_key IS NULL").distinct()
    return envelopes.drop_tombstones(keyless.unionByName(latest))


def count_superseded_messages(messages: DataFrame) -> DataFrame:
    """Return the latest position per partition and key, with the count of superseded messages."""
    keyed = (
        messages.filter("msg_key IS NOT NULL")
        .select(*POSITION_KEY, "msg_key")
        .distinct()
    )
    counts = keyed.groupBy(*LOG_PARTITION_KEY, "msg_key").agg(
        F.max("msg_offset").alias("msg_offset"),
        expr("count(*) - 1 AS superseded_count"),
    )
    return counts.drop("msg_key")


def find_cross_partition_ids(messages: DataFrame) -> DataFrame:
    """Find customers whose messages span multiple partitions and so have no guaranteed order.

    ``contested_keys`` counts the versions that are written from more than one partition.
    """
    changes = envelopes.decode(messages, envelopes.VERSION_KEY_SCHEMA).select(
        *POSITION_KEY, *VERSION_KEY
    )
    versions = (
        changes.distinct()
        .groupBy(*VERSION_KEY)
        .agg(
            count("*").alias("messages"),
            # The set size is bounded by the number of log partitions.
            collect_set(struct(*LOG_PARTITION_KEY)).alias("partitions"),
        )
    )
    return (
        versions.select(
            "id", "messages", posexplode("partitions").alias("place", "partition")
        )
        .groupBy("id")
        .agg(
            count_distinct("partition").alias("partition_count"),
            expr("sum(if(place = 0, messages, 0)) AS message_count"),
            expr("count_if(place = 1) AS contested_keys"),
        )
        .filter("partition_count > 1")
    )


def profile_image_fields(
    messages: DataFrame, declared_schema: StructType = CUSTOMER_SCHEMA
) -> DataFrame:
    """Profile the fields in create and update images: JSON type, count, first and last seen."""
    upserts = envelopes.parse_envelopes(messages, every_image=True).filter(
        f"{OP_COLUMN} != 'd'"
    )
    field_types = transform_values(
        members(col(IMAGE_COLUMN)), lambda _, value: json_type(value)
    )
    schemas = upserts.select(
        *POSITION_KEY, "msg_time", map_entries(field_types).alias("shape")
    ).distinct()
    return (
        schemas.select(
            "topic", "msg_time", inline("shape").alias("member", "json_type")
        )
        .groupBy("topic", "member", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("is_declared", col("member").isin(declared_schema.fieldNames()))
    )


def find_defaulted_fields(messages: DataFrame) -> DataFrame:
    """Find fields in creates and updates that ingestion defaults or coerces, with the cause."""
    # Only messages with a null after strict decoding need the slower per-field check.
    decoded = envelopes.decode(messages, reading=STRICT_DECODER).filter(
        f"{OP_COLUMN} != 'd'"
    )
    has_null = expr(
        " OR ".join(f"{name} IS NULL" for name in CUSTOMER_SCHEMA.fieldNames())
    )
    candidates = with_column_no_pushdown(decoded, "has_null", has_null).filter(
        "has_null"
    )
    candidates = candidates.select(*messages.columns)
    upserts = envelopes.decode(candidates, envelopes.ID_SCHEMA, every_image=True)

    def build_error_map(image: Column) -> Column:
        causes = (
            get_decode_error(member(image, field.name), field.dataType)
            for field in CUSTOMER_SCHEMA
        )
        return map_from_arrays(lit(CUSTOMER_SCHEMA.fieldNames()), array(*causes))

    field_errors = explode(
        apply_without_codegen(col(IMAGE_COLUMN), build_error_map)
    ).alias("member", "cause")
    return (
        upserts.select(*POSITION_KEY, field_errors, "id")
        .filter("cause IS NOT NULL")
        .distinct()
    )
