"""Streaming plans that archive, deduplicate and monitor the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, to_date

from rowtide.model import POSITION_KEY
from rowtide.operators import envelopes
from rowtide.plans.common import replayed_messages
from rowtide.plans.common_sql import (
    MESSAGE_CTES,
    POSITION_LIST,
    SOURCE_LSN,
    WINDOW_START,
)
from rowtide.streaming.first_arrivals import (
    ArchiveSink,
    MessageCountSink,
    RedeliveryDedupSink,
)
from rowtide.streaming.tombstones import UnpairedDeleteSink
from rowtide.workspace import create_scratch_dir

_SEND_ORDER = ["msg_time"]


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each raw message exactly once and summarize the archive by topic and day."""
    sink = ArchiveSink(create_scratch_dir(spark, "archive"))
    replayed_messages(spark, data_dir, _SEND_ORDER).feed(sink)
    return (
        sink.archive.read()
        .groupBy("topic", to_date("msg_time").alias("msg_day"))
        .agg(
            count("*").alias("message_count"),
            expr("count_if(msg_value IS NULL) AS tombstone_count"),
            expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
        )
    )


STREAM_ARCHIVE_MESSAGES_SQL = """
    SELECT topic, msg_time::DATE AS msg_day, count(*) AS message_count,
        count(*) - count(msg_value) AS tombstone_count,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM (SELECT DISTINCT * FROM change_messages) GROUP BY ALL"""


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming messages by type for each topic and commit interval."""
    sink = MessageCountSink(create_scratch_dir(spark, "counts"))
    replayed_messages(spark, data_dir, _SEND_ORDER).feed(sink)
    return sink.counts.read()


STREAM_CHANGE_COUNTS_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT topic, {WINDOW_START} AS window_start,
        count(*) FILTER (op IN ('c', 'r')) AS inserts,
        count(*) FILTER (op = 'u') AS updates,
        count(*) FILTER (op = 'd') AS deletes,
        count(*) - count(msg_value) AS tombstones,
        count(msg_value) - count(op) AS invalid
    FROM messages GROUP BY ALL"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log without the CDC connector's redelivered changes and list its messages."""
    sink = RedeliveryDedupSink(create_scratch_dir(spark, "cleaned"))
    replayed_messages(spark, data_dir).feed(sink)
    deduplicated = envelopes.decode(sink.cleaned.read(), envelopes.ID_SCHEMA)
    op = col(envelopes.OP_COLUMN)
    lsn = envelopes.get_source_integer("lsn")
    return deduplicated.select(*POSITION_KEY, op.alias("op"), "id", lsn.alias("lsn"))


STREAM_DROP_REDELIVERIES_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT {POSITION_LIST}, op, id, {SOURCE_LSN} AS lsn FROM decoded
    QUALIFY row_number() OVER (PARTITION BY topic, op, id, lsn ORDER BY {POSITION_LIST}) = 1
        OR lsn IS NULL"""


def stream_unpaired_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes that are not followed by a tombstone within one commit interval."""
    sink = UnpairedDeleteSink(create_scratch_dir(spark, "unpaired"))
    replayed_messages(spark, data_dir, _SEND_ORDER).feed(sink)
    return sink.unpaired()


STREAM_UNPAIRED_DELETES_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT {POSITION_LIST}, msg_time, id FROM decoded d
    WHERE op = 'd' AND NOT EXISTS (
        FROM change_messages t
        WHERE t.msg_value IS NULL AND t.topic = d.topic AND t.msg_partition = d.msg_partition
            AND t.msg_key = d.msg_key AND t.msg_offset > d.msg_offset
            AND t.msg_time BETWEEN d.msg_time AND d.msg_time + INTERVAL 120 SECONDS)"""
