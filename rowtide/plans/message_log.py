"""Health checks and maintenance for the message log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import POSITION_KEY
from rowtide.operators import log_health
from rowtide.plans.common import write_and_read_back
from rowtide.plans.common_sql import MESSAGE_CTES, POSITION_LIST
from rowtide.sources.datasets import load, load_messages


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restart offset and pending message count per consumer group and partition."""
    messages = load(spark, data_dir, "change_messages")
    return log_health.compute_consumer_lag(
        messages, load(spark, data_dir, "saved_offsets")
    )


CONSUMER_LAG_SQL = """
    WITH extents AS (
        SELECT topic, msg_partition, min(msg_offset) AS lowest, max(msg_offset) AS highest
        FROM change_messages GROUP BY ALL),
    readers AS (
        SELECT *, unnest((SELECT list(DISTINCT group_id) FROM saved_offsets)) AS group_id
        FROM extents),
    starts AS (
        SELECT group_id, topic, msg_partition,
            CASE WHEN next_offset IS NULL THEN 'unsaved'
                 WHEN next_offset BETWEEN lowest AND highest + 1 THEN 'saved'
                 ELSE 'out_of_range' END AS status,
            if(status = 'saved', next_offset, lowest) AS start_offset
        FROM readers LEFT JOIN saved_offsets USING (group_id, topic, msg_partition))
    SELECT starts.*,
        count(DISTINCT msg_offset) FILTER (msg_offset >= start_offset) AS pending_messages,
        min(msg_time) FILTER (msg_offset >= start_offset) AS oldest_pending
    FROM starts JOIN change_messages USING (topic, msg_partition) GROUP BY ALL"""


def offsets_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition start offsets covering all messages since each of two timestamps."""
    timestamps = datetime(2024, 2, 15), datetime(2024, 2, 28, 23)
    return log_health.get_offsets_for_times(
        load(spark, data_dir, "change_messages"), timestamps
    )


OFFSETS_AT_TIME_SQL = """
    WITH timed AS (
        SELECT *, unnest([TIMESTAMP '2024-02-15', TIMESTAMP '2024-02-28 23:00:00']) AS moment
        FROM (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM change_messages)),
    started AS (
        SELECT *, coalesce(min(msg_offset) FILTER (msg_time >= moment) OVER place,
                           max(msg_offset) OVER place + 1) AS start_offset
        FROM timed WINDOW place AS (PARTITION BY moment, topic, msg_partition))
    SELECT moment, topic, msg_partition, start_offset,
        min(msg_time) FILTER (msg_offset = start_offset) AS start_time,
        count(*) FILTER (msg_offset >= start_offset) AS pending_messages
    FROM started GROUP BY ALL"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition."""
    return log_health.find_offset_gaps(load(spark, data_dir, "change_messages"))


OFFSET_GAPS_SQL = """
    SELECT topic, msg_partition,
        lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) + 1
            AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count
    FROM change_messages QUALIFY missing_count > 0"""


def ids_in_several_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose messages span multiple partitions."""
    return log_health.find_cross_partition_ids(load_messages(spark, data_dir))


IDS_IN_SEVERAL_PARTITIONS_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT id, count(DISTINCT (topic, msg_partition)) AS partition_count,
        count(*) AS message_count, count(DISTINCT updated_at) FILTER (writers > 1) AS contested_keys
    FROM (SELECT *, count(DISTINCT (topic, msg_partition)) OVER (PARTITION BY id, updated_at)
              AS writers
          FROM decoded)
    GROUP BY id HAVING partition_count > 1"""


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted log with the latest message per key and list the retained messages."""
    messages = load(spark, data_dir, "change_messages")
    compacted = write_and_read_back(log_health.compacted(messages), POSITION_KEY)
    sizes = compacted.selectExpr(
        *POSITION_KEY, "bigint(length(msg_value)) AS byte_count"
    )
    superseded_counts = log_health.count_superseded_messages(messages)
    return sizes.join(superseded_counts, list(POSITION_KEY), "left").fillna(
        {"superseded_count": 0}
    )


COMPACT_CHANGE_LOG_SQL = f"""
    SELECT {POSITION_LIST}, octet_length(msg_value) AS byte_count,
        count(*) OVER same_key - 1 AS superseded_count
    FROM (SELECT DISTINCT * FROM change_messages)
    WINDOW same_key AS (
        PARTITION BY topic, msg_partition, msg_key, if(msg_key IS NULL, msg_offset, NULL))
    QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL"""
