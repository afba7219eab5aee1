"""Streaming ingestion of change messages, covering restarts, failures and invalid messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField

from rowtide.jobs import drills
from rowtide.jobs.ingest import get_commit_progress, ingest
from rowtide.jobs.maintenance import VerificationError
from rowtide.jobs.target import get_or_create_quarantine
from rowtide.model import (
    CUSTOMER_SCHEMA,
    LOG_PARTITION_KEY,
    MESSAGES_PER_COMMIT,
    POSITION_KEY,
    SOURCE_SPEC,
    TARGET,
)
from rowtide.operators.keyed import skew_safe_join
from rowtide.operators.log_health import find_blocking_messages
from rowtide.plans.common import (
    create_scratch_table,
    replayed_messages,
    stored,
    stored_messages,
)
from rowtide.plans.common_sql import (
    MESSAGE_CTES,
    NEWEST_FIRST,
    POSITION_LIST,
    VALUE_LIST,
    image_sql,
    scalar_text_sql,
)
from rowtide.sources.datasets import load, load_messages
from rowtide.sources.message_logs import ALL_TOPICS, FileMessageLog
from rowtide.streaming.runner import CATCH_UP, run
from rowtide.streaming.upserts import EvolvingSink, MirrorSink, UpsertSink
from rowtide.tables.table import Table
from rowtide.tables.warehouse import Warehouse
from rowtide.workspace import materialize, create_scratch_dir

_IS_STORED = f"""
    row_number() OVER (PARTITION BY id, updated_at ORDER BY {NEWEST_FIRST}) = 1 AND op != 'd'"""


def _run_catch_up_ingest(
    spark: SparkSession, data_dir: str, max_messages: int
) -> Table:
    log = stored_messages(spark, data_dir)
    work_dir = create_scratch_dir(spark, "ingest")
    ingest_args = (
        log,
        ALL_TOPICS,
        Warehouse(work_dir / "warehouse"),
        work_dir / "checkpoint",
    )
    return ingest(*ingest_args, schedule=CATCH_UP, max_messages=max_messages)


def _batch_size_for_fraction(
    spark: SparkSession, data_dir: str, fraction: float
) -> int:
    messages = load(spark, data_dir, "change_messages").select(*POSITION_KEY).distinct()
    return max(math.ceil(messages.count() * fraction), 1)


def stream_changes_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream all topics into an empty day-partitioned table and read it back."""
    return _run_catch_up_ingest(spark, data_dir, MESSAGES_PER_COMMIT).read()


STREAM_CHANGES_TO_TABLE_SQL = f"""
    WITH {MESSAGE_CTES} SELECT id, {VALUE_LIST} FROM decoded QUALIFY {_IS_STORED}"""


def stream_backlog_in_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full backlog, at most a quarter per commit, and report each commit's progress."""
    table = _run_catch_up_ingest(
        spark, data_dir, _batch_size_for_fraction(spark, data_dir, 0.25)
    )
    return get_commit_progress(table, load(spark, data_dir, "change_messages"))


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest up to the table writer's saved offsets, stop, then resume with the remaining messages.

    The job then runs a third time with no new input. ``run_no`` records which run last wrote
    each row, showing that no message was reprocessed.
    """
    spec = TARGET.with_columns(StructField("run_no", IntegerType(), nullable=False))
    table = stored(
        load(spark, data_dir, "lake_customers").withColumn("run_no", lit(0)), spec
    )
    log = FileMessageLog(create_scratch_dir(spark, "log"))
    checkpoint = create_scratch_dir(spark, "checkpoint")

    def run_ingest(run_no: int) -> None:
        sink = UpsertSink(
            table,
            get_or_create_quarantine(table),
            schema=CUSTOMER_SCHEMA,
            transform=lambda changes: changes.withColumn("run_no", lit(run_no)),
        )
        run(log.paced(ALL_TOPICS, MESSAGES_PER_COMMIT), sink, checkpoint)

    saved_offsets = load(spark, data_dir, "saved_offsets").filter(
        "group_id = 'table_writer'"
    )
    messages = load_messages(spark, data_dir)
    messages = skew_safe_join(
        messages, saved_offsets, LOG_PARTITION_KEY, spread_by=["msg_offset"]
    )
    log.publish(messages.filter("msg_offset < next_offset"))
    run_ingest(1)
    log.publish(messages.filter("next_offset IS NULL OR msg_offset >= next_offset"))
    run_ingest(2)
    run_ingest(3)
    return table.read()


RESUME_FROM_CHECKPOINT_SQL = f"""
    WITH {MESSAGE_CTES},
    runs AS (
        SELECT decoded.*, if(msg_offset < next_offset, 1, 2) AS run_no
        FROM decoded LEFT JOIN (FROM saved_offsets WHERE group_id = 'table_writer')
            USING (topic, msg_partition)
        UNION ALL BY NAME SELECT *, 'r' AS op, 0 AS run_no FROM lake_customers)
    SELECT id, {VALUE_LIST}, run_no FROM runs
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY run_no DESC, {NEWEST_FIRST}) = 1
        AND op != 'd'"""


def strict_ingest_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict ingestion until it fails, then report the blocking offset in each partition."""
    failure = drills.strict_failure(
        replayed_messages(spark, data_dir), create_scratch_table(spark, TARGET)
    )
    report = materialize(find_blocking_messages(load_messages(spark, data_dir)))
    if not failure and not report.filter("invalid_count > 0").isEmpty():
        raise VerificationError("the strict ingest went past an invalid message")
    return report


STRICT_INGEST_HALTS_SQL = f"""
    WITH {MESSAGE_CTES},
    flagged AS (
        SELECT *, op IS NULL AND msg_value IS NOT NULL AS is_invalid,
            min(if(is_invalid, msg_offset, NULL)) OVER (PARTITION BY topic, msg_partition)
                AS halt_offset
        FROM messages)
    SELECT topic, msg_partition, halt_offset,
        count(*) FILTER (coalesce(msg_offset < halt_offset, true)) AS messages_before,
        count(*) FILTER (msg_offset >= halt_offset) AS messages_blocked,
        count(*) FILTER (is_invalid) AS invalid_count
    FROM flagged GROUP BY ALL"""


def stream_mirror_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a table that mirrors the source, with one row per customer."""
    table = create_scratch_table(spark, SOURCE_SPEC)
    replayed_messages(spark, data_dir).feed(
        MirrorSink(table, get_or_create_quarantine(table))
    )
    return table.read()


STREAM_MIRROR_TABLE_SQL = f"""
    WITH {MESSAGE_CTES},
    plain AS (
        SELECT {POSITION_LIST}, op, {image_sql(defaulted=False)},
            CASE WHEN op = 'd' THEN [NULL]
                 WHEN address IS DISTINCT FROM '__unavailable_value' THEN [address] END AS known
        FROM messages WHERE op IS NOT NULL)
    SELECT id, name, date_of_joining, updated_at,
        (last_value(known IGNORE NULLS) OVER (PARTITION BY id ORDER BY {POSITION_LIST}))[1]
            AS address
    FROM plain WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1 AND op != 'd'"""


def stream_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the target with schema evolution and return the values of the added columns."""
    table = create_scratch_table(spark, TARGET)
    sink = EvolvingSink(table, get_or_create_quarantine(table))
    replayed_messages(spark, data_dir).feed(sink)
    return sink.added_values()


STREAM_NEW_COLUMNS_SQL = f"""
    WITH {MESSAGE_CTES}, kept AS (FROM decoded QUALIFY {_IS_STORED})
    SELECT kept.id, updated_at, entry.key AS column_name,
        {scalar_text_sql("entry.value")} AS column_value
    FROM kept, json_each(image) AS entry
    WHERE json_type(image) = 'OBJECT' AND regexp_full_match(column_name, '[a-z0-9_]+')
        AND column_name NOT IN ('id', 'name', 'date_of_joining', 'updated_at', 'address')
        AND column_value IS NOT NULL"""
