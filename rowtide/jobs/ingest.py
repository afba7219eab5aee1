"""Streaming and batch jobs that apply CDC messages to the target table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    lit,
    to_date,
    when,
)

from rowtide.functions.times import day
from rowtide.jobs.maintenance import enable_auto_vacuum
from rowtide.jobs.target import get_or_create_quarantine, set_up_target
from rowtide.model import (
    LOG_PARTITION_KEY,
    MESSAGES_PER_COMMIT,
    POSITION_KEY,
    TARGET_TABLE_NAME,
)
from rowtide.operators import envelopes
from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.operators.merge_effects import decode_repairable_messages
from rowtide.operators.offsets import collect_max_offsets, lookup_partition_offset
from rowtide.paths import SharedPath
from rowtide.sources.message_logs import MessageSource
from rowtide.streaming.runner import CONTINUOUS, Schedule, run
from rowtide.streaming.upserts import UpsertSink
from rowtide.tables.commits import Offsets
from rowtide.tables.protocols import AnyTable, Catalog
from rowtide.tables.table import Table
from rowtide.workspace import cached

# One day of commits at the default trigger interval.
RETAINED_COMMITS = 720


def ingest(
    source: MessageSource,
    topics: Sequence[str],
    catalog: Catalog[AnyTable],
    checkpoint: SharedPath,
    *,
    table_name: str = TARGET_TABLE_NAME,
    strict: bool = False,
    schedule: Schedule = CONTINUOUS,
    max_messages: int = MESSAGES_PER_COMMIT,
    start: Offsets | None = None,
    kept_commits: int = RETAINED_COMMITS,
) -> AnyTable:
    """Run the main ingestion job: stream ``topics`` into the target table, creating it if needed.

    By default, the job runs until stopped and commits every two minutes. Invalid messages are
    quarantined, or fail the job if ``strict`` is set. A backlog is processed in commits of at most
    ``max_messages``, beginning at the ``start`` offsets if given and the earliest offsets otherwise.
    Parquet tables are vacuumed automatically, retaining the last ``kept_commits`` commits.
    """
    table = set_up_target(catalog, table_name)
    sink = UpsertSink(table, None if strict else get_or_create_quarantine(table))
    if isinstance(table, Table):
        enable_auto_vacuum(table, kept_commits)
    run(source.paced(topics, max_messages, start), sink, checkpoint, schedule)
    return table


def get_commit_progress(table: Table, messages: DataFrame) -> DataFrame:
    """Return each retained commit's offset range per partition and the resulting table row count.

    ``commit_no`` numbers the commits that consumed messages, starting at 1.
    """
    commit_cases = []
    row_counts = []
    previous_offsets = {}
    for commit in table.history():
        max_offsets = collect_max_offsets(
            (topic, partition, offset)
            for offsets in commit.offsets.values()
            for topic, partitions in offsets.items()
            for partition, offset in partitions.items()
        )
        if max_offsets != previous_offsets:
            commit_cases.append(
                when(
                    col("msg_offset") <= lookup_partition_offset(max_offsets),
                    len(commit_cases) + 1,
                )
            )
            row_counts.append(table.read(commit.number).agg(count("*")).scalar())
        previous_offsets = max_offsets
    commit_no = coalesce(*commit_cases, lit(None)).cast("long").alias("commit_no")
    offset_ranges = messages.groupBy(commit_no, *LOG_PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_distinct("msg_offset").alias("message_count"),
    )
    row_count = element_at(
        array(*row_counts).cast("array<long>"), col("commit_no").cast("int")
    )
    return offset_ranges.filter("commit_no IS NOT NULL").withColumn(
        "table_rows", row_count
    )


def merge_messages(table: Table, messages: DataFrame) -> None:
    """Merge a stored batch of messages in a single commit and quarantine the invalid ones."""
    sink = UpsertSink(table, get_or_create_quarantine(table))
    with cached(sink.prepare(messages)) as parsed:
        valid, _ = sink.accept(parsed)
        table.merge(sink.changes(valid))


def quarantine_messages(quarantine: Table, messages: DataFrame) -> None:
    """Quarantine invalid messages with their rejection reasons, skipping any already quarantined."""
    with cached(envelopes.get_invalid_messages(messages)) as invalid:
        quarantine.append(quarantine.unseen(invalid))


def backfill_days(
    table: Table, messages: DataFrame, first_day: date, last_day: date
) -> None:
    """Replay messages with updated_at in the inclusive date range. Other partitions are untouched."""
    in_date_range = to_date("updated_at").between(day(first_day), day(last_day))
    table.merge(
        envelopes.deduplicate_for_merge(
            envelopes.decode(messages).filter(in_date_range)
        )
    )


def replay_repaired(table: Table, messages: DataFrame) -> DataFrame:
    """Replay quarantined messages that only lack their wrapper and remove them from quarantine.

    ``messages`` is the log the table was built from; a repair never overwrites a later change in
    that log. Returns the repaired messages with an ``applied`` flag.
    """
    quarantine = get_or_create_quarantine(table)
    report = decode_repairable_messages(quarantine.read(), messages)
    table.upsert(report.filter("applied").withColumn(DELETED_COLUMN, col("op") == "d"))
    quarantine.delete(report.select(*POSITION_KEY))
    return report
