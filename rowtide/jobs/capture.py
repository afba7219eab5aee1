"""Jobs that publish source table snapshots and changes, and run end-to-end replication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField

from rowtide.functions.json_values import STRICT_DECODER
from rowtide.functions.times import moment
from rowtide.jobs.ingest import ingest
from rowtide.jobs.source import delete_rows, insert_rows, update_rows
from rowtide.jobs.target import get_or_create_quarantine
from rowtide.model import MESSAGES_PER_COMMIT, TARGET_TABLE_NAME
from rowtide.operators.envelopes import OP_COLUMN
from rowtide.operators.keyed import diff_by_key
from rowtide.operators.publishing import (
    change_events,
    snapshot_events,
    to_messages,
    topic_name,
)
from rowtide.operators.updates import requests_to_row_changes
from rowtide.paths import SharedPath
from rowtide.sources.message_logs import MessageLog
from rowtide.streaming.runner import CATCH_UP, Schedule, run
from rowtide.streaming.upserts import RoutingSink, UpsertSink
from rowtide.tables.spec import TableSpec
from rowtide.tables.table import Table
from rowtide.tables.warehouse import Warehouse
from rowtide.workspace import materialize

DEFAULT_PARTITIONS = 12

_ID_KEY = ("id",)


def _with_commit_metadata(
    changes: DataFrame, lsn: int | None, committed_at: datetime
) -> DataFrame:
    return changes.withColumns(
        {"lsn": lit(lsn).cast("long"), "committed_at": moment(committed_at)}
    )


@dataclass(frozen=True)
class ChangePublisher:
    """Publishes each table's change events to the message log topic ``<prefix>.public.<table>``."""

    log: MessageLog
    prefix: str
    partitions: int = DEFAULT_PARTITIONS

    def topic(self, table_name: str) -> str:
        return topic_name(self.prefix, table_name)

    def publish_snapshot(
        self,
        table_name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        snapshot_time: datetime,
    ) -> None:
        """Publish a snapshot (``r``) event per row. ``df`` is read twice, so it must not change."""
        self._publish(table_name, snapshot_events(df, key_columns, snapshot_time))

    def publish_changes(
        self,
        table_name: str,
        row_changes: DataFrame,
        key_columns: Sequence[str] = _ID_KEY,
    ) -> None:
        """Append row changes to the table's topic in LSN order."""
        self._publish(table_name, materialize(change_events(row_changes, key_columns)))

    def publish_differences(
        self,
        table_name: str,
        old_df: DataFrame,
        new_df: DataFrame,
        snapshot_time: datetime,
        key_columns: Sequence[str] = _ID_KEY,
    ) -> None:
        """Publish the snapshot diff from ``old_df`` to ``new_df``, for sources with no change log."""
        self.publish_changes(
            table_name,
            _with_commit_metadata(
                diff_by_key(old_df, new_df, key_columns), None, snapshot_time
            ),
            key_columns,
        )

    def _publish(self, table_name: str, events: DataFrame) -> None:
        topic = self.topic(table_name)
        self.log.publish(
            to_messages(events, topic, self.partitions, self.log.next_offsets(topic))
        )


@dataclass
class CapturedTable:
    """Wraps a source table with any schema and key, publishing its changes after each commit.

    Each DML statement returns the number of affected rows and tags its messages with the next
    ``lsn``. A failed statement neither changes the table nor publishes anything. If the process
    crashes between committing and publishing, recover by calling
    `ChangePublisher.publish_differences` on the table's last two commits.
    """

    table: Table
    name: str
    capture: ChangePublisher
    clock: Callable[[], datetime]
    lsn: int = 0

    def publish_snapshot(self) -> None:
        self.capture.publish_snapshot(
            self.name, self.table.read(), self.table.spec.key, self.clock()
        )

    def insert(self, df: DataFrame) -> int:
        return self._publish(insert_rows(self.table, df))

    def update(
        self, assignments: Mapping[str, Column], condition: Column | None = None
    ) -> int:
        return self._publish(update_rows(self.table, assignments, condition))

    def delete(self, condition: Column) -> int:
        return self._publish(delete_rows(self.table, condition))

    def _publish(self, changes: DataFrame) -> int:
        self.lsn += 1
        if affected_count := changes.count():
            committed_changes = _with_commit_metadata(changes, self.lsn, self.clock())
            self.capture.publish_changes(
                self.name, committed_changes, self.table.spec.key
            )
        return affected_count


def replicate_updates(
    source_df: DataFrame,
    requests: DataFrame,
    snapshot_time: datetime,
    publisher: ChangePublisher,
    warehouse: Warehouse,
    checkpoint: SharedPath,
    table_name: str = TARGET_TABLE_NAME,
) -> DataFrame:
    """Publish and ingest a customer snapshot and then its updates, and return the target table."""

    def ingest_available() -> None:
        topics = [publisher.topic("customers")]
        ingest(
            publisher.log,
            topics,
            warehouse,
            checkpoint,
            table_name=table_name,
            schedule=CATCH_UP,
        )

    publisher.publish_snapshot("customers", source_df, ["id"], snapshot_time)
    ingest_available()
    publisher.publish_changes("customers", requests_to_row_changes(source_df, requests))
    ingest_available()
    return warehouse.spark.table(table_name)


def ingest_replicas(
    publisher: ChangePublisher,
    specs: dict[str, TableSpec],
    base_dir: SharedPath,
    checkpoint: SharedPath,
    schedule: Schedule = CATCH_UP,
    op_column: str | None = None,
) -> dict[str, Table]:
    """Ingest several tables' topics in one stream and return exact replicas keyed by table name.

    If ``op_column`` is set, that column stores the op of the message that wrote each row.
    """
    envelope_columns = {op_column: col(OP_COLUMN)} if op_column else {}
    extra_fields = [StructField(name, StringType()) for name in envelope_columns]
    replicas, routes = {}, {}
    for name, spec in specs.items():
        replica = replicas[name] = Table.create(
            base_dir / name, spec.with_columns(*extra_fields)
        )
        options = {
            "reading": STRICT_DECODER,
            "schema": spec.schema,
            "from_envelope": envelope_columns,
        }
        routes[publisher.topic(name)] = UpsertSink(
            replica, get_or_create_quarantine(replica), **options
        )
    messages = publisher.log.paced(list(routes), MESSAGES_PER_COMMIT)
    run(messages, RoutingSink(routes), checkpoint, schedule)
    return replicas
