"""Sinks that process each message or change once, however late its duplicates arrive.

When duplicates share the original's timestamp, a sink tracks seen keys in a table partitioned by
day and reads only the partitions its batch touches. Otherwise it uses Spark's state store.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    struct,
)

from rowtide.functions.times import (
    EPOCH,
    to_micros,
    tumbling_window_index,
    window_start,
)
from rowtide.model import (
    COMMIT_INTERVAL_SECONDS,
    MESSAGE_ARCHIVE_SPEC,
    MESSAGE_SCHEMA,
    POSITION_KEY,
)
from rowtide.operators import envelopes
from rowtide.operators.changes import select_dml_changes
from rowtide.operators.keyed import DELETED_COLUMN, drop_superseded, earliest_per_key
from rowtide.paths import SharedPath
from rowtide.streaming.memory import KeyedStateStore
from rowtide.streaming.runner import Sink
from rowtide.tables.commits import Batch
from rowtide.tables.spec import TableSpec, by_day
from rowtide.tables.table import Table
from rowtide.workspace import cached


class DeduplicatingSink(Sink):
    """Processes one row per key not yet in the ``seen`` table, then records the key there."""

    def __init__(self, seen: Table):
        self.seen = seen

    @abstractmethod
    def apply_new(self, new_df: DataFrame, batch: Batch) -> None:
        """Like `apply`, but receives only deduplicated, previously unseen rows."""

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(self.seen.unseen(batch_df)) as new_df:
            self.apply_new(new_df, batch)
            self.seen.append(new_df, batch)


class ArchiveSink(Sink):
    """Archives raw messages, deduplicated by log position and partitioned by topic and day."""

    def __init__(self, output_dir: SharedPath):
        self.archive = Table.create(output_dir, MESSAGE_ARCHIVE_SPEC)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.archive.append(self.archive.unseen(batch_df), batch)


class RedeliveryDedupSink(Sink):
    """Copies valid messages to a cleaned log, dropping CDC redeliveries.

    Deduplicates on topic, op, id and lsn, falling back to the log position when lsn is missing.
    """

    is_stateful = True

    _CHANGE = ("topic", "op", "id", "origin")

    def __init__(self, output_dir: SharedPath):
        state_schema = "topic string, op string, id bigint, origin string"
        self.memory = KeyedStateStore(output_dir / "seen", state_schema, self._CHANGE)
        self.cleaned = Table.create(
            output_dir / "cleaned", TableSpec(MESSAGE_SCHEMA, POSITION_KEY)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lsn = envelopes.get_source_integer("lsn").cast("string")
        origin = coalesce(lsn, concat_ws("@", "msg_partition", "msg_offset"))
        changes_df = envelopes.decode(stream_df, envelopes.ID_SCHEMA).select(
            *MESSAGE_SCHEMA.fieldNames(),
            col(envelopes.OP_COLUMN).alias("op"),
            "id",
            origin.alias("origin"),
        )
        return self.memory.recall(changes_df)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        changes_df, seen_df = self.memory.split(batch_df)
        deduplicated_df = earliest_per_key(changes_df, self._CHANGE, POSITION_KEY)
        self.cleaned.append(
            drop_superseded(deduplicated_df, seen_df, self._CHANGE), batch
        )
        # Mark every change in the batch as seen, which avoids caching the deduplicated messages.
        self.memory.remember(changes_df)


class MessageCountSink(DeduplicatingSink):
    """Counts messages by kind for each topic and tumbling window of ``msg_time``."""

    _COLUMN_OF_KIND = {
        "INSERT": "inserts",
        "UPDATE_AFTER": "updates",
        "DELETE": "deletes",
        "TOMBSTONE": "tombstones",
        "INVALID": "invalid",
    }
    _KEY = ("topic", "window_start")

    def __init__(self, output_dir: SharedPath, seconds: int = COMMIT_INTERVAL_SECONDS):
        seen_schema = (
            "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz"
        )
        seen_spec = TableSpec.of(
            seen_schema, [*POSITION_KEY, "msg_time"], [by_day("msg_time")]
        )
        super().__init__(Table.create(output_dir / "seen", seen_spec))
        counters_ddl = ", ".join(
            f"{name} bigint" for name in self._COLUMN_OF_KIND.values()
        )
        counts_schema = f"topic string, window_start timestamp_ntz, {counters_ddl}"
        self.counts = Table.create(
            output_dir / "counts", TableSpec.of(counts_schema, self._KEY)
        )
        self.seconds = seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        kind = envelopes.message_kind().alias("kind")
        window = window_start(col("msg_time"), self.seconds).alias("window_start")
        return envelopes.parse_envelopes(stream_df).select(
            *POSITION_KEY, "msg_time", kind, window
        )

    def apply_new(self, new_df: DataFrame, batch: Batch) -> None:
        indicator_exprs = (
            f"bigint(kind = '{kind}') AS {name}"
            for kind, name in self._COLUMN_OF_KIND.items()
        )
        stored_df = self.counts.lookup(new_df.select(*self._KEY).distinct())
        sum_exprs = (F.sum(name).alias(name) for name in self._COLUMN_OF_KIND.values())
        partial_counts_df = new_df.selectExpr(*self._KEY, *indicator_exprs).unionByName(
            stored_df
        )
        self.counts.upsert(partial_counts_df.groupBy(*self._KEY).agg(*sum_exprs), batch)


class SessionSink(DeduplicatingSink):
    """Sessionizes each customer's row changes, splitting on inactivity longer than the gap.

    Changes may arrive out of order, and a late one may merge two stored sessions. Sessions are
    partitioned by end date, so a batch prunes partitions too old to merge with its earliest change.
    """

    def __init__(self, output_dir: SharedPath, gap_seconds: int = 30 * 60):
        seen_schema = "lsn bigint, committed_at timestamp_ntz"
        seen_spec = TableSpec.of(
            seen_schema, ["lsn", "committed_at"], [by_day("committed_at")]
        )
        super().__init__(Table.create(output_dir / "seen", seen_spec))
        session_schema = """id bigint, first_at timestamp_ntz, last_at timestamp_ntz,
            change_count bigint, delete_count bigint"""
        session_spec = TableSpec.of(
            session_schema, ["id", "last_at"], [by_day("last_at")]
        )
        self.sessions = Table.create(output_dir / "sessions", session_spec)
        self.gap_seconds = gap_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_dml_changes(stream_df).select("lsn", "committed_at", "id", "op")

    def apply_new(self, new_df: DataFrame, batch: Batch) -> None:
        # Changes in the same gap-sized tumbling window always share a session. Pre-aggregating
        # leaves at most two partial sessions per customer and window, regardless of change volume.
        partial_sessions_df = new_df.groupBy(
            "id", tumbling_window_index(col("committed_at"), self.gap_seconds)
        ).agg(
            F.min("committed_at").alias("first_at"),
            F.max("committed_at").alias("last_at"),
            count("*").alias("change_count"),
            expr("count_if(op = 'd') AS delete_count"),
        )
        columns = self.sessions.spec.columns
        stored_df = self.in_reach(new_df)
        existing_df = stored_df.selectExpr("*", "false AS is_new")
        incoming_df = partial_sessions_df.selectExpr(*columns, "true")
        self.sessions.upsert(self._united(existing_df.union(incoming_df)), batch)

    def in_reach(self, changes_df: DataFrame) -> DataFrame:
        """Return the changed customers' stored sessions that end late enough to be merged."""
        earliest_micros = changes_df.agg(to_micros(F.min("committed_at"))).first()[0]
        lower_bound = (
            datetime.max
            if earliest_micros is None
            else EPOCH + timedelta(microseconds=earliest_micros)
        )
        lower_bound -= min(
            timedelta(seconds=self.gap_seconds), lower_bound - datetime.min
        )
        recent_df = self.sessions.read_between("last_at", lower_bound, None)
        return recent_df.join(changes_df.select("id").distinct(), "id", "semi")

    def _gap(self) -> Column:
        return expr(f"INTERVAL {self.gap_seconds} SECONDS")

    def _united(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes that merge stored sessions with new partial sessions."""
        customer_window = Window.partitionBy("id").orderBy("first_at", "is_new")
        previous_end = F.max("last_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = col("first_at") <= previous_end + self._gap()
        sessionized_df = partial_sessions_df.withColumn(
            "begins", ~is_within_gap.eqNullSafe(True)
        ).withColumn("session", count_if("begins").over(customer_window))

        # Upsert each merged session's totals and delete its stored parts that end earlier.
        session_window = Window.partitionBy("id", "session")
        totals = struct(
            F.min("first_at").over(session_window).alias("first_at"),
            F.max("last_at").over(session_window).alias("last_at"),
            F.sum("change_count").over(session_window).alias("change_count"),
            F.sum("delete_count").over(session_window).alias("delete_count"),
        )
        totals_df = sessionized_df.withColumns(
            {"whole": totals, "grew": F.max("is_new").over(session_window)}
        )
        partial_session_sql = "struct(first_at, last_at, change_count, delete_count)"
        superseded_sql = (
            f"if(NOT is_new AND last_at < whole.last_at, {partial_session_sql}, NULL)"
        )
        changes_df = totals_df.filter("grew").selectExpr(
            "id",
            f"stack(2, if(begins, whole, NULL), false, {superseded_sql}, true) AS (row, {DELETED_COLUMN})",
        )
        return changes_df.filter("row IS NOT NULL").select(
            "id", "row.*", DELETED_COLUMN
        )
