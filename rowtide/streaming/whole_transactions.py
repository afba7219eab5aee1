"""Apply each source transaction to the target atomically, once all its changes have arrived."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, when
from pyspark.sql.types import LongType, StructField

from rowtide.model import (
    CUSTOMER_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    TARGET,
    VALUE_COLUMNS_DDL,
    VERSION_KEY,
)
from rowtide.operators import envelopes
from rowtide.operators.envelopes import OP_COLUMN, REASON_COLUMN
from rowtide.operators.keyed import DELETED_COLUMN, skew_safe_join, latest_per_key
from rowtide.streaming.runner import Sink
from rowtide.tables.commits import Batch
from rowtide.tables.spec import TableSpec, by_day, by_range
from rowtide.tables.table import Table
from rowtide.workspace import cached

_SORT_COLUMNS = ("lsn", *POSITION_KEY)
_SORT_SCHEMA = "lsn bigint, topic string, msg_partition int, msg_offset bigint"


class AtomicTransactionSink(Sink):
    """Buffers changes until their count reaches that of an end marker in ``marker_stream``.

    A complete transaction is applied in one commit, and incomplete ones never block others.
    Snapshot reads are applied immediately. The highest LSN wins for each key, so both streams may
    arrive in any order.

    The ``arrived`` buffer is range-partitioned by transaction id, which increases over time, and
    each key's latest applied LSN is partitioned by day. A batch reads only the partitions it
    touches. Only pending changes are buffered. A complete transaction gets an end marker with an
    event count of 0, so any of its changes that arrive later pass straight through.
    """

    SPEC = TARGET.with_columns(StructField("tx_id", LongType(), nullable=False))

    def __init__(self, table: Table, quarantine: Table, marker_stream: DataFrame):
        self.table = table
        self.quarantine = quarantine
        self.marks = marker_stream
        event_ddl = f"tx_id bigint, event_count bigint, {_SORT_SCHEMA}, op string"
        buffer_spec = TableSpec.of(
            f"{event_ddl}, id bigint, {VALUE_COLUMNS_DDL}", (), [by_range("tx_id", 20)]
        )
        self.arrived = table.side_table("arrived", buffer_spec)
        key_ddl = "id bigint, updated_at timestamp_ntz"
        applied_lsn_spec = TableSpec.of(
            f"{key_ddl}, {_SORT_SCHEMA}", VERSION_KEY, [by_day("updated_at")]
        )
        self.decided = table.side_table("decided", applied_lsn_spec)

    def held(self) -> DataFrame:
        """Return each incomplete ``tx_id``, its ``arrived_changes`` and ``event_count`` if known."""
        return (
            _transaction_progress(self.arrived.read())
            .filter("NOT is_whole")
            .drop("is_whole")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = envelopes.decode_images(envelopes.drop_tombstones(stream)).withColumns(
            {
                "tx_id": envelopes.get_source_integer("txId"),
                "lsn": envelopes.get_source_integer("lsn"),
            }
        )
        reason = f"coalesce({REASON_COLUMN}, if(tx_id IS NULL OR lsn IS NULL, 'no_transaction', NULL))"
        raw_exprs = {
            name: when(isnotnull(REASON_COLUMN), col(name))
            for name in ("msg_key", "msg_value")
        }
        changes = parsed.withColumn(REASON_COLUMN, expr(reason)).withColumns(raw_exprs)
        changes = changes.selectExpr(
            *MESSAGE_SCHEMA.fieldNames(),
            REASON_COLUMN,
            "tx_id",
            "lsn",
            f"{OP_COLUMN} AS op",
            *CUSTOMER_COLUMNS,
        )
        return changes.unionByName(
            envelopes.get_transaction_end_markers(self.marks), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.quarantine.upsert(envelopes.rejected(batch_df), batch)
        events = self.arrived.spec.conform(batch_df.filter(f"{REASON_COLUMN} IS NULL"))
        new_events = events.filter("NOT op <=> 'r'")
        pruned_buffer = self.arrived.read(
            partitions=self.arrived.partitions_of(new_events)
        )
        buffered_events = pruned_buffer.join(
            new_events.select("tx_id").distinct(), "tx_id", "semi"
        )
        with ExitStack() as caches:
            buffered_events = caches.enter_context(cached(buffered_events))
            tx_events = buffered_events.selectExpr("*", "false AS is_new").union(
                new_events.selectExpr("*", "true")
            )
            progress = caches.enter_context(cached(_transaction_progress(tx_events)))
            changes = caches.enter_context(
                cached(_flag_held_changes(tx_events, progress))
            )
            ready_changes = changes.filter("is_held IS NULL").select(*events.columns)
            self._store(ready_changes.unionByName(events.filter("op = 'r'")), batch)
            end_markers = progress.selectExpr(
                "tx_id", "if(is_whole, 0, event_count) AS event_count"
            )
            pending_changes = changes.filter("is_held AND is_new")
            self.arrived.append(
                pending_changes.unionByName(
                    end_markers.dropna(), allowMissingColumns=True
                ),
                batch,
            )

    def _store(self, ready_changes: DataFrame, batch: Batch) -> None:
        applied_lsns = self.decided.lookup(ready_changes.select(*VERSION_KEY))
        candidates = ready_changes.unionByName(applied_lsns, allowMissingColumns=True)
        # If the already applied change is still the latest, op is null and there is nothing to write.
        with cached(
            latest_per_key(candidates, VERSION_KEY, _SORT_COLUMNS).filter(
                "op IS NOT NULL"
            )
        ) as latest:
            self.table.upsert(
                latest.withColumn(DELETED_COLUMN, col("op") == "d"), batch
            )
            self.decided.upsert(latest, batch)


def _transaction_progress(events: DataFrame) -> DataFrame:
    counts = events.groupBy("tx_id").agg(
        count_distinct("lsn").alias("arrived_changes"),
        F.min("event_count").alias("event_count"),
    )
    return counts.withColumn(
        "is_whole", expr("(event_count <= arrived_changes) IS TRUE")
    )


def _flag_held_changes(events: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the changes in ``events``, with ``is_held`` true if still pending and null otherwise."""
    # Pending transactions are few, so they can be broadcast even when the complete ones cannot.
    pending_txs = progress.filter("arrived_changes > 0 AND NOT is_whole")
    pending_flags = pending_txs.selectExpr("tx_id", "true AS is_held")
    return skew_safe_join(
        events.filter("op IS NOT NULL"),
        pending_flags,
        ["tx_id"],
        spread_by=POSITION_KEY,
    )
