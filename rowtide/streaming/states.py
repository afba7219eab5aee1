"""Sinks for typed row changes that depend on each customer's previous state.

Spark's state store holds that state with its last applied LSN, so a batch reads only the states
of its own customers, and duplicate changes have no effect. All sinks except `ReplicaSink` require
each customer's changes to arrive in LSN order.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtide.functions.evaluation import with_column_no_pushdown
from rowtide.model import VALUE_COLUMNS_DDL
from rowtide.operators.changes import (
    get_newer_states,
    build_incremental_timeline,
    get_latest_changes,
    get_latest_states,
    prune_new_row,
    snapshot_to_states,
)
from rowtide.operators.history import to_retract_changelog, build_state_intervals
from rowtide.operators.keyed import DELETED_COLUMN, latest_per_key
from rowtide.paths import SharedPath
from rowtide.streaming.memory import KeyedStateStore
from rowtide.streaming.runner import Sink
from rowtide.tables.commits import SNAPSHOT, Batch
from rowtide.tables.spec import TableSpec, by_range
from rowtide.tables.table import Table
from rowtide.workspace import cached


class ReplicaSink(Sink):
    """Keeps the change with the highest LSN for each customer, regardless of arrival order.

    Customers are soft-deleted with ``is_deleted``, so that an older write cannot restore them.
    """

    is_stateful = True

    def __init__(self, base_dir: SharedPath, snapshot: DataFrame | None = None):
        schema_ddl = f"id bigint, lsn bigint, is_deleted boolean, {VALUE_COLUMNS_DDL}"
        spec = TableSpec.of(schema_ddl, ["id"], [by_range("id")])
        self.replica = Table.create(base_dir / "replica", spec)
        if snapshot is not None:
            initial_rows = snapshot.selectExpr(
                "*", "NULL AS lsn", "false AS is_deleted"
            )
            self.replica.append(initial_rows, SNAPSHOT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Use a streaming aggregation to emit the latest change so far per customer in a batch."""
        # This also hides the aggregation's sort order, which would stop Spark from caching a batch.
        return with_column_no_pushdown(
            get_latest_changes(stream), "is_deleted", col(DELETED_COLUMN)
        ).drop(DELETED_COLUMN)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.replica.upsert(batch_df, batch)


class CustomerStateSink(Sink):
    """Calls `apply_changes` with each batch's changes and its customers' previous states."""

    is_stateful = True

    def __init__(self, base_dir: SharedPath, snapshot: DataFrame):
        schema_ddl = f"id bigint, lsn bigint, after struct<{VALUE_COLUMNS_DDL}>"
        self.memory = KeyedStateStore(base_dir / "states", schema_ddl, ["id"], ["lsn"])
        self.memory.seed(snapshot_to_states(snapshot))

    @abstractmethod
    def apply_changes(
        self, changes: DataFrame, states: DataFrame, batch: Batch
    ) -> None:
        """Write one batch of changes idempotently, as in `apply`.

        ``states`` holds ``id``, the last applied ``lsn`` and the resulting state in ``after``.
        """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.memory.recall(stream.select("lsn", "op", "id", "new_row"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        changes, states = self.memory.split(batch_df)
        self.apply_changes(changes, states, batch)
        self.memory.remember(get_latest_states(changes))


class ChangelogSink(CustomerStateSink):
    """Appends every change to a changelog, with retractions for updated and deleted rows."""

    def __init__(self, base_dir: SharedPath, snapshot: DataFrame):
        super().__init__(base_dir, snapshot)
        schema_ddl = f"lsn bigint, row_kind string, id bigint, {VALUE_COLUMNS_DDL}"
        spec = TableSpec.of(schema_ddl, ["lsn", "row_kind"])
        self.changelog = Table.create(base_dir / "changelog", spec)

    def apply_changes(
        self, changes: DataFrame, states: DataFrame, batch: Batch
    ) -> None:
        transitions = build_incremental_timeline(states, changes).rows.filter(
            "NOT is_start"
        )
        self.changelog.append(to_retract_changelog(transitions), batch)


class CohortSink(CustomerStateSink):
    """Maintains counts of current customers, and of those without an address, by join month.

    Each batch retracts a changed customer's old state from the summary and adds the new one.
    """

    def __init__(self, base_dir: SharedPath, snapshot: DataFrame):
        super().__init__(base_dir, snapshot)
        schema_ddl = "join_month string, customer_count bigint, without_address bigint"
        self.summary = Table.create(
            base_dir / "summary", TableSpec.of(schema_ddl, ["join_month"])
        )
        self._add(snapshot.selectExpr("struct(*) AS state", "1L AS weight"), SNAPSHOT)

    def apply_changes(
        self, changes: DataFrame, states: DataFrame, batch: Batch
    ) -> None:
        transitions = get_newer_states(states, changes)
        weighted_states = transitions.selectExpr(
            "stack(2, before, -1L, after, 1L) AS (state, weight)"
        )
        self._add(weighted_states.filter("state IS NOT NULL"), batch)

    def _add(self, weighted_states: DataFrame, batch: Batch) -> None:
        deltas = weighted_states.selectExpr(
            "coalesce(left(string(state.date_of_joining), 7), 'unknown') AS join_month",
            "weight AS customer_count",
            "if(state.address IS NULL, weight, 0) AS without_address",
        )
        by_month = deltas.unionByName(self.summary.read()).groupBy("join_month")
        totals = by_month.agg(*(F.sum(name).alias(name) for name in deltas.columns[1:]))
        self.summary.overwrite(totals.filter("customer_count > 0"), batch)


class AddressHistorySink(Sink):
    """Maintains an SCD Type 2 history with one row per customer's continuous period at an address.

    Each customer's latest period is also in the state store, so no batch has to read the history.
    """

    is_stateful = True

    def __init__(self, base_dir: SharedPath, snapshot: DataFrame):
        schema_ddl = "id bigint, period_no bigint, address string, from_lsn bigint, to_lsn bigint"
        spec = TableSpec.of(schema_ddl, ["id", "period_no"], [by_range("id")])
        self.periods = Table.create(base_dir / "periods", spec)
        self.memory = KeyedStateStore(
            base_dir / "last", schema_ddl, ["id"], ["period_no", "to_lsn"]
        )
        initial_periods = snapshot.selectExpr(
            "*", "1 AS period_no", "NULL AS from_lsn", "NULL AS to_lsn"
        )
        self.periods.append(initial_periods, SNAPSHOT)
        self.memory.seed(initial_periods)

    def prepare(self, stream: DataFrame) -> DataFrame:
        addresses = prune_new_row(stream, "address")
        return self.memory.recall(addresses.select("lsn", "op", "id", "new_row"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        changes, latest_periods = self.memory.split(batch_df)
        start_states = latest_periods.selectExpr(
            "id",
            "period_no",
            "coalesce(to_lsn, from_lsn) AS lsn",
            "if(to_lsn IS NULL, struct(address), NULL) AS after",
        )
        periods = build_state_intervals(
            build_incremental_timeline(start_states, changes),
            ended_by="lsn",
            start_no="period_no",
        )
        changed_periods = periods.filter(
            "NOT is_start OR ended_by IS NOT NULL"
        ).selectExpr(
            "id",
            "stretch_no AS period_no",
            "after.address",
            "lsn AS from_lsn",
            "ended_by AS to_lsn",
        )
        with cached(changed_periods):
            self.periods.upsert(changed_periods, batch)
            self.memory.remember(latest_per_key(changed_periods, ["id"], ["period_no"]))
