"""Rebuild replicas of the source table from a snapshot and its row changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from rowtide.functions.times import moment
from rowtide.operators.changes import (
    deduplicate_changes,
    get_latest_changes,
    snapshot_to_states,
    select_dml_changes,
    union_initial_states,
)
from rowtide.operators.keyed import apply_changes


def last_state(condition: Column) -> Column:
    """Return an aggregate for the ``after`` state of the latest event matching ``condition``."""
    return max_by("after", when(condition, struct("lsn")))


def table_as_of(
    snapshot: DataFrame, row_changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply the changes committed at or before ``as_of`` to the snapshot."""
    committed_changes = row_changes.filter(col("committed_at") <= moment(as_of))
    return apply_changes(snapshot, get_latest_changes(committed_changes), ["id"])


def net_changes(
    snapshot: DataFrame, row_changes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the net effect of the changes committed in the interval ``[start, end)``.

    The result has one row per changed customer, with ``op`` (c, u or d), the new values (old values
    for deletes) and the ``change_count`` in the interval. Changes that cancel out produce no row.
    """
    in_period = col("committed_at") >= moment(start)
    committed_changes = row_changes.filter(col("committed_at") < moment(end))
    changes = deduplicate_changes(committed_changes, "id", "committed_at", "after")
    boundary_states = (
        union_initial_states(snapshot_to_states(snapshot), changes)
        .groupBy("id")
        .agg(
            last_state(col("is_start") | ~in_period).alias("earlier"),
            last_state(lit(True)).alias("later"),
            count_if(in_period).alias("change_count"),
        )
    )
    diff = boundary_states.filter("NOT earlier <=> later").selectExpr(
        "id",
        "CASE WHEN earlier IS NULL THEN 'c' WHEN later IS NULL THEN 'd' ELSE 'u' END AS op",
        "coalesce(later, earlier) AS state",
        "change_count",
    )
    return diff.select("id", "op", "state.*", "change_count")


def with_soft_deletes(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Return every customer ever seen, with its last values, ``is_deleted`` and ``deleted_at``."""
    events = union_initial_states(
        snapshot_to_states(snapshot), select_dml_changes(row_changes)
    )
    latest_states = events.groupBy("id").agg(
        last_state(isnotnull("after")).alias("state"),
        expr("max_by(if(op = 'd', committed_at, NULL), struct(lsn)) AS deleted_at"),
    )
    return latest_states.filter("state IS NOT NULL").selectExpr(
        "id", "state.*", "deleted_at IS NOT NULL AS is_deleted", "deleted_at"
    )
