"""Reconstruct customer state from typed row changes in the database log.

A change has an ``lsn`` (log sequence number, the only reliable ordering), an ``op`` (c, u or d), an
``id``, and the structs ``old_row`` and ``new_row``. Logs can have missing or duplicate rows, so
neither the op nor ``old_row`` is trusted. A customer's initial state is its snapshot row, if any;
c and u set the state to ``new_row``, and d clears it. A state is a struct of the value columns, or
null if the customer does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from rowtide.operators.keyed import DELETED_COLUMN, latest_per_key
from rowtide.operators.timeline import MergeableAggregate, Timeline, highest, nearest


def select_dml_changes(row_changes: DataFrame) -> DataFrame:
    """Select the c, u and d rows and add the resulting state as ``after``. Duplicates are kept."""
    value_columns = row_changes.schema["new_row"].dataType.fieldNames()
    fields_sql = ", ".join(f"new_row.`{name}` AS `{name}`" for name in value_columns)
    changes = row_changes.filter("op IN ('c', 'u', 'd')")
    return changes.selectExpr("*", f"if(op = 'd', NULL, struct({fields_sql})) AS after")


def prune_new_row(row_changes: DataFrame, field_name: str) -> DataFrame:
    """Prune ``new_row`` to one field. Spark cannot prune a struct that is compared as a whole."""
    return row_changes.withColumn("new_row", struct(f"new_row.{field_name}"))


def deduplicate_changes(row_changes: DataFrame, *columns: str) -> DataFrame:
    """Select ``lsn`` and ``columns`` from `select_dml_changes` and remove duplicates."""
    return select_dml_changes(row_changes).select("lsn", *columns).distinct()


def snapshot_to_states(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to ``id``, ``after`` and a null ``lsn`` that sorts before all changes."""
    state = struct(*snapshot.drop("id").columns).alias("after")
    return snapshot.select("id", lit(None).cast("long").alias("lsn"), state)


def get_latest_states(row_changes: DataFrame) -> DataFrame:
    """Return the highest ``lsn`` and its ``after`` state for each customer."""
    return latest_per_key(
        select_dml_changes(row_changes).select("id", "lsn", "after"), ["id"], ["lsn"]
    )


def get_latest_changes(row_changes: DataFrame) -> DataFrame:
    """Return each customer's latest change: ``id``, ``lsn``, value columns and `DELETED_COLUMN`."""
    latest_states = get_latest_states(row_changes)
    return latest_states.selectExpr(
        "id", "lsn", "after.*", f"after IS NULL AS {DELETED_COLUMN}"
    )


def get_newer_states(states: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_states` that are newer than the stored ``states``.

    The stored state, if any, is included as ``before``.
    """
    stored_states = states.selectExpr("id", "lsn AS stored_lsn", "after AS before")
    joined = get_latest_states(row_changes).join(stored_states, "id", "left")
    return joined.filter("stored_lsn IS NULL OR stored_lsn < lsn").drop("stored_lsn")


def union_initial_states(initial_states: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the changes with the initial states, flagging the latter with ``is_start``."""
    return changes.withColumn("is_start", lit(False)).unionByName(
        initial_states.withColumn("is_start", lit(True)), allowMissingColumns=True
    )


def _build_timeline(
    initial_states: DataFrame, row_changes: DataFrame, *columns: str
) -> Timeline:
    events = union_initial_states(
        initial_states, deduplicate_changes(row_changes, "id", "after", *columns)
    )
    # A customer has at most one initial state, so sampling the changes is enough to find hot keys.
    sample = row_changes.selectExpr("id", "lsn", "false AS is_start")
    return Timeline.of(events, ["id"], ["lsn", "is_start"], sample_from=sample)


def build_customer_timeline(
    snapshot: DataFrame, row_changes: DataFrame, *columns: str
) -> Timeline:
    """Build a timeline of each customer's snapshot row and deduplicated changes.

    Change rows also include ``columns``.
    """
    return _build_timeline(snapshot_to_states(snapshot), row_changes, *columns)


def with_state_before(timeline: Timeline, **lookahead: MergeableAggregate) -> Timeline:
    """Add each change's ``before`` state and any aggregates over later events in a single scan."""
    timeline = timeline.scan(back={"before": nearest("struct(after)")}, ahead=lookahead)
    return timeline.then(lambda df: df.withColumn("before", col("before.after")))


def build_incremental_timeline(states: DataFrame, row_changes: DataFrame) -> Timeline:
    """Build a timeline of stored states (``id``, ``lsn``, ``after``) and subsequent changes.

    Adds ``before`` using `with_state_before`. Changes at or below a stored state's LSN are dropped
    because they have already been applied.
    """
    timeline = with_state_before(
        _build_timeline(states, row_changes), is_applied=highest("is_start")
    )
    return timeline.then(
        lambda df: df.filter("is_applied IS NOT TRUE").drop("is_applied")
    )


def transitions(
    snapshot: DataFrame, row_changes: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per change with ``lsn``, ``id``, ``columns``, ``before`` and ``after``."""
    timeline = with_state_before(
        build_customer_timeline(snapshot, row_changes, *columns)
    )
    return timeline.rows.filter("NOT is_start").drop("is_start")
