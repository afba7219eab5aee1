"""Customer history: SCD Type 2 versions, audit trails and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from rowtide.functions.text import value_text
from rowtide.functions.times import to_micros
from rowtide.operators.changes import (
    build_customer_timeline,
    prune_new_row,
    transitions,
    with_state_before,
)
from rowtide.operators.timeline import Timeline, highest, nearest, total


def build_state_intervals(
    timeline: Timeline, *, ended_by: str, start_no: str = "1"
) -> DataFrame:
    """Return one row per contiguous interval in which a customer exists with the same state.

    ``timeline`` comes from `with_state_before`. Each row is the event that opened the interval,
    plus ``stretch_no`` (the interval number) and ``ended_by`` (that SQL expression evaluated on
    the closing change, or null if the interval is still open). ``start_no`` is a SQL expression
    for the interval number of the initial state.
    """
    increment_expr = f"if(is_start, {start_no}, int(after IS NOT NULL))"
    state_changes = timeline.then(
        lambda df: df.filter("is_start OR NOT before <=> after")
    )
    scanned = state_changes.scan(
        back={"stretch_no": total(increment_expr)},
        ahead={"ended_by": nearest(ended_by)},
    )
    intervals = scanned.rows.filter("after IS NOT NULL")
    return intervals.withColumn("stretch_no", expr(f"stretch_no + {increment_expr}"))


def build_version_history(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with each version's LSN and commit time bounds.

    No-op changes neither open nor close a version. The snapshot version has a null start, and
    the current version has a null end.
    """
    timeline = with_state_before(
        build_customer_timeline(snapshot, row_changes, "committed_at")
    )
    return build_state_intervals(
        timeline, ended_by="struct(lsn, committed_at)"
    ).selectExpr(
        "id",
        "stretch_no AS version_no",
        "after.*",
        "lsn AS from_lsn",
        "ended_by.lsn AS to_lsn",
        "committed_at AS valid_from",
        "ended_by.committed_at AS valid_to",
        "ended_by IS NULL AS is_current",
    )


def get_column_changes(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Return one row per column change to an existing customer, with old and new values as text.

    Old values come from the replayed state, so the log does not need to include before images.
    """
    changes = transitions(snapshot, row_changes, "committed_at")
    column_diffs = []
    for field in changes.schema["after"].dataType:
        old = col("before")[field.name]
        new = col("after")[field.name]
        diff = struct(
            lit(field.name).alias("column_name"),
            value_text(old, field.dataType).alias("old_value"),
            value_text(new, field.dataType).alias("new_value"),
        )
        column_diffs.append(when(~old.eqNullSafe(new), diff))
    return (
        changes.filter("before IS NOT NULL AND after IS NOT NULL")
        .select("lsn", "id", "committed_at", inline(array(*column_diffs)))
        .filter("column_name IS NOT NULL")
        .select("lsn", "column_name", "id", "committed_at", "old_value", "new_value")
    )


def find_inconsistent_changes(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Find changes that conflict with the preceding state, which indicates missing changes."""
    finding_expr = """CASE
        WHEN op = 'c' THEN if(before IS NULL, NULL, 'create_of_present')
        WHEN before IS NULL THEN if(op = 'u', 'update_of_absent', 'delete_of_absent')
        WHEN old_row IS NOT NULL AND NOT old_row <=> before THEN 'old_row_differs' END"""
    changes = transitions(snapshot, row_changes, "op", "old_row")
    return changes.selectExpr("lsn", "id", f"{finding_expr} AS finding").filter(
        "finding IS NOT NULL"
    )


def find_backdated_changes(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Find changes whose ``updated_at`` is earlier than the customer's previous maximum."""
    pruned_inputs = snapshot.select("id", "updated_at"), prune_new_row(
        row_changes, "updated_at"
    )
    timeline = build_customer_timeline(*pruned_inputs)
    events = timeline.scan(back={"newest_before": highest("after.updated_at")}).rows
    lateness = to_micros(col("newest_before")) - to_micros(col("after.updated_at"))
    return events.filter("after.updated_at < newest_before").select(
        "lsn", "id", "after.updated_at", "newest_before", lateness.alias("late_micros")
    )


def count_live_rows_by_day(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Count customers added, removed and live at end of day, for each day with changes."""
    # Only row existence matters, so prune to the narrowest value column.
    pruned_inputs = snapshot.select("id", "date_of_joining"), prune_new_row(
        row_changes, "date_of_joining"
    )
    changes = transitions(*pruned_inputs, "committed_at")
    daily_counts = changes.groupBy(to_date("committed_at").alias("commit_day")).agg(
        expr("count_if(before IS NULL AND after IS NOT NULL) AS added"),
        expr("count_if(before IS NOT NULL AND after IS NULL) AS removed"),
    )
    # The unpartitioned window is safe because it holds only one row per day.
    net_growth = F.sum(expr("added - removed")).over(Window.orderBy("commit_day"))
    return daily_counts.withColumn("live_customers", net_growth + snapshot.count())


def to_retract_changelog(changes: DataFrame) -> DataFrame:
    """Convert changes with ``before`` and ``after`` states to a retract changelog.

    Each change emits an INSERT, a DELETE, or an UPDATE_BEFORE and UPDATE_AFTER pair. Deleting a
    nonexistent customer emits nothing.
    """
    stack_expr = """stack(2,
        if(after IS NULL, 'DELETE', 'UPDATE_BEFORE'), before,
        if(before IS NULL, 'INSERT', 'UPDATE_AFTER'), after) AS (row_kind, state)"""
    changelog = changes.selectExpr("lsn", "id", stack_expr).filter("state IS NOT NULL")
    return changelog.select("lsn", "row_kind", "id", "state.*")


def build_history_from_dumps(dumps: DataFrame) -> DataFrame:
    """Return one row per run of consecutive dumps in which a customer has the same values.

    ``valid_from`` is the run's first dump date. ``valid_to`` is the first dump date after the
    run, or null if there is none.
    """
    value_columns = dumps.drop("id", "dump_date").columns
    # One row per dump date keeps both the unpartitioned window and the broadcast small.
    next_date = lead("dump_date").over(Window.orderBy("dump_date"))
    dump_dates = dumps.select("dump_date").distinct().withColumn("next_date", next_date)
    states = dumps.select(
        "id", "dump_date", struct(*value_columns).alias("state")
    ).distinct()

    # After deduplication, a customer has at most one row per dump.
    customer_window = Window.partitionBy("id").orderBy("dump_date")
    expected = lag(struct(col("next_date").alias("dump_date"), "state")).over(
        customer_window
    )
    is_run_start = ~expected.eqNullSafe(struct("dump_date", "state"))
    return (
        states.join(broadcast(dump_dates), "dump_date")
        .withColumn("run", count_if(is_run_start).over(customer_window))
        .groupBy("id", "run", "state")
        .agg(
            F.min("dump_date").alias("valid_from"),
            max_by("next_date", "dump_date").alias("valid_to"),
        )
        .select("id", "valid_from", "valid_to", "state.*")
    )
