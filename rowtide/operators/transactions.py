"""Derive source transactions and primary key changes from row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, expr, lit

from rowtide.operators.changes import (
    deduplicate_changes,
    snapshot_to_states,
    select_dml_changes,
    union_initial_states,
)
from rowtide.operators.graphs import (
    connected_components,
    resolve_chains,
    with_min_per_key,
)
from rowtide.operators.keyed import skew_safe_join
from rowtide.operators.replicas import last_state
from rowtide.operators.timeline import Timeline, nearest
from rowtide.session import fits_one_task
from rowtide.workspace import materialize


def summarize_transactions(row_changes: DataFrame) -> DataFrame:
    """Return each transaction's commit time, LSN range, change counts and distinct id count."""
    changes = deduplicate_changes(row_changes, "tx_id", "committed_at", "op", "id")
    return changes.groupBy("tx_id").agg(
        F.max("committed_at").alias("committed_at"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        expr("count_if(op = 'c') AS creates"),
        expr("count_if(op = 'u') AS updates"),
        expr("count_if(op = 'd') AS deletes"),
        count_distinct("id").alias("id_count"),
    )


def largest_transaction(row_changes: DataFrame) -> int | None:
    """Return the tx_id with the most changes (lowest on a tie), or None if there are no changes."""
    change_counts = deduplicate_changes(row_changes, "tx_id").groupBy("tx_id").count()
    return change_counts.selectExpr("min_by(tx_id, struct(-count, tx_id))").first()[0]


def undo_actions(
    snapshot: DataFrame, row_changes: DataFrame, tx_id: int | None
) -> DataFrame:
    """Return the actions that roll back a transaction, with each customer's pre-transaction values.

    ``action`` is conflict if another transaction has since changed the customer, none if its state
    is unchanged, delete if it did not exist before, and restore otherwise.
    """
    changes = select_dml_changes(row_changes).select("id", "lsn", "tx_id", "after")
    target_tx_id = lit(tx_id).cast("long")
    tx_changes = changes.filter(col("tx_id") == target_tx_id)
    first_lsns = tx_changes.groupBy("id").agg(F.min("lsn").alias("first_lsn"))
    events = union_initial_states(snapshot_to_states(snapshot), changes)
    since_first_lsn = expr("lsn >= first_lsn")
    boundary_states = (
        skew_safe_join(events, first_lsns, ["id"], spread_by=["lsn"], how="inner")
        .groupBy("id")
        .agg(
            last_state(col("is_start") | ~since_first_lsn).alias("earlier"),
            last_state(since_first_lsn).alias("final"),
            bool_or(since_first_lsn & (col("tx_id") != target_tx_id)).alias(
                "is_contested"
            ),
        )
    )
    action = expr("""CASE
        WHEN is_contested THEN 'conflict'
        WHEN final <=> earlier THEN 'none'
        WHEN earlier IS NULL THEN 'delete'
        ELSE 'restore' END AS action""")
    return boundary_states.select(
        "id", target_tx_id.alias("tx_id"), action, "earlier.*"
    )


def replay_groups(row_changes: DataFrame) -> DataFrame:
    """Group each day's transactions so that no two groups change the same customer.

    The result has one row per day and transaction, with its group's minimum tx_id and size. Linking
    each transaction to its customer's minimum tx_id yields the same connected components as linking
    all pairs.
    """
    customer_txs = select_dml_changes(row_changes).selectExpr(
        "date(committed_at) AS commit_day", "id", "tx_id AS node"
    )
    is_small = fits_one_task(row_changes.sparkSession, row_changes.count())
    links = with_min_per_key(
        customer_txs.distinct(), ["commit_day", "id"], "node", is_small=is_small
    )
    edges = links.filter("lowest < node").withColumnRenamed("lowest", "parent")
    components = materialize(connected_components(edges, ["commit_day"]))
    members = (
        customer_txs.selectExpr("commit_day", "node", "node AS parent")
        .unionByName(components)
        .groupBy("commit_day", col("node").alias("tx_id"))
        .agg(F.min("parent").alias("group_id"))
    )
    non_root_counts = components.groupBy(
        "commit_day", col("parent").alias("group_id")
    ).count()
    return skew_safe_join(
        members, non_root_counts, ["commit_day", "group_id"], spread_by=["tx_id"]
    ).selectExpr(
        "commit_day", "tx_id", "group_id", "1 + coalesce(count, 0) AS group_size"
    )


def resolve_final_ids(row_changes: DataFrame) -> DataFrame:
    """Resolve each primary key change to the customer's final id and the number of hops to it.

    Each key change is chained to the next one whose ``prior_id`` matches its new id.
    """
    key_changes = row_changes.filter("op = 'c' AND prior_id IS NOT NULL")
    unpivot_expr = "stack(2, prior_id, false, id, true) AS (at_id, is_arrival)"
    id_events = deduplicate_changes(key_changes, "prior_id", "id").selectExpr(
        "*", unpivot_expr
    )
    timeline = Timeline.of(
        id_events,
        ["at_id"],
        ["lsn", "is_arrival"],
        sample_from=key_changes.selectExpr("lsn", unpivot_expr),
    )
    next_change_lsn = nearest("if(is_arrival, NULL, lsn)")
    new_id_events = timeline.scan(ahead={"next": next_change_lsn}).rows.filter(
        "is_arrival"
    )
    links = new_id_events.selectExpr("lsn AS link", "next", "id AS value", "prior_id")
    return resolve_chains(links).selectExpr(
        "link AS lsn", "prior_id", "value AS final_id", "length AS hops"
    )
