"""Streaming jobs that maintain replicas, history tables and aggregates from typed row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans.common_sql import CHANGE_CTES
from rowtide.sources.datasets import load
from rowtide.streaming.first_arrivals import SessionSink
from rowtide.streaming.joins import OrdersWithCustomersSink
from rowtide.streaming.replay import Replay
from rowtide.streaming.states import (
    AddressHistorySink,
    ChangelogSink,
    CohortSink,
    ReplicaSink,
)
from rowtide.workspace import create_scratch_dir


def _replayed_changes(
    spark: SparkSession, input_dir: str, *, backwards: bool = False
) -> Replay:
    return Replay.in_order(
        load(spark, input_dir, "row_changes"), ["lsn"], backwards=backwards
    )


def stream_replica_out_of_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's latest change from a stream whose batches arrive in reverse order."""
    sink = ReplicaSink(create_scratch_dir(spark, "replica"))
    _replayed_changes(spark, input_dir, backwards=True).feed(sink)
    return sink.replica.read()


STREAM_REPLICA_OUT_OF_ORDER_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT id, lsn, op = 'd' AS is_deleted, state.* FROM changes
    QUALIFY lsn = max(lsn) OVER (PARTITION BY id)"""


def stream_retract_changelog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a full changelog with before images, so consumers can retract earlier values."""
    sink = ChangelogSink(
        create_scratch_dir(spark, "changelog"),
        load(spark, input_dir, "source_customers"),
    )
    _replayed_changes(spark, input_dir).feed(sink)
    return sink.changelog.read()


STREAM_RETRACT_CHANGELOG_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT lsn, if(op = 'd', 'DELETE', 'UPDATE_BEFORE') AS row_kind, id, previous.*
    FROM steps WHERE previous IS NOT NULL
    UNION ALL
    SELECT lsn, if(previous IS NULL, 'INSERT', 'UPDATE_AFTER'), id, state.*
    FROM steps WHERE op != 'd'"""


def stream_cohort_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain counts of current customers by signup month across inserts, updates and deletes."""
    sink = CohortSink(
        create_scratch_dir(spark, "cohorts"), load(spark, input_dir, "source_customers")
    )
    _replayed_changes(spark, input_dir).feed(sink)
    return sink.summary.read()


STREAM_COHORT_COUNTS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT coalesce(strftime(state.date_of_joining, '%Y-%m'), 'unknown') AS join_month,
        count(*) AS customer_count, count(*) - count(state.address) AS without_address
    FROM (FROM steps QUALIFY step = max(step) OVER (PARTITION BY id))
    WHERE state IS NOT NULL GROUP BY ALL"""


def stream_address_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain each customer's address history (SCD Type 2) from the change stream."""
    sink = AddressHistorySink(
        create_scratch_dir(spark, "addresses"),
        load(spark, input_dir, "source_customers"),
    )
    _replayed_changes(spark, input_dir).feed(sink)
    return sink.periods.read()


STREAM_ADDRESS_HISTORY_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT id, count(state) OVER turns AS period_no, state.address, lsn AS from_lsn,
        lead(lsn) OVER turns AS to_lsn
    FROM steps
    WHERE (state IS NULL, state.address) IS DISTINCT FROM (previous IS NULL, previous.address)
    WINDOW turns AS (PARTITION BY id ORDER BY step)
    QUALIFY state IS NOT NULL"""


def stream_edit_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each customer's changes, starting a new session after a gap of over 30 minutes."""
    sink = SessionSink(create_scratch_dir(spark, "sessions"))
    _replayed_changes(spark, input_dir).feed(sink)
    return sink.sessions.read()


STREAM_EDIT_SESSIONS_SQL = f"""
    WITH {CHANGE_CTES},
    pauses AS (
        SELECT *, committed_at - lag(committed_at) OVER (PARTITION BY id ORDER BY committed_at)
            > INTERVAL 30 MINUTES AS after_pause
        FROM changes),
    numbered AS (
        SELECT *,
            count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY committed_at) AS burst
        FROM pauses)
    SELECT id, min(committed_at) AS first_at, max(committed_at) AS last_at,
        count(*) AS change_count, count(*) FILTER (op = 'd') AS delete_count
    FROM numbered GROUP BY id, burst"""


def stream_orders_with_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich every order with current customer details as order and change batches interleave."""
    orders = load(spark, input_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    changes = _replayed_changes(spark, input_dir)
    snapshot = load(spark, input_dir, "source_customers")
    sink = OrdersWithCustomersSink(
        create_scratch_dir(spark, "orders"), snapshot, changes.stream
    )
    Replay.in_order(orders, ["o_orderkey"]).feed_beside(changes, sink)
    return sink.joined()


STREAM_ORDERS_WITH_CUSTOMERS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT o_orderkey, o_custkey, o_totalprice, state IS NOT NULL AS has_customer,
        state.name, state.address
    FROM orders LEFT JOIN (FROM steps QUALIFY step = max(step) OVER (PARTITION BY id))
        ON o_custkey = id"""
