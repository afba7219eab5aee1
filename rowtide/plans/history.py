"""Replicas, history tables and audits built from the source snapshot and typed row changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.replica import create_replica, merge_row_changes
from rowtide.model import VALUES
from rowtide.operators import history, replicas
from rowtide.plans.common import write_and_read_back, load_snapshot_and_changes
from rowtide.plans.common_sql import CHANGE_CTES, VALUE_LIST
from rowtide.sources.datasets import load
from rowtide.workspace import create_scratch_dir


def merge_changes_into_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exact replica of the source by merging changes into its snapshot on id only."""
    snapshot, changes = load_snapshot_and_changes(spark, data_dir)
    replica = create_replica(create_scratch_dir(spark, "replica"), snapshot)
    merge_row_changes(replica, changes)
    return replica.read()


MERGE_CHANGES_INTO_REPLICA_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT id, state.*, lsn AS last_lsn FROM steps
    QUALIFY step = max(step) OVER (PARTITION BY id) AND state IS NOT NULL"""


def soft_delete_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a replica that soft-deletes customers, retaining their last known values."""
    return write_and_read_back(
        replicas.with_soft_deletes(*load_snapshot_and_changes(spark, data_dir)), ["id"]
    )


SOFT_DELETE_REPLICA_SQL = f"""
    WITH {CHANGE_CTES},
    ends AS (
        SELECT *, last_value(state IGNORE NULLS) OVER (PARTITION BY id ORDER BY step) AS known
        FROM steps QUALIFY step = max(step) OVER (PARTITION BY id))
    SELECT id, known.*, state IS NULL AS is_deleted, if(op = 'd', committed_at, NULL) AS deleted_at
    FROM ends WHERE known IS NOT NULL"""


def replica_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the source table as of the start of March 15."""
    return replicas.table_as_of(
        *load_snapshot_and_changes(spark, data_dir), datetime(2024, 3, 15)
    )


REPLICA_AS_OF_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT id, state.* FROM steps WHERE lsn IS NULL OR committed_at <= '2024-03-15'
    QUALIFY step = max(step) OVER (PARTITION BY id) AND state IS NOT NULL"""


def net_changes_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net changes for the week starting March 8, with at most one row per customer."""
    week_bounds = datetime(2024, 3, 8), datetime(2024, 3, 15)
    return replicas.net_changes(
        *load_snapshot_and_changes(spark, data_dir), *week_bounds
    )


NET_CHANGES_IN_WINDOW_SQL = f"""
    WITH {CHANGE_CTES},
    ends AS (
        SELECT id,
            last(state ORDER BY step) FILTER (lsn IS NULL OR committed_at < '2024-03-08')
                AS earlier,
            last(state ORDER BY step) AS later,
            coalesce(later, earlier) AS shown,
            count(*) FILTER (committed_at >= '2024-03-08') AS change_count
        FROM steps WHERE lsn IS NULL OR committed_at < '2024-03-15' GROUP BY id)
    SELECT id, CASE WHEN earlier IS NULL THEN 'c' WHEN later IS NULL THEN 'd' ELSE 'u' END AS op,
        shown.*, change_count
    FROM ends WHERE earlier IS DISTINCT FROM later"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with every customer version and its validity interval."""
    versions = history.build_version_history(
        *load_snapshot_and_changes(spark, data_dir)
    )
    return write_and_read_back(versions, ["id", "version_no"])


CUSTOMER_HISTORY_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT id, count(state) OVER turns AS version_no, state.*,
        lsn AS from_lsn, lead(lsn) OVER turns AS to_lsn,
        committed_at AS valid_from, lead(committed_at) OVER turns AS valid_to,
        to_lsn IS NULL AS is_current
    FROM steps WHERE state IS DISTINCT FROM previous
    WINDOW turns AS (PARTITION BY id ORDER BY step)
    QUALIFY state IS NOT NULL"""


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of each changed column."""
    return history.get_column_changes(*load_snapshot_and_changes(spark, data_dir))


def _values_as_text_sql(state: str) -> str:
    return f"""[{state}.name, {state}.date_of_joining::VARCHAR,
        strftime({state}.updated_at, '%Y-%m-%d %H:%M:%S.%f'), {state}.address]"""


COLUMN_CHANGE_AUDIT_SQL = f"""
    WITH {CHANGE_CTES}
    FROM (SELECT lsn, unnest({list(VALUES)}) AS column_name, id, committed_at,
              unnest({_values_as_text_sql("previous")}) AS old_value,
              unnest({_values_as_text_sql("state")}) AS new_value
          FROM steps WHERE previous IS NOT NULL AND state IS NOT NULL)
    WHERE old_value IS DISTINCT FROM new_value"""


def broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes inconsistent with the previous row state, which suggests missing changes."""
    return history.find_inconsistent_changes(
        *load_snapshot_and_changes(spark, data_dir)
    )


BROKEN_CHANGE_CHAINS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT lsn, id,
        CASE WHEN op = 'c' AND previous IS NOT NULL THEN 'create_of_present'
             WHEN op = 'u' AND previous IS NULL THEN 'update_of_absent'
             WHEN op = 'd' AND previous IS NULL THEN 'delete_of_absent'
             WHEN op != 'c' AND old_row IS NOT NULL AND old_row IS DISTINCT FROM previous
                 THEN 'old_row_differs' END AS finding
    FROM steps WHERE finding IS NOT NULL"""


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backdated changes that an earlier version would supersede if ordered by updated_at."""
    return history.find_backdated_changes(*load_snapshot_and_changes(spark, data_dir))


LATE_CHANGES_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT lsn, id, state.updated_at AS updated_at,
        max(state.updated_at) OVER (PARTITION BY id ORDER BY step) AS newest_before,
        epoch_us(newest_before) - epoch_us(state.updated_at) AS late_micros
    FROM steps QUALIFY late_micros > 0"""


def daily_live_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source table's row count by day."""
    return history.count_live_rows_by_day(*load_snapshot_and_changes(spark, data_dir))


DAILY_LIVE_CUSTOMERS_SQL = f"""
    WITH {CHANGE_CTES},
    days AS (
        SELECT committed_at::DATE AS commit_day,
            count(*) FILTER (op != 'd' AND previous IS NULL) AS added,
            count(*) FILTER (op = 'd' AND previous IS NOT NULL) AS removed
        FROM steps WHERE lsn IS NOT NULL GROUP BY ALL)
    SELECT *, (SELECT count(*) FROM source_customers)
        + (sum(added - removed) OVER (ORDER BY commit_day))::BIGINT AS live_customers
    FROM days"""


def history_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table from full dumps, covering the period before CDC was enabled."""
    versions = history.build_history_from_dumps(load(spark, data_dir, "customer_dumps"))
    return write_and_read_back(versions, ["id", "valid_from"])


HISTORY_FROM_DUMPS_SQL = f"""
    WITH dates AS (
        SELECT dump_date, row_number() OVER (ORDER BY dump_date) AS dump_no
        FROM customer_dumps GROUP BY dump_date),
    islands AS (
        SELECT *,
            dump_no - row_number() OVER (PARTITION BY id, {VALUE_LIST} ORDER BY dump_no) AS run
        FROM (SELECT DISTINCT * FROM customer_dumps) JOIN dates USING (dump_date)),
    runs AS (
        SELECT id, {VALUE_LIST}, run, min(dump_date) AS valid_from, max(dump_no) + 1 AS dump_no
        FROM islands GROUP BY ALL)
    SELECT id, valid_from, dump_date AS valid_to, {VALUE_LIST}
    FROM runs LEFT JOIN dates USING (dump_no)"""
