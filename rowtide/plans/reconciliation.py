"""Reconciliation between the source, its dumps and the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.maintenance import resync
from rowtide.model import VALUES
from rowtide.operators import reconciliation
from rowtide.operators.keyed import diff_by_key
from rowtide.operators.merge_effects import compute_merged_rows
from rowtide.plans.common import (
    create_populated_target,
    write_and_read_back,
    load_snapshot_and_changes,
)
from rowtide.plans.common_sql import (
    CHANGE_CTES,
    DEFAULTED_COLUMNS,
    MESSAGE_CTES,
    merged_sql,
    state_sql,
)
from rowtide.sources.datasets import load, load_messages

_IN_FIRST_HOUR = "committed_at < '2024-03-01 01:00:00'"

# differing: the ids that differ between the latest dump (a) and the source (b).
_DIFF_CTES = f"""
    latest AS (SELECT max(dump_date) AS dump_date FROM customer_dumps),
    dumped AS (
        SELECT DISTINCT id, {state_sql("customer_dumps")} AS a
        FROM customer_dumps JOIN latest USING (dump_date)),
    live AS (SELECT id, {state_sql("source_customers")} AS b FROM source_customers),
    differing AS (FROM dumped FULL JOIN live USING (id) WHERE a IS DISTINCT FROM b)"""


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture changes without a change log by diffing the latest dump against the source."""
    _, dump_df = reconciliation.latest_dump(load(spark, data_dir, "customer_dumps"))
    diff_df = diff_by_key(dump_df, load(spark, data_dir, "source_customers"), ["id"])
    return reconciliation.flatten_diff(diff_df)


DIFF_SNAPSHOTS_SQL = f"""
    WITH {_DIFF_CTES}
    SELECT id, CASE WHEN a IS NULL THEN 'c' WHEN b IS NULL THEN 'd' ELSE 'u' END AS op,
        {", ".join(f"a.{name} AS old_{name}" for name in VALUES)},
        {", ".join(f"b.{name} AS new_{name}" for name in VALUES)}
    FROM differing"""


def polling_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes since the latest dump that an incremental extract on updated_at would miss."""
    dumped_at, dump_df = reconciliation.latest_dump(
        load(spark, data_dir, "customer_dumps")
    )
    return reconciliation.find_polling_misses(
        dump_df, load(spark, data_dir, "source_customers"), dumped_at
    )


POLLING_MISSES_SQL = f"""
    WITH {_DIFF_CTES}
    SELECT id, CASE WHEN b IS NULL THEN 'deleted' WHEN b.updated_at IS NULL THEN 'null_time'
                    ELSE 'old_time' END AS reason
    FROM differing WHERE coalesce(b.updated_at < (FROM latest), true)"""


def drifted_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use checksums to find the 16-id ranges where an hour-old snapshot differs from the source."""
    snapshot_df, changes_df = load_snapshot_and_changes(spark, data_dir)
    source_hashes_df = reconciliation.hashes_after_changes(
        snapshot_df, changes_df.filter(_IN_FIRST_HOUR)
    )
    return reconciliation.drifted_ranges(
        source_hashes_df, reconciliation.row_hashes(snapshot_df)
    )


DRIFTED_ID_RANGES_SQL = f"""
    WITH {CHANGE_CTES},
    live AS (
        SELECT id, state AS b FROM steps WHERE lsn IS NULL OR {_IN_FIRST_HOUR}
        QUALIFY step = max(step) OVER (PARTITION BY id)),
    copied AS (SELECT id, state AS a FROM steps WHERE lsn IS NULL)
    SELECT id & ~15 AS first_id, id | 15 AS last_id, count(b) AS source_rows, count(a) AS copy_rows
    FROM copied FULL JOIN live USING (id) GROUP BY ALL HAVING bool_or(a IS DISTINCT FROM b)"""


def validate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per check, the source rows that are implausible or would be altered by the target.

    Each failing id is written to a table along with the checks it failed.
    """
    source_df = load(spark, data_dir, "source_customers")
    checks = reconciliation.source_checks()
    write_and_read_back(
        reconciliation.failed_checks(source_df, checks), ["id", "check_name"]
    )
    return reconciliation.check_summary(source_df, checks)


VALIDATE_SOURCE_ROWS_SQL = """
    SELECT check_name, count(*) FILTER (fails) AS failed_rows, min(id) FILTER (fails) AS first_id,
        count(id) AS total_rows
    FROM (SELECT id,
              unnest(['null_name', 'null_date_of_joining', 'null_updated_at', 'null_address',
                      'null_word', 'sub_millisecond', 'updated_before_joining']) AS check_name,
              unnest([name IS NULL, date_of_joining IS NULL, updated_at IS NULL, address IS NULL,
                      name = 'null' OR address = 'null', epoch_us(updated_at) % 1000 != 0,
                      updated_at < date_of_joining]) AND id IS NOT NULL AS fails
          FROM (FROM source_customers UNION ALL BY NAME SELECT NULL AS id))
    GROUP BY check_name"""


def reconcile_source_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingested table against the source and return each customer's status."""
    target_df = compute_merged_rows(
        load(spark, data_dir, "lake_customers"), load_messages(spark, data_dir)
    )
    return reconciliation.reconcile(
        load(spark, data_dir, "source_customers"), target_df
    )


RECONCILE_SOURCE_AND_TABLE_SQL = f"""
    WITH {MESSAGE_CTES},
    target AS ({merged_sql()}),
    wanted AS (SELECT {DEFAULTED_COLUMNS} FROM source_customers),
    counts AS (SELECT id, count(*) AS versions FROM target GROUP BY id)
    SELECT id,
        CASE WHEN versions IS NULL THEN 'missing' WHEN wanted.id IS NULL THEN 'orphan'
             WHEN wanted.id NOT IN (SELECT id FROM (FROM wanted INTERSECT FROM target)) THEN 'stale'
             WHEN versions > 1 THEN 'extra_versions' ELSE 'equal' END AS status,
        coalesce(versions, 0) AS version_count
    FROM counts FULL JOIN wanted USING (id)"""


def resync_table_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the drifted target from the source and return the actions applied."""
    return resync(
        create_populated_target(spark, data_dir),
        load(spark, data_dir, "source_customers"),
    )


RESYNC_TABLE_FROM_SOURCE_SQL = f"""
    WITH wanted AS (SELECT {DEFAULTED_COLUMNS} FROM source_customers)
    SELECT *, 'insert' AS action FROM wanted ANTI JOIN lake_customers USING (id, updated_at)
    UNION ALL
    SELECT *, 'delete' FROM lake_customers ANTI JOIN wanted USING (id, updated_at)
    UNION ALL
    SELECT *, 'update' FROM (FROM wanted EXCEPT FROM lake_customers)
        SEMI JOIN lake_customers USING (id, updated_at)"""
