"""Target table setup, reads and maintenance."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, pmod, to_date, trunc

from rowtide.jobs import maintenance
from rowtide.jobs.ingest import merge_messages
from rowtide.jobs.target import preview, read_id_range, set_up_target
from rowtide.model import TARGET, TARGET_TABLE_NAME
from rowtide.operators import versions
from rowtide.plans.common import (
    create_populated_target,
    create_populated_warehouse,
    create_scratch_table,
    stored,
)
from rowtide.plans.common_sql import CHANGE_CTES
from rowtide.sources.datasets import load, load_messages
from rowtide.tables.commits import CommitConflict
from rowtide.tables.spec import TableSpec, by_month
from rowtide.workspace import create_scratch_dir


def _partition_day() -> Column:
    return to_date("updated_at").alias("partition_day")


def _folder_day() -> Column:
    return expr("date(substring_index(folder, '=', -1)) AS partition_day")


def _count_files_by_day(files: DataFrame, count_column: str) -> DataFrame:
    return files.groupBy(_folder_day()).agg(count("*").alias(count_column))


def setup_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the target in a new warehouse, rerun setup, and summarize its partitions."""
    table = set_up_target(create_populated_warehouse(spark, data_dir))
    return (
        table.read()
        .groupBy(_partition_day())
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("id_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


SETUP_TARGET_TABLE_SQL = """
    SELECT updated_at::DATE AS partition_day, count(*) AS row_count, count(DISTINCT id) AS id_count,
        min(id) AS min_id, max(id) AS max_id
    FROM lake_customers GROUP BY ALL"""


def read_customer_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the target table by name and return every version of ids 1 to 100."""
    create_populated_warehouse(spark, data_dir)
    return read_id_range(spark, TARGET_TABLE_NAME, 1, 100)


READ_CUSTOMER_RANGE_SQL = "FROM lake_customers WHERE id BETWEEN 1 AND 100"


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 target rows in key order, without truncation."""
    return preview(load(spark, data_dir, "lake_customers"))


PREVIEW_TABLE_SQL = "FROM lake_customers ORDER BY id, updated_at LIMIT 20"


def read_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows updated in a time range, pruning daily partitions outside it."""
    table = create_populated_target(spark, data_dir)
    return table.read_between(
        "updated_at", datetime(2024, 1, 10, 12), datetime(2024, 1, 17)
    )


READ_DAY_RANGE_SQL = """
    FROM lake_customers WHERE updated_at >= '2024-01-10 12:00:00' AND updated_at < '2024-01-17'"""


def current_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer in the target."""
    return versions.current_versions(load(spark, data_dir, "lake_customers"))


CURRENT_CUSTOMER_VERSIONS_SQL = """
    SELECT *, count(*) OVER same_id AS version_count,
        min(updated_at) OVER same_id AS first_updated_at
    FROM lake_customers WINDOW same_id AS (PARTITION BY id)
    QUALIFY updated_at = max(updated_at) OVER same_id"""


def enrich_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the customer version valid at event time, using an as-of join."""
    events_df = load(spark, data_dir, "events").select("event_id", "ts", "user_id")
    customers_df = load(spark, data_dir, "lake_customers").select(
        "id", "updated_at", "name", "address"
    )
    return versions.join_as_of(events_df, customers_df, customer="user_id", time="ts")


ENRICH_EVENTS_AS_OF_SQL = """
    SELECT event_id, ts, user_id, updated_at, name, address
    FROM events ASOF LEFT JOIN lake_customers ON user_id = id AND ts >= updated_at"""


def compact_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the target in four appends, compact it, and count rows and files per daily partition."""
    table = create_scratch_table(spark, TARGET)
    customers_df = load(spark, data_dir, "lake_customers")
    num_appends = 4
    for remainder in range(num_appends):
        table.append(customers_df.filter(pmod("id", num_appends) == remainder))
    files_before_df = _count_files_by_day(table.files(), "files_before")
    maintenance.compact(table)
    files_after_df = _count_files_by_day(table.files(), "files_after")
    daily_counts_df = (
        table.read()
        .groupBy(_partition_day())
        .agg(count("*").alias("row_count"), count_distinct("id").alias("id_count"))
    )
    return daily_counts_df.join(files_before_df, "partition_day").join(
        files_after_df, "partition_day"
    )


def repartition_table_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the target into monthly partitions sorted by id, and summarize the new partitions."""
    spec = replace(TARGET, partitioning=[by_month("updated_at")])
    customers_df = load(spark, data_dir, "lake_customers")
    monthly_table = maintenance.copy_to_layout(
        customers_df, create_scratch_dir(spark, "table"), spec
    )
    df = monthly_table.read().select("id", _partition_day())
    return df.groupBy(trunc("partition_day", "month").alias("partition_month")).agg(
        count("*").alias("row_count"),
        count_distinct("partition_day").alias("day_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


REPARTITION_TABLE_BY_MONTH_SQL = """
    SELECT date_trunc('month', updated_at)::DATE AS partition_month, count(*) AS row_count,
        count(DISTINCT updated_at::DATE) AS day_count, min(id) AS min_id, max(id) AS max_id
    FROM lake_customers GROUP BY ALL"""


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the versions superseded by mid-January and return the remaining rows."""
    table = create_populated_target(spark, data_dir)
    maintenance.expire_versions(table, datetime(2024, 1, 15))
    maintenance.vacuum_table(table, keep_last=1)
    return table.read()


EXPIRE_OLD_VERSIONS_SQL = """
    FROM lake_customers
    QUALIFY coalesce(lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) > '2024-01-15',
                     true)"""


def expire_commits_and_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum the files left by old commits and a failed write, keeping all current rows.

    Returns one row per daily partition that had files: its final ``row_count``, its data file
    counts ``files_before`` and ``files_after``, and ``freed_bytes``. ``unfreed_files`` and
    ``unfreed_bytes`` cover unreferenced files that this process is not allowed to delete.
    """
    table = create_populated_target(spark, data_dir)
    stale_commit = table.commit()
    merge_messages(table, load_messages(spark, data_dir))
    # A compaction started before the merge hits a commit conflict and leaves orphan files.
    with suppress(CommitConflict):
        table.rewrite(
            stale_commit, sorted(stale_commit.partitions)[-1:], lambda df: df, "compact"
        )

    report_df = maintenance.vacuum_with_partition_report(table, keep_last=1).withColumn(
        "folder", _folder_day()
    )
    report_df = report_df.withColumnRenamed("folder", "partition_day")
    row_counts_df = (
        table.read().groupBy(_partition_day()).agg(count("*").alias("row_count"))
    )
    return row_counts_df.join(report_df, "partition_day", "right").fillna(0)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge customers deleted at the source from the target and dumps, counting removed rows."""
    dumps_df = load(spark, data_dir, "customer_dumps")
    tables = {
        "lake": create_populated_target(spark, data_dir),
        "dump": stored(dumps_df, TableSpec(dumps_df.schema)),
    }
    return maintenance.erase_deleted(load(spark, data_dir, "row_changes"), tables)


ERASE_DELETED_CUSTOMERS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT id, committed_at AS deleted_at,
        (SELECT count(*) FROM lake_customers WHERE id = changes.id) AS lake_rows_removed,
        (SELECT count(*) FROM customer_dumps WHERE id = changes.id) AS dump_rows_removed
    FROM changes QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op = 'd'"""
