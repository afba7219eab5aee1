"""Plans that merge a batch of messages into a populated target table and report the effects."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.times import moment
from rowtide.jobs.ingest import backfill_days, merge_messages, replay_repaired
from rowtide.jobs.target import read_change_feed
from rowtide.model import TARGET, VERSION_KEY
from rowtide.operators import merge_effects
from rowtide.plans.common import (
    create_populated_target,
    create_scratch_table,
    write_and_read_back,
)
from rowtide.plans.common_sql import (
    MESSAGE_CTES,
    NEWEST_FIRST,
    POSITION_LIST,
    SOURCE_LSN,
    VALUE_LIST,
    WINDOW_START,
    image_sql,
    merged_sql,
)
from rowtide.sources.datasets import load, load_messages


def merge_changes_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to the target table by key and read it back."""
    table = create_populated_target(spark, data_dir)
    merge_messages(table, load_messages(spark, data_dir))
    return table.read()


MERGE_CHANGES_INTO_TABLE_SQL = f"WITH {MESSAGE_CTES} {merged_sql()}"


def backfill_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two weeks of day partitions from the log and read back the full table."""
    table = create_populated_target(spark, data_dir)
    backfill_days(
        table, load_messages(spark, data_dir), date(2024, 1, 25), date(2024, 2, 7)
    )
    return table.read()


BACKFILL_DAY_PARTITIONS_SQL = f"""
    WITH {MESSAGE_CTES} {merged_sql("updated_at::DATE BETWEEN '2024-01-25' AND '2024-02-07'")}"""


def roll_back_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log in two commits, roll back the second, and read the table."""
    table = create_populated_target(spark, data_dir)
    messages = load_messages(spark, data_dir)
    is_before_cutoff = col("msg_time") < moment(datetime(2024, 2, 15))
    merge_messages(table, messages.filter(is_before_cutoff))
    last_good_commit = table.commit().number
    merge_messages(table, messages.filter(~is_before_cutoff))
    table.roll_back(last_good_commit)
    return table.read()


ROLL_BACK_TABLE_SQL = f"""WITH {MESSAGE_CTES} {merged_sql("msg_time < '2024-02-15'")}"""


def table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a merge's inserts, updates and deletes to a change feed table for downstream use."""
    table = create_populated_target(spark, data_dir)
    merge_messages(table, load_messages(spark, data_dir))
    return write_and_read_back(read_change_feed(table, since=0), VERSION_KEY)


TABLE_CHANGE_FEED_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT id, updated_at,
        CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete'
             ELSE 'update' END AS change_type,
        a.name AS old_name, a.date_of_joining AS old_date_of_joining, a.address AS old_address,
        b.name AS new_name, b.date_of_joining AS new_date_of_joining, b.address AS new_address
    FROM lake_customers a FULL JOIN ({merged_sql()}) b USING (id, updated_at)
    WHERE (a.name, a.date_of_joining, a.address)
        IS DISTINCT FROM (b.name, b.date_of_joining, b.address)"""


def replay_repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from valid messages, then repair and replay recoverable quarantined ones."""
    table = create_scratch_table(spark, TARGET)
    messages = load_messages(spark, data_dir)
    merge_messages(table, messages)
    return replay_repaired(table, messages)


REPLAY_REPAIRED_MESSAGES_SQL = f"""
    WITH {MESSAGE_CTES},
    bare AS (
        SELECT {POSITION_LIST}, doc ->> '$.op' AS op,
            json_extract(doc, if((doc ->> '$.op') = 'd', '$.before', '$.after')) AS image
        FROM documents WHERE NOT json_exists(doc, '$.payload')),
    repaired AS (
        SELECT {POSITION_LIST}, op, {image_sql(defaulted=True)}, true AS is_repaired
        FROM bare WHERE op IN ('c', 'r', 'u', 'd'))
    SELECT {POSITION_LIST}, op, id, {VALUE_LIST},
        row_number() OVER (PARTITION BY id, updated_at ORDER BY {NEWEST_FIRST}) = 1 AS applied
    FROM (FROM repaired UNION ALL BY NAME FROM decoded) QUALIFY is_repaired"""


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, replaced and deleted rows, plus unmatched deletes, per day."""
    target_df = load(spark, data_dir, "lake_customers")
    return merge_effects.count_merge_outcomes(target_df, load_messages(spark, data_dir))


MERGE_OUTCOME_COUNTS_SQL = f"""
    WITH {MESSAGE_CTES},
    outcomes AS (
        SELECT msg_time, op, lag(op != 'd', 1, lake.id IS NOT NULL)
            OVER (PARTITION BY id, updated_at ORDER BY {POSITION_LIST}) AS was_present
        FROM decoded LEFT JOIN lake_customers lake USING (id, updated_at))
    SELECT msg_time::DATE AS msg_day,
        count(*) FILTER (op != 'd' AND NOT was_present) AS inserted,
        count(*) FILTER (op != 'd' AND was_present) AS replaced,
        count(*) FILTER (op = 'd' AND was_present) AS deleted,
        count(*) FILTER (op = 'd' AND NOT was_present) AS missed_deletes
    FROM outcomes GROUP BY ALL"""


def rows_left_by_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows orphaned by customer deletes that specified only an id or a single version."""
    target_df = load(spark, data_dir, "lake_customers")
    return merge_effects.find_rows_of_deleted_ids(
        target_df, load_messages(spark, data_dir)
    )


ROWS_LEFT_BY_DELETES_SQL = f"""
    WITH {MESSAGE_CTES},
    deleted AS (
        SELECT id, msg_time AS deleted_at FROM decoded
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1 AND op = 'd')
    FROM ({merged_sql()}) JOIN deleted USING (id)"""


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where log order causes an older source change to overwrite a newer one."""
    return merge_effects.stale_overwrites(load_messages(spark, data_dir))


STALE_OVERWRITES_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT id, updated_at, {POSITION_LIST}, {SOURCE_LSN} AS applied_lsn,
        max(applied_lsn) OVER (PARTITION BY id, updated_at) AS newest_lsn
    FROM decoded
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY {NEWEST_FIRST}) = 1
        AND applied_lsn < newest_lsn"""


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day partitions each two-minute commit affects and the existing rows in them."""
    target_df = load(spark, data_dir, "lake_customers")
    return merge_effects.compute_commit_impact(
        target_df, load_messages(spark, data_dir)
    )


WRITE_AMPLIFICATION_SQL = f"""
    WITH {MESSAGE_CTES},
    touched AS (
        SELECT {WINDOW_START} AS window_start, updated_at::DATE AS day,
            count(DISTINCT (id, updated_at)) AS keys
        FROM decoded GROUP BY ALL),
    sizes AS (SELECT updated_at::DATE AS day, count(*) AS size FROM lake_customers GROUP BY ALL)
    SELECT window_start, sum(keys)::BIGINT AS changed_keys, count(*) AS touched_days,
        coalesce(sum(size), 0)::BIGINT AS stored_rows
    FROM touched LEFT JOIN sizes USING (day) GROUP BY ALL"""
