"""Tests for table storage: commits, merge and upsert, catalog registration and maintenance."""

from dataclasses import replace
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField

from rowtide.jobs.target import read_change_feed, read_id_range, set_up_target
from rowtide.model import CUSTOMER_COLUMNS, SOURCE_SPEC, TARGET
from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.paths import SharedPath
from rowtide.tables import folders
from rowtide.tables import table as table_module
from rowtide.tables.spec import TableSpec, by_day, by_month, by_value
from rowtide.tables.table import Table, TableNotFound
from rowtide.tables.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    row_multiset,
    customer,
    customers,
    make_df,
    physical_plan,
)

INITIAL_ROWS = [customer(1, DAY_1), customer(2, DAY_2), customer(3, DAY_3)]


def changes(spark, upserted=(), deleted=()):
    return (
        customers(spark, *upserted)
        .withColumn(DELETED_COLUMN, lit(False))
        .union(customers(spark, *deleted).withColumn(DELETED_COLUMN, lit(True)))
    )


@pytest.fixture
def table(spark, folder):
    target = Table.create(folder, TARGET)
    target.append(customers(spark, *INITIAL_ROWS))
    return target


@pytest.mark.parametrize("method", ["merge", "upsert"])
def test_changes_update_insert_and_delete_by_key(spark, table, method):
    upserted = [customer(1, DAY_1, "b"), customer(2, DAY_1)]
    getattr(table, method)(
        changes(spark, upserted, [customer(3, DAY_3), customer(9, DAY_1)])
    )
    assert row_multiset(table.read()) == row_multiset([*upserted, customer(2, DAY_2)])


def test_merge_drops_emptied_partition_without_rewriting_others(spark, table):
    files_before = set(table.read().inputFiles())
    table.merge(changes(spark, deleted=[customer(3, DAY_3)]))
    assert set(table.read().inputFiles()) == {
        path for path in files_before if "2024-01-03" not in path
    }


def test_merge_removes_moved_row_from_old_partition(spark, folder):
    replica = Table.create(
        folder, replace(SOURCE_SPEC, partitioning=[by_day("updated_at")])
    )
    replica.append(
        customers(spark, customer(1, DAY_1), customer(2, None), customer(3, DAY_3))
    )
    moved_rows = [customer(1, None), customer(2, DAY_2)]
    replica.merge(changes(spark, moved_rows, [customer(3, None)]))
    assert row_multiset(replica.read()) == row_multiset(moved_rows)
    assert replica.commit().partitions == {(None,), ("2024-01-02",)}
    with pytest.raises(ValueError, match="use merge"):
        replica.upsert(changes(spark, moved_rows))


def test_pending_delete_does_not_mask_later_append(spark, table):
    table.upsert(changes(spark, deleted=INITIAL_ROWS))
    table.append(customers(spark, INITIAL_ROWS[0]))
    assert row_multiset(table.read()) == row_multiset(INITIAL_ROWS[:1])


def test_append_rejects_null_in_required_column(spark, table):
    with pytest.raises(PySparkException, match="required column address"):
        table.append(customers(spark, customer(4, DAY_1), customer(5, DAY_1, None)))
    assert row_multiset(table.read()) == row_multiset(INITIAL_ROWS)


def test_time_travel_and_rollback(spark, table):
    snapshot_df = table.read()
    table.merge(changes(spark, [customer(7, DAY_1)], INITIAL_ROWS))
    assert (
        row_multiset(snapshot_df)
        == row_multiset(table.read(0))
        == row_multiset(INITIAL_ROWS)
    )
    table.roll_back(0)
    assert row_multiset(table.read()) == row_multiset(INITIAL_ROWS)
    assert [commit.operation for commit in table.history()] == [
        "append",
        "merge",
        "roll back",
    ]
    with pytest.raises(LookupError):
        table.read(9)


def test_change_feed_includes_added_columns(spark, table):
    table.add_columns(StructField("tier", StringType()))
    table.upsert(changes(spark, INITIAL_ROWS[:1]).withColumn("tier", lit("gold")))
    feed_df = read_change_feed(table, since=0)
    assert row_multiset(
        feed_df.select("id", "change_type", "old_tier", "new_tier")
    ) == row_multiset([(1, "update", None, "gold")])
    assert all("2024-01-01" in path for path in feed_df.inputFiles())


def test_read_between_prunes_daily_partitions(table):
    df = table.read_between("updated_at", DAY_2, DAY_3)
    assert row_multiset(df) == row_multiset([customer(2, DAY_2)])
    assert ["2024-01-02" in path for path in df.inputFiles()] == [True]


def test_read_between_includes_monthly_partition_containing_range_start(spark, folder):
    monthly_table = Table.create(
        folder, replace(TARGET, partitioning=[by_month("updated_at")])
    )
    monthly_table.append(
        customers(spark, *INITIAL_ROWS, customer(4, datetime(1969, 12, 31)))
    )
    df = monthly_table.read_between("updated_at", DAY_2, datetime(2024, 3, 1))
    assert (row_multiset(df), len(df.inputFiles())) == (
        row_multiset(INITIAL_ROWS[1:]),
        1,
    )


def test_lookup_applies_pending_changes_and_prunes_partitions(
    spark, table, at_any_size
):
    table.upsert(changes(spark, [customer(1, DAY_1, "b")], [customer(2, DAY_2)]))
    matched_df = table.lookup(
        customers(spark, *INITIAL_ROWS[:2] * 2).select("id", "updated_at")
    )
    assert row_multiset(matched_df) == row_multiset([customer(1, DAY_1, "b")])
    assert not any("2024-01-03" in path for path in matched_df.inputFiles())


def test_auto_compaction_of_pending_changes_preserves_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(table_module, "TIDY_AFTER", 3)
    rng = Random(2)
    table = Table.create(folder, TARGET)
    base_rows = [
        customer(customer_id, DAY_1, rng.randbytes(200).hex())
        for customer_id in range(500)
    ]
    table.append(customers(spark, *base_rows))
    large_file = table.read().inputFiles()[0]
    expected_by_key = {(row[0], row[3]): row for row in base_rows}
    for step in range(8):
        keys = rng.sample(
            [(customer_id, day) for customer_id in range(4) for day in (DAY_1, DAY_2)],
            5,
        )
        rows = [customer(*key, f"step {step}") for key in keys]
        table.upsert(changes(spark, rows[:3], rows[3:]))
        expected_by_key.update(zip(keys, [*rows[:3], None, None]))
    assert row_multiset(table.read()) == row_multiset(
        filter(None, expected_by_key.values())
    )
    assert {"settle", "gather"} <= {commit.operation for commit in table.history()}
    assert sum(write.is_pending for write in table.commit().writes) <= 3
    assert large_file in table.read().inputFiles()


def test_auto_compaction_combines_small_appends(spark, folder, monkeypatch):
    monkeypatch.setattr(table_module, "TIDY_AFTER", 2)
    spec = TableSpec.of("label string, number int", partitioning=[by_value("label")])
    table, rows = Table.create(folder, spec), []
    for number in range(4):
        rows += [(label, number) for label in ("a b/c=%20", "é", "", None)]
        table.append(make_df(spark, rows[-4:], spec.schema))
    assert row_multiset(table.read()) == row_multiset(rows)
    file_counts = {
        partition: stats.files for partition, stats in table.footprints().items()
    }
    assert file_counts == {("a b/c=%20",): 1, ("é",): 1, (None,): 1}


def test_sql_reads_latest_commit_of_registered_table(spark, folder):
    table_name = "sales.people"
    table = set_up_target(Warehouse(folder), table_name)
    assert spark.table(table_name).columns == list(CUSTOMER_COLUMNS)
    assert spark.table(table_name).isEmpty()

    table.append(customers(spark, *INITIAL_ROWS))
    table.upsert(changes(spark, [customer(1, DAY_1, "b")], [customer(2, DAY_2)]))
    table.upsert(changes(spark, [customer(1, DAY_1, "c")]))
    table.merge(changes(spark, [customer(3, DAY_3, "d")]))
    expected = [customer(1, DAY_1, "c"), customer(3, DAY_3, "d")]
    assert (
        row_multiset(spark.sql(f"SELECT * FROM {table_name}"))
        == row_multiset(table.read())
        == row_multiset(expected)
    )

    table.roll_back(0)
    table.expire(keep_last=1)
    range_df = read_id_range(spark, table_name, 2, 3)
    assert row_multiset(range_df) == row_multiset(INITIAL_ROWS[1:])
    assert "GreaterThanOrEqual(id,2)" in physical_plan(range_df)


def test_set_up_target_is_idempotent(spark, folder):
    set_up_target(Warehouse(folder), "sales.kept").append(
        customers(spark, *INITIAL_ROWS)
    )
    existing_table = set_up_target(Warehouse(folder), "sales.kept")
    assert (existing_table.commit().number, row_multiset(existing_table.read())) == (
        0,
        row_multiset(INITIAL_ROWS),
    )
    properties = dict(spark.sql("SHOW TBLPROPERTIES sales.kept").collect())
    assert (properties["format-version"], properties["write.upsert.enabled"]) == (
        "2",
        "true",
    )


def test_missing_table_raises(spark, folder):
    with pytest.raises(TableNotFound):
        Warehouse(folder).table("sales.absent")
    with pytest.raises(AnalysisException):
        read_id_range(spark, "sales.absent", 1, 100)


def test_set_up_target_rejects_name_registered_outside_scratch_dir(
    spark, folder, tmp_path
):
    set_up_target(Warehouse(SharedPath(spark, str(tmp_path))), "sales.lasting")
    with pytest.raises(ValueError, match="already names another table"):
        set_up_target(Warehouse(folder), "sales.lasting")
