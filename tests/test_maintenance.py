"""Tests for the on-disk results and idempotency of batch jobs on a target table."""

import json
import shutil
import subprocess
import sys
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, to_date

from rowtide.jobs import ingest, maintenance
from rowtide.jobs.replica import create_replica, merge_row_changes
from rowtide.jobs.target import get_or_create_quarantine
from rowtide.model import QUARANTINE_SPEC, TARGET
from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.operators.log_health import compacted
from rowtide.operators.reconciliation import (
    normalize_for_target,
    failed_checks,
    source_checks,
)
from rowtide.paths import SharedPath
from rowtide.plans import merging, target
from rowtide.plans.common import create_populated_target, load_snapshot_and_changes
from rowtide.sources.datasets import load
from rowtide.tables.spec import by_month
from rowtide.tables.table import Table
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    EPOCH,
    CrashBeforeCommitTable,
    InjectedFailure,
    row_multiset,
    customer,
    customers,
    make_envelope,
    local_path,
    messages,
    row_changes,
    run_sql,
    collect_tuples,
)


def make_table(spark, folder, *batches) -> Table:
    table = Table.create(folder, TARGET)
    for rows in batches:
        table.append(customers(spark, *rows))
    return table


def test_compaction_is_crash_safe_and_skips_single_file_partitions(spark, folder):
    table = make_table(
        spark, folder, [customer(1, DAY_1), customer(2, DAY_2)], [customer(3, DAY_1)]
    )
    rows = row_multiset(table.read())
    files = set(table.read().inputFiles())
    with pytest.raises(InjectedFailure):
        maintenance.compact(CrashBeforeCommitTable(folder))
    assert row_multiset(table.read()) == rows

    assert maintenance.compact(table) == 1
    assert row_multiset(table.read()) == rows
    assert files & {*table.read().inputFiles()} == {
        path for path in files if "2024-01-02" in path
    }
    assert maintenance.compact(table) == 0


def test_compaction_splits_large_partition_by_target_file_size(spark, folder):
    rng = Random(1)
    rows = [
        customer(customer_id, DAY_1, rng.randbytes(100).hex())
        for customer_id in range(2000)
    ]
    table = make_table(spark, folder, *(rows[start::5] for start in range(5)))
    (partition_stats,) = table.footprints().values()
    maintenance.compact(table, file_bytes=int(partition_stats.size / 2.5))
    assert len(table.read().inputFiles()) == 3
    assert row_multiset(table.read()) == row_multiset(rows)


def test_compaction_plan_reports_one_file_per_partition(spark, awkward):
    report = target.compact_table_files(spark, awkward)
    expected = run_sql(awkward, target.SETUP_TARGET_TABLE_SQL).select(
        report.columns[:3]
    )
    assert row_multiset(report.select(report.columns[:3])) == row_multiset(expected)
    assert all(after == 1 < before for *_, before, after in collect_tuples(report))


def test_monthly_partition_files_are_sorted_by_key(spark, awkward, folder):
    spec = replace(TARGET, partitioning=[by_month("updated_at")])
    table = maintenance.copy_to_layout(
        load(spark, awkward, "lake_customers"), folder, spec
    )
    assert ("1969-12-01",) in table.commit().partitions
    for path in table.read().inputFiles():
        keys = collect_tuples(
            pq.ParquetFile(local_path(path)).read(["id", "updated_at"])
        )
        assert keys == sorted(keys)


def test_invalid_source_rows_report_every_failed_check(spark):
    before_epoch = EPOCH - timedelta(microseconds=1)
    df = customers(
        spark, customer(1, DAY_1), customer(2, before_epoch, "null"), customer(3, None)
    )
    assert sorted(collect_tuples(failed_checks(df, source_checks()))) == [
        (2, "null_word"),
        (2, "sub_millisecond"),
        (2, "updated_before_joining"),
        (3, "null_updated_at"),
    ]


def test_vacuum_keeps_recent_commits_and_in_progress_writes(spark, folder):
    table = make_table(spark, folder, [customer(1, DAY_1), customer(2, DAY_2)])
    with pytest.raises(InjectedFailure):
        CrashBeforeCommitTable(folder).append(customers(spark, customer(9, DAY_3)))
    for address in "bc":
        table.merge(customers(spark, customer(1, DAY_1, address)))

    result = maintenance.vacuum_table(table, keep_last=2)
    assert (len(result.removed), result.left) == (2, [])
    assert table.files(only_current=False).count() == 3
    assert row_multiset(table.read(1)) == row_multiset(
        [customer(1, DAY_1, "b"), customer(2, DAY_2)]
    )
    with pytest.raises(LookupError):
        table.read(0)

    with pytest.raises(InjectedFailure):
        CrashBeforeCommitTable(folder).append(customers(spark, customer(9, DAY_3)))
    assert table.unused_folders() == []


def test_vacuum_reports_but_keeps_directories_from_other_runs(spark, tmp_path):
    table = make_table(spark, SharedPath(spark, str(tmp_path)), [customer(1, DAY_1)])
    other_run_dir = tmp_path / "data" / "write_id=0000000000-earlier"
    other_run_dir.mkdir()
    result = maintenance.vacuum_table(table, keep_last=1)
    assert (result.removed, [local_path(path) for path in result.left]) == (
        [],
        [other_run_dir],
    )
    with pytest.raises(PermissionError):
        SharedPath(spark, str(other_run_dir)).remove()
    assert other_run_dir.exists()


def test_expiry_plan_removes_files_and_preserves_all_rows(spark, awkward):
    report = collect_tuples(target.expire_commits_and_orphans(spark, awkward))
    counts_sql = f"""SELECT updated_at::DATE, count(*)
        FROM ({merging.MERGE_CHANGES_INTO_TABLE_SQL}) GROUP BY 1"""
    assert row_multiset(row[:2] for row in report if row[1]) == row_multiset(
        run_sql(awkward, counts_sql)
    )
    assert all(
        after == min(row_count, 1) < before
        for _, row_count, before, after, *_ in report
    )
    assert all(
        freed > 0 and (files, size) == (0, 0) for *_, freed, files, size in report
    )


EARLIER_RUN_SCRIPT = """
import sys
from rowtide.model import TARGET
from rowtide.paths import SharedPath
from rowtide.session import build_session
from rowtide.tables.table import Table
from tests.support import DAY_1, DAY_2, customer, customers

spark = build_session(settings={"spark.master": "local[1]"})
rows = customers(spark, customer(1, DAY_1), customer(2, DAY_1), customer(3, DAY_2))
Table.create(SharedPath(spark, sys.argv[1]), TARGET).append(rows)
"""


def test_maintenance_reports_undeletable_files_from_earlier_process(spark, tmp_path):
    root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", EARLIER_RUN_SCRIPT, tmp_path],
        cwd=root,
        check=True,
        timeout=300,
    )
    table = Table(SharedPath(spark, str(tmp_path)))
    changes = row_changes(spark, (1, "d", 1))
    (old_partition,) = tmp_path.glob("data/*/*=2024-01-01")

    with pytest.raises(maintenance.IncompleteErasureError) as exc_info:
        maintenance.erase_deleted(changes, {"lake": table})
    assert list(map(local_path, exc_info.value.folders)) == [old_partition]
    assert collect_tuples(exc_info.value.report.select("id", "lake_rows_removed")) == [
        (1, 1)
    ]
    unfreed_df = maintenance.vacuum_with_partition_report(table, 1).filter(
        "unfreed_files > 0"
    )
    size = sum(path.stat().st_size for path in old_partition.glob("*.parquet"))
    assert collect_tuples(unfreed_df.select("folder", "unfreed_bytes")) == [
        (old_partition.name, size)
    ]

    shutil.rmtree(old_partition)
    maintenance.erase_deleted(changes, {"lake": table})
    assert row_multiset(table.read()) == row_multiset(
        [customer(2, DAY_1), customer(3, DAY_2)]
    )


def test_erasure_removes_customers_from_all_data_files(spark, awkward):
    table = create_populated_target(spark, awkward)
    changes = load(spark, awkward, "row_changes")
    is_retained_day = to_date("updated_at") == "2024-01-15"
    table.upsert(
        table.read().filter(~is_retained_day).withColumn(DELETED_COLUMN, lit(True))
    )
    visible_rows = collect_tuples(table.read())

    erased_ids = {
        row[0]
        for row in collect_tuples(maintenance.erase_deleted(changes, {"lake": table}))
    }
    raw_df = spark.read.parquet(str(table.data), recursiveFileLookup=True)
    assert erased_ids and not erased_ids & {
        row_id for (row_id,) in collect_tuples(raw_df.select("id"))
    }
    assert row_multiset(table.read()) == row_multiset(
        row for row in visible_rows if row[0] not in erased_ids
    )


def test_retention_drops_expired_partitions_and_is_idempotent(spark, folder):
    versions = [customer(1, day) for day in (DAY_1, DAY_2, DAY_3)]
    table = make_table(spark, folder, versions)
    assert maintenance.expire_versions(table, cutoff=DAY_2) == 1
    assert table.commit().partitions == {("2024-01-02",), ("2024-01-03",)}
    assert maintenance.expire_versions(table, cutoff=DAY_2) == 0
    assert row_multiset(table.read()) == row_multiset(versions[1:])


def test_table_matches_source_after_resync(spark, awkward):
    table = create_populated_target(spark, awkward)
    source = load(spark, awkward, "source_customers")
    maintenance.resync(table, source)
    assert row_multiset(table.read()) == row_multiset(normalize_for_target(source))
    assert maintenance.resync(table, source).isEmpty()


def test_backfill_rewrites_only_partitions_in_date_range(spark, folder):
    table = make_table(
        spark, folder, [customer(1, day) for day in (DAY_1, DAY_2, DAY_3)]
    )
    out_of_range_files = {
        path for path in table.read().inputFiles() if "2024-01-02" not in path
    }
    log = messages(
        spark,
        [make_envelope("u", customer(1, day, "b")) for day in (DAY_1, DAY_2, DAY_3)],
    )
    for _ in range(2):
        ingest.backfill_days(table, log, DAY_2.date(), DAY_2.date())
        assert row_multiset(table.read().filter("address = 'b'")) == row_multiset(
            [customer(1, DAY_2, "b")]
        )
    assert out_of_range_files < {*table.read().inputFiles()}


def test_quarantine_messages_is_idempotent(spark, folder):
    # The JSON is intentionally malformed.
    quarantine = Table.create(folder, QUARANTINE_SPEC)
    log = messages(spark, [b"{bad", None])
    for _ in range(2):
        ingest.quarantine_messages(quarantine, log.union(log))
    assert collect_tuples(quarantine.read().select("msg_value", "reason")) == [
        (b"{bad", "bad_json")
    ]


def test_replaying_repaired_messages_matches_ingesting_valid_messages(spark, folder):
    def make_bare_payload(op, row):
        return json.dumps(json.loads(make_envelope(op, row))["payload"]).encode()

    values = [
        make_envelope("c", customer(1, DAY_1)),
        make_bare_payload("u", customer(1, DAY_1, "repaired")),
        make_bare_payload("c", customer(2, DAY_1, "outdated")),
        make_envelope("d", customer(2, DAY_1)),
        make_envelope("c", customer(3, DAY_1)),
        make_bare_payload("d", customer(3, DAY_1)),
        make_bare_payload("t", customer(4, DAY_1)),
    ]
    table = make_table(spark, folder)
    log = messages(spark, values)
    ingest.merge_messages(table, log)
    ingest.replay_repaired(table, log)
    assert collect_tuples(table.read()) == [customer(1, DAY_1, "repaired")]
    assert collect_tuples(
        get_or_create_quarantine(table).read().select("msg_offset")
    ) == [(6,)]


def test_merging_duplicate_or_stale_row_changes_is_noop(spark, awkward, folder):
    snapshot, changes = load_snapshot_and_changes(spark, awkward)
    merge_row_changes(create_replica(folder, snapshot), changes)
    expected = row_multiset(Table(folder).read())
    for replayed_changes in (changes.filter("committed_at < '2024-03-09'"), changes):
        merge_row_changes(create_replica(folder, snapshot), replayed_changes)
        assert row_multiset(Table(folder).read()) == expected


def test_log_compaction_is_idempotent(spark, awkward):
    log = load(spark, awkward, "change_messages")
    assert (
        row_multiset(compacted(compacted(log)))
        == row_multiset(compacted(log))
        <= row_multiset(log)
    )
