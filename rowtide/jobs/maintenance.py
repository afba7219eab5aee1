"""Table maintenance jobs: compaction, reconciliation, retention and erasure.

Each job applies its change in a single commit, so an interrupted run cannot lose or duplicate rows.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, from_json, lit, nvl, pmod

from rowtide.operators.changes import select_dml_changes
from rowtide.operators.keyed import (
    DELETED_COLUMN,
    skew_safe_join,
    digest,
    latest_per_key,
)
from rowtide.operators.reconciliation import resync_actions
from rowtide.operators.versions import superseded_versions
from rowtide.paths import SharedPath
from rowtide.tables.commits import Commit, Partition
from rowtide.tables.spec import TableSpec
from rowtide.tables.table import FILE_BYTES, Table
from rowtide.workspace import materialize

log = logging.getLogger(__name__)

_MAX_PARALLEL_DELETES = 16


class VerificationError(RuntimeError):
    """Raised when a job's output fails its post-write verification."""


class IncompleteErasureError(VerificationError):
    """Raised when erased rows are no longer visible to readers but remain in unused ``folders``."""

    def __init__(self, folders: list[str], report: DataFrame):
        super().__init__(
            "erased rows remain in these unused folders:\n" + "\n".join(folders)
        )
        self.folders = folders
        self.report = report


def compact(table: Table, file_bytes: int = FILE_BYTES) -> int:
    """Compact partitions that have pending changes or more files than their size requires.

    Returns the number of partitions rewritten. Files in other partitions are untouched.
    """
    base_commit = table.commit()
    target_file_counts = {}
    for partition, stats in table.footprints().items():
        target_count = math.ceil(stats.size / file_bytes)
        if stats.pending_size or stats.files > target_count:
            target_file_counts[partition] = target_count

    repartition = partial(
        _repartition_by_file_count, spec=base_commit.spec, files=target_file_counts
    )
    table.rewrite(
        base_commit, target_file_counts, repartition, "compact", rebalance=False
    )
    log.info("compacted %d partitions of %s", len(target_file_counts), table.location)
    return len(target_file_counts)


def _repartition_by_file_count(
    rows: DataFrame, spec: TableSpec, files: Mapping[Partition, int]
) -> DataFrame:
    """Repartition ``rows`` so that each table partition gets one task per output file."""
    task_ranges, num_tasks = {}, 0
    for partition, file_count in files.items():
        task_ranges["/".join(value or "" for value in partition)] = {
            "first": num_tasks,
            "count": file_count,
        }
        num_tasks += file_count
    partition_key = concat_ws(
        "/", *(nvl(level.column(), lit("")) for level in spec.partitioning)
    )
    task_range = from_json(
        lit(json.dumps(task_ranges)), "map<string, struct<first int, count int>>"
    )[partition_key]
    return rows.repartitionById(
        num_tasks,
        task_range["first"] + pmod(F.hash(*spec.identity), task_range["count"]),
    )


def copy_to_layout(rows: DataFrame, location: SharedPath, spec: TableSpec) -> Table:
    """Write ``rows`` to a table with a different partition layout and verify the copy by checksum."""
    table = Table.create(location, spec)
    table.overwrite(rows)
    if digest(table.read()) != digest(rows):
        raise VerificationError(
            f"{location} does not hold the rows that were written to it"
        )
    return table


def resync(table: Table, source: DataFrame) -> DataFrame:
    """Reconcile the target to exactly match a fresh source snapshot. Returns the actions applied."""
    actions = materialize(resync_actions(table.read(), source))
    table.merge(actions.withColumn(DELETED_COLUMN, col("action") == "delete"))
    return actions


def expire_versions(table: Table, cutoff: datetime) -> int:
    """Delete row versions superseded as of ``cutoff``. Returns the number deleted."""
    superseded = materialize(superseded_versions(table.read(), cutoff))
    table.delete(superseded)
    removed_count = superseded.count()
    log.info("removed %d versions superseded by %s", removed_count, cutoff)
    return removed_count


@dataclass(frozen=True)
class VacuumResult:
    """Folders that no retained commit references, either ``removed`` or ``left`` for manual cleanup."""

    removed: list[str]
    left: list[str]


def vacuum_table(table: Table, keep_last: int) -> VacuumResult:
    """Expire all but the last ``keep_last`` commits and delete unreferenced files.

    This includes orphan files from failed writes. Only folders written by this process are deleted.
    Folders from earlier runs are also safe to delete, but are only reported, so that a misconfigured
    location cannot cause data loss.
    """
    table.expire(keep_last)
    unused = table.unused_folders()
    owned_folders = [folder for folder in unused if folder.is_own]
    result = VacuumResult(
        list(map(str, owned_folders)), [str(f) for f in unused if not f.is_own]
    )
    with ThreadPoolExecutor(_MAX_PARALLEL_DELETES) as pool:
        list(pool.map(SharedPath.remove, owned_folders))
    log.info("removed %d unused folders of %s", len(result.removed), table.location)
    if result.left:
        log.warning(
            "%d unused folders of earlier runs remain in %s",
            len(result.left),
            table.data,
        )
    return result


def vacuum_with_partition_report(table: Table, keep_last: int) -> DataFrame:
    """Run `vacuum_table` and report reclaimed and unreclaimed storage per partition ``folder``."""

    def list_files(side: str) -> DataFrame:
        return materialize(
            table.files(only_current=False).withColumn("side", lit(side))
        )

    files_before = list_files("before")
    skipped_folders = [
        path.removeprefix(f"{table.data}/")
        for path in vacuum_table(table, keep_last).left
    ]
    relative_path = concat_ws("/", "write", "folder")
    is_skipped = (col("side") == "after") & (
        col("write").isin(skipped_folders) | relative_path.isin(skipped_folders)
    )
    return (
        files_before.union(list_files("after"))
        .withColumn("is_left", is_skipped)
        .groupBy("folder")
        .agg(
            expr("count_if(side = 'before') AS files_before"),
            expr("count_if(side = 'after') AS files_after"),
            expr("sum(if(side = 'before', size, -size)) AS freed_bytes"),
            expr("count_if(is_left) AS unfreed_files"),
            expr("sum(if(is_left, size, 0)) AS unfreed_bytes"),
        )
    )


def enable_auto_vacuum(table: Table, keep_last: int) -> None:
    """Register a listener that vacuums when an upsert leaves more than ``2 * keep_last`` commits."""

    def vacuum_if_needed(commit: Commit) -> None:
        if (
            commit.operation == "upsert"
            and commit.number - commit.oldest_kept >= 2 * keep_last
        ):
            vacuum_table(table, keep_last)

    table.listeners.append(vacuum_if_needed)


def erase_deleted(row_changes: DataFrame, tables: Mapping[str, Table]) -> DataFrame:
    """Purge all rows for customers whose latest change is a delete, and expire older commits.

    Returns one row per deleted customer, with ``deleted_at`` and a ``<name>_rows_removed`` count
    for each table. All stored files are verified afterwards. `vacuum_table` skips folders from
    earlier runs; if any of them contain an erased id, this raises `IncompleteErasureError` listing
    those folders. Delete them and rerun the job.
    """
    changes = select_dml_changes(row_changes).select("id", "lsn", "op", "committed_at")
    latest_changes = latest_per_key(changes, ["id"], ["lsn"])
    report = materialize(
        latest_changes.filter("op = 'd'").selectExpr("id", "committed_at AS deleted_at")
    )
    deleted_ids = report.select("id")

    def filter_to_deleted_ids(rows: DataFrame, table: Table) -> DataFrame:
        return skew_safe_join(
            rows, deleted_ids, ["id"], spread_by=table.spec.identity, how="semi"
        )

    unpurged_folders = []
    for name, table in tables.items():
        counts = filter_to_deleted_ids(table.read(), table).groupBy("id").count()
        report = report.join(
            materialize(counts.toDF("id", f"{name}_rows_removed")), "id", "left"
        )
        table.delete(deleted_ids)
        if not filter_to_deleted_ids(table.read(), table).isEmpty():
            raise VerificationError(f"deleted customers remain in {name}")
        vacuum_table(table, keep_last=1)
        folders = (
            filter_to_deleted_ids(table.stored_rows("_folder"), table)
            .select("_folder")
            .distinct()
        )
        unpurged_folders += sorted(folder for (folder,) in folders.collect())
    if unpurged_folders:
        raise IncompleteErasureError(unpurged_folders, report.fillna(0))
    return report.fillna(0)
