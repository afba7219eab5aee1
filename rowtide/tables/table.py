"""A keyed, partitioned table backed by plain Parquet files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    regexp_replace,
    row_number,
    url_decode,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rowtide.operators.keyed import (
    DELETED_COLUMN,
    apply_changes,
    skew_safe_join,
    drop_superseded,
)
from rowtide.paths import SharedPath
from rowtide.tables import folders
from rowtide.tables.commits import (
    CREATED,
    Batch,
    Commit,
    CommitLog,
    Offsets,
    Partition,
    Write,
    keep_folders,
    keep_partitions,
    partition_of,
    partitions_in,
)
from rowtide.tables.probe import KeyLookup
from rowtide.tables.spec import TableSpec
from rowtide.workspace import cached

# A Hive metastore cannot filter on a partition column that begins with an underscore.
WRITE = "write_id"
COMMIT = "_commit"
RANK = "_rank"

FILE_BYTES = 128 * 2**20

# Auto-compact after this many small commits, so streams need no separate maintenance job.
TIDY_AFTER = 24
SETTLE_SHARE = 0.2


class TableNotFound(LookupError):
    """Raised when no table exists with the given name or location."""


@dataclass(frozen=True)
class PartitionFileStats:
    """Data file count and sizes for one partition."""

    files: int
    size: int
    pending_size: int


def stored_schema(spec: TableSpec) -> StructType:
    """Return the data file schema. The two metadata columns are set only for pending changes."""
    metadata_fields = StructField(DELETED_COLUMN, BooleanType()), StructField(
        COMMIT, LongType()
    )
    return spec.with_columns(*metadata_fields).schema


class Table:
    """A single-writer table with atomic, numbered commits.

    Keyed changes can be applied in two ways. `merge` is copy-on-write: it rewrites the affected
    partitions, which suits large batches. `upsert` is merge-on-read: it writes only the changes,
    so the cost of a streaming commit scales with the batch size rather than the table size.

    Methods that take a ``batch`` are no-ops if that batch has already been committed.
    """

    def __init__(self, location: SharedPath):
        """Open an existing table, or raise `TableNotFound`."""
        self.spark = location.spark
        self.location = location.absolute()
        self.data = self.location / "data"
        self._log = CommitLog(self.location / "commits")
        self.listeners: list[Callable[[Commit], None]] = []
        if not self._log.exists():
            raise TableNotFound(f"no table at {location}")

    @classmethod
    def create(cls, location: SharedPath, spec: TableSpec) -> Table:
        """Create the table if it does not exist. An existing table is left unchanged."""
        log = CommitLog(location / "commits")
        if not log.exists():
            (location / "data").make_folder()
            log.add(Commit(CREATED, "create", spec))
        return cls(location)

    def side_table(self, name: str, spec: TableSpec) -> Table:
        """Get or create an auxiliary table under this table's location."""
        return Table.create(self.location / name, spec)

    @property
    def spec(self) -> TableSpec:
        return self.commit().spec

    def commit(self, number: int | None = None) -> Commit:
        """Return the commit with the given number, or the latest by default."""
        latest = self._log.newest()
        if number is None or number == latest.number:
            return latest
        if not latest.oldest_kept <= number < latest.number:
            raise LookupError(
                f"commit {number} of {self.location} has expired or never existed"
            )
        return self._log.read(number)

    def has(self, batch: Batch) -> bool:
        return self.commit().includes(batch)

    def applied_offsets(self, stream: str) -> Offsets:
        """Return the highest offset applied by ``stream`` for each source log partition."""
        return self.commit().offsets.get(stream, {})

    def history(self) -> list[Commit]:
        """Return the retained commits, oldest first."""
        latest = self.commit()
        return [
            self.commit(n) for n in range(max(latest.oldest_kept, 0), latest.number + 1)
        ]

    def read(
        self,
        commit_number: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read the snapshot at a commit (the latest by default), isolated from later commits."""
        return self._resolve(self.commit(commit_number), partitions, lambda df: df)

    def read_between(
        self, column: str, start: datetime, end: datetime | None
    ) -> DataFrame:
        """Read rows with ``column`` in ``[start, end)``, pruning partitions before listing files.

        If ``end`` is None, the range has no upper bound.
        """
        commit = self.commit()
        partitions = commit.partitions
        max_ts = end - timedelta(microseconds=1) if end else datetime.max
        for index, transform in enumerate(commit.spec.partitioning):
            if transform.source == column and transform.unit != "value":
                low = (
                    start.date().replace(day=1)
                    if transform.unit == "month"
                    else start.date()
                )
                high = max_ts.date()
                partitions = {
                    p for p in partitions if str(low) <= (p[index] or "") <= str(high)
                }
        predicate = (
            f"`{column}` BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{max_ts}'"
        )
        return self.read(commit.number, partitions).filter(predicate)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, whose columns must be a subset of the table key.

        Only partitions and row groups that may contain the keys are read, and they are filtered
        before any shuffle.
        """
        commit, columns = self.commit(), keys.columns
        if not {*columns} <= {*commit.spec.key}:
            raise ValueError(f"{columns} is not part of the key {commit.spec.key}")
        if not commit.writes:
            return self.read(commit.number)
        key_lookup = KeyLookup.measure(keys, commit.spec)
        return self._resolve(commit, key_lookup.partitions, key_lookup.narrow)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and return those whose key is not in the table."""
        key = list(self.spec.key)
        return drop_superseded(
            rows.dropDuplicates(key), self.lookup(rows.select(*key)), key
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions that ``rows`` map to."""
        exprs = [transform.column() for transform in self.spec.partitioning]
        return (
            {tuple(row) for row in rows.select(*exprs).distinct().collect()}
            if exprs
            else {()}
        )

    def files(self, *, only_current: bool = True) -> DataFrame:
        """List ``write``, ``folder`` and ``size`` for current data files, or for all in storage."""
        paths = self._paths(self.commit().writes) if only_current else [str(self.data)]
        return folders.list_files(self.spark, paths, WRITE)

    def stored_rows(self, folder_column: str) -> DataFrame:
        """Read all data files, current or not, adding each row's directory as ``folder_column``."""
        reader = self.spark.read.schema(stored_schema(self.spec))
        folder = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        decoded_folder = url_decode(F.replace(folder, lit("+"), lit("%2B")))
        df = reader.parquet(str(self.data), recursiveFileLookup=True)
        return df.withColumn(folder_column, decoded_folder)

    def footprints(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, PartitionFileStats]:
        """Return the current file count and sizes for ``partitions`` (all by default)."""
        writes = keep_partitions(
            self.commit().writes, lambda p: partitions is None or p in partitions
        )
        is_pending = col("write").isin(
            [write.name for write in writes if write.is_pending]
        )
        totals = (
            self._list(writes)
            .groupBy("folder")
            .agg(
                count("*"),
                F.sum("size"),
                F.sum(when(is_pending, col("size")).otherwise(0)),
            )
        )
        return {
            partition_of(folder): PartitionFileStats(*stats)
            for folder, *stats in totals.collect()
        }

    def unused_folders(self) -> list[SharedPath]:
        """List orphaned directories left by expired commits and failed writes.

        Each write is named after its target commit number. Until that commit exists, the write
        may still be in progress, so it is excluded.
        """
        history = self.history()
        if not history:
            return []
        referenced = set().union(*(commit.folders for commit in history))
        referenced_writes = {name for name, _ in referenced}
        orphaned = []
        for name in self.data.glob(f"{WRITE}=*"):
            if name in referenced_writes:
                subdirs = folders.partition_folders(self.data / name, history[-1].spec)
                orphaned += [
                    self.data / name / f for f in subdirs if (name, f) not in referenced
                ]
            elif name < _write_prefix(history[-1]):
                orphaned.append(self.data / name)
        return orphaned

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows``. Their keys must not already exist in the table."""
        base = self.commit()
        if any(write.is_pending for write in base.writes):
            # If written to base files, rows would be masked by earlier pending deletes of their keys.
            self.upsert(rows, batch)
        elif not base.includes(batch):
            write = self._stage(base, base.spec.conform(rows))
            self._publish(base, "append", batch, writes=[*base.writes, write])
            self._tidy_if_due(base)

    def overwrite(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Replace all rows."""
        base = self.commit()
        if not base.includes(batch):
            write = self._stage(base, base.spec.conform(rows))
            self._publish(base, "overwrite", batch, writes=[write])

    def rewrite(
        self,
        base: Commit,
        partitions: Collection[Partition],
        transform_fn: Callable[[DataFrame], DataFrame],
        operation: str,
        *,
        rebalance: bool = True,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform_fn``, leaving other files untouched.

        ``base`` is the commit the caller used to select the partitions. The rewrite fails if it
        is no longer the latest. Without ``rebalance``, ``transform_fn`` controls the file layout.
        """
        if partitions:
            df = base.spec.conform(transform_fn(self.read(base.number, partitions)))
            unchanged = keep_partitions(
                base.writes, lambda partition: partition not in partitions
            )
            write = self._stage(base, df, rebalance=rebalance)
            self._publish(base, operation, writes=[*unchanged, write])

    def merge(self, changes: DataFrame) -> None:
        """Apply ``changes``, one per key, by rewriting the affected partitions (copy-on-write).

        Each change updates or inserts a row, or deletes it if `DELETED_COLUMN` is true.
        """
        base = self.commit()
        key = base.spec.key
        with cached(base.spec.conform_changes(changes)) as changes:
            if base.spec.locates(key):
                affected = self.partitions_of(changes)
            else:
                affected = self._partitions_holding(base, changes.select(*key))
                affected |= self.partitions_of(changes.filter(f"NOT {DELETED_COLUMN}"))
            self.rewrite(
                base, affected, lambda df: apply_changes(df, changes, key), "merge"
            )

    def delete(self, keys: DataFrame) -> None:
        """Delete rows that match ``keys`` on all of its columns. ``keys`` must be deduplicated."""
        base, columns = self.commit(), keys.columns

        def drop_matches(df: DataFrame) -> DataFrame:
            return skew_safe_join(
                df, keys, columns, spread_by=base.spec.identity, how="anti"
            )

        self.rewrite(base, self._partitions_holding(base, keys), drop_matches, "delete")

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Apply ``changes`` like `merge`, but write only the changes (merge-on-read).

        The table key must include every partition source column.
        """
        base = self.commit()
        if not base.spec.locates(base.spec.key):
            raise ValueError(
                "rows of this table can move between partitions; use merge"
            )
        if base.includes(batch):
            return
        commit_number = lit(base.number + 1).cast("long")
        pending_df = base.spec.conform_changes(changes).withColumn(
            COMMIT, commit_number
        )
        self._publish(
            base, "upsert", batch, writes=[*base.writes, self._stage(base, pending_df)]
        )
        self._tidy_if_due(base)

    def add_columns(self, *columns: StructField) -> None:
        """Add nullable columns without rewriting files. They read as null for existing rows."""
        base = self.commit()
        if columns:
            self._publish(base, "add columns", spec=base.spec.with_columns(*columns))

    def roll_back(self, number: int) -> None:
        """Restore an earlier commit by recommitting its files. This is a metadata-only change."""
        target = self.commit(number)
        self._publish(
            self.commit(), "roll back", writes=target.writes, spec=target.spec
        )

    def expire(self, keep_last: int) -> None:
        """Expire all but the last ``keep_last`` snapshots so unreferenced files can be deleted."""
        if keep_last < 1:
            raise ValueError("the current state must be kept")
        base = self.commit()
        oldest = base.number - keep_last + 1
        if oldest > max(base.oldest_kept, 0):
            self._publish(base, "expire", oldest_kept=oldest)

    def _paths(self, writes: Sequence[Write]) -> list[str]:
        return [
            str(self.data / w.name / folder) for w in writes for folder in w.folders
        ]

    def _list(self, writes: Sequence[Write]) -> DataFrame:
        return folders.list_files(self.spark, self._paths(writes), WRITE)

    def _scan(self, spec: TableSpec, writes: Sequence[Write]) -> DataFrame:
        return folders.read(self.spark, stored_schema(spec), self._paths(writes))

    def _resolve(
        self,
        commit: Commit,
        partitions: Collection[Partition] | None,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read the snapshot at ``commit``. Only partitions with pending changes need a join."""
        spec = commit.spec
        writes = keep_partitions(
            commit.writes, lambda p: partitions is None or p in partitions
        )
        pending = [write for write in writes if write.is_pending]
        if not pending:
            return filter_fn(self._scan(spec, writes)).select(*spec.columns)

        changes = filter_fn(self._scan(spec, pending))
        changed_partitions = partitions_in(pending)
        df = _latest_changes(changes, spec.key).filter(f"NOT {DELETED_COLUMN}")
        base_writes = [write for write in writes if not write.is_pending]
        if affected_writes := keep_partitions(
            base_writes, lambda p: p in changed_partitions
        ):
            base_df = filter_fn(self._scan(spec, affected_writes))
            df = df.unionByName(drop_superseded(base_df, changes, spec.key))
        if unaffected_writes := keep_partitions(
            base_writes, lambda p: p not in changed_partitions
        ):
            df = df.unionByName(filter_fn(self._scan(spec, unaffected_writes)))
        return df.select(*spec.columns)

    def _partitions_holding(self, base: Commit, keys: DataFrame) -> set[Partition]:
        """Return the partitions that may contain any of ``keys``, including in superseded rows."""
        if base.spec.locates(keys.columns):
            return self.partitions_of(keys)
        df = self._scan(base.spec, base.writes)
        matches = skew_safe_join(
            df, keys, keys.columns, spread_by=base.spec.identity, how="semi"
        )
        return self.partitions_of(matches)

    def _tidy_if_due(self, previous: Commit) -> None:
        """Compact periodically to keep reads fast while limiting write amplification.

        Partitions with a high enough ratio of pending changes are rewritten. In the rest, only
        small directories are compacted. Only partitions written since the last run are listed.
        """
        if previous.number <= 0 or previous.number % TIDY_AFTER:
            return
        base = self.commit()
        cutoff = _write_prefix(replace(previous, number=previous.number - TIDY_AFTER))
        recent_writes = [write for write in base.writes if write.name >= cutoff]
        if changed_partitions := partitions_in(
            w for w in recent_writes if w.is_pending
        ):
            file_stats = self.footprints(changed_partitions).items()
            to_rewrite = {
                p for p, s in file_stats if s.pending_size >= SETTLE_SHARE * s.size
            }
            self.rewrite(base, to_rewrite, lambda df: df, "settle")
            self._gather_small_folders(changed_partitions - to_rewrite, is_pending=True)
        else:
            self._gather_small_folders(partitions_in(recent_writes), is_pending=False)

    def _gather_small_folders(
        self, partitions: set[Partition], *, is_pending: bool
    ) -> None:
        """Compact each partition's small directories, leaving large ones untouched.

        ``is_pending`` selects whether pending changes or base files are compacted.
        """
        base = self.commit()
        candidate_writes = (
            write for write in base.writes if write.is_pending == is_pending
        )
        files = self._list(keep_partitions(candidate_writes, partitions.__contains__))
        sizes = files.groupBy("write", "folder").agg(F.sum("size").alias("size"))
        small_dirs = (
            sizes.filter(col("size") < FILE_BYTES).select("write", "folder").collect()
        )
        dir_counts = Counter(folder for _, folder in small_dirs)
        if to_compact := {
            (name, folder) for name, folder in small_dirs if dir_counts[folder] > 1
        }:
            df = self._scan(base.spec, keep_folders(base.writes, to_compact))
            if is_pending:
                df = _latest_changes(df, base.spec.key)
            else:
                df = df.drop(DELETED_COLUMN, COMMIT)
            unchanged = keep_folders(base.writes, base.folders - to_compact)
            self._publish(
                base,
                "gather",
                writes=[*unchanged, self._stage(base, df.hint("rebalance"))],
            )

    def _stage(self, base: Commit, rows: DataFrame, *, rebalance: bool = True) -> Write:
        """Write ``rows`` to a new directory that is invisible to readers until committed."""
        target = self.data.new_child(_write_prefix(base))
        written_dirs = folders.write(rows, base.spec, target, rebalance=rebalance)
        return Write(target.name, DELETED_COLUMN in rows.columns, written_dirs)

    def _publish(
        self, base: Commit, operation: str, batch: Batch | None = None, **updates
    ) -> None:
        if batch:
            updates["last_batches"] = {**base.last_batches, batch.stream: batch.number}
        if batch and batch.offsets:
            updates["offsets"] = {**base.offsets, batch.stream: batch.offsets}
        if "writes" in updates:
            updates["writes"] = [write for write in updates["writes"] if write.folders]
        commit = replace(base, number=base.number + 1, operation=operation, **updates)
        self._log.add(commit)
        for listener in self.listeners:
            listener(commit)


def _write_prefix(base: Commit) -> str:
    return f"{WRITE}={base.number + 1:010}"


def _latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    # Each key has at most one row per pending write, and compaction keeps those writes few.
    rank = row_number().over(Window.partitionBy(*key).orderBy(desc(COMMIT)))
    return changes.withColumn(RANK, rank).filter(f"{RANK} = 1").drop(RANK)
