"""Incremental snapshots of a live source, read in chunks by id range.

Each chunk read records the source LSN just before and just after it as its low and high watermarks.
A row that changed between the watermarks may be stale and is dropped, since the change event
supplies its value. All other rows are current as of the high watermark and are merged into the log
at that LSN. No locks are taken, and the replica applies changes from the first chunk onward. See
Andreakis and Papapanagiotou, "DBLog" (2020).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rowtide.model import SNAPSHOT_CHUNK_SCHEMA, SNAPSHOT_ROW_SCHEMA, VALUE_COLUMNS_DDL
from rowtide.operators.changes import select_dml_changes
from rowtide.operators.keyed import DELETED_COLUMN, skew_safe_join, latest_per_key
from rowtide.operators.timeline import Timeline, highest
from rowtide.paths import SharedPath
from rowtide.tables.commits import Batch
from rowtide.tables.spec import TableSpec, by_range
from rowtide.tables.table import Table
from rowtide.workspace import cached, materialize

log = logging.getLogger(__name__)

OUTCOMES = ("kept", "overtaken", "ignored")

_PROGRESS_KEY = "lsn"


class ChunkReader:
    """Copies a live source into the ``chunks`` and ``rows`` tables, one id range at a time."""

    def __init__(self, base_dir: SharedPath):
        self.chunks = Table.create(
            base_dir / "chunks", TableSpec.of(SNAPSHOT_CHUNK_SCHEMA, ["chunk_id"])
        )
        self.rows = Table.create(
            base_dir / "rows", TableSpec.of(SNAPSHOT_ROW_SCHEMA, ["chunk_id", "id"])
        )

    def read(
        self,
        read_source: Callable[[], DataFrame],
        id_ranges: Iterable[tuple[int, int]],
        get_current_lsn: Callable[[], int],
    ) -> None:
        """Read the ``id_ranges`` not yet completed. Range filters are pushed down to JDBC sources.

        At worst, an interrupted read leaves orphan rows with no chunk record, which are ignored.
        """
        completed_ranges = set(
            map(tuple, self.chunks.read().select("id_from", "id_to").collect())
        )
        for id_from, id_to in (
            bounds for bounds in id_ranges if bounds not in completed_ranges
        ):
            chunk_id = self.rows.commit().number + 1
            low_lsn = get_current_lsn()
            chunk_rows = read_source().filter(col("id").between(id_from, id_to))
            self.rows.append(chunk_rows.withColumn("chunk_id", lit(chunk_id)))
            metadata_columns = map(
                lit, (chunk_id, id_from, id_to, low_lsn, get_current_lsn())
            )
            chunk_metadata = chunk_rows.sparkSession.range(1).select(*metadata_columns)
            self.chunks.append(chunk_metadata.toDF(*self.chunks.spec.columns))


def with_outcomes(
    chunks: DataFrame, snapshot_rows: DataFrame, row_changes: DataFrame
) -> DataFrame:
    """Deduplicate snapshot rows and label each with one of the `OUTCOMES`.

    Each row also gets its chunk's high watermark as ``lsn``.
    """
    watermarks = chunks.selectExpr("chunk_id", "low_lsn", "high_lsn AS lsn")
    watermarked_rows = skew_safe_join(
        snapshot_rows.distinct(), watermarks, ["chunk_id"], spread_by=["id"]
    )
    changes = select_dml_changes(row_changes).selectExpr(
        "id", "lsn", "bigint(NULL) AS chunk_id"
    )
    # Changes have a null chunk_id, so they sort before snapshot rows with the same LSN.
    events = watermarked_rows.unionByName(changes, allowMissingColumns=True)
    timeline = Timeline.of(events, ["id"], ["lsn", "chunk_id"], sample_from=changes)
    with_last_change = timeline.scan(
        back={"changed_at": highest("if(chunk_id IS NULL, lsn, NULL)")}
    ).rows
    outcome_sql = """CASE
        WHEN lsn IS NULL THEN 'ignored'
        WHEN changed_at > low_lsn THEN 'overtaken' ELSE 'kept' END"""
    chunk_rows = with_last_change.filter("chunk_id IS NOT NULL")
    return chunk_rows.selectExpr(
        *snapshot_rows.columns, "lsn", f"{outcome_sql} outcome"
    )


class SnapshotMerger:
    """Merges completed chunks and changes into an ``events`` log and applies it to a ``replica``.

    Both tables checkpoint their last applied LSN, so an interrupted run resumes from there.
    """

    def __init__(self, base_dir: SharedPath):
        schema_ddl = f"id bigint, {VALUE_COLUMNS_DDL}, lsn bigint, chunk_id bigint"
        self.events = Table.create(
            base_dir / "events", TableSpec.of(f"{schema_ddl}, op string")
        )
        spec = TableSpec.of(schema_ddl, ["id"], [by_range("id")])
        self.replica = Table.create(base_dir / "replica", spec)

    def advance(
        self,
        chunks: DataFrame,
        snapshot_rows: DataFrame,
        row_changes: DataFrame,
        end_lsn: int,
    ) -> dict[str, int]:
        """Apply changes and completed chunks up to ``end_lsn``, which the source must have passed.

        Returns those chunks' row counts for each of the `OUTCOMES`. An interrupted read is counted
        at its low watermark.
        """
        batch = Batch(_PROGRESS_KEY, end_lsn)
        counts = dict.fromkeys(OUTCOMES, 0)
        if not self.events.has(batch):
            pending_chunks = materialize(
                chunks.filter(
                    _is_pending(self.events, "nvl(high_lsn, low_lsn)", end_lsn)
                )
            )
            bounds = pending_chunks.selectExpr(
                "min(chunk_id)", "max(chunk_id)", "min(low_lsn)"
            )
            min_chunk_id, max_chunk_id, min_lsn = bounds.first()
            candidate_rows = snapshot_rows.filter(
                col("chunk_id").between(lit(min_chunk_id), lit(max_chunk_id))
            )
            pending_rows = skew_safe_join(
                candidate_rows,
                pending_chunks.select("chunk_id"),
                ["chunk_id"],
                spread_by=["id"],
                how="semi",
            )
            concurrent_changes = row_changes.filter(
                col("lsn").between(lit(min_lsn), end_lsn)
            )
            pending_changes = select_dml_changes(
                row_changes.filter(_is_pending(self.events, "lsn", end_lsn))
            )
            change_events = pending_changes.selectExpr(
                "id", "after.*", "lsn", "op"
            ).distinct()
            with cached(
                with_outcomes(pending_chunks, pending_rows, concurrent_changes)
            ) as classified_rows:
                counts.update(classified_rows.groupBy("outcome").count().collect())
                snapshot_events = classified_rows.filter("outcome = 'kept'").withColumn(
                    "op", lit("r")
                )
                self.events.append(
                    snapshot_events.unionByName(
                        change_events, allowMissingColumns=True
                    ),
                    batch,
                )
            log.info("snapshot rows up to lsn %d: %s", end_lsn, counts)

        pending_events = self.events.read().filter(
            _is_pending(self.replica, "lsn", end_lsn)
        )
        latest_events = latest_per_key(pending_events, ["id"], ["lsn", "chunk_id"])
        self.replica.upsert(
            latest_events.withColumn(DELETED_COLUMN, col("op") == "d"), batch
        )
        return counts


def _is_pending(table: Table, lsn_sql: str, end_lsn: int) -> Column:
    """Return whether ``lsn_sql`` is after the table's last applied LSN and at most ``end_lsn``."""
    applied_lsn = table.commit().last_batches.get(_PROGRESS_KEY)
    return (expr(lsn_sql) <= end_lsn) & (
        lit(True) if applied_lsn is None else expr(lsn_sql) > applied_lsn
    )
