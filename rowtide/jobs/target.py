"""Helpers for creating and reading the target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.model import QUARANTINE_SPEC, TARGET, TARGET_TABLE_NAME, VERSION_KEY
from rowtide.operators.keyed import diff_by_key
from rowtide.operators.reconciliation import as_change_feed
from rowtide.tables.commits import partition_of
from rowtide.tables.protocols import AnyTable, Catalog
from rowtide.tables.table import Table


def set_up_target(
    catalog: Catalog[AnyTable], name: str = TARGET_TABLE_NAME
) -> AnyTable:
    """Create the namespace and the day-partitioned customers table if they do not exist."""
    return catalog.create_table(name, TARGET)


def get_or_create_quarantine(table: AnyTable) -> AnyTable:
    """Get or create the quarantine table for messages that could not be applied to ``table``."""
    return table.side_table("quarantine", QUARANTINE_SPEC)


def read_id_range(
    spark: SparkSession, name: str, first_id: int, last_id: int
) -> DataFrame:
    """Return all rows with an id in the inclusive range. Raises if the table does not exist."""
    return spark.table(name).filter(col("id").between(first_id, last_id))


def preview(
    df: DataFrame, limit: int = 20, key: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``key``, using a per-task top-k, not a full sort."""
    return df.orderBy(*key).limit(limit)


def read_change_feed(table: Table, since: int, until: int | None = None) -> DataFrame:
    """Return the rows that differ between two commits, skipping partitions with unchanged files."""
    start_commit = table.commit(since)
    end_commit = table.commit(until)
    changed_partitions = {
        partition_of(folder) for _, folder in start_commit.folders ^ end_commit.folders
    }
    after = table.read(end_commit.number, changed_partitions)
    # Align the schemas: columns added between the commits are null in the older snapshot.
    before = table.read(start_commit.number, changed_partitions).to(after.schema)
    return as_change_feed(diff_by_key(before, after, end_commit.spec.key))
