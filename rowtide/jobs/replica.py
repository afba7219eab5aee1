"""An exact replica of the source table, keyed by id only and updated from typed row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField

from rowtide.model import CUSTOMER_SCHEMA
from rowtide.operators.changes import get_latest_changes
from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.paths import SharedPath
from rowtide.tables.commits import SNAPSHOT
from rowtide.tables.spec import TableSpec, by_day, by_range
from rowtide.tables.table import Table
from rowtide.workspace import cached

REPLICA_SPEC = TableSpec(CUSTOMER_SCHEMA, ["id"], [by_day("updated_at")]).with_columns(
    StructField("last_lsn", LongType())
)


def create_replica(location: SharedPath, snapshot: DataFrame) -> Table:
    """Create the replica and load ``snapshot``, unless a snapshot has already been loaded.

    Rows are partitioned by day of updated_at. Rows with a null updated_at are included.
    """
    replica = Table.create(location, REPLICA_SPEC)
    replica.append(snapshot.withColumn("last_lsn", lit(None)), SNAPSHOT)
    return replica


def merge_row_changes(replica: Table, row_changes: DataFrame) -> None:
    """Merge each customer's latest change, unless the replica has already applied a later one.

    A row whose updated_at day changes moves to the new partition. Each delete's LSN is stored as a
    tombstone in a side table, so that merging older changes cannot reinsert a deleted customer.
    """
    tombstone_spec = TableSpec.of(
        "id bigint, deleted_lsn bigint", ["id"], [by_range("id")]
    )
    tombstones = replica.side_table("deletes", tombstone_spec)
    with cached(get_latest_changes(row_changes)) as latest_changes:
        ids = latest_changes.select("id")
        with_stored_lsns = latest_changes.join(
            replica.lookup(ids).select("id", "last_lsn"), "id", "left"
        )
        with_stored_lsns = with_stored_lsns.join(tombstones.lookup(ids), "id", "left")
        # Tombstones are written before the merge, so a recorded delete may still need to be applied.
        with cached(
            with_stored_lsns.filter(
                "(lsn <= last_lsn OR lsn < deleted_lsn) IS NOT TRUE"
            )
        ) as new_changes:
            tombstones.upsert(
                new_changes.filter(DELETED_COLUMN).selectExpr(
                    "id", "lsn AS deleted_lsn"
                )
            )
            replica.merge(new_changes.withColumn("last_lsn", col("lsn")))
