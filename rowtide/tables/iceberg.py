"""Apache Iceberg tables as ingestion targets. The session requires the Iceberg runtime."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.tables.commits import Batch, Offsets
from rowtide.tables.spec import TableSpec
from rowtide.tables.warehouse import format_properties

_TRANSFORMS = {
    "day": "days(`{0}`)",
    "month": "months(`{0}`)",
    "range": "truncate({1}, `{0}`)",
    "value": "`{0}`",
}


def catalog_settings(catalog: str, warehouse: str) -> dict[str, str]:
    """Return the Spark config for an Iceberg Hadoop catalog rooted at ``warehouse``."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }


def create_statement(name: str, spec: TableSpec) -> str:
    columns = ", ".join(
        f"`{c.name}` {c.dataType.simpleString()}{' NOT NULL' if spec.is_required(c) else ''}"
        for c in spec.schema
    )
    transforms = ", ".join(
        _TRANSFORMS[p.unit].format(p.source, 2**p.bits) for p in spec.partitioning
    )
    properties = format_properties(
        {"write.merge.mode": "merge-on-read", **spec.properties}
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING iceberg "
        f"{f'PARTITIONED BY ({transforms}) ' if transforms else ''}TBLPROPERTIES ({properties})"
    )


def merge_statement(name: str, spec: TableSpec, changes_view: str) -> str:
    """Build the MERGE statement that applies ``changes_view``, which must have one row per key."""
    condition = " AND ".join(
        f"stored.`{column}` = incoming.`{column}`" for column in spec.key
    )
    columns = [f"`{column}`" for column in spec.columns]
    return f"""
        MERGE INTO {name} AS stored USING {changes_view} AS incoming ON {condition}
        WHEN MATCHED AND incoming.{DELETED_COLUMN} THEN DELETE
        WHEN MATCHED THEN UPDATE SET {", ".join(f"{c} = incoming.{c}" for c in columns)}
        WHEN NOT MATCHED AND NOT incoming.{DELETED_COLUMN} THEN
            INSERT ({", ".join(columns)}) VALUES ({", ".join(f"incoming.{c}" for c in columns)})"""


@dataclass(frozen=True)
class IcebergTable:
    """An Iceberg `UpsertTable`. Use Iceberg's procedures for compaction, rollback and expiry."""

    spark: SparkSession
    name: str
    spec: TableSpec

    @classmethod
    def create(cls, spark: SparkSession, name: str, spec: TableSpec) -> IcebergTable:
        """Create ``catalog.namespace.table`` and its namespace if they do not exist."""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
        spark.sql(create_statement(name, spec))
        return cls(spark, name, spec)

    def side_table(self, name: str, spec: TableSpec) -> IcebergTable:
        return self.create(self.spark, f"{self.name}_{name}", spec)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def has(self, batch: Batch) -> bool:
        """Return False. Batches are not tracked because replaying the last merge is idempotent."""
        return False

    def applied_offsets(self, stream: str) -> Offsets:
        """Return no offsets. They are not tracked, so later batches must not repeat an offset."""
        return {}

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``changes`` in one commit."""
        spark = changes.sparkSession
        view = f"changes_{uuid.uuid4().hex}"
        self.spec.conform_changes(changes).createTempView(view)
        try:
            spark.sql(merge_statement(self.name, self.spec, view))
        finally:
            spark.catalog.dropTempView(view)


@dataclass(frozen=True)
class IcebergCatalog:
    """A `Catalog` of Iceberg tables, configured in the session under ``name``."""

    spark: SparkSession
    name: str

    def create_table(self, name: str, spec: TableSpec) -> IcebergTable:
        return IcebergTable.create(self.spark, self.sql_name(name), spec)

    def sql_name(self, name: str) -> str:
        return f"{self.name}.{name}"
