"""Table and catalog interfaces required for ingestion, implemented for Parquet and Iceberg."""

from __future__ import annotations

from typing import Protocol, Self, TypeVar

from pyspark.sql import DataFrame

from rowtide.tables.commits import Batch, Offsets
from rowtide.tables.spec import TableSpec


class UpsertTable(Protocol):
    @property
    def spec(self) -> TableSpec: ...

    def read(self) -> DataFrame: ...

    def has(self, batch: Batch) -> bool: ...

    def applied_offsets(self, stream: str) -> Offsets: ...

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None: ...

    def side_table(self, name: str, spec: TableSpec) -> Self: ...


AnyTable = TypeVar("AnyTable", bound=UpsertTable)


class Catalog(Protocol[AnyTable]):
    def create_table(self, name: str, spec: TableSpec) -> AnyTable: ...

    def sql_name(self, name: str) -> str: ...
