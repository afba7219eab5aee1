"""Table definitions: schema, primary key, partitioning and properties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, shiftleft, shiftright, trunc
from pyspark.sql.types import StructField, StructType

from rowtide.operators.keyed import DELETED_COLUMN


@dataclass(frozen=True)
class PartitionBy:
    """A partition transform for one directory level. The derived value is hidden from readers."""

    unit: Literal["day", "month", "range", "value"]
    source: str
    bits: int = 0

    @property
    def name(self) -> str:
        return f"{self.source}_{self.unit}"

    def column(self) -> Column:
        """Return the partition value as a string column.

        Days are formatted as ISO dates. Months and ranges use their lower bound.
        """
        value = col(self.source)
        if self.unit == "range":
            value = shiftleft(shiftright(value.cast("long"), self.bits), self.bits)
        if self.unit in ("day", "month"):
            value = value.cast("date")
        if self.unit == "month":
            value = trunc(value, "month")
        # Spark writes empty strings to the null partition.
        return nullif(value.cast("string"), lit(""))


def by_day(column: str) -> PartitionBy:
    return PartitionBy("day", column)


def by_month(column: str) -> PartitionBy:
    return PartitionBy("month", column)


def by_range(column: str, bits: int = 24) -> PartitionBy:
    """Partition by aligned ranges of ``2 ** bits`` integers."""
    return PartitionBy("range", column, bits)


def by_value(column: str) -> PartitionBy:
    return PartitionBy("value", column)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Nulls are rejected in key columns and non-nullable columns."""

    schema: StructType
    key: Sequence[str] = ()
    partitioning: Sequence[PartitionBy] = ()
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", tuple(self.key))
        object.__setattr__(self, "partitioning", tuple(self.partitioning))
        unknown_cols = {*self.key, *(t.source for t in self.partitioning)} - {
            *self.columns
        }
        if unknown_cols:
            raise ValueError(f"not columns of the table: {sorted(unknown_cols)}")

    @classmethod
    def of(
        cls,
        schema_ddl: str,
        key: Sequence[str] = (),
        partitioning: Sequence[PartitionBy] = (),
    ) -> TableSpec:
        """Build a spec from a DDL schema string. Parsing requires an active Spark session."""
        return cls(StructType.fromDDL(schema_ddl), key, partitioning)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def identity(self) -> Sequence[str]:
        """The columns that identify a row: the key, or all columns if there is no key."""
        return self.key or self.columns

    def is_required(self, column: StructField) -> bool:
        return column.name in self.key or not column.nullable

    def locates(self, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` includes every partition source column."""
        return all(transform.source in columns for transform in self.partitioning)

    def with_columns(self, *columns: StructField) -> TableSpec:
        return replace(self, schema=StructType([*self.schema, *columns]))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns. A null in a required column fails the write job."""
        return df.selectExpr(
            *(f"{self._checked(c)} AS `{c.name}`" for c in self.schema)
        )

    def conform_changes(self, changes: DataFrame) -> DataFrame:
        """Select and cast columns like `conform`, plus `DELETED_COLUMN` (false if missing).

        Non-key columns are set to null for deletes.
        """
        if not self.key:
            raise ValueError("the table has no key")
        is_deleted = DELETED_COLUMN if DELETED_COLUMN in changes.columns else "false"
        exprs = []
        for column in self.schema:
            null_condition = "false" if column.name in self.key else is_deleted
            exprs.append(
                f"if({null_condition}, NULL, {self._checked(column)}) AS `{column.name}`"
            )
        return changes.selectExpr(*exprs, f"{is_deleted} AS {DELETED_COLUMN}")

    def _checked(self, column: StructField) -> str:
        cast_expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
        error_expr = f"raise_error('null in required column {column.name}')"
        return (
            f"coalesce({cast_expr}, {error_expr})"
            if self.is_required(column)
            else cast_expr
        )

    def to_dict(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partitioning": [astuple(transform) for transform in self.partitioning],
            "properties": dict(self.properties),
        }

    @classmethod
    def from_dict(cls, data: Mapping) -> TableSpec:
        partitioning = [PartitionBy(*args) for args in data["partitioning"]]
        schema = StructType.fromJson(data["schema"])
        return cls(schema, data["key"], partitioning, data["properties"])
