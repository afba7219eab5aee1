"""Batch key lookups against a much larger table, using partition pruning and range filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, collect_set, expr, lit
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from rowtide.operators.keyed import estimate_size_in_bytes
from rowtide.session import broadcast_limit
from rowtide.tables.commits import Partition
from rowtide.tables.spec import TableSpec

_RANGE_FILTER_TYPES = (IntegralType, DateType, TimestampNTZType)


@dataclass(frozen=True)
class KeyLookup:
    """Lookup keys with their estimated size, partitions to scan (None for all) and range filter."""

    keys: DataFrame
    size: int
    partitions: set[Partition] | None
    in_range: str

    @classmethod
    def measure(cls, keys: DataFrame, spec: TableSpec) -> KeyLookup:
        """Compute the size, partitions and min/max bounds of ``keys`` in a single pass."""
        transforms = spec.partitioning if spec.locates(keys.columns) else ()
        range_cols = [
            column
            for column in keys.schema
            if isinstance(column.dataType, _RANGE_FILTER_TYPES)
        ]
        partition_expr = array(*(transform.column() for transform in transforms))
        size, partition_values, *ranges = keys.agg(
            estimate_size_in_bytes(keys.schema),
            collect_set(partition_expr) if transforms else lit(None),
            *(
                expr(f"array(string(min(`{c.name}`)), string(max(`{c.name}`)))")
                for c in range_cols
            ),
        ).first()
        if not size:
            return cls(keys, size, set(), "false")

        conditions = ["true"]
        for column, bounds in zip(range_cols, ranges):
            low, high = (
                f"try_cast('{b}' AS {column.dataType.simpleString()})" for b in bounds
            )
            conditions.append(f"`{column.name}` BETWEEN {low} AND {high}")
        partitions = set(map(tuple, partition_values)) if transforms else None
        return cls(keys, size, partitions, " AND ".join(conditions))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the lookup keys. The range filter is pushed down to skip row groups."""
        can_broadcast = self.size <= broadcast_limit(df.sparkSession)
        keys = broadcast(self.keys) if can_broadcast else self.keys.distinct()
        return df.filter(self.in_range).join(keys, keys.columns, "semi")
