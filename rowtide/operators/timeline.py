"""Skew-safe running aggregates over each key's ordered rows.

``Window.partitionBy(key)`` sends all rows for a key to one task. A `Timeline` samples the data,
range-partitions skewed keys into consecutive slices, and evaluates the window within each slice.
One summary row per slice then propagates results across slice boundaries. Sampling affects only
how work is distributed; results are exact.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from rowtide.functions.evaluation import with_column_no_pushdown
from rowtide.session import fits_one_task, split_count

_SLICE = "_slice"
_KEY_HASH = "_key_hash"
_SAMPLES_PER_SLICE = 32
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Ascending split points that divide sorted rows into slices of roughly equal size."""

    points: list[dict]
    schema: StructType

    @classmethod
    def sample(cls, df: DataFrame, row_count: int, num_slices: int) -> SliceBoundaries:
        """Sample boundaries of ``df`` sorted by all columns. ``num_slices`` sizes the sample."""
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
        sorted_json = to_json(sort_array(collect_list(struct("*"))), _JSON_OPTIONS)
        sample = json.loads(df.sample(fraction, seed=1).agg(sorted_json).first()[0])
        split_indices = sorted(
            {len(sample) * i // num_slices for i in range(num_slices)} - {0}
        )
        return cls([sample[index] for index in split_indices], df.schema)

    def with_slice(
        self, df: DataFrame, output_column: str, sort_key: Column
    ) -> DataFrame:
        """Add a slice index: the number of boundaries at or below the ``sort_key`` struct.

        A null ``sort_key`` gets index 0. The binary search is unrolled into projections because,
        unlike lambdas, they support code generation.
        """
        boundaries_json = lit(json.dumps(self.points))
        boundaries = sort_array(
            from_json(boundaries_json, ArrayType(self.schema), _JSON_OPTIONS)
        )
        slice_index = col(output_column)
        df = df.withColumns({"_point": sort_key, output_column: lit(0)})
        for step in (
            2**power for power in reversed(range(len(self.points).bit_length()))
        ):
            should_advance = get(boundaries, slice_index + (step - 1)) <= col("_point")
            df = df.withColumn(
                output_column, slice_index + when(should_advance, step).otherwise(0)
            )
        return with_column_no_pushdown(df.drop("_point"), output_column, slice_index)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over adjacent row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False
    empty: int | None = None


def nearest(expression: str) -> MergeableAggregate:
    """Return an aggregate for the nearest non-null value of a SQL expression."""
    return MergeableAggregate(
        expr(expression), lambda value: last(value, True), coalesce, needs_order=True
    )


def highest(expression: str) -> MergeableAggregate:
    """Return an aggregate for the maximum of a SQL expression."""
    return MergeableAggregate(expr(expression), F.max, greatest)


def total(expression: str) -> MergeableAggregate:
    """Return an aggregate for the sum of a SQL expression, or 0 if there are no rows."""
    return MergeableAggregate(
        expr(expression),
        F.sum,
        lambda subtotal, offset: subtotal + zeroifnull(offset),
        empty=0,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``, with skewed keys split into slices.

    Key columns must not be null. Nulls sort first, and the order of ties is nondeterministic.
    """

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        sample_from: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``, splitting skewed keys into slices.

        Pass ``sample_from`` to sample a cheaper DataFrame with the same keys and ordering.
        """
        key_hash = xxhash64(*key) if key else lit(0)
        sort_columns = [key_hash.alias(_KEY_HASH), *order]
        sort_keys = (df if sample_from is None else sample_from).select(*sort_columns)
        spark = df.sparkSession
        row_count = sort_keys.count()
        unsliced = cls(df.withColumn(_SLICE, lit(0)), key, order, None)
        if key and fits_one_task(spark, row_count):
            return unsliced

        # A key containing only one boundary is smaller than two slices and needs no splitting.
        boundaries = SliceBoundaries.sample(sort_keys, row_count, split_count(spark))
        boundaries_per_key = Counter(point[_KEY_HASH] for point in boundaries.points)
        split_points = [
            point
            for point in boundaries.points
            if boundaries_per_key[point[_KEY_HASH]] > 1
        ]
        if not split_points:
            return unsliced
        is_skewed = key_hash.isin(*sorted({point[_KEY_HASH] for point in split_points}))
        sliced = SliceBoundaries(split_points, boundaries.schema).with_slice(
            df, _SLICE, when(is_skewed, struct(*sort_columns))
        )
        return cls(sliced, key, order, is_skewed)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Filter the rows or add columns. The next scan reuses the slices and their shuffle."""
        return replace(self, sliced=transform(self.sliced))

    def scan(
        self,
        *,
        back: Mapping[str, MergeableAggregate] | None = None,
        ahead: Mapping[str, MergeableAggregate] | None = None,
    ) -> Timeline:
        """Add a column per running aggregate, computed within each key.

        ``back`` aggregates preceding rows and ``ahead`` following rows, excluding the current row.
        """
        slice_key = [*self.key, _SLICE]
        within_slice = {}
        slice_aggs = []
        across_slices = []
        combined = {}
        for aggregates, sort_fn, nearest_by in (
            (back, asc, max_by),
            (ahead, desc, min_by),
        ):
            if not aggregates:
                continue
            row_window = _preceding_window(
                slice_key, [sort_fn(name) for name in self.order]
            )
            slice_window = _preceding_window(self.key, [sort_fn(_SLICE)])
            for name, agg in aggregates.items():
                agg_expr = agg.aggregate(agg.value)
                within_slice[name] = coalesce(agg_expr.over(row_window), lit(agg.empty))
                if agg.needs_order:
                    sort_key = when(isnotnull(agg.value), struct(*self.order))
                    agg_expr = nearest_by(agg.value, sort_key)
                carry_column = f"_carried_{name}"
                slice_aggs.append(agg_expr.alias(carry_column))
                across_slices.append(
                    agg.aggregate(col(carry_column))
                    .over(slice_window)
                    .alias(carry_column)
                )
                combined[name] = agg.combine(col(name), col(carry_column))

        windowed = self.sliced.withColumns(within_slice)
        if self.is_cut is None:
            return replace(self, sliced=windowed)
        # One row per slice keeps the cross-slice window small regardless of data volume.
        slice_summaries = (
            self.sliced.filter(self.is_cut).groupBy(*slice_key).agg(*slice_aggs)
        )
        joined = windowed.join(
            slice_summaries.select(*slice_key, *across_slices), slice_key, "left"
        )
        return replace(
            self, sliced=joined.withColumns(combined).select(*windowed.columns)
        )


def _preceding_window(
    partition_by: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    output_column: str,
    *,
    order: Sequence[str],
    key: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers as ``output_column``, per key or globally if no key is given."""
    numbered = Timeline.of(df, key, order).scan(back={output_column: total("1")}).rows
    return numbered.withColumn(output_column, col(output_column) + start)
