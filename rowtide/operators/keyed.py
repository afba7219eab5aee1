"""Skew-resistant aggregations and joins by key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    isnull,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from rowtide.session import broadcast_limit, split_count

DELETED_COLUMN = "_deleted"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``aggregates`` over all the key's rows.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    return _reduce_per_key(max_by, df, key, order_by, *aggregates)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``."""
    return _reduce_per_key(min_by, df, key, order_by)


def _reduce_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("_picked")
    reduced = df.groupBy(*key).agg(selected_row, *aggregates)
    select_exprs = (
        f"`{name}`" if name in key else f"_picked.`{name}`" for name in df.columns
    )
    return reduced.selectExpr(*select_exprs, *reduced.columns[len(key) + 1 :])


def drop_superseded(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows whose key appears in ``changes``."""
    return df.join(changes.select(*key), list(key), "left_anti").select(*df.columns)


def apply_changes(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``df``.

    ``changes`` must have one row per key and a boolean `DELETED_COLUMN`.
    """
    upserts = changes.filter(f"NOT {DELETED_COLUMN}").select(*df.columns)
    return drop_superseded(df, changes, key).unionByName(upserts)


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with ``op`` (c, u or d), ``old_row`` and ``new_row``.

    The two structs hold the non-key columns and are null on the side where the key is missing.
    The comparison is null-safe.
    """
    values = struct(*(name for name in new_df.columns if name not in key))
    joined = old_df.select(*key, values.alias("old_row")).join(
        new_df.select(*key, values.alias("new_row")), list(key), "full"
    )
    op = expr(
        "CASE WHEN old_row IS NULL THEN 'c' WHEN new_row IS NULL THEN 'd' ELSE 'u' END"
    )
    return joined.filter("NOT old_row <=> new_row").withColumn("op", op)


def estimate_size_in_bytes(schema: StructType) -> Column:
    """Return an aggregate expression for an upper bound on the rows' size in a hash table."""

    def iter_size_exprs(struct_type: StructType, prefix: str) -> Iterator[str]:
        yield f"{16 * (len(struct_type) + 1)}L"
        for field in struct_type:
            path = f"{prefix}`{field.name}`"
            if isinstance(field.dataType, (StringType, BinaryType)):
                yield f"coalesce(octet_length({path}), 0)"
            elif isinstance(field.dataType, StructType):
                yield from iter_size_exprs(field.dataType, f"{path}.")
            elif isinstance(field.dataType, (ArrayType, MapType, VariantType)):
                raise TypeError(f"cannot bound the size of {path}")

    return expr(f"coalesce(sum({' + '.join(iter_size_exprs(schema, ''))}), 0)")


def _fits_broadcast_limit(df: DataFrame) -> bool:
    return df.agg(estimate_size_in_bytes(df.schema)).first()[0] <= broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits the limit; otherwise joins shuffle it."""
    return broadcast(df) if _fits_broadcast_limit(df) else df


def salt(df: DataFrame, spread_by: Sequence[str]) -> Column:
    """Return a deterministic salt that distributes a key's rows across all tasks."""
    return pmod(xxhash64(*spread_by), split_count(df.sparkSession))


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup``, which has one row per key.

    The lookup is broadcast if it fits the limit. Otherwise ``df`` is salted on the ``spread_by``
    columns, and each lookup row is replicated only to the salts that occur for its key, which
    avoids needless copies of rare keys.
    """
    if _fits_broadcast_limit(lookup):
        return df.join(broadcast(lookup), list(key), how)
    salted = df.withColumn("_salt", salt(df, spread_by))
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def row_checksum(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, cast to decimal to avoid overflow when summed."""
    columns = sorted(df.columns)
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)")


def digest(df: DataFrame) -> tuple[int, int]:
    """Return the row count and order-independent checksum, to compare tables without a shuffle."""
    count, checksum = df.agg(F.count("*"), F.sum(row_checksum(df))).first()
    return count, int(checksum or 0)
