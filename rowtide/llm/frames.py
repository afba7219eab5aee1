"""Shared operator helpers for passing input columns through and salting joins on hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from rowtide.session import split_count

_SLICE_BYTES = 2**19


def wrap_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add ``working_columns``, nesting the input in the struct ``row`` to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, replacing any columns of the same name."""
    temp_names = {name: f"_{uuid.uuid4().hex}" for name in results}
    rows = wrapped.select(
        "row.*", *(results[name].alias(alias) for name, alias in temp_names.items())
    )
    if not results:
        return rows
    with_results = rows.withColumns(
        {name: col(alias) for name, alias in temp_names.items()}
    )
    return with_results.drop(*temp_names.values())


def row_key(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a document key that handles duplicate and null ids. It sorts by id, nulls last."""
    id_type = documents.select(id_column).dtypes[0][1]
    key = struct(isnull(id_column), id_column, xxhash64(text_column))
    # Stored keys are read back with nullable fields. Casting at join time would add a shuffle.
    return key.cast(f"struct<has_no_id: boolean, id: {id_type}, text_hash: long>")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of about 512 KiB to bound a task's memory usage."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with more than one task's share of the rows, and the salt count for each.

    There are at most `split_count` of them, 16 bytes each, so they can always be broadcast.
    """

    key: str
    salts: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, key: str, row_count: int) -> HotKeys:
        """Detect hot keys from ``counts``, whose ``copies`` column is the row count per key."""
        rows_per_task = row_count // split_count(counts.sparkSession) + 1
        hot_keys = counts.filter(col("copies") > rows_per_task).groupBy(
            xxhash64(key).alias("_key_hash")
        )
        return cls(
            key, hot_keys.agg(ceil(F.sum("copies") / rows_per_task).alias("_salts"))
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        *,
        spread_by: Sequence[str] = (),
        how: str = "inner",
        gather: Column | None = None,
    ) -> DataFrame:
        """Join on the key, salting hot keys in ``rows`` and replicating their ``lookup`` rows.

        The salt is a hash of the ``spread_by`` columns and the source partition id. The partition
        id separates even identical rows and is stable across task retries. The ``gather`` aggregate
        reduces each key's lookup rows to one row, reusing the join's shuffle.
        """
        salt_hash = xxhash64(spark_partition_id(), *spread_by)
        salted_rows = self._salted(rows, coalesce(pmod(salt_hash, "_salts"), lit(0)))
        max_salt = coalesce("_salts", lit(1)) - 1
        replicated_lookup = self._salted(lookup, explode(sequence(lit(0), max_salt)))
        if gather is not None:
            replicated_lookup = replicated_lookup.groupBy(self.key, "_salt").agg(gather)
        return salted_rows.join(replicated_lookup, [self.key, "_salt"], how).drop(
            "_salt"
        )

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        is_hot = xxhash64(self.key) == col("_key_hash")
        with_salt_counts = rows.join(broadcast(self.salts), is_hot, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")
