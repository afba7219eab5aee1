"""Keyed state in Spark's state store, with a lookup cost proportional to the micro-batch size.

Looking up scattered keys in a table requires a full scan. `KeyedStateStore` uses a streaming
aggregation instead, which keeps each key's latest state in RocksDB and, in update mode, emits it
whenever the key occurs. The sink computes new states with ordinary DataFrame code, even for hot
keys, and writes them to a directory that the same stream reads in its next micro-batch.

That directory holds a full copy of the state, so a new checkpoint rebuilds the store from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from rowtide.paths import SharedPath
from rowtide.sources.files import file_stream
from rowtide.tables.spec import TableSpec

_FROM_STATE = "_recalled"


class KeyedStateStore:
    """Stores the latest state per ``key``, ordered by the SQL expressions in ``version_exprs``."""

    def __init__(
        self,
        state_dir: SharedPath,
        schema_ddl: str,
        key: Sequence[str],
        version_exprs: Sequence[str] = (),
    ):
        self.folder = state_dir
        self.spec = TableSpec.of(schema_ddl, key)
        self.version = version_exprs

    def seed(self, states: DataFrame) -> None:
        """Write the initial states, unless a previous run has already done so."""
        marker_file = self.folder / "_seeded"
        if not marker_file.exists():
            self.remember(states)
            marker_file.create_text("")

    def remember(self, states: DataFrame) -> None:
        """Save ``states`` for later batches. This is idempotent."""
        self.spec.conform(states).write.parquet(str(self.folder.new_child("states")))

    def recall(self, stream: DataFrame, asking: DataFrame | None = None) -> DataFrame:
        """Union each batch of ``stream`` with the stored states for its keys.

        If ``asking`` is given, its keys are looked up instead.
        """
        version = struct(lit(True), *map(expr, self.version)).alias("version")
        state_updates = file_stream(self.folder, self.spec.schema).select(
            *self.spec.key, struct("*").alias(_FROM_STATE), version
        )
        # In a streaming query, this is the batch timestamp, which is stable across retries.
        batch_time = current_timestamp()
        # The state store key must be nullable in every batch, even one with no state updates.
        nullable_key = inline_outer(array(struct(*self.spec.key)))
        lookups = (stream if asking is None else asking).select(
            nullable_key, batch_time.alias("asked_at")
        )
        states = state_updates.unionByName(lookups, allowMissingColumns=True).groupBy(
            *self.spec.key
        )
        states = states.agg(
            max_by(_FROM_STATE, "version").alias(_FROM_STATE),
            F.max("asked_at").alias("asked_at"),
        )
        matched_states = states.filter(
            (col("asked_at") == batch_time) & isnotnull(_FROM_STATE)
        )
        return stream.unionByName(
            matched_states.select(_FROM_STATE), allowMissingColumns=True
        )

    def split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a batch produced by `recall` into the input rows and the stored states."""
        stored_states = batch_df.filter(isnotnull(_FROM_STATE)).select(
            f"{_FROM_STATE}.*"
        )
        return batch_df.filter(isnull(_FROM_STATE)).drop(_FROM_STATE), stored_states
