"""Sinks that apply change messages to a table by key.

Within a batch, the last message per key in log order wins; across batches, the later batch wins.
There is no watermark, so late changes are never dropped. Each commit records the highest offsets
it applied, and offsets that are redelivered in a later batch are skipped.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_filter,
    map_keys,
    max_by,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowtide.functions.json_values import (
    LENIENT_DECODER,
    STRICT_DECODER,
    FieldDecoder,
    members,
    parse_lenient_string,
)
from rowtide.model import (
    CUSTOMER_SCHEMA,
    LOG_PARTITION_KEY,
    POSITION_KEY,
    TARGET,
    UNAVAILABLE_PLACEHOLDER,
)
from rowtide.operators import envelopes
from rowtide.operators.envelopes import IMAGE_COLUMN, OP_COLUMN, REASON_COLUMN
from rowtide.operators.keyed import DELETED_COLUMN, latest_per_key
from rowtide.operators.offsets import collect_max_offsets, lookup_partition_offset
from rowtide.operators.timeline import Timeline, highest
from rowtide.streaming.memory import KeyedStateStore
from rowtide.streaming.runner import Sink
from rowtide.tables.commits import Batch, Offsets
from rowtide.tables.protocols import UpsertTable
from rowtide.tables.table import WRITE, Table
from rowtide.workspace import cached

log = logging.getLogger(__name__)

_KIND = "_kind"


class InvalidMessage(ValueError):
    """Raised when a sink in strict mode receives a message that it cannot apply."""


class UpsertSink(Sink):
    """Upserts and deletes by the table's key.

    Invalid messages, and those with a null key, go to ``quarantine``. Without a quarantine table
    the sink runs in strict mode: such a message fails its batch before anything is written.

    Row images use the table's schema unless ``schema`` overrides it. The remaining columns then
    come from ``from_envelope``, as expressions on the parsed message, or ``transform`` derives
    them from each batch's changes.
    """

    def __init__(
        self,
        table: UpsertTable,
        quarantine: UpsertTable | None,
        *,
        reading: FieldDecoder = LENIENT_DECODER,
        schema: StructType | None = None,
        from_envelope: Mapping[str, Column] | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda changes: changes,
    ):
        self.table = table
        self.quarantine = quarantine
        self.reading = reading
        self.schema = schema or table.spec.schema
        self.from_envelope = dict(from_envelope or {})
        self.transform = transform
        self.key = list(table.spec.key)

    def decode(self, messages: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the parsed messages and the names of the columns that `changes` needs."""
        parsed = envelopes.decode_images(messages, self.schema, self.reading)
        envelope_columns = (
            expr.alias(name) for name, expr in self.from_envelope.items()
        )
        return parsed.select("*", *envelope_columns), [
            *self.schema.fieldNames(),
            *self.from_envelope,
        ]

    def changes(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate a batch's valid messages to the latest change per key."""
        return latest_per_key(valid_df, self.key, POSITION_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed, columns = self.decode(stream)
        has_null_key = " OR ".join(f"`{name}` IS NULL" for name in self.key)
        reason = F.expr(
            f"if({OP_COLUMN} IS NOT NULL AND ({has_null_key}), 'no_key', {REASON_COLUMN})"
        )
        raw_exprs = (
            f"if({REASON_COLUMN} IS NULL, NULL, {name}) AS {name}"
            for name in ("msg_key", "msg_value")
        )
        classified = parsed.withColumn(REASON_COLUMN, reason).withColumn(
            _KIND, envelopes.message_kind()
        )
        output_columns = (
            "msg_time",
            "msg_time_type",
            REASON_COLUMN,
            _KIND,
            DELETED_COLUMN,
            *columns,
        )
        return classified.selectExpr(
            *POSITION_KEY, *raw_exprs, *(f"`{name}`" for name in output_columns)
        )

    def accept(
        self, batch_df: DataFrame, batch: Batch | None = None
    ) -> tuple[DataFrame, Offsets]:
        """Log a prepared batch's message counts and quarantine its invalid messages.

        Return the valid messages that have not been applied yet, and the updated max offsets.
        """
        applied_offsets = self.table.applied_offsets(batch.stream) if batch else {}
        if applied_offsets:
            batch_df = batch_df.filter(
                ~(
                    col("msg_offset") <= lookup_partition_offset(applied_offsets)
                ).eqNullSafe(True)
            )
        if self.quarantine is None:
            _fail_on_invalid(batch_df)
        by_kind = batch_df.groupBy(_KIND, *LOG_PARTITION_KEY)
        stats = by_kind.agg(F.max("msg_offset"), F.count("*")).collect()
        counts = sum((Counter({kind: count}) for kind, *_, count in stats), Counter())
        log.info("messages by kind: %s", dict(counts))
        if "INVALID" in counts:
            self.quarantine.upsert(envelopes.rejected(batch_df), batch)
        valid_df = batch_df.filter(f"{_KIND} NOT IN ('INVALID', 'TOMBSTONE')")
        max_offsets = collect_max_offsets(
            (position for _, *position, _ in stats), applied_offsets
        )
        columns_to_drop = (
            "msg_key",
            "msg_value",
            "msg_time",
            "msg_time_type",
            REASON_COLUMN,
            _KIND,
        )
        return valid_df.drop(*columns_to_drop), max_offsets

    def store(self, changes: DataFrame, batch: Batch) -> None:
        self.table.upsert(self.transform(changes), batch)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if not self.table.has(batch):
            valid_df, max_offsets = self.accept(batch_df, batch)
            self.store(self.changes(valid_df), replace(batch, offsets=max_offsets))


def _fail_on_invalid(df: DataFrame) -> None:
    """Raise on the first invalid message found, without evaluating the rest of the batch."""
    if (
        invalid_row := df.filter(f"{REASON_COLUMN} IS NOT NULL")
        .select(REASON_COLUMN, *POSITION_KEY)
        .first()
    ):
        reason, topic, partition, offset = invalid_row
        raise InvalidMessage(
            f"{reason} in {topic}, partition {partition}, offset {offset}"
        )


class MirrorSink(UpsertSink):
    """Mirrors the source with one row per customer, preserving nulls and microsecond precision.

    If a message has the placeholder for an unchanged address, the customer keeps its address as
    of that position in the log.
    """

    is_stateful = True

    def __init__(self, table: Table, quarantine: Table | None):
        super().__init__(table, quarantine, reading=STRICT_DECODER)
        schema_ddl = "id bigint, address string, commit_no bigint"
        self.memory = KeyedStateStore(
            table.location / "addresses", schema_ddl, ["id"], ["commit_no"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        prepared = super().prepare(stream)
        return self.memory.recall(
            prepared, asking=prepared.filter(col("address") == UNAVAILABLE_PLACEHOLDER)
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.has(batch):
            return
        batch_df, stored_addresses = self.memory.split(batch_df)
        valid_df, max_offsets = self.accept(batch_df, batch)
        is_placeholder = F.expr(
            f"address <=> '{UNAVAILABLE_PLACEHOLDER}' AND NOT {DELETED_COLUMN}"
        )
        address = F.expr(f"struct(if({DELETED_COLUMN}, NULL, address) AS address)")
        last_known_address = max_by(
            address, when(~is_placeholder, struct(*POSITION_KEY))
        ).alias("known")
        changes = (
            latest_per_key(valid_df, self.key, POSITION_KEY, last_known_address)
            .join(stored_addresses.selectExpr("id", "address AS stored"), "id", "left")
            .withColumn("address", F.expr("if(known IS NULL, stored, known.address)"))
        )
        with cached(changes):
            self.memory.remember(
                changes.withColumn("commit_no", lit(self.table.commit().number))
            )
            self.store(changes, replace(batch, offsets=max_offsets))


class CountingSink(UpsertSink):
    """Also tracks ``applied_count``, the number of messages that wrote a row since its last delete.

    Unlike a plain upsert, counting is not idempotent: applying a batch twice inflates the count,
    so this sink can verify exactly-once recovery.
    """

    SPEC = TARGET.with_columns(StructField("applied_count", LongType(), nullable=False))

    def __init__(self, table: Table, quarantine: Table | None):
        super().__init__(table, quarantine, schema=CUSTOMER_SCHEMA)

    def changes(self, valid_df: DataFrame) -> DataFrame:
        # Stored rows have a null log position, so they sort before all messages.
        stored_counts = self.table.lookup(valid_df.select(*self.key)).select(
            *self.key, "applied_count"
        )
        increments = valid_df.distinct().selectExpr(
            "*", f"bigint(NOT {DELETED_COLUMN}) AS applied_count"
        )
        events = increments.unionByName(stored_counts, allowMissingColumns=True)
        timeline = Timeline.of(events, self.key, POSITION_KEY, sample_from=valid_df)
        flagged = timeline.scan(ahead={"is_undone": highest(DELETED_COLUMN)}).rows
        total = F.sum("applied_count").alias("total")
        latest = latest_per_key(
            flagged.filter("is_undone IS NOT TRUE"), self.key, POSITION_KEY, total
        )
        return latest.withColumn("applied_count", col("total"))


class EvolvingSink(UpsertSink):
    """Evolves the table schema by adding a string column for each new field in the row images.

    Only field names made of lowercase ASCII letters, digits and underscores are added. A name that
    could collide with the table's internal columns gets a ``$`` suffix.
    """

    def __init__(
        self,
        table: Table,
        quarantine: Table | None,
        schema: StructType = CUSTOMER_SCHEMA,
    ):
        super().__init__(table, quarantine, schema=schema)

    def decode(self, messages: DataFrame) -> tuple[DataFrame, list[str]]:
        declared_columns = self.schema.fieldNames()
        extra_fields = map_filter(
            members(col(IMAGE_COLUMN)),
            lambda name, _: ~name.isin(declared_columns)
            & name.rlike(r"\A[a-z0-9_]+\z"),
        )
        parsed = envelopes.decode_images(
            messages, self.schema, self.reading, every_image=True
        )
        extra_strings = transform_values(
            extra_fields, lambda _, value: parse_lenient_string(value)
        )
        return parsed.withColumn("_extra", extra_strings), [*declared_columns, "_extra"]

    def changes(self, valid_df: DataFrame) -> DataFrame:
        field_names = (
            valid_df.filter(f"NOT {DELETED_COLUMN}")
            .select(explode(map_keys("_extra")))
            .distinct()
        )
        self._add_columns({name for (name,) in field_names.collect()})
        extra_exprs = (
            f"_extra['{name.rstrip('$')}'] AS `{name}`"
            for name in self._added_columns()
        )
        return (
            super()
            .changes(valid_df)
            .selectExpr(*self.schema.fieldNames(), DELETED_COLUMN, *extra_exprs)
        )

    def added_values(self) -> DataFrame:
        """Unpivot the added columns to key, ``column_name`` and ``column_value``, dropping nulls."""
        struct_exprs = [
            "CAST(NULL AS struct<column_name: string, column_value: string>)"
        ] + [
            f"struct('{name.rstrip('$')}' AS column_name, `{name}` AS column_value)"
            for name in self._added_columns()
        ]
        unpivoted = self.table.read().selectExpr(
            *self.key, f"inline(array({', '.join(struct_exprs)}))"
        )
        return unpivoted.filter("column_value IS NOT NULL")

    def _add_columns(self, field_names: set[str]) -> None:
        spec = self.table.spec
        reserved = {WRITE, *(level.name for level in spec.partitioning)}
        column_names = {
            f"{name}$" if name.startswith("_") or name in reserved else name
            for name in field_names
        }
        new_columns = sorted(column_names - {*spec.columns})
        self.table.add_columns(
            *(StructField(name, StringType()) for name in new_columns)
        )

    def _added_columns(self) -> list[str]:
        return [
            name
            for name in self.table.spec.columns
            if name not in self.schema.fieldNames()
        ]


class RoutingSink(Sink):
    """Routes each topic's messages to its own sink, so that one stream can feed several tables."""

    def __init__(self, routes: Mapping[str, Sink]):
        self.routes = routes

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        for topic, sink in self.routes.items():
            with cached(
                sink.prepare(batch_df.filter(col("topic") == topic))
            ) as topic_df:
                sink.apply(topic_df, Batch(f"{batch.stream}/{topic}", batch.number))
