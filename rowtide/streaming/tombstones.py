"""Detect deletes that are not followed by a tombstone within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowtide.functions.times import window_start
from rowtide.model import COMMIT_INTERVAL_SECONDS, LOG_PARTITION_KEY, POSITION_KEY
from rowtide.operators import envelopes
from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.operators.timeline import Timeline, highest
from rowtide.paths import SharedPath
from rowtide.streaming.runner import Sink
from rowtide.tables.commits import Batch
from rowtide.tables.spec import TableSpec, by_day
from rowtide.tables.table import Table

_MESSAGE_SCHEMA = """topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz,
    key_text string, window timestamp_ntz"""
_GROUP_KEY = (*LOG_PARTITION_KEY, "key_text", "window")


class UnpairedDeleteSink(Sink):
    """Tracks deletes that have no matching tombstone yet. Messages may arrive in any order.

    A tombstone matches a delete if it has the same partition and key, a higher offset, and a
    timestamp between the delete's and ``seconds`` later. Messages with a null key never match.

    With tumbling windows of that length, the candidates are the tombstones later in the delete's
    window and those up to the same relative time in the next one. Two running maxima of their
    offsets therefore resolve every delete without a range join.
    """

    def __init__(self, base_dir: SharedPath, seconds: int = COMMIT_INTERVAL_SECONDS):
        key = [*_GROUP_KEY, "msg_offset"]
        tombstone_spec = TableSpec.of(_MESSAGE_SCHEMA, key, [by_day("window")])
        self.tombstones = Table.create(base_dir / "tombstones", tombstone_spec)
        self.deletes = Table.create(
            base_dir / "deletes", TableSpec.of(f"{_MESSAGE_SCHEMA}, id bigint", key)
        )
        self.seconds = seconds

    def unpaired(self) -> DataFrame:
        return self.deletes.read().select(*POSITION_KEY, "msg_time", "id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = envelopes.decode_images(stream, envelopes.ID_SCHEMA)
        candidates = parsed.filter(
            f"{DELETED_COLUMN} OR msg_value IS NULL AND msg_key IS NOT NULL"
        )
        key_text = expr("coalesce(hex(msg_key), 'none') AS key_text")
        window = window_start(col("msg_time"), self.seconds).alias("window")
        return candidates.select(
            *POSITION_KEY, "msg_time", key_text, window, "id", DELETED_COLUMN
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_deletes = batch_df.filter(DELETED_COLUMN).drop(DELETED_COLUMN)
        new_tombstones = batch_df.filter(f"NOT {DELETED_COLUMN}").drop(
            DELETED_COLUMN, "id"
        )
        old_deletes = self.deletes.lookup(
            self._also_moved(new_tombstones, -1).select(*_GROUP_KEY)
        )
        old_tombstones = self.tombstones.lookup(
            self._also_moved(new_deletes, 1).select(*_GROUP_KEY)
        )

        # On equal timestamps, a delete sorts after shifted tombstones and before unshifted ones.
        deletes = (
            new_deletes.unionByName(old_deletes).distinct().selectExpr("*", "0 AS side")
        )
        tombstones = self._also_moved(new_tombstones.unionByName(old_tombstones), -1)
        events = deletes.unionByName(tombstones, allowMissingColumns=True)
        order_by = ["msg_time", "side", "msg_offset"]
        sample_df = batch_df.selectExpr("*", "0 AS side")
        timeline = Timeline.of(
            events, _GROUP_KEY, order_by, sample_from=sample_df
        ).scan(
            back={"in_next": highest("if(side < 0, msg_offset, NULL)")},
            ahead={"in_own": highest("if(side > 0, msg_offset, NULL)")},
        )
        is_paired = expr("(greatest(in_own, in_next) > msg_offset) IS TRUE")
        self.deletes.upsert(
            timeline.rows.filter("side = 0").withColumn(DELETED_COLUMN, is_paired),
            batch,
        )
        self.tombstones.append(new_tombstones, batch)

    def _also_moved(self, messages: DataFrame, num_windows: int) -> DataFrame:
        """Emit each message unchanged (``side`` 1) and shifted by ``num_windows`` (``side`` -1)."""
        shift = f"INTERVAL {num_windows * self.seconds} SECONDS"
        stack_expr = (
            f"stack(2, msg_time, window, 1, msg_time + {shift}, window + {shift}, -1)"
        )
        return messages.selectExpr(
            *POSITION_KEY, "key_text", f"{stack_expr} AS (msg_time, window, side)"
        )
