"""Replay a stored log through a streaming job to rebuild a table or test a new sink."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from rowtide.operators.timeline import SliceBoundaries
from rowtide.session import repartition_if_small
from rowtide.sources.files import file_stream
from rowtide.streaming.runner import SPLIT_BYTES, Schedule, Sink, run
from rowtide.workspace import create_scratch_dir

DEFAULT_NUM_BATCHES = 3

# A Parquet file can be split across tasks only at row group boundaries.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": SPLIT_BYTES // 4}


class Replay:
    """Splits a stored log into chunks and moves them into the ``inbox`` directory one at a time.

    A chunk has one file per scan task, so it can be of any size. The first chunk is available
    immediately. The rest are delivered between batches, when the stream is not listing files,
    so it never sees a partial chunk on any file system.
    """

    def __init__(self, rows: DataFrame, chunk_rank: Column):
        """``chunk_rank`` assigns each row an integer chunk. Chunks arrive in ascending order."""
        scratch_dir = create_scratch_dir(rows.sparkSession, "replay")
        staging_dir = scratch_dir / "held"
        writer = rows.withColumn("piece", chunk_rank).write.options(
            **_SPLITTABLE_WRITE_OPTIONS
        )
        writer.partitionBy("piece").parquet(str(staging_dir))
        ranks = sorted(
            int(name.partition("=")[2]) for name in staging_dir.glob("piece=*")
        )

        self.inbox = scratch_dir / "inbox"
        self.checkpoint = scratch_dir / "checkpoint"
        self.stream = file_stream(self.inbox, rows.drop("piece").schema)
        self.pieces = [self.inbox / f"piece{rank}" for rank in ranks]
        self._moves = zip(
            (staging_dir / f"piece={rank}" for rank in ranks), self.pieces
        )
        self._deliver()

    @classmethod
    def in_order(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        pieces: int = DEFAULT_NUM_BATCHES,
        *,
        backwards: bool = False,
    ) -> Replay:
        """Range-partition ``rows`` into similar-sized chunks. Ties in ``order_by`` share a chunk."""
        row_count = rows.count()
        boundaries = SliceBoundaries.sample(rows.select(*order_by), row_count, pieces)
        ranked = boundaries.with_slice(
            repartition_if_small(rows, row_count, order_by), "piece", struct(*order_by)
        )
        return cls(ranked, -col("piece") if backwards else col("piece"))

    def schedule(self, restarts: int = 0) -> Schedule:
        """Return a schedule that makes a stream on ``inbox`` process one chunk per batch."""
        return Schedule(interval_seconds=0, restarts=restarts, refill=self._deliver)

    def feed(self, sink: Sink, restarts: int = 0) -> None:
        """Stream all chunks into ``sink``."""
        run(self.stream, sink, self.checkpoint, self.schedule(restarts))

    def _deliver(self) -> bool:
        if move := next(self._moves, None):
            staged_path, inbox_path = move
            staged_path.move_to(inbox_path)
        return bool(move)

    def feed_beside(self, other: Replay, sink: Sink) -> None:
        """Stream all chunks into a ``sink`` that also reads ``other``, alternating the replays."""
        replays = deque([self, other])

        def deliver_next_chunk() -> None:
            replays.rotate()
            any(replay._deliver() for replay in replays)

        run(
            self.stream,
            sink,
            self.checkpoint,
            Schedule(interval_seconds=0, refill=deliver_next_chunk),
        )
