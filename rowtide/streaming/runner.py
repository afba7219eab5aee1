"""Run a streaming query into a sink, with checkpointing and restarts.

After a failure, Spark retries the unfinished batch with the same batch id. Tables commit that id
atomically with the rows, so each batch takes effect exactly once. A sink with several tables writes
last to the ones it reads from, so that a retry sees the same data as the first attempt.
"""

from __future__ import annotations

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.model import COMMIT_INTERVAL_SECONDS
from rowtide.paths import SharedPath
from rowtide.session import cap_byte_setting, tuned
from rowtide.tables.commits import Batch
from rowtide.workspace import cached

log = logging.getLogger(__name__)

# RocksDB keeps state on executor disks, and changelog checkpointing uploads only a batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ROWS_PER_ARRIVAL = 2**64

# Each input split becomes one cached block, which is several times the size of the split.
SPLIT_BYTES = 16 * 2**20
_FILES_PER_SPLIT = 32


class Sink(ABC):
    """Base class for streaming sinks. Set ``is_stateful`` if the sink uses Spark's state store."""

    is_stateful = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add transformations that are planned once. Each output batch is cached for `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. Implementations must be idempotent for the same batch."""


@dataclass(frozen=True)
class Schedule:
    """Trigger and restart policy for a streaming query.

    Without an interval, the query processes the available data and stops. If set, ``refill`` is
    called after every batch to supply more input, and the query stops when there is none left.
    """

    interval_seconds: int | None = None
    restarts: int = 0
    pause_seconds: float = 0
    refill: Callable[[], object] | None = None

    @property
    def trigger(self) -> dict:
        if self.interval_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


@dataclass(frozen=True)
class RateLimitedStream:
    """A stream whose micro-batches are split by ``divide`` into sub-batches of bounded size.

    Each sub-batch comes with the cumulative row count within its micro-batch, including its own
    rows. That identifies it even if a restart splits the same micro-batch with a different limit.
    """

    arrivals: DataFrame
    divide: Callable[[DataFrame], Iterable[tuple[int, DataFrame]]]


MAX_RESTARTS = 3
CATCH_UP = Schedule()
CONTINUOUS = Schedule(COMMIT_INTERVAL_SECONDS, MAX_RESTARTS, pause_seconds=30)


def start(
    stream: DataFrame | RateLimitedStream,
    sink: Sink,
    checkpoint: SharedPath,
    schedule: Schedule = CATCH_UP,
) -> StreamingQuery:
    """Start the query in the background, resuming from its checkpoint."""
    metadata_path = checkpoint / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids to 0 but has a new query id, even at the same location.
        batch = Batch(json.loads(metadata_path.read_text())["id"], batch_id)
        with cached(batch_df):
            # count() evaluates every partition, which the state store needs even for skipped batches.
            if not sink.is_stateful or batch_df.count():
                with tuned(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"):
                    sink.apply(batch_df, batch)
        if schedule.refill:
            schedule.refill()

    def process_sub_batches(batch_df: DataFrame, batch_id: int) -> None:
        for cumulative_rows, sub_batch_df in stream.divide(batch_df):
            process_batch(
                sink.prepare(sub_batch_df),
                batch_id * _ROWS_PER_ARRIVAL + cumulative_rows,
            )

    if not isinstance(stream, RateLimitedStream):
        writer = sink.prepare(stream).writeStream.foreachBatch(process_batch)
    elif sink.is_stateful:
        raise ValueError("a stateful sink must read the stream itself")
    else:
        writer = stream.arrivals.writeStream.foreachBatch(process_sub_batches)
    with ExitStack() as settings:
        for name, value in _STATE_STORE_SETTINGS.items():
            settings.enter_context(tuned(checkpoint.spark, name, value))
        writer = writer.outputMode("update").trigger(**schedule.trigger)
        return writer.start(checkpointLocation=str(checkpoint))


def run(
    stream: DataFrame | RateLimitedStream,
    sink: Sink,
    checkpoint: SharedPath,
    schedule: Schedule = CATCH_UP,
) -> None:
    """Run the query until it catches up or is stopped. Re-raise once restarts are exhausted."""
    for restarts_left in reversed(range(schedule.restarts + 1)):
        with _limit_split_size(checkpoint.spark):
            query = start(stream, sink, checkpoint, schedule)
            try:
                if schedule.refill:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
                return
            except StreamingQueryException:
                if not restarts_left:
                    raise
            finally:
                query.stop()
        log.warning("stream %s failed; restarts left: %d", query.id, restarts_left)
        time.sleep(schedule.pause_seconds)


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so larger batches get more tasks. Splits are computed per batch."""
    with (
        cap_byte_setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES),
        cap_byte_setting(
            spark, "spark.sql.files.openCostInBytes", SPLIT_BYTES // _FILES_PER_SPLIT
        ),
    ):
        yield
