"""Change message logs with interchangeable Kafka and Parquet backends."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from rowtide.functions.times import from_micros
from rowtide.model import LOG_PARTITION_KEY, MESSAGE_SCHEMA, POSITION_KEY
from rowtide.operators.offsets import (
    collect_max_offsets,
    split_into_batches,
    lookup_partition_offset,
)
from rowtide.paths import SharedPath
from rowtide.session import split_count
from rowtide.sources.files import file_stream, path_stream
from rowtide.streaming.runner import RateLimitedStream
from rowtide.tables.commits import Offsets

ALL_TOPICS = ()

_PUBLISH_PREFIX = "publish-"
_END_OFFSETS_FILE = "_end_offsets.json"


class MessageSource(Protocol):
    def paced(
        self,
        topics: Sequence[str],
        max_batch_size: int,
        start_offsets: Offsets | None = None,
    ) -> DataFrame | RateLimitedStream:
        """Stream ``topics`` in size-limited batches from ``start_offsets`` (default: earliest)."""


class MessageLog(MessageSource, Protocol):
    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream ``topics`` from the earliest offsets as `MESSAGE_SCHEMA` rows."""

    def next_offsets(self, topic: str) -> Mapping[int, int]:
        """Return the next offset to assign in each partition."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the log."""


def _filter_topics(messages_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages_df.filter(col("topic").isin(*topics)) if topics else messages_df


@dataclass(frozen=True)
class StoredMessages:
    """A message source that reads a Parquet file or directory in place."""

    location: SharedPath

    def read(self) -> DataFrame:
        reader = self.location.spark.read.schema(MESSAGE_SCHEMA)
        return reader.parquet(str(self.location), recursiveFileLookup=True)

    def paced(
        self,
        topics: Sequence[str],
        max_batch_size: int,
        start_offsets: Offsets | None = None,
    ) -> RateLimitedStream:
        """Discover new files with a path stream, then batch their messages in log order."""

        def read_batches(files_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
            paths = [path for (path,) in files_df.collect()]
            messages_df = _filter_topics(
                self.location.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths), topics
            )
            if start_offsets:
                is_before_start = col("msg_offset") < lookup_partition_offset(
                    start_offsets
                )
                messages_df = messages_df.filter(~is_before_start.eqNullSafe(True))
            return split_into_batches(messages_df, max_batch_size)

        return RateLimitedStream(path_stream(self.location), read_batches)


class FileMessageLog(StoredMessages):
    """A file-backed message log that supports one publisher at a time.

    Each publish commits a numbered directory by atomic rename, so streams never see partial writes.
    The directory records the log's end offsets, so the next publish need not scan earlier messages.
    """

    def __init__(self, location: SharedPath):
        if not (location.has_atomic_rename and location.absolute().has_atomic_rename):
            raise ValueError(
                f"a message folder needs atomic renames, which {location} lacks"
            )
        super().__init__(location)
        location.make_folder()

    def stream(self, topics: Sequence[str] = ALL_TOPICS) -> DataFrame:
        """Stream messages, reading all new files in each micro-batch to keep batches in order."""
        return _filter_topics(file_stream(self.location, MESSAGE_SCHEMA), topics)

    def next_offsets(self, topic: str) -> dict[int, int]:
        return {
            int(partition): max_offset + 1
            for partition, max_offset in self._end()[1].get(topic, {}).items()
        }

    def publish(self, messages_df: DataFrame) -> None:
        last_sequence, previous_offsets = self._end()
        # Readers skip names that begin with an underscore.
        staging_dir = self.location.new_child("_draft")
        staged_path = staging_dir / "messages"
        messages_df.select(*MESSAGE_SCHEMA.fieldNames()).write.parquet(str(staged_path))
        end_offsets = _end_offsets(StoredMessages(staged_path).read(), previous_offsets)
        (staged_path / _END_OFFSETS_FILE).create_text(json.dumps(end_offsets))
        staged_path.move_to(self.location / f"{_PUBLISH_PREFIX}{last_sequence + 1:010}")
        staging_dir.remove()

    def _end(self) -> tuple[int, Offsets]:
        """Return the sequence number of the last publish and the highest offsets in the log."""
        if publish_dirs := self.location.glob(f"{_PUBLISH_PREFIX}*"):
            end_offsets = json.loads(
                (self.location / publish_dirs[-1] / _END_OFFSETS_FILE).read_text()
            )
            return int(publish_dirs[-1].removeprefix(_PUBLISH_PREFIX)), end_offsets
        # Externally written files are scanned for offsets only before the first publish.
        return 0, _end_offsets(self.read(), {}) if self.location.glob("[!_.]*") else {}


def _end_offsets(messages_df: DataFrame, previous_offsets: Offsets) -> Offsets:
    return collect_max_offsets(
        messages_df.groupBy(*LOG_PARTITION_KEY).max("msg_offset").collect(),
        previous_offsets,
    )


@dataclass(frozen=True)
class KafkaMessageLog:
    """A Kafka-backed message log. The session needs the ``spark-sql-kafka-0-10`` package.

    ``options``, such as credentials, are passed to the connector unchanged.
    """

    spark: SparkSession
    servers: str
    group_id: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        if not topics:
            raise ValueError("name at least one topic")
        return {
            "kafka.bootstrap.servers": self.servers,
            **({"kafka.group.id": self.group_id} if self.group_id else {}),
            "kafka.isolation.level": "read_committed",
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            # Split a hot partition's offset range across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics)
        )
        return from_kafka_records(reader.load())

    def limited(
        self, max_batch_size: int, start_offsets: Offsets | None = None
    ) -> KafkaMessageLog:
        """Return a copy with a per-trigger message limit and optional starting offsets."""
        offset_options = (
            {"startingOffsets": json.dumps(start_offsets)} if start_offsets else {}
        )
        return replace(
            self,
            options={
                "maxOffsetsPerTrigger": str(max_batch_size),
                **offset_options,
                **self.options,
            },
        )

    def paced(
        self,
        topics: Sequence[str],
        max_batch_size: int,
        start_offsets: Offsets | None = None,
    ) -> DataFrame:
        return self.limited(max_batch_size, start_offsets).stream(topics)

    def next_offsets(self, topic: str) -> dict[int, int]:
        """Return no offsets: the broker assigns them, and local offsets only set the send order."""
        return {}

    def publish(self, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("msg_partition"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_micros(unix_micros("timestamp")).alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages for Spark's Kafka sink, with one writer per partition to preserve order."""
    num_tasks = split_count(messages_df.sparkSession)
    sorted_df = messages_df.repartitionById(
        num_tasks, "msg_partition"
    ).sortWithinPartitions(*POSITION_KEY)
    return sorted_df.selectExpr(
        "topic", "msg_partition AS partition", "msg_key AS key", "msg_value AS value"
    )
