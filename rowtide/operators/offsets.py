"""Message log offsets: tracking consumer positions and splitting a backlog into commit batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import gt, itemgetter, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, from_json, lit

from rowtide.model import LOG_PARTITION_KEY, POSITION_KEY
from rowtide.operators.timeline import Timeline, total
from rowtide.session import repartition_if_small
from rowtide.tables.commits import Offsets
from rowtide.workspace import cached

_BLOCKS_PER_SPLIT = 8


def collect_max_offsets(
    positions: Iterable[tuple[str, int, int]], previous_offsets: Offsets | None = None
) -> Offsets:
    """Return the maximum offset per partition across ``positions`` and ``previous_offsets``."""
    offsets = {
        topic: dict(partitions)
        for topic, partitions in (previous_offsets or {}).items()
    }
    for topic, partition, offset in positions:
        topic_offsets = offsets.setdefault(topic, {})
        topic_offsets[str(partition)] = max(
            offset, topic_offsets.get(str(partition), offset)
        )
    return offsets


def lookup_partition_offset(offsets: Offsets) -> Column:
    """Return the entry in ``offsets`` for a message's partition, or null if there is none."""
    offset_map = from_json(lit(json.dumps(offsets)), "map<string, map<string, bigint>>")
    return offset_map[col("topic")][col("msg_partition").cast("string")]


def split_into_batches(
    messages: DataFrame, max_messages: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split the log into consecutive batches of at most ``max_messages``, usually over 7/8 full.

    Yields ``(cumulative row count, batch)`` pairs. Planning reads only the position columns, and
    each batch is a filter on those columns that is pushed down to the scan.
    """
    row_count = messages.count()
    if row_count <= max_messages:
        if row_count:
            yield row_count, repartition_if_small(messages, row_count, POSITION_KEY)
        return

    block_size = max(max_messages // _BLOCKS_PER_SPLIT, 1)
    block_start = expr(f"msg_offset - pmod(msg_offset, {block_size}L)")
    blocks = messages.groupBy(*LOG_PARTITION_KEY, block_start).agg(
        F.min("msg_offset").alias("low"),
        F.max("msg_offset").alias("high"),
        count("*").alias("rows"),
        count_distinct("msg_offset").alias("size"),
    )
    with cached(blocks):
        timeline = Timeline.of(blocks, [], [*LOG_PARTITION_KEY, "low"]).scan(
            back={"before": total("size")}
        )
        batch_id = expr(f"before DIV {max_messages - block_size + 1} AS piece")
        offset_ranges = timeline.rows.groupBy(batch_id, *LOG_PARTITION_KEY)
        offset_ranges = sorted(
            offset_ranges.agg(F.min("low"), F.max("high"), F.sum("rows")).collect()
        )

    cumulative_rows = 0
    for _, batch_ranges in groupby(offset_ranges, itemgetter(0)):
        batch_ranges = list(batch_ranges)
        first_range = batch_ranges[0]
        last_range = batch_ranges[-1]
        batch_size = sum(offset_range[-1] for offset_range in batch_ranges)
        cumulative_rows += batch_size
        start_filter = _is_at_or_beyond(first_range[1:3], first_range[3], gt)
        end_filter = _is_at_or_beyond(last_range[1:3], last_range[4], lt)
        yield cumulative_rows, repartition_if_small(
            messages.filter(start_filter & end_filter), batch_size, POSITION_KEY
        )


def _is_at_or_beyond(
    partition: tuple[str, int], offset: int, compare: Callable
) -> Column:
    """Build an inclusive bound on the log position, in the direction given by ``compare``.

    Unlike a struct comparison, this supports predicate pushdown.
    """
    predicate = compare(col("msg_offset"), offset) | (col("msg_offset") == offset)
    for name, value in reversed(list(zip(LOG_PARTITION_KEY, partition))):
        predicate = compare(col(name), value) | (col(name) == value) & predicate
    return predicate
