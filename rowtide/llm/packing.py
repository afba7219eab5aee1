"""Pack tokenized documents into training sequences with little padding and few splits.

Each text is tokenized once. Its leading full-length sequences need no planning and are never
shuffled. The remainders are counted by length, `cutting_stock` turns that histogram into patterns,
and the n-th remainder of each length is assigned the n-th position reserved for that length.

When lengths combine poorly, such as when most documents fill 60% of a sequence, even the best
patterns need too much padding. Their pieces are instead concatenated and split at sequence
boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowtide.llm.cutting_stock import Pattern, solve_cutting_stock
from rowtide.llm.frames import iter_text_slices
from rowtide.llm.tokens import Vocabulary
from rowtide.session import split_count
from rowtide.workspace import materialize

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_tokens long, start long, length long, ids binary"


@dataclass(frozen=True)
class Slot:
    """Positions reserved for remainders of one ``length`` with ranks in ``[first_rank, end_rank)``.

    ``position`` is the first remainder's token offset in the concatenation of all sequences.
    Remainders are placed in contiguous groups of size ``abreast``, starting ``stride`` tokens apart.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    abreast: int
    stride: int


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, split into pieces and assign them to sequences.

    Each piece has its document's id and token count (``doc_tokens``), its ``start`` within the
    document, its ``length``, its token ``ids`` as little-endian 32-bit integers, a ``sequence_id``
    and its ``offset`` in that sequence. Pieces are contiguous from offset 0; sequence ids are unique
    but not consecutive. At most one sequence needs more than ``max_padding * capacity`` padding.

    Null text is treated as empty and yields only ``end_id``. Rows are not deduplicated, so every
    occurrence of a duplicate row or id, including null, is packed. Other columns are ignored.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    pieces = _tokenize_and_split(texts, vocabulary, capacity, end_id)
    pieces = materialize(pieces.withColumn("number", monotonically_increasing_id()))
    remainders = pieces.filter(col("length") < capacity)
    histogram = dict(remainders.groupBy("length").count().collect())
    slots, sequence_count = allocate_slots(
        solve_cutting_stock(histogram, capacity), capacity, max_padding
    )

    full_pieces = pieces.filter(col("length") == capacity).withColumns(
        {"sequence_id": col("number") + sequence_count, "offset": lit(0).cast("long")}
    )
    packed_remainders = _assign_to_slots(
        _rank_remainders(remainders, histogram, capacity), slots, capacity
    )
    return (
        full_pieces.drop("number")
        .unionByName(packed_remainders)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Group `pack_documents` output by ``sequence_id`` into padded ``ids`` and piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def allocate_slots(
    patterns: Mapping[Pattern, int], capacity: int, max_padding: float
) -> tuple[list[Slot], int]:
    """Return the slots for all pieces in ``patterns`` and the number of sequences they occupy."""
    slots = []
    next_rank = Counter()
    unplaced_counts = Counter()
    position = 0

    def add_slot(
        length: int, count: int, start: int, group_size: int, stride: int
    ) -> None:
        slots.append(
            Slot(
                length,
                next_rank[length],
                next_rank[length] + count,
                start,
                group_size,
                stride,
            )
        )
        next_rank[length] += count

    for pattern, repeats in patterns.items():
        if sum(length * count for length, count in pattern) < capacity * (
            1 - max_padding
        ):
            unplaced_counts.update(
                {length: count * repeats for length, count in pattern}
            )
            continue
        start = position
        for length, count in pattern:
            add_slot(length, count * repeats, start, count, capacity)
            start += length * count
        position += repeats * capacity
    for length, count in sorted(unplaced_counts.items()):
        add_slot(length, count, position, 1, length)
        position += length * count
    return slots, -(-position // capacity)


def _tokenize_and_split(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            pieces = []
            for row_index, text in enumerate(sub_batch["text"].to_pylist()):
                token_ids = np.append(encode(text or ""), np.uint32(end_id)).astype(
                    "<u4", copy=False
                )
                for start in range(0, len(token_ids), capacity):
                    piece = token_ids[start : start + capacity]
                    pieces.append(
                        (row_index, len(token_ids), start, len(piece), piece.tobytes())
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            yield pa.record_batch(
                [sub_batch["id"].take(row_indices), *columns], schema.names
            )

    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_batches, schema)


def _rank_remainders(
    remainders: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are salted to avoid skew."""
    rows_per_partition = (
        sum(histogram.values()) // split_count(remainders.sparkSession) + 1
    )
    salt_counts_json = str(
        [
            histogram.get(length, 0) // rows_per_partition + 1
            for length in range(capacity)
        ]
    )
    salt_count = get(
        from_json(lit(salt_counts_json), "array<long>"), col("length").cast("int")
    )
    salted_df = remainders.withColumn("salt", pmod(xxhash64("number"), salt_count))
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    bucket_sizes = salted_df.groupBy("length", "salt").count()
    bucket_offsets = bucket_sizes.withColumn(
        "base", F.sum("count").over(cumulative_window) - col("count")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy("number")
    )
    numbered_df = salted_df.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "salt"]
    )
    return numbered_df.withColumn("rank", col("base") + col("within") - 1)


def _assign_to_slots(
    ranked_df: DataFrame, slots: list[Slot], capacity: int
) -> DataFrame:
    """Assign each remainder a sequence and offset, splitting any that cross a sequence boundary."""
    # There are only a few patterns per length, so the capacity bounds the size of this broadcast.
    schema = pa.schema((field.name, pa.int64()) for field in fields(Slot))
    slots_df = ranked_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([*map(asdict, slots)], schema)
    )
    joined_df = ranked_df.join(broadcast(slots_df), "length")
    assigned_df = joined_df.filter("first_rank <= rank AND rank < end_rank")
    slot_rank = "(rank - first_rank)"
    global_offset = expr(
        f"position + {slot_rank} DIV abreast * stride + {slot_rank} % abreast * length"
    )
    head_length = least("length", capacity - col("begin") % capacity)
    pieces = assigned_df.withColumn("begin", global_offset).withColumn(
        "head", head_length
    )
    pieces = pieces.selectExpr(
        "*", "stack(2, 0L, head, head, length - head) AS (skipped, taken)"
    )
    return pieces.filter("taken > 0").selectExpr(
        "id",
        "doc_tokens",
        "start + skipped AS start",
        "taken AS length",
        f"substring(ids, int(skipped) * {_ID_BYTES} + 1, int(taken) * {_ID_BYTES}) AS ids",
        f"(begin + skipped) DIV {capacity} AS sequence_id",
        f"(begin + skipped) % {capacity} AS offset",
    )
