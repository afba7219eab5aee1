"""Deduplicate sequences of lines across a corpus using content-defined chunking.

A rolling hash over the last few line hashes determines the boundaries, so the same lines are split
the same way wherever they appear. From each boundary, one chunk extends forward and one backward,
to the nearest boundary that gives it enough lines. Chunks may therefore overlap, but unlike merged
chunks they do not depend on the surrounding text.

A repeated passage may start and end between boundaries, or contain none. To handle this, a chunk
also extends in each direction from every line, until it reaches passage length or a hash-independent
boundary. The chunks inside a passage cover it and are identical in every copy.

Chunks are counted by digest. The first occurrence of each repeated digest is then fetched as the
reference (``witness``), and a later occurrence is removed only if its bytes match. Texts are shuffled
once: the fetch and removal steps reuse the same exchange. Identical rows count as one document
before chunks are matched, so the cost is linear in their number rather than quadratic.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from rowtide.llm.frames import HotKeys, row_key, unwrap_rows, wrap_rows
from rowtide.workspace import materialize

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A boundary occurs every ``spacing`` lines on average, based on a hash of the last ``window``
    lines. Firm (hash-independent) boundaries fall between equal lines and on both sides of a line
    longer than ``long_line_bytes``. A chunk has at least ``min_lines`` non-blank lines, or is a
    passage: one or more lines with over ``passage_words`` words in total. Every word of a passage is
    covered by a chunk that depends only on that passage; ``passage_words=None`` disables this.
    """

    window: int = 2
    spacing: int = 2
    long_line_bytes: int = 80
    min_lines: int = 2
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if min(self.window, self.spacing, self.min_lines) < 1:
            raise ValueError("window, spacing and min_lines must be at least 1")

    def boundaries(self, lines: Sequence[bytes]) -> list[int]:
        """Return the line offset of each boundary, including the start and end of the text."""
        hashes = list(map(xxhash.xxh3_64_intdigest, lines))
        oldest_weight = pow(_HASH_BASE, self.window, 2**64)
        offsets = set(self._firm_boundaries(lines))
        rolling_hash = 0
        for offset, (new_hash, old_hash) in enumerate(
            zip(hashes[:-1], [0] * self.window + hashes), 1
        ):
            rolling_hash = (
                rolling_hash * _HASH_BASE + new_hash - old_hash * oldest_weight
            ) % 2**64
            if (rolling_hash >> 32) % self.spacing == 0:
                offsets.add(offset)
        return sorted(offsets)

    def chunks(self, lines: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the sorted (start, end) line ranges of all chunks."""
        boundaries = self.boundaries(lines)
        cum_nonblank = [0, *accumulate(bool(line.strip()) for line in lines)]
        nonblank_before = [cum_nonblank[boundary] for boundary in boundaries]
        ranges = set()
        for boundary, count in zip(boundaries, nonblank_before):
            if (end := bisect_left(nonblank_before, count + self.min_lines)) < len(
                boundaries
            ):
                ranges.add((boundary, boundaries[end]))
            if start := bisect_right(nonblank_before, count - self.min_lines):
                ranges.add((boundaries[start - 1], boundary))
        if (word_threshold := self.passage_words) is None:
            return sorted(ranges)
        word_counts = [len(line.split(None, word_threshold)) for line in lines]
        # If a sequence of passages repeats, so does each passage, so the sequence can be skipped.
        passage_lines = {
            i for i, count in enumerate(word_counts) if count > word_threshold
        }
        required_ranges = {
            (a, b) for a, b in ranges if not passage_lines.issuperset(range(a, b))
        }
        firm_boundaries = self._firm_boundaries(lines)
        line_count = len(lines)
        reversed_ranges = self._from_each_line(
            word_counts[::-1],
            [line_count - boundary for boundary in reversed(firm_boundaries)],
        )
        backward_ranges = ((line_count - b, line_count - a) for a, b in reversed_ranges)
        return sorted(
            required_ranges.union(
                self._from_each_line(word_counts, firm_boundaries), backward_ranges
            )
        )

    def _firm_boundaries(self, lines: Sequence[bytes]) -> list[int]:
        inner_boundaries = (
            offset
            for offset, (previous_line, next_line) in enumerate(pairwise(lines), 1)
            if max(len(previous_line), len(next_line)) > self.long_line_bytes
            or previous_line == next_line
        )
        return [0, *inner_boundaries, len(lines)]

    def _from_each_line(
        self, word_counts: list[int], firm_boundaries: list[int]
    ) -> Iterator[tuple[int, int]]:
        """From each non-blank line, yield the shortest passage or chunk up to a firm boundary."""
        cum_words = [0, *accumulate(word_counts)]
        cum_nonblank = [0, *accumulate(map(bool, word_counts))]
        nonblank_before = [cum_nonblank[boundary] for boundary in firm_boundaries]
        for start in compress(range(len(word_counts)), word_counts):
            end = bisect_right(cum_words, cum_words[start] + self.passage_words)
            if (
                nearest := bisect_left(
                    nonblank_before, cum_nonblank[start] + self.min_lines
                )
            ) < len(firm_boundaries):
                end = min(end, firm_boundaries[nearest])
            if end <= len(word_counts):
                yield start, end

    def digest(self, chunk: bytes) -> int:
        """Return the signed 64-bit hash used to count a chunk's occurrences."""
        return xxhash.xxh3_64_intdigest(chunk) - 2**63


def remove_repeated_chunks(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    report_column: str | None = "removed_lines",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Remove chunks that already occur in a document with a lower id, or earlier in the same text.

    No rows are dropped. ``report_column`` is set to the zero-based numbers of the removed lines.
    Lines end at ``\\n``. The first occurrence of a line is never removed. All words of a repeated
    passage are removed regardless of line length; below passage length, short lines may remain. Null
    text stays null; a fully duplicated text with enough lines becomes empty. Null ids sort last.
    Rows with the same id and text count as one document and get the same result. Digest collisions
    never cause a chunk to be removed.
    """
    key = row_key(documents, id_column, text_column)
    # Clear the text inside the row struct so that it is not shuffled twice.
    rows = wrap_rows(documents, key=key, text=col(text_column).cast("binary"))
    rows = rows.withColumn("row", col("row").withField(text_column, lit("")))
    chunks_by_key = rows.select(
        "key", _split_into_chunks(col("text"), chunking).alias("chunks")
    ).groupBy("key")
    unique_documents = materialize(
        chunks_by_key.agg(first("chunks").alias("chunks"), _count_copies())
    )
    unique_count, row_count, chunk_count = unique_documents.selectExpr(
        "count(*)", "zeroifnull(sum(copies))", "zeroifnull(sum(size(chunks)))"
    ).first()
    hot_row_keys = HotKeys.of(unique_documents, "key", row_count)

    chunks = unique_documents.select("key", inline("chunks"))
    location = struct("key", "start", "end")
    digest_counts = chunks.groupBy("digest").agg(
        _count_copies(), F.min(location).alias("first")
    )
    duplicate_digests = materialize(digest_counts.filter("copies > 1"))
    first_occurrences = _get_first_occurrences(rows, duplicate_digests, hot_row_keys)
    if (
        row_count > unique_count
    ):  # Identical rows each fetched the same first occurrences
        first_occurrences = first_occurrences.dropDuplicates(["digest"])
    hot_digests = HotKeys.of(duplicate_digests, "digest", chunk_count)
    occurrences = hot_digests.join(
        chunks, first_occurrences, spread_by=["key", "start"]
    )
    candidates = collect_list(struct("start", "end", "witness")).alias("suspects")

    with_candidates = hot_row_keys.join(
        rows,
        occurrences.filter(location != col("first")),
        how="left",
        gather=candidates,
    )
    deduplicated = with_candidates.withColumn(
        "cut", _remove_verified_duplicates(col("text"), col("suspects"))
    )
    results = {text_column: coalesce("cut.text", "text").cast("string")}
    if report_column:
        results[report_column] = col("cut.removed")
    # A generator blocks column pruning, so both joins reuse one exchange whatever is selected next.
    return unwrap_rows(deduplicated.withColumn("row", expr("stack(1, row)")), **results)


def _count_copies() -> Column:
    return F.count("*").alias("copies")


def _split_into_chunks(text: Column, chunking: ChunkingConfig) -> Column:
    chunk_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "digest": pa.int64()}
    )

    def chunk_text(text: bytes) -> list[tuple[int, int, int]]:
        lines = text.split(b"\n")
        return [
            (a, b, chunking.digest(b"\n".join(lines[a:b])))
            for a, b in chunking.chunks(lines)
        ]

    @arrow_udf("array<struct<start: int, end: int, digest: long>>")
    def chunk_text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (chunk_text(text.as_py() or b"") for text in texts), pa.list_(chunk_type)
        )

    return chunk_text_udf(text)


def _get_first_occurrences(
    rows: DataFrame, duplicate_digests: DataFrame, hot_row_keys: HotKeys
) -> DataFrame:
    """Return each duplicate ``digest``, its ``first`` location and those bytes as ``witness``."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_bytes = []
            for text, requested_chunks in zip(batch["text"], batch["wanted"]):
                lines = text.as_py().split(b"\n")
                locations = requested_chunks.values.field("first")
                ranges = zip(
                    locations.field("start").to_pylist(),
                    locations.field("end").to_pylist(),
                )
                chunk_bytes += [b"\n".join(lines[start:end]) for start, end in ranges]
            chunk_batch = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            yield chunk_batch.append_column(
                "witness", pa.array(chunk_bytes, pa.binary())
            )

    requested_chunks = collect_list(struct("digest", "first")).alias("wanted")
    source_rows = hot_row_keys.join(
        rows,
        duplicate_digests.select("first.key", "digest", "first"),
        gather=requested_chunks,
    )
    fields = [
        *duplicate_digests.select("digest", "first").schema,
        StructField("witness", BinaryType()),
    ]
    return source_rows.mapInArrow(extract_chunks, StructType(fields))


def _remove_verified_duplicates(text: Column, candidates: Column) -> Column:
    """Return the deduplicated ``text`` (null if no candidates) and the ``removed`` line numbers."""
    result_type = pa.struct({"text": pa.binary(), "removed": pa.list_(pa.int32())})

    def remove_chunks(
        text: bytes | None, candidates: list[dict] | None
    ) -> tuple[bytes | None, list[int]]:
        if not candidates:
            return None, []
        lines, removed = text.split(b"\n"), set()
        for candidate in candidates:
            if (
                b"\n".join(lines[candidate["start"] : candidate["end"]])
                == candidate["witness"]
            ):
                removed.update(range(candidate["start"], candidate["end"]))
        return b"\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)

    @arrow_udf("struct<text: binary, removed: array<int>>")
    def remove_chunks_udf(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_chunks(t.as_py(), c.as_py())
                for t, c in zip(texts, candidate_lists)
            ),
            result_type,
        )

    return remove_chunks_udf(when(candidates.isNotNull(), text), candidates)
