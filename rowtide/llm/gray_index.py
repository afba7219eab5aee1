"""An exact self-join of 64-bit fingerprints by Hamming distance, using a Gray-order index.

When sorted by Gray rank, adjacent fingerprints share most of their leading bits. The sorted data is
split into pages and indexed by a tree whose nodes store the bits common to all their descendants.
If two nodes' shared bits already differ too much, that pair of subtrees is pruned. Levels above the
pages are DataFrames, and levels within a pair of pages are arrays in a single task.
See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015).

A distance threshold of k prunes little near the root, so the bits are treated as a ring of k + 1
blocks, with one tree per starting block. If two fingerprints differ in at most k bits, then from
some starting block they differ in fewer than j bits within the first j blocks, for every j (Qin and
Xiao, "Pigeonring", 2018). Each tree enforces this tighter bound, and no edges are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from rowtide.llm.components import UnionFind
from rowtide.workspace import materialize

_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_PAIR_BATCH_SIZE = 2**13
_PAGE_SCHEMA = "turn int, place long, ones long, zeros long, codes binary"


@dataclass(frozen=True)
class BitBlockRing:
    """A ring of 64 bits split into ``max_distance + 1`` blocks of near-equal width."""

    max_distance: int

    @property
    def turns(self) -> list[int]:
        """The left rotation, in bits, that moves each block to the front of a fingerprint."""
        block_count = self.max_distance + 1
        return [64 * block // block_count for block in range(block_count)]

    def tails(self, rotation: int) -> list[int]:
        """Return right shifts: item j keeps the first j + 1 blocks, which may differ in j bits."""
        return sorted(((rotation - other) % 64 for other in self.turns), reverse=True)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 2**15
) -> DataFrame:
    """Return edges (``node``, ``other``) that transitively connect pairs within ``max_distance``.

    ``fingerprints`` holds distinct longs in ``node``. Each pair of pages emits a spanning forest
    of its close pairs, so a dense cluster yields about one edge per member.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    ring = BitBlockRing(max_distance)
    pages, page_count = _build_pages(fingerprints, ring, page_size)
    pairs = _find_candidate_page_pairs(pages, page_count, ring)
    for side in ("a", "b"):
        codes = pages.selectExpr("turn", f"node AS {side}", f"codes AS {side}_codes")
        pairs = pairs.join(codes, ["turn", side])
    return pairs.mapInArrow(partial(_link_pages, ring=ring), "node long, other long")


def _build_pages(
    fingerprints: DataFrame, ring: BitBlockRing, page_size: int
) -> tuple[DataFrame, int]:
    """Return materialized pages with ``node`` ids in Gray order, and an upper bound on the ids."""
    with_rotations = fingerprints.select("node", explode(lit(ring.turns)).alias("turn"))
    code = expr("shiftleft(node, turn) | shiftrightunsigned(node, 64 - turn)")
    ranked = with_rotations.select("turn", code.alias("code"), code.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    sort_keys = ["turn", col("rank") < 0, "rank"]
    ordered = (
        ranked.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("rank")
    )
    pages = ordered.mapInArrow(
        partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA
    )
    pages = materialize(pages.withColumn("part", spark_partition_id()))
    partition_count, stride = (
        n or 1 for n in pages.selectExpr("max(part) + 1", "max(place) + 1").first()
    )
    return (
        pages.withColumn("node", col("part") * stride + col("place")),
        partition_count * stride,
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    def iter_codes_by_rotation() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            rotations, codes = batch["turn"].to_numpy(), batch["code"].to_numpy()
            yield from (
                (rotation, codes[rotations == rotation])
                for rotation in np.unique(rotations)
            )

    def iter_pages() -> Iterator[tuple[int, np.ndarray]]:
        for rotation, group in groupby(iter_codes_by_rotation(), itemgetter(0)):
            buffer = np.empty(0, np.int64)
            for _, codes in group:
                buffer = np.concatenate([buffer, codes])
                while len(buffer) > page_size:
                    yield rotation, buffer[:page_size]
                    buffer = buffer[page_size:]
            yield rotation, buffer

    for page_index, (rotation, codes) in enumerate(iter_pages()):
        ones = np.bitwise_and.reduce(codes)
        zeros = np.bitwise_and.reduce(~codes)
        page = {"turn": rotation, "place": page_index, "ones": ones, "zeros": zeros}
        yield pa.RecordBatch.from_pylist([{**page, "codes": codes.tobytes()}])


def _find_candidate_page_pairs(
    pages: DataFrame, page_count: int, ring: BitBlockRing
) -> DataFrame:
    """Traverse the upper tree levels to find page pairs (``a <= b``) that may hold a close pair."""
    spans = [1]
    while spans[-1] * _UPPER_FANOUT < page_count:
        spans.append(spans[-1] * _UPPER_FANOUT)

    def explode_children(side: str) -> Column:
        first_child = col(side) * _UPPER_FANOUT
        return explode(sequence(first_child, first_child + _UPPER_FANOUT - 1))

    roots = [(rotation, ring.tails(rotation), 0, 0) for rotation in ring.turns]
    pairs = pages.sparkSession.createDataFrame(
        pa.table(list(zip(*roots)), ["turn", "tails", "a", "b"]),
        "turn int, tails array<int>, a long, b long",
    )
    differing_bits = "(a_ones & b_zeros) | (a_zeros & b_ones)"
    distance_checks = (
        expr(
            f"bit_count(shiftrightunsigned({differing_bits}, tails[{limit}])) <= {limit}"
        )
        for limit in range(ring.max_distance + 1)
    )
    is_candidate = reduce(and_, distance_checks)
    for span in reversed(spans):
        level = pages.groupBy("turn", expr(f"node DIV {span}"))
        level = level.agg(bit_and("ones"), bit_and("zeros"))
        for side in ("a", "b"):
            nodes = level.toDF("turn", side, f"{side}_ones", f"{side}_zeros")
            pairs = pairs.withColumn(side, explode_children(side)).join(
                nodes, ["turn", side]
            )
        pairs = pairs.filter((col("a") <= col("b")) & is_candidate).select(
            "turn", "tails", "a", "b"
        )
    return pairs.drop("tails")


def _link_pages(
    batches: Iterator[pa.RecordBatch], ring: BitBlockRing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, a, b in zip(
            batch["turn"].to_pylist(), batch["a_codes"], batch["b_codes"]
        ):
            left, right = (np.frombuffer(page.as_py(), np.uint64) for page in (a, b))
            codes, code_indices = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            forest = UnionFind(len(codes))
            for left_indices, right_indices in find_close_pairs(
                left, right, ring.tails(rotation)
            ):
                forest.link(
                    code_indices[left_indices], code_indices[len(left) + right_indices]
                )
            nodes = (codes >> rotation | codes << (64 - rotation) % 64).view(np.int64)
            non_roots = np.flatnonzero(nodes[forest.roots] != nodes)
            yield pa.record_batch(
                {"node": nodes[non_roots], "other": nodes[forest.roots[non_roots]]}
            )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, prefix_shifts: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within the distance limits of `BitBlockRing.tails`.

    The traversal is depth-first, so memory usage stays low regardless of how many pairs match. A
    page compared with itself yields each pair once.
    """
    height = 1
    while _LOWER_FANOUT**height < max(len(left), len(right)):
        height += 1
    is_same_page = np.array_equal(left, right)
    levels = list(
        zip(_iter_shared_bits(left, height), _iter_shared_bits(right, height))
    )
    child_offsets = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    stack = [(height - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, *parents = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = levels[level]
        a, b = (
            (p[:, None] * _LOWER_FANOUT + offset).ravel()
            for p, offset in zip(parents, child_offsets)
        )
        is_valid = (
            (a < len(a_ones)) & (b < len(b_ones)) & ((a <= b) | (not is_same_page))
        )
        a, b = a[is_valid], b[is_valid]
        differing_bits = a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b]
        is_close = reduce(
            and_,
            (
                np.bitwise_count(differing_bits >> shift) <= limit
                for limit, shift in enumerate(prefix_shifts)
            ),
        )
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _iter_shared_bits(
    codes: np.ndarray, height: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield masks of the set and clear bits shared within each node, from the leaf level up."""
    ones, zeros = codes, ~codes
    for _ in range(height):
        yield ones, zeros
        starts = np.arange(0, len(ones), _LOWER_FANOUT)
        ones = np.bitwise_and.reduceat(ones, starts)
        zeros = np.bitwise_and.reduceat(zeros, starts)
