"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products.

Each unit vector is quantised as ``scale * codes + residual``, with int8 codes and
``error = |residual|``. By Cauchy-Schwarz, the cosine similarity of two vectors is at most

    scale_a * scale_b * (codes_a . codes_b) + error_a + error_b + error_a * error_b

Only pairs whose upper bound reaches the threshold are rescored in double precision. Identical
vectors are deduplicated before comparison. Each tile pair emits link counts and a spanning forest
instead of its full edge list.

The search is exhaustive, so its cost is quadratic in the number of distinct vectors. Work is split
evenly into tasks of bounded size, regardless of the data distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from rowtide.llm.components import UnionFind, with_component_min
from rowtide.llm.frames import HotKeys, unwrap_rows, wrap_rows
from rowtide.llm.vectors import (
    Vectors,
    hash_into_blocks,
    is_valid_vector,
    join_block_pairs,
    dot_products,
)
from rowtide.workspace import materialize

_TILE_PAIRS_PER_TASK = 4
_ROW_BATCH_SIZE = 128
# Dot products of int8 codes with up to this many dimensions are exactly representable in float32.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
# Allows for rounding error in the bound itself, which is at most a few float32 ULPs.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors as int8 ``codes``, with per-vector ``scales`` and residual norms (``errors``)."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: Vectors) -> QuantisedVectors:
        unit_vectors = vectors.units()
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def candidates(
        self, other: QuantisedVectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of all index pairs whose cosine similarity may reach ``threshold``."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        codes = other.codes.astype(dtype)
        scales = other.scales.astype(dtype)
        cutoffs = threshold - _TOLERANCE - self.errors
        # Prune most pairs using the tile's maximum error, then filter the rest using per-pair errors.
        coarse_cutoffs = (
            (cutoffs - other.errors.max() * (1 + self.errors)) / self.scales
        ).astype(dtype)
        for start in range(0, len(self.codes), _ROW_BATCH_SIZE):
            row_slice = slice(start, start + _ROW_BATCH_SIZE)
            scores = dot_products(self.codes[row_slice].astype(dtype), codes)
            scores *= scales
            flat_indices = np.flatnonzero(scores >= coarse_cutoffs[row_slice, None])
            a = start + flat_indices // len(codes)
            b = flat_indices % len(codes)
            bounds = scores.ravel()[flat_indices] * self.scales[a] + other.errors[b] * (
                1 + self.errors[a]
            )
            yield a[bounds >= cutoffs[a]], b[bounds >= cutoffs[a]]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    tile_size: int = 8192,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` into connected components.

    Adds or replaces three columns: ``n_links`` is the number of other rows directly linked to the
    row, ``component_id`` is the minimum id in its component, and ``kept`` is true if that is the
    row's own id.

    Null, zero and non-finite vectors are never linked, nor are vectors of different dimensions.
    Duplicate rows link to each other and share the same ``kept`` value. A null id is the minimum
    only if its component has no other id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector = col(vector_column)
    rows = wrap_rows(
        embeddings, id=col(id_column), vector=when(is_valid_vector(vector), vector)
    )
    # Count invalid vectors too, under the null key, since it may be the most skewed join key.
    vector_counts = rows.groupBy("vector").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    vector_counts = materialize(
        vector_counts.withColumn("node", monotonically_increasing_id())
    )
    nodes = vector_counts.filter("vector IS NOT NULL")

    tile_results = materialize(
        _compare_tiles(nodes.drop("first"), threshold, tile_size)
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    edges = tile_results.filter("node != other")
    components = with_component_min(nodes.select("node", "first"), edges, "first")
    node_stats = nodes.join(components.drop("first"), "node").join(
        degrees, "node", "left"
    )

    hot_keys = HotKeys.of(vector_counts, "vector", embeddings.count())
    component_id = coalesce("lowest", "id")
    return unwrap_rows(
        hot_keys.join(rows, node_stats, spread_by=["id"], how="left"),
        n_links=zeroifnull(col("copies") - 1) + zeroifnull("links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def _compare_tiles(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return each linked ``node`` with its link count (``links``) and root (``other``) per tile pair."""
    tiles, num_tiles = hash_into_blocks(nodes, col("node"), tile_size)
    left = tiles.selectExpr(
        "block AS a", f"explode(sequence(block, {num_tiles - 1})) AS b", "members"
    )
    right = tiles.selectExpr(
        "explode(sequence(0L, block)) AS a", "block AS b", "members AS others"
    )
    link_batches = partial(_link_tile_batches, threshold=threshold)
    tile_pairs = join_block_pairs(
        left,
        right,
        ["a", "b"],
        num_tiles * (num_tiles + 1) // 2 // _TILE_PAIRS_PER_TASK,
    )
    return tile_pairs.mapInArrow(link_batches, "node long, other long, links long")


def _link_tile_batches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, left_tile, right_tile in zip(
            *batch.select(["a", "b", "members", "others"]).columns
        ):
            yield _link_tile_pair(
                left_tile.values, right_tile.values, a == b, threshold
            )


def _link_tile_pair(
    left_tile: pa.StructArray,
    right_tile: pa.StructArray,
    is_same_tile: bool,
    threshold: float,
) -> pa.RecordBatch:
    left = Vectors.of(left_tile.field("vector"))
    right = Vectors.of(right_tile.field("vector"))
    tiles, offset = (
        ([left_tile], 0) if is_same_tile else ([left_tile, right_tile], len(left_tile))
    )
    nodes, copies = (
        np.concatenate([tile.field(name) for tile in tiles])
        for name in ("node", "copies")
    )
    forest = UnionFind(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for a, b in QuantisedVectors.of(left).candidates(
        QuantisedVectors.of(right), threshold
    ):
        a, b = a[a < b + offset], b[a < b + offset]
        is_match = left.cosines(a, right, b) >= threshold
        a, b = a[is_match], b[is_match] + offset
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        forest.link(a, b)
    linked_indices = np.flatnonzero(link_counts)
    roots = nodes[forest.roots[linked_indices]]
    return pa.record_batch(
        {
            "node": nodes[linked_indices],
            "other": roots,
            "links": link_counts[linked_indices],
        }
    )
