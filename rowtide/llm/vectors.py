"""Utilities for grouping embeddings into blocks for shuffling and matrix multiplication."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    exists,
    forall,
    lit,
    pmod,
    struct,
    xxhash64,
)

_CELLS_PER_BATCH = 2**20
_MAX_BLOCK_CELLS = 2**21


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def hash_into_blocks(
    df: DataFrame, hash_key: Column, block_size: int
) -> tuple[DataFrame, int]:
    """Hash-partition rows into blocks of about ``block_size`` rows.

    Returns a DataFrame of (``block``, ``members``) and the number of blocks. If the ``vector``
    column is high-dimensional, blocks hold fewer rows to stay at about 16 MB of doubles each.
    """
    row_count, cell_count = df.selectExpr(
        "count(*)", "zeroifnull(sum(size(vector)))"
    ).first()
    num_blocks = max(
        1, math.ceil(row_count / block_size), math.ceil(cell_count / _MAX_BLOCK_CELLS)
    )
    blocks = df.groupBy(pmod(xxhash64(hash_key), num_blocks).alias("block"))
    return blocks.agg(collect_list(struct(*df.columns)).alias("members")), num_blocks


def join_block_pairs(
    left: DataFrame, right: DataFrame, on: list[str], num_partitions: int
) -> DataFrame:
    """Pair replicated blocks with a sort-merge join over at least ``num_partitions`` partitions.

    Spark's size estimates ignore the rows added by ``explode``. Without the hint, it treats a
    side with few blocks as small and broadcasts all of their replicas.
    """
    num_partitions = max(
        num_partitions, left.sparkSession.sparkContext.defaultParallelism
    )
    return left.repartition(num_partitions, *on).join(
        right.repartition(num_partitions, *on).hint("merge"), on
    )


@dataclass(frozen=True)
class Vectors:
    """Valid vectors stored as rows of a float64 matrix, zero-padded to the longest vector."""

    matrix: np.ndarray
    norms: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: pa.ListArray) -> Vectors:
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max(initial=1)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        # Scale by a power of two to avoid overflow and underflow in the norms. Cosines are unchanged.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return cls(matrix, np.sqrt((matrix**2).sum(axis=1)), lengths)

    def __len__(self) -> int:
        return len(self.matrix)

    def units(self) -> np.ndarray:
        return self.matrix / self.norms[:, None]

    def cosines(
        self, indices: np.ndarray, other: Vectors, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair (``indices[i]``, ``other_indices[i]``).

        Pairs with different dimensions yield NaN. Each pair is summed independently, so equal
        vectors get exactly the same similarity regardless of their position.
        """
        width = min(self.matrix.shape[1], other.matrix.shape[1])
        dots = np.empty(len(indices))
        batch_size = _CELLS_PER_BATCH // width + 1
        for offset in range(0, len(indices), batch_size):
            batch = slice(offset, offset + batch_size)
            products = (
                self.matrix[indices[batch], :width]
                * other.matrix[other_indices[batch], :width]
            )
            dots[batch] = products.sum(axis=1)
        dots[self.lengths[indices] != other.lengths[other_indices]] = np.nan
        return dots / (self.norms[indices] * other.norms[other_indices])


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise dot products of the rows, treating the narrower matrix as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T
