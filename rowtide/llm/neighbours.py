"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Similar vectors rank a set of pivots in nearly the same order. Each vector is represented by its
ordered nearest pivots, and is added with that rank to each pivot's posting list. A query reads the
posting lists of its own nearest pivots, ranks the vectors by Spearman's footrule, and reranks the
top candidates by exact cosine similarity. See Amato and Savino, "Approximate Similarity Search in
Metric Spaces using Inverted Files" (2008).

Vectors are hash-partitioned into shards, each with its own inverted index, so a popular pivot or a
large group of duplicates causes no task skew. Every query block is joined with every shard. Each
pair shuffles both sides, so blocks are as large as shards, and tasks process them in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowtide.llm.vectors import (
    Vectors,
    hash_into_blocks,
    is_valid_vector,
    join_block_pairs,
    dot_products,
)
from rowtide.workspace import materialize

_ROW_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 256
_POSTING_DTYPE = np.dtype([("member", "<i4"), ("rank", "<i2")])


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists by pivot. The list for pivot p is ``postings[starts[p]:starts[p + 1]]``."""

    postings: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, vectors: Vectors, pivots: np.ndarray, prefix: int) -> InvertedIndex:
        """Index each vector under its ``prefix`` nearest pivots."""
        unit_vectors = vectors.units()
        prefix = min(prefix, len(pivots))
        permutations = np.empty((len(unit_vectors), prefix), np.int16)
        for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
            distances = -dot_products(
                unit_vectors[start : start + _ROW_BATCH_SIZE], pivots
            )
            nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            permutations[start : start + _ROW_BATCH_SIZE] = np.take_along_axis(
                nearest, order, axis=1
            )
        pivot_order = permutations.ravel().argsort(kind="stable")
        postings = np.empty(len(pivot_order), _POSTING_DTYPE)
        postings["member"], postings["rank"] = np.divmod(pivot_order, prefix)
        posting_counts = np.bincount(permutations.ravel(), minlength=len(pivots))
        return cls(postings, np.cumulative_sum(posting_counts, include_initial=True))

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self.postings, self.starts[1:-1]))


def compute_footrule_distances(
    query_index: InvertedIndex,
    member_index: InvertedIndex,
    shape: tuple[int, int],
    beyond: int,
) -> np.ndarray:
    """Compute query-to-member footrule distances, giving unlisted pivots the rank ``beyond``.

    Every pair starts at the distance between two disjoint pivot lists, and each shared pivot
    reduces it. Only the posting lists of the queries' own pivots are read.
    """
    base_distances = (
        np.sum(beyond - index.postings["rank"]) // n
        for index, n in zip((query_index, member_index), shape)
    )
    max_distance = int(sum(base_distances))
    # Use a member-major layout so each posting updates a contiguous row instead of scattered cells.
    overlap = np.zeros(shape[::-1], np.min_scalar_type(max_distance))
    for query_postings, member_postings in zip(query_index, member_index):
        if len(query_postings):
            query_weights = np.zeros(shape[0], overlap.dtype)
            query_weights[query_postings["member"]] = beyond - query_postings["rank"]
            member_weights = (
                (beyond - member_postings["rank"])
                .astype(overlap.dtype)
                .repeat(shape[0])
            )
            overlap[member_postings["member"]] += np.minimum(
                member_weights.reshape(-1, shape[0]), query_weights
            )
    return max_distance - 2 * overlap.T.astype(np.int32, order="C")


@dataclass(frozen=True)
class PermutationIndex:
    """Normalized ``pivots`` and materialized ``shards`` with their members and inverted indexes."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        pivot_count: int = 1024,
        prefix: int = 64,
        shard_size: int = 8192,
    ) -> PermutationIndex:
        """Index every row under its ``prefix`` nearest pivots.

        The pivots are a hash-based sample of at most ``pivot_count`` distinct vectors. Rows with a
        null id or a null, zero or non-finite vector are skipped. Rows are deduplicated by id and
        vector.
        """
        if not 0 < pivot_count < 2**14:
            raise ValueError("pivot_count must be from 1 to 16383")
        valid_df = _select_valid_vectors(embeddings, id_column, vector_column)
        sampled_df = (
            valid_df.select("vector")
            .distinct()
            .orderBy(xxhash64("vector"))
            .limit(pivot_count)
        )
        pivots = Vectors.of(sampled_df.toArrow()["vector"].combine_chunks()).units()

        def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                vectors = Vectors.of(shard["members"].flatten().field("vector"))
                shard_index = InvertedIndex.of(vectors, pivots, prefix)
                shard = shard.append_column(
                    "postings", pa.array([shard_index.postings.tobytes()])
                )
                yield shard.append_column(
                    "starts", pa.array([shard_index.starts.tobytes()])
                )

        shards, shard_count = hash_into_blocks(
            valid_df, struct("id", "vector"), shard_size
        )
        schema = StructType(
            [*shards.schema, *StructType.fromDDL("postings binary, starts binary")]
        )
        return cls(
            pivots,
            prefix,
            materialize(shards.mapInArrow(index_shards, schema)),
            shard_count,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        prefix: int = 192,
        first_wave: int = 256,
        block_size: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, the id and ``score``.

        The score is the exact cosine similarity, with ties broken by the smaller id. Results exclude
        the query's own id and vectors of a different dimension. Queries are filtered and
        deduplicated as in `build`; queries with the same id share one result list.

        The number of candidates is not capped. Each shard reranks its top ``first_wave`` candidates
        by footrule, and doubles that number until the top k all fall in the first quarter of the
        reranked candidates.
        """
        valid_queries = _select_valid_vectors(queries, id_column, vector_column)
        blocks, block_count = hash_into_blocks(
            valid_queries, struct("id", "vector"), block_size
        )
        replicated_blocks = blocks.selectExpr(
            "block",
            f"explode(sequence(0L, {self.shard_count - 1})) AS shard",
            "members AS queries",
        )
        replicated_shards = self.shards.withColumnRenamed("block", "shard").withColumn(
            "block", expr(f"explode(sequence(0L, {block_count - 1}))")
        )
        searcher = _ShardSearcher(
            self.pivots, max(prefix, self.prefix), k, max(first_wave, 2 * k)
        )
        block_pairs = join_block_pairs(
            replicated_blocks,
            replicated_shards,
            ["block", "shard"],
            block_count * self.shard_count,
        )
        candidates = block_pairs.mapInArrow(
            partial(_search_shards, probe=searcher),
            "query_id long, id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        top_k_df = candidates.withColumn("rank", row_number().over(rank_window)).filter(
            f"rank <= {k}"
        )
        return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    return materialize(
        df.filter(isnotnull("id") & is_valid_vector(col("vector"))).distinct()
    )


@dataclass(frozen=True)
class _ShardSearcher:
    pivots: np.ndarray
    prefix: int
    k: int
    first_wave: int

    def visit(
        self, queries: pa.StructArray, members: pa.StructArray, files: InvertedIndex
    ) -> Iterator[pa.RecordBatch]:
        member_vectors = Vectors.of(members.field("vector"))
        member_ids = members.field("id").to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            yield self._answer(
                queries.slice(start, _QUERY_BATCH_SIZE),
                member_vectors,
                member_ids,
                files,
            )

    def _answer(
        self,
        queries: pa.StructArray,
        member_vectors: Vectors,
        member_ids: np.ndarray,
        files: InvertedIndex,
    ) -> pa.RecordBatch:
        query_vectors = Vectors.of(queries.field("vector"))
        query_ids = queries.field("id").to_numpy()
        query_index = InvertedIndex.of(query_vectors, self.pivots, self.prefix)
        missing_rank = min(self.prefix, len(self.pivots))
        distances = compute_footrule_distances(
            query_index, files, (len(query_vectors), len(member_vectors)), missing_rank
        )
        id_order = member_ids.argsort()
        results = []
        for i, query_id in enumerate(query_ids):
            sort_keys = distances[i, id_order].astype(np.int64) << 32 | np.arange(
                len(member_ids)
            )
            candidates = id_order[np.sort(sort_keys) & 0xFFFFFFFF]
            same_dimension = (
                member_vectors.lengths[candidates] == query_vectors.lengths[i]
            )
            candidates = candidates[
                same_dimension & (member_ids[candidates] != query_id)
            ]
            scores, top_k = np.empty(0), np.empty(0, int)
            while len(scores) < len(candidates) and 4 * top_k.max(initial=0) >= len(
                scores
            ):
                batch = candidates[len(scores) : max(2 * len(scores), self.first_wave)]
                scores = np.append(
                    scores,
                    query_vectors.cosines(
                        np.full(len(batch), i), member_vectors, batch
                    ),
                )
                top_k = np.lexsort((member_ids[candidates[: len(scores)]], -scores))[
                    : self.k
                ]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    member_ids[candidates[top_k]],
                    scores[top_k],
                )
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], probe: _ShardSearcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_pairs = zip(
            batch["queries"], batch["members"], batch["postings"], batch["starts"]
        )
        for queries, members, postings, starts in block_pairs:
            shard_index = InvertedIndex(
                np.frombuffer(postings.as_py(), _POSTING_DTYPE),
                np.frombuffer(starts.as_py(), np.int64),
            )
            yield from probe.visit(queries.values, members.values, shard_index)
