"""Tests for the permutation index: Spearman footrule distances and recall against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import plans
from rowtide.llm.neighbours import (
    InvertedIndex,
    PermutationIndex,
    compute_footrule_distances,
)
from rowtide.llm.vectors import Vectors
from rowtide.sources.datasets import load
from tests.llm.support import embeddings, with_clashes
from tests.support import physical_plan, collect_tuples


def test_inverted_indexes_give_footrule_distances_of_truncated_permutations():
    rng = np.random.default_rng(0)
    queries, corpus, pivots = (
        Vectors.of(pa.array(list(rng.normal(size=(count, 8))))) for count in (5, 40, 30)
    )

    def rank_pivots(vectors, prefix_length):
        ranks = (-vectors.units() @ pivots.units().T).argsort().argsort()
        return np.where(ranks < prefix_length, ranks, 10)

    indexes = InvertedIndex.of(queries, pivots.units(), 10), InvertedIndex.of(
        corpus, pivots.units(), 4
    )
    expected = np.abs(rank_pivots(queries, 10)[:, None] - rank_pivots(corpus, 4)).sum(
        axis=2
    )
    assert (
        compute_footrule_distances(*indexes, (5, 40), beyond=10).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("is_sharded", [False, True])
def test_search_has_high_recall_and_exact_scores(spark, data_dir, is_sharded):
    dataset_dir = str(data_dir / "sf0.1")
    df = load(spark, dataset_dir, "embeddings")
    if is_sharded:
        index = PermutationIndex.build(df, shard_size=700)
        neighbours_df = index.search(
            df.filter("vec_id % 50 = 0"), 5, first_wave=32, block_size=15
        )
    else:
        neighbours_df = plans.nearest_neighbours(spark, dataset_dir)

    unit_vectors = np.array([vector for _, vector, _ in sorted(collect_tuples(df))])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    expected = {
        (q, n)
        for q in range(0, len(unit_vectors), 50)
        for n in np.argsort(-cosines[q])[:5]
    }
    query_ids, ranks, neighbour_ids, scores = zip(
        *sorted(collect_tuples(neighbours_df))
    )
    assert ranks == (1, 2, 3, 4, 5) * (len(expected) // 5)
    assert scores == pytest.approx(cosines[query_ids, neighbour_ids], abs=1e-12)
    assert (np.diff(np.reshape(scores, (-1, 5))) <= 0).all()
    assert len(expected & set(zip(query_ids, neighbour_ids))) >= 0.95 * len(expected)


def test_block_with_multiple_batches_returns_results_for_every_query(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 16)).repeat(2, axis=0)
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = (
        PermutationIndex.build(df).search(df, 1).select("query_id", "vec_id")
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (vec_id, vec_id ^ 1) for vec_id in range(600)
    ]


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    rows = [(n, [0.3, 0.7]) for n in range(100, 1100)] + [
        (101, [0.3, 0.7]),
        (None, [0.3, 0.7]),
    ]
    rows += [(1, [1.0, 0.0, 0.0]), (2, [-2.0, 0.0, 0.0]), (3, [1.0])]
    rows += enumerate(
        [None, [], [0.0, 0.0], [0.3, None], [math.nan, 1.0], [math.inf, 1.0]], 4
    )
    df = with_clashes(embeddings(spark, rows), "score", "rank")
    index = PermutationIndex.build(df, shard_size=400)
    result = sorted(collect_tuples(index.search(df.filter("nvl(vec_id, 0) <= 100"), 3)))
    assert [row[:3] for row in result] == [
        (1, 1, 2),
        (2, 1, 1),
        *((100, n, 100 + n) for n in (1, 2, 3)),
    ]
    assert [row[3] for row in result] == pytest.approx([-1, -1, 1, 1, 1])
    assert index.search(df.limit(0), 3).isEmpty()
    assert PermutationIndex.build(df.limit(0)).search(df, 3).isEmpty()


def test_small_replicated_query_set_is_not_broadcast(spark):
    vectors = np.random.default_rng(2).normal(size=(100, 16)).repeat(2, axis=0)
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = PermutationIndex.build(df, shard_size=20).search(
        df.filter("vec_id < 3"), 1
    )
    assert sorted((row.query_id, row.vec_id) for row in neighbours_df.collect()) == [
        (0, 1),
        (1, 0),
        (2, 3),
    ]
    assert "Broadcast" not in physical_plan(neighbours_df)
