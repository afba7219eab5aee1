"""Tests for near-duplicate embedding detection against a double-precision all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.llm import plans
from rowtide.llm.embedding_dedup import QuantisedVectors, find_near_duplicate_vectors
from rowtide.llm.vectors import Vectors
from tests.llm.support import embeddings, preserves_conflicting_columns, with_clashes
from tests.support import row_multiset, run_sql


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantisation_error_bound_has_no_false_negatives(width):
    rng = np.random.default_rng(width)
    vectors = Vectors.of(pa.array(list(rng.standard_t(2, (300, width)))))
    cosines = vectors.units() @ vectors.units().T
    quantised = QuantisedVectors.of(vectors)
    assert quantised.codes.dtype == np.int8
    for threshold in np.quantile(cosines, [0.1, 0.9, 0.99], method="nearest"):
        is_candidate = np.zeros(cosines.shape, bool)
        for a, b in quantised.candidates(quantised, threshold):
            is_candidate[a, b] = True
        assert is_candidate[cosines >= threshold].all()
        assert not is_candidate[cosines < threshold - 5 * quantised.errors.max()].any()


def test_groups_and_link_counts_match_reference_sql_across_tiles(
    spark, tmp_path, as_if_large
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=400)] + rng.normal(0, 0.33, (400, 16))
    rows = list(
        enumerate([*vectors.tolist(), *[vectors[7].tolist()] * 150, None, [0.0] * 16])
    )
    df = embeddings(spark, rows)
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")
    expected = run_sql(str(tmp_path), plans.EMBEDDING_GROUPS_SQL)
    assert row_multiset(
        find_near_duplicate_vectors(df, tile_size=50).drop("embedding")
    ) == row_multiset(expected)
    assert 40 < sum(expected["kept"].to_pylist()) < 300


def test_dataset_embedding_groups_match_reference_sql(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    expected = run_sql(dataset_dir, plans.EMBEDDING_GROUPS_SQL)
    assert row_multiset(plans.embedding_groups(spark, dataset_dir)) == row_multiset(
        expected
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    def make_unit_vector(cosine):
        return [cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.9)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    cases = [
        (1, [1e300, 0.0], 3, 1, True),
        (2, make_unit_vector(0.9 + 1e-12), 3, 1, False),
        (3, make_unit_vector(0.9 - 1e-12), 0, 3, True),
        (4, [1e-300, 0.0], 3, 1, False),
        (None, [1e-300, -0.0], 3, 1, False),
        *[(5, [1.0, 0.0, 0.0], 1, 5, True)] * 2,
        *(
            (vec_id, vector, 0, vec_id, True)
            for vec_id, vector in enumerate(invalid_vectors, 10)
        ),
    ]
    df = with_clashes(
        embeddings(spark, [case[:2] for case in cases], "double"), "kept", "copies"
    )
    groups_df = find_near_duplicate_vectors(df, tile_size=2)
    actual_df = groups_df.select("vec_id", "n_links", "component_id", "kept")
    assert row_multiset(actual_df) == row_multiset(
        (vec_id, *expected) for vec_id, _, *expected in cases
    )
    assert (
        preserves_conflicting_columns(groups_df)
        and find_near_duplicate_vectors(df.limit(0)).isEmpty()
    )
