"""Tests for SimHash fingerprints and the Gray-order index against brute-force references."""

import re
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import gray_index, plans, simhash
from rowtide.sources.datasets import load
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    reference_connected_components,
    random_text,
    with_clashes,
)
from tests.support import row_multiset, make_df, collect_tuples


def plain_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close(codes: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(
        np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_distance, 1)
    )


def clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng, codes = Random(seed), [0, 2**63, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        codes.append(
            rng.choice(codes) ^ flip_mask if rng.random() < 0.8 else rng.getrandbits(64)
        )
    return np.unique(np.array(codes, np.uint64))


@given(st.text("aAÉé \t\n\x0b\x1c\xa0🌿", max_size=60))
def test_simhash_matches_reference(text):
    assert simhash.simhash(text.encode()) % 2**64 == plain_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.simhash(b"a " * 140_000 + b"b c d e") % 2**64 == plain_simhash(
        "a a a a"
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_close_pairs_across_all_rotations_match_brute_force(distance):
    codes = clustered_fingerprints(distance, 1500)
    ring = gray_index.BitBlockRing(distance)
    actual = set()
    for rotation in ring.turns:
        rotated = codes << rotation | codes >> (64 - rotation) % 64
        order = rotated.argsort()
        for a, b in gray_index.find_close_pairs(
            rotated[order], rotated[order], ring.tails(rotation)
        ):
            actual |= {
                (min(pair), max(pair))
                for pair in zip(order[a], order[b])
                if len({*pair}) > 1
            }
    assert actual == set(map(tuple, close(codes, distance)))


def test_edges_across_pages_and_levels_preserve_connected_components(spark):
    codes = clustered_fingerprints(9, 1200)
    nodes = codes.view(np.int64).tolist()
    edges_df = gray_index.find_hamming_edges(
        make_df(spark, zip(nodes), "node bigint"), 4, page_size=10
    )
    expected = [(nodes[a], nodes[b]) for a, b in close(codes, 4)]
    assert reference_connected_components(
        nodes, collect_tuples(edges_df)
    ) == reference_connected_components(nodes, expected)


def test_dense_cluster_produces_few_edges_per_node(spark):
    nodes = {1 << a | 1 << b for a in range(60) for b in range(60)}
    edges = collect_tuples(
        gray_index.find_hamming_edges(make_df(spark, zip(nodes), "node bigint"), 4)
    )
    assert set(reference_connected_components(nodes, edges).values()) == {1}
    assert len(edges) < 5 * len(nodes)


def test_dataset_groups_match_brute_force(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    ids, texts = zip(
        *collect_tuples(load(spark, dataset_dir, "documents").select("doc_id", "text"))
    )
    codes = np.array(list(map(plain_simhash, texts)), np.uint64)
    group_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in close(codes, 4)]
    )
    expected = [
        (doc_id, f"{code:016x}", group_ids[doc_id]) for doc_id, code in zip(ids, codes)
    ]
    assert row_multiset(plans.simhash_groups(spark, dataset_dir)) == row_multiset(
        expected
    )


def test_groups_edge_cases_and_keeps_one_row_per_group(spark, as_if_large):
    long_text, other_text, unique_text = (
        random_text(Random(seed), 3000) for seed in range(3)
    )
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (7, long_text),
        (7, long_text),
        (None, long_text),
        (3, f"{long_text} end"),
    ]
    rows += [
        (3, other_text),
        (None, unique_text),
        *((n, "A hot text") for n in range(100, 400)),
    ]
    docs_df = with_clashes(documents(spark, rows), "fingerprint")
    expected = [4, 4, 4, 3, 3, 3, 3, 3, None, *[100] * 300]
    groups_df = simhash.find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert row_multiset(groups_df) == row_multiset(
        (row[0], group) for row, group in zip(rows, expected)
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [rows[1], *rows[6:10]]
    )
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_df
    )


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
