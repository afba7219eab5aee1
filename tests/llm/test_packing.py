"""Tests for tokenization, the cutting-stock solver and the sequence packing round trip."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import cutting_stock, packing, plans
from rowtide.llm.tokens import Vocabulary
from rowtide.sources.datasets import load
from tests.llm.support import documents, random_text, with_clashes
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return plans.load_default_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from(["<|endoftext|>", "  ", "\n\n", "'s", " 12"])
    )
)
def test_rank_encoder_matches_tokenizer(encode, ids_of, fragments):
    assert encode("".join(fragments)).tolist() == ids_of("".join(fragments))


def test_encoder_falls_back_to_tokenizer(vocabulary, encode, ids_of):
    padded_text = " " * 1_100_000 + "a"
    assert vocabulary.ranks and encode(padded_text).tolist() == ids_of(padded_text)
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path)).encode("Two Words", add_special_tokens=False).ids
    )
    assert Vocabulary.read(path).encoder()("Two Words").tolist() == expected


@given(st.dictionaries(st.integers(2, 12), st.floats(-1, 1), min_size=1, max_size=4))
def test_knapsack_finds_optimal_pattern(price_by_length):
    lengths = np.array(list(price_by_length))
    prices = np.array(list(price_by_length.values()))
    patterns = np.array(list(product(*(range(12 // length + 1) for length in lengths))))
    best = cutting_stock.find_best_pattern(lengths, prices, 12)
    assert best @ lengths <= 12
    assert best @ prices == pytest.approx(
        (patterns[patterns @ lengths <= 12] @ prices).max()
    )


def test_column_generation_beats_first_fit_on_its_worst_case():
    # First-fit decreasing needs 11/9 of the optimal number of sequences on this input.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert cutting_stock.solve_cutting_stock(histogram, 100) == {
        ((51, 1), (26, 1), (23, 1)): 6000,
        ((27, 2), (23, 2)): 3000,
    }


def test_column_generation_converges_to_lower_bound():
    # Lengths near a third of the capacity have few feasible combinations and need many columns.
    lengths = np.arange(220, 40, -1)
    demand = (10_000 * np.exp(-(((lengths - 130) / 30) ** 2) / 2)).astype(int)
    solution = cutting_stock.solve_lp_relaxation(lengths, demand, 400)
    assert solution.patterns @ solution.uses == pytest.approx(demand)
    assert solution.uses.sum() <= 1.0001001 * (lengths @ demand) / 400


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 39), st.integers(1, 9) | st.integers(1, 10**11)))
def test_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, uses in cutting_stock.solve_cutting_stock(histogram, 40).items():
        assert sum(length * count for length, count in pattern) <= 40
        packed_counts.update({length: count * uses for length, count in pattern})
    assert packed_counts == histogram


def sequence_lengths(pieces) -> list[int]:
    """Return the sorted token counts per sequence, asserting that pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return sorted(token_counts.values())


def test_packs_dataset_losslessly_with_high_utilization(spark, data_dir, ids_of):
    dataset_dir = str(data_dir / "sf0.01")
    texts = collect_tuples(
        load(spark, dataset_dir, "documents").select("doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = plans.packed_pieces(spark, dataset_dir).collect()
    doc_offsets = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths(pieces)) == 1024
        and np.mean(sequence_lengths(pieces)) > 0.995 * 1024
    )
    assert len(pieces) < 1.05 * sum(
        -(-len(token_ids) // 1024) for token_ids in tokens_by_doc.values()
    )


def test_packing_round_trips_edge_cases_and_skewed_lengths(spark, vocabulary, ids_of):
    rows = [(n, " a" * 39) for n in range(300)] + [
        (300, None),
        (301, ""),
        (302, " a" * 63),
    ]
    rows += [
        (None, "é🌿"),
        (303, "twice"),
        (303, "twice"),
        (304, random_text(Random(0), 40_000)),
    ]
    docs_df = with_clashes(documents(spark, rows), "length", "ids")
    packed_df = packing.pack_documents(docs_df, vocabulary, capacity=64)
    pieces = packed_df.collect()
    _, *other_lengths = sequence_lengths(pieces)
    assert set(other_lengths) <= {63, 64}

    sequences = {
        seq_id: ids
        for seq_id, ids, _ in collect_tuples(
            packing.assemble_sequences(packed_df, capacity=64)
        )
    }
    assert set(map(len, sequences.values())) == {4 * 64}
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = np.frombuffer(sequences[piece.sequence_id], "<u4")
        actual[piece.doc_id] += enumerate(
            sequence[piece.offset :][: piece.length], piece.start
        )
    for doc_id, text in rows:
        expected[doc_id] += enumerate([*ids_of(text), 0])
    assert {n: sorted(ids) for n, ids in actual.items()} == {
        n: sorted(ids) for n, ids in expected.items()
    }
    assert packing.pack_documents(docs_df.limit(0), vocabulary).isEmpty()
