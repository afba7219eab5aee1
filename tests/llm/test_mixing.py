"""Tests for source mixing.

Targets are checked against a pure-Python reference, and thresholds against a full sort.
"""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, repeat

from rowtide.llm import plans
from rowtide.llm.mixing import SourceMixture, named_weights, cyclic_weights, word_count
from rowtide.sources.datasets import load
from tests.llm.support import executed_plan, preserves_conflicting_columns, with_clashes
from tests.support import row_multiset, make_df, collect_tuples


def reference_targets(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            s: remaining * weights[s] / total_weight for s in sizes if s not in capped
        }
        if not (
            over_cap := {
                s: 3 * sizes[s]
                for s, target in targets.items()
                if target > 3 * sizes[s]
            }
        ):
            return capped | targets
        capped |= over_cap
    return capped


def test_budgets_select_optimal_hash_prefixes_and_produce_nested_samples(
    spark, at_any_size
):
    rng = Random(0)
    weights = {"hot": 1, "mid": 3, "tiny": 9, None: 2}
    sources = rng.choices(list(weights), [70, 20, 1, 9], k=8000)
    rows = [(n, source, rng.choice([0, 1, 7, 400])) for n, source in enumerate(sources)]
    df = make_df(spark, rows, "doc_id bigint, source string, words bigint")
    mixture = SourceMixture.plan(
        df, named_weights(weights), size=col("words"), budgets=[0.1, 1, 1.7, 9]
    )
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in weights
    }

    previous_copies = [0] * len(rows)
    for budget in mixture.budgets:
        copies_df = mixture.with_copies(df, budget).orderBy(mixture.inputs["hash"])
        result = collect_tuples(copies_df.select("source", "words", "target", "copies"))
        for source, target in reference_targets(sizes, weights, budget).items():
            _, word_counts, targets, copies = zip(
                *(row for row in result if row[0] == source)
            )
            assert targets[0] == pytest.approx(target)
            assert list(copies) == sorted(copies, reverse=True) and copies[0] <= 3
            prefix_sums = [0]
            for size in word_counts * 3:
                prefix_sums.append(prefix_sums[-1] + size)
            error = abs(
                sum(size * count for size, count in zip(word_counts, copies)) - target
            )
            assert error == pytest.approx(
                min(abs(total - target) for total in prefix_sums)
            )
        assert all(row[3] >= previous for row, previous in zip(result, previous_copies))
        previous_copies = [row[3] for row in result]


def test_dataset_mixture_is_within_half_a_document_of_targets(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    texts = dict(
        collect_tuples(load(spark, dataset_dir, "documents").select("doc_id", "text"))
    )
    result = plans.source_mix(spark, dataset_dir).collect()
    sizes = Counter()
    for row in result:
        sizes[row.source] += len(texts.pop(row.doc_id).encode().split())
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(sizes, weights).items():
        rows = [row for row in result if row.source == source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert not texts


def test_edge_case_sampling_is_independent_of_partitioning_and_avoids_shuffle(spark):
    rows = [(n, "big", "a b\tc\nd") for n in range(100)]
    rows += [
        (100, "Z", None),
        (101, "Z", " "),
        (None, None, "é\xa0x"),
        (None, None, "y"),
    ]
    rows += [(102, "", "w " * 5)] * 2
    df = with_clashes(
        make_df(spark, rows, "doc_id bigint, source string, text string"), "copies"
    )

    def sample_mixture(docs_df):
        size = word_count(col("text"))
        return SourceMixture.plan(docs_df, cyclic_weights([5, 2, 1]), size=size).take(
            docs_df
        )

    sampled_df = sample_mixture(df)
    assert row_multiset(sampled_df.groupBy("source").count()) == row_multiset(
        [("", 6), (None, 6), ("big", 94)]
    )
    assert sampled_df.columns == df.columns and preserves_conflicting_columns(
        sampled_df
    )
    assert row_multiset(sample_mixture(df.repartition(5))) == row_multiset(sampled_df)
    assert "Exchange hash" not in executed_plan(
        sampled_df
    ) and "Sort" not in executed_plan(sampled_df)
    assert sample_mixture(df.limit(0)).isEmpty()


def test_word_count_handles_very_long_text(spark):
    assert (
        spark.range(1).select(word_count(repeat(lit("w "), 500_000))).first()[0]
        == 500_000
    )
