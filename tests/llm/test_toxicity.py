"""Tests for toxicity scoring: term hashing, the factorization machine and held-out accuracy."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rowtide.llm import plans, toxicity
from rowtide.llm.factorization import FactorizationMachine, TrainingConfig
from rowtide.sources.datasets import load
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_clashes,
)
from tests.support import row_multiset, make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def terms_of(text):
    return toxicity.hash_terms([text])[1]


def predict(model, texts):
    return model.predict(len(texts), *toxicity.hash_terms(texts))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abÉé9 ,\n🌿", max_size=40), max_size=5))
def test_one_hash_per_word_and_stem_independent_of_batch(texts):
    row_indices, terms = toxicity.hash_terms(texts)
    for row_index, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        stems = [
            (size, word[:size])
            for word in words
            for size in range(3, 9)
            if len(word) >= size
        ]
        counts, row_terms = Counter(words + stems), terms[row_indices == row_index]
        assert sum(row_terms % 2 == 0) == len(counts)
        assert sum(row_terms % 2 == 1) == sum(count > 1 for count in counts.values())
        assert row_terms.tolist() == terms_of(text).tolist()


@pytest.mark.parametrize(("others", "is_frequent"), [(398, True), (399, False)])
def test_frequent_term_threshold_is_one_in_200_words(others, is_frequent):
    (term_hash,) = terms_of("ox")
    assert (term_hash + 1 in terms_of("ox ox" + " a" * others)) == is_frequent


def test_score_matches_explicit_pairwise_interaction_sum():
    rng = np.random.default_rng(0)
    terms = terms_of("a b c d")
    salience = rng.random(4)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(3, 4))
    model = FactorizationMachine(terms, salience, -1.0, weights, factors / 3)
    x = salience + 0.5
    interaction_weights = factors.T @ factors / 9
    pairwise_sum = sum(
        interaction_weights[i, j] * x[i] * x[j] for i, j in combinations(range(4), 2)
    )
    expected = 1 / (1 + np.exp(1 - weights @ x - pairwise_sum))
    assert predict(model, ["d c b a unknown"]) == pytest.approx([expected])


def test_learns_interactions_when_no_single_word_is_predictive():
    # Synthetic data: each adjective is toxic with one subject and harmless with the other.
    rng = Random(0)
    toxic_pairs = [("filthy", "neighbours"), ("rotten", "strangers")]

    def make_example():
        adjective = rng.choice(toxic_pairs)[0]
        subject = rng.choice(toxic_pairs)[1]
        return (
            f"{adjective} {subject} {random_text(rng, 6)}",
            (adjective, subject) in toxic_pairs,
        )

    texts, labels = zip(*(make_example() for _ in range(3400)))
    examples, labels = list(map(terms_of, texts[:3000])), np.array(labels, int)

    def evaluate_accuracy(factors):
        model = FactorizationMachine.fit(
            examples, labels[:3000], TrainingConfig(factors=factors)
        )
        return np.mean((predict(model, texts[3000:]) > 0.5) == labels[3000:])

    assert evaluate_accuracy(factors=0) < 0.6
    assert evaluate_accuracy(factors=4) > 0.97


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scores_df = plans.toxicity_scores(spark, dataset_dir).join(
        load(spark, dataset_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_tuples(scores_df.filter("held_out").select("predicted", "toxic"))
    ).T
    assert predicted[toxic == 1].mean() > 0.88
    assert predicted[toxic == 0].mean() < 0.01


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [(n, random_text(rng, 30) + " blockhead" * (n % 5 == 0)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
    ]
    return documents(spark, rows + rows[:9] + [(None, "x")]), make_df(
        spark, labels, LABELS_SCHEMA
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark, labelled):
    model = toxicity.train(*map(with_clashes, labelled))
    long_text = random_text(Random(2), 200_000)
    texts = [None, "", " \n", "BLOCKHEADS!", long_text, f"{long_text} blockhead"]
    docs_df = with_clashes(
        documents(spark, [*enumerate(texts), (None, "a"), (None, "a")]), "score"
    )
    scored_df = toxicity.score(docs_df, model)
    expected = [*enumerate([0, 0, 0, 1, 0, 1]), (None, 0), (None, 0)]
    assert row_multiset(scored_df.select("doc_id", "predicted")) == row_multiset(
        expected
    )
    assert scored_df.filter(
        "score BETWEEN 0 AND 1"
    ).count() == 8 and preserves_conflicting_columns(scored_df)
    non_toxic_df = docs_df.filter("(doc_id IN (3, 5)) IS NOT TRUE")
    assert row_multiset(toxicity.drop_toxic(docs_df, model)) == row_multiset(
        non_toxic_df
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    samples, original_fit = [], toxicity._fit

    def fit_spy(sample_df, config):
        samples.append(
            sorted(terms for (terms,) in collect_tuples(sample_df.select("terms")))
        )
        return original_fit(sample_df, config)

    monkeypatch.setattr(toxicity, "_fit", fit_spy)
    docs_df, labels_df = labelled
    model, repartitioned_model = (
        toxicity.train(df, labels_df, max_examples=40, max_sample_terms=1500)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert samples[0] == samples[1]
    assert 1400 < sum(map(len, samples[0])) // 4 <= 1500
    np.testing.assert_equal(vars(model), vars(repartitioned_model))


def test_empty_or_single_class_labels_give_constant_predictions(labelled):
    docs_df, labels_df = labelled
    for train_labels_df, expected in (labels_df.limit(0), 0), (
        labels_df.withColumn("toxic", lit(1)),
        1,
    ):
        scored_df = toxicity.score(docs_df, toxicity.train(docs_df, train_labels_df))
        assert collect_tuples(scored_df.select("predicted").distinct()) == [(expected,)]
    assert toxicity.score(
        docs_df.limit(0), toxicity.train(docs_df.limit(0), labels_df)
    ).isEmpty()
