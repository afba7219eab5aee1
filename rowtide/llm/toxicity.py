"""Toxicity scoring with a factorization machine over hashed term features.

The terms of a text are its lowercased words and their prefixes (stems) of three to eight
characters, so unseen inflections of an insult still match. Frequent terms emit an extra feature,
which distinguishes abuse from an incidental stem match in a long text. The model is trained on an
executor using a bounded sample of labelled documents. Scoring is a single pass over the full texts
and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, xxhash64

from rowtide.llm.factorization import FactorizationMachine, TrainingConfig
from rowtide.llm.frames import iter_text_slices
from rowtide.workspace import materialize

THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 9)
_FREQUENT_ONE_IN = 200
_WORDS_AT_ONCE = 2**17
_BASE = 0x9E3779B97F4A7C15  # Odd, so its powers are invertible modulo 2**64


def hash_terms(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, 32-bit term hash) pairs as two parallel arrays.

    Words and stems have even hashes. A term that occurs more than once in a text, and at least
    once per 200 words on average, also emits its hash plus one.
    """
    lowercased = [(text or "").lower() for text in texts]
    code_points = np.frombuffer(
        " ".join([*lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    boundaries = np.flatnonzero(
        np.diff(np.strings.isalnum(code_points.view("U1")), prepend=False)
    )
    text_ends = np.cumsum([len(text) + 1 for text in lowercased])
    word_counts = np.diff(np.searchsorted(boundaries[::2], text_ends), prepend=0)
    packed_pairs = [np.empty(0, np.uint64)]
    for offset in range(0, len(boundaries), 2 * _WORDS_AT_ONCE):
        batch = boundaries[offset : offset + 2 * _WORDS_AT_ONCE]
        rows = np.searchsorted(text_ends, batch[::2], "right").astype(np.uint64)
        starts, ends = (batch - batch[0]).reshape(-1, 2).T
        for word_indices, hashes in _hash_words(
            code_points[batch[0] : batch[-1]], starts, ends
        ):
            packed_pairs.append(hashes >> 33 << 33 | rows[word_indices])
    distinct, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    rows = (distinct & 0xFFFFFFFF).astype(np.int64)
    terms = (distinct >> 32).astype(np.uint32)
    is_frequent = (counts > 1) & (counts * _FREQUENT_ONE_IN >= word_counts[rows])
    return np.append(rows, rows[is_frequent]), np.append(terms, terms[is_frequent] + 1)


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, hashes) for whole words and for each stem length.

    Words shorter than a stem length are skipped for that length. The polynomial hash of a
    substring is computed from the difference of two prefix sums, which avoids copying words.
    """

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(code_points), base, np.uint64))

    sums = np.cumulative_sum(code_points * compute_powers(_BASE), include_initial=True)
    inverses = compute_powers(pow(_BASE, -1, 2**64))[starts]
    term_hashes = []
    for kind, stops in enumerate(
        [ends, *(starts + length for length in _STEM_LENGTHS)]
    ):
        indices = np.flatnonzero(stops <= ends)
        hashes = (sums[stops[indices]] - sums[starts[indices]]) * inverses[indices] + (
            kind << 56
        )
        term_hashes.append((indices, (hashes ^ hashes >> 32) * _BASE))
    return term_hashes


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 12_000,
    max_sample_terms: int = 2**24,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the documents labelled 0 or 1 in ``labels``. Other labels are ignored.

    Sampling is hash-based. The sample is capped at ``max_examples`` distinct texts, with half of
    that limit per class, and at ``max_sample_terms`` four-byte terms. The bias is corrected for
    the per-class sampling rates so that scores remain probabilities. Null ids never match. Unless
    both classes are present, every text gets the same score, which is near 0 except when all
    examples are toxic.
    """
    labels = labels.select(col(id_column).alias("id"), col(label_column).alias("label"))
    labels = labels.filter("id IS NOT NULL AND int(label) IN (0, 1)")
    labels = labels.withColumn("label", col("label").cast("int"))
    negatives, positives = labels.agg(
        *(count_if(col("label") == n) for n in (0, 1))
    ).first()
    quota = max_examples // 2
    samples = [
        labels.filter(f"label = {n}").orderBy(xxhash64("id")).limit(quota)
        for n in (0, 1)
    ]
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    labelled = texts.join(broadcast(samples[0].union(samples[1])), "id")

    model = _fit(_sample_examples(labelled, max_examples, max_sample_terms), training)
    if negatives and positives:
        model.bias += math.log(min(1, quota / negatives) / min(1, quota / positives))
    return model


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_terms: int
) -> DataFrame:
    """Sample distinct examples within both limits.

    Returns ``terms``, ``label`` and ``place``, a hash used as the sort key.
    """

    @arrow_udf("binary")
    def encode_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_terms([text.as_py()])[1].tobytes() for text in texts), pa.binary()
        )

    examples = labelled.select(encode_terms("text").alias("terms"), "label").distinct()
    examples = materialize(examples.withColumn("place", xxhash64("terms", "label")))
    sizes = (
        examples.selectExpr("place", "length(terms) DIV 4")
        .sort("place")
        .take(max_examples)
    )
    sample_size = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_terms, "right"
    )
    return examples.filter(
        col("place") <= sizes[sample_size - 1].place if sample_size else "false"
    )


def _fit(sample: DataFrame, training: TrainingConfig) -> FactorizationMachine:
    """Fit the model in a single task to avoid collecting the examples to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=itemgetter("place"))
        terms = [np.frombuffer(row["terms"], np.uint32) for row in rows]
        labels = np.array([row["label"] for row in rows])
        model = FactorizationMachine.fit(terms, labels, training)
        yield pa.record_batch({"machine": [model.to_bytes()]})

    if (
        model_rows := sample.coalesce(1)
        .mapInArrow(fit_partition, "machine binary")
        .collect()
    ):
        return FactorizationMachine.from_bytes(model_rows[0].machine)
    return FactorizationMachine.fit([], np.empty(0), training)


def score(
    documents: DataFrame,
    machine: FactorizationMachine,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    All rows are preserved. Null text is treated as empty, so its score depends only on the bias.
    Existing columns with these names are overwritten.
    """
    scored = documents.withColumn("score", _make_scoring_udf(machine)(text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    machine: FactorizationMachine,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the documents whose `score` is below ``threshold``, with their columns unchanged."""
    return documents.filter(_make_scoring_udf(machine)(text_column) < threshold)


def _make_scoring_udf(machine: FactorizationMachine):
    @arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        batches = (
            texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate([machine.predict(len(b), *hash_terms(b)) for b in batches])
        )

    return score_toxicity
