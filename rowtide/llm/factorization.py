"""A second-order factorization machine over sets of hashed terms.

See Rendle, "Factorization Machines" (2010). The logit of a text with term values x is

    bias + sum_i w_i x_i + sum_{i < j} <v_i, v_j> x_i x_j

so a pair of terms can be predictive even when neither term is on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np

_MAX_SALIENCE = 6.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    The vocabulary holds the ``max_terms`` most salient and most frequent terms that occur in at
    least ``min_examples`` examples. This caps the model at ``max_terms * (factors + 3) * 4`` bytes.
    """

    factors: int = 4
    min_examples: int = 3
    max_terms: int = 2**17
    steps: int = 400
    batch_size: int = 48
    learning_rate: float = 0.15
    penalty: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse document-term matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def sum_by_row(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entries, self.size)


@dataclass
class FactorizationMachine:
    """A model with a sorted vocabulary of hashed ``terms`` and their salience, weights and factors.

    A term's feature value in a text with n known terms is ``salience + 1 / sqrt(n)``. The first
    part keeps a predictive term from being diluted in a long text. The second lets every term
    contribute to pairwise interactions, and stays bounded regardless of text length.
    """

    terms: np.ndarray
    salience: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive, for storage or transfer to another process."""
        np.savez(archive := BytesIO(), **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> FactorizationMachine:
        """Deserialize a model written by `to_bytes`."""
        arrays = dict(np.load(BytesIO(archive)))
        return cls(bias=float(arrays.pop("bias")), **arrays)

    def predict(
        self, text_count: int, rows: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return each text's probability of label 1, given distinct (row, term) pairs."""
        columns, is_known = self._look_up(terms)
        return _sigmoid(
            self._forward(
                self._features(text_count, rows[is_known], columns[is_known])
            )[0]
        )

    def _look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = np.searchsorted(self.terms, terms)
        is_known = columns < len(self.terms)
        is_known[is_known] = self.terms[columns[is_known]] == terms[is_known]
        return columns, is_known

    def _features(
        self, text_count: int, rows: np.ndarray, columns: np.ndarray
    ) -> _SparseFeatures:
        length_norms = np.maximum(np.bincount(rows, minlength=text_count), 1) ** -0.5
        return _SparseFeatures(
            text_count, rows, columns, self.salience[columns] + length_norms[rows]
        )

    def _forward(self, x: _SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return logits and per-factor sums. Interactions take one pass: sum^2 - sum of squares."""
        logits = self.bias + x.sum_by_row(self.weights[x.columns] * x.values)
        factor_sums = []
        for factor in self.factors:
            products = factor[x.columns] * x.values
            factor_sums.append(x.sum_by_row(products))
            logits += (factor_sums[-1] ** 2 - x.sum_by_row(products**2)) / 2
        return logits, factor_sums

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Minimize the log loss with AdaGrad. Each example is an array of distinct term hashes.

        Unless both labels occur, the vocabulary is empty and every text gets the same score:
        near 1 if all examples are positive, otherwise near 0.
        """
        rng = np.random.default_rng(config.seed)
        terms, salience = _build_vocabulary(examples, labels, config)
        prior = np.clip(labels.sum() / max(len(labels), 1), 1e-3, 1 - 1e-3)
        factors = rng.normal(0, 0.02, (config.factors, len(terms))).astype(np.float32)
        weights = np.zeros(len(terms), np.float32)
        model = cls(
            terms, salience, float(np.log(prior / (1 - prior))), weights, factors
        )
        if len(terms):
            model._descend(examples, labels, config, rng)
        return model

    def _descend(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        example_columns = [
            columns[is_known] for columns, is_known in map(self._look_up, examples)
        ]
        parameters = [self.weights, *self.factors]
        accumulators = np.full((len(parameters), len(self.terms)), 0.1, np.float32)
        bias_accumulator = 0.1
        for _ in range(config.steps):
            batch = rng.integers(len(example_columns), size=config.batch_size)
            rows = np.repeat(
                np.arange(len(batch)), [len(example_columns[i]) for i in batch]
            )
            x = self._features(
                len(batch), rows, np.concatenate([example_columns[i] for i in batch])
            )
            logits, factor_sums = self._forward(x)
            errors = _sigmoid(logits) - labels[batch]
            scaled_errors = errors[rows] * x.values
            other_term_sums = (
                s[rows] - f[x.columns] * x.values
                for s, f in zip(factor_sums, self.factors)
            )
            entry_gradients = [
                scaled_errors,
                *(scaled_errors * other_sum for other_sum in other_term_sums),
            ]
            active_columns, inverse_indices = np.unique(x.columns, return_inverse=True)
            for parameter, accumulator, entry_gradient in zip(
                parameters, accumulators, entry_gradients
            ):
                gradient = (
                    np.bincount(inverse_indices, entry_gradient)
                    + config.penalty * parameter[active_columns]
                )
                accumulator[active_columns] += gradient**2
                parameter[active_columns] -= (
                    config.learning_rate
                    * gradient
                    / np.sqrt(accumulator[active_columns])
                )
            bias_accumulator += errors.sum() ** 2
            self.bias -= config.learning_rate * errors.sum() / np.sqrt(bias_accumulator)


def _build_vocabulary(
    examples: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms and salience: how far each positive rate's lower bound exceeds the prior."""
    positive_count = int(labels.sum())
    if positive_count in (0, len(labels)):
        return np.empty(0, np.uint32), np.empty(0, np.float32)
    terms, counts = np.unique(np.concatenate(examples), return_counts=True)
    terms = terms[counts >= config.min_examples]
    counts = counts[counts >= config.min_examples]
    positive_terms = np.sort(
        np.concatenate([e for e, label in zip(examples, labels) if label])
    )
    positives_per_term = np.searchsorted(
        positive_terms, terms, "right"
    ) - np.searchsorted(positive_terms, terms)
    prior = positive_count / len(labels)
    excess = np.maximum(_wilson_lower_bound(positives_per_term, counts) - prior, 0)
    salience = _MAX_SALIENCE * excess / (1 - prior)
    top_indices = np.sort(np.lexsort((-counts, -salience))[: config.max_terms])
    return terms[top_indices], salience[top_indices].astype(np.float32)


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z_score: float = 3.0
) -> np.ndarray:
    """Return the Wilson score lower bound. A wide interval keeps few terms salient by chance."""
    margin = z_score * np.sqrt(
        successes * (trials - successes) / trials + z_score**2 / 4
    )
    return (successes + z_score**2 / 2 - margin) / (trials + z_score**2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
