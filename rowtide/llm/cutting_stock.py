"""Cutting-stock solver that packs a histogram of lengths into as few sequences as possible.

A pattern gives the number of items of each length in one sequence. The LP relaxation minimizes the
number of sequences needed to cover the histogram. It is solved by the revised simplex method with
column generation, where a knapsack over the dual prices produces each entering column (Gilmore and
Gomory, 1961). The LP has one row per distinct length, so its size depends on the sequence capacity
rather than the corpus size.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Pattern = tuple[tuple[int, int], ...]
"""Pairs of a length and its number of pieces, longest first."""

_EPSILON = 1e-7
# Recompute the basis inverse periodically, since each pivot adds rounding error.
_REINVERSION_INTERVAL = 250


@dataclass(frozen=True)
class LPRelaxation:
    """An LP solution: the fractional ``uses`` of each column of ``patterns``, and a lower ``bound``."""

    patterns: np.ndarray
    uses: np.ndarray
    bound: float


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the number of sequences per pattern for a packing that exactly covers ``histogram``."""
    if not histogram:
        return Counter()
    lengths = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[length] for length in lengths])
    relaxation = solve_lp_relaxation(lengths, demand, capacity)
    pattern_counts: Counter[Pattern] = Counter()

    def apply_pattern(pattern: np.ndarray, max_uses: float) -> None:
        rows = np.flatnonzero(pattern)
        if count := int(min(max_uses, (demand[rows] // pattern[rows]).min())):
            demand[rows] -= count * pattern[rows]
            pattern_counts[
                tuple(zip(lengths[rows].tolist(), pattern[rows].tolist()))
            ] += count

    # Round the LP solution down, then up where demand remains. Pack the rest by first-fit decreasing.
    integer_uses = np.floor(relaxation.uses + _EPSILON)
    for pattern, max_uses in zip(relaxation.patterns.T, integer_uses):
        apply_pattern(pattern, max_uses)
    for column in np.argsort(integer_uses - relaxation.uses, kind="stable"):
        apply_pattern(
            relaxation.patterns[:, column],
            relaxation.uses[column] - integer_uses[column] >= 0.5,
        )
    while demand.any():
        apply_pattern(_first_fit(lengths, demand, capacity), np.inf)
    return pattern_counts


def solve_lp_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    *,
    tolerance: float = 1e-4,
) -> LPRelaxation:
    """Run column generation until the objective is within ``tolerance`` of the lower bound.

    ``lengths`` must be in descending order. Sequence counts are integers, so the ceiling of the
    bound is also a lower bound, and the search stops early on reaching it.
    """
    patterns, uses = _build_greedy_basis(lengths, demand, capacity)
    basis_inverse = np.linalg.inv(patterns)
    lower_bound = lengths @ demand / capacity
    rng = np.random.default_rng(0)
    last_improvement = 0
    for iteration in itertools.count(1):
        if iteration % _REINVERSION_INTERVAL == 0:
            basis_inverse = np.linalg.inv(patterns)
        prices = basis_inverse.sum(axis=0)
        column = find_best_pattern(lengths, prices, capacity)
        # No sequence exceeds the best pattern's dual value, which bounds the sequence count from below.
        lower_bound = max(lower_bound, uses.sum() / max(prices @ column, 1))
        if uses.sum() <= max(
            lower_bound * (1 + tolerance + _EPSILON), np.ceil(lower_bound - _EPSILON)
        ):
            break
        nonzero_rows = np.flatnonzero(column)
        direction = basis_inverse[:, nonzero_rows] @ column[nonzero_rows]
        candidate_rows = np.flatnonzero(direction > _EPSILON)
        ratios = uses[candidate_rows] / direction[candidate_rows]
        leaving = candidate_rows[np.lexsort((-direction[candidate_rows], ratios))[0]]
        if ratios.min() > _EPSILON:
            last_improvement = iteration
        elif iteration - last_improvement > len(
            lengths
        ):  # Break ties randomly to avoid cycling.
            leaving = rng.choice(candidate_rows[ratios <= _EPSILON])
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = ratios.min()
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        uses = np.maximum(uses - step * direction, 0)
        basis_inverse[leaving], uses[leaving], patterns[:, leaving] = (
            pivot_row,
            step,
            column,
        )
    return LPRelaxation(patterns, uses, float(lower_bound))


def find_best_pattern(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern by solving an unbounded knapsack with dynamic programming."""
    # Lengths without a positive price represent unused capacity.
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(prices, 0)
    reversed_prices = price_by_length[::-1].copy()
    best_values = np.zeros(capacity + 1)
    backpointers = np.zeros(capacity + 1, int)
    for size in range(1, capacity + 1):
        candidate_values = (
            best_values[:size] + reversed_prices[capacity - size : capacity]
        )
        backpointers[size] = candidate_values.argmax()
        best_values[size] = candidate_values[backpointers[size]]
    counts = np.zeros(capacity + 1, int)
    size = capacity
    while size:
        counts[size - backpointers[size]] += (
            price_by_length[size - backpointers[size]] > 0
        )
        size = backpointers[size]
    return counts[lengths]


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build first-fit patterns that form a basis, as each exhausts the demand for one length."""
    patterns = np.zeros((len(lengths), len(lengths)), int)
    uses = np.zeros(len(lengths))
    remaining_demand = demand.astype(float)
    is_active = np.ones(len(lengths), bool)
    for column in range(len(lengths)):
        pattern = _first_fit(
            lengths, np.maximum(np.ceil(remaining_demand), 1) * is_active, capacity
        )
        rows = np.flatnonzero(pattern)
        exhausted_row = rows[(remaining_demand[rows] / pattern[rows]).argmin()]
        patterns[:, column], uses[column] = (
            pattern,
            remaining_demand[exhausted_row] / pattern[exhausted_row],
        )
        remaining_demand = np.maximum(remaining_demand - uses[column] * pattern, 0)
        is_active[exhausted_row] = False
    return patterns, uses


def _first_fit(lengths: np.ndarray, available: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily pack one sequence with the longest available items that fit."""
    pattern = np.zeros(len(lengths), int)
    while (fits := (lengths <= capacity) & (available > pattern)).any():
        row = fits.argmax()
        pattern[row] = min(capacity // lengths[row], available[row])
        capacity -= pattern[row] * lengths[row]
    return pattern
