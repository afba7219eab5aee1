"""Deterministic pseudorandom values derived from a row number and a seed.

``rand()`` depends on how the data is partitioned. Hashing gives a row the same value regardless of
partitioning or recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, split, xxhash64


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic per-row random generator. Different labels produce independent values."""

    row: Column
    seed: int

    def between(self, label: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        hash_value = xxhash64(lit(f"{self.seed}:{label}"), self.row)
        return pmod(hash_value, high - low + 1) + low

    def one_of(self, label: str, choices: Sequence[str]) -> Column:
        """Return a value sampled uniformly from ``choices``."""
        choices_array = split(lit("\n".join(choices)), "\n")
        return get(choices_array, self.between(label, 0, len(choices) - 1).cast("int"))
