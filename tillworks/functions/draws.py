"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, the row key and a named salt. Unlike `rand()`, it is therefore stable
across repartitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    concat,
    cos,
    date_add,
    exp,
    get,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class SeededRandom:
    """Random value generator for rows identified by the `key` column. Different salts give independent values."""

    seed: int
    key: str

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer."""
        return xxhash64(lit(f"{self.seed}/{salt}"), self.key)

    def uniform(
        self, salt: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Return a uniformly distributed double in `[low, high)`."""
        unit_uniform = shiftrightunsigned(self.bits(salt), 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )
        return unit_uniform * (high - low) + low

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def day(self, salt: str, start_date: date, end_date: date) -> Column:
        """Return a random date between `start_date` and `end_date`, inclusive."""
        return date_add(
            lit(start_date),
            self.integer(salt, 0, (end_date - start_date).days).cast("int"),
        )

    def log_normal(self, salt: str, mu: float, sigma: float) -> Column:
        """Sample from a log-normal distribution using the Box-Muller transform."""
        radius = sqrt(log1p(-self.uniform(f"{salt} radius")) * -2)
        return exp(
            radius * cos(self.uniform(f"{salt} angle", high=math.tau)) * sigma + mu
        )

    def choice(self, salt: str, values: Sequence) -> Column:
        """Sample uniformly from `values`."""
        return get(
            lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[object, int]) -> Column:
        """Sample a key of `weights` in proportion to its weight. Weights must be small integers."""
        population = concat(
            *(array_repeat(lit(value), weight) for value, weight in weights.items())
        )
        return get(
            population, self.integer(salt, 0, sum(weights.values()) - 1).cast("int")
        )
