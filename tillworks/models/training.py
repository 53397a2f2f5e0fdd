"""Shared model training utilities."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tillworks.session import get_shuffle_partitions

_EXAMPLES_PER_TASK = 25_000


def repartition_deterministically(
    examples: DataFrame, key: str, num_examples: int
) -> DataFrame:
    """Repartition and sort by a unique `key` to make seeded runs reproducible, since MLlib samples by row position."""
    num_partitions = min(
        get_shuffle_partitions(examples.sparkSession),
        math.ceil(num_examples / _EXAMPLES_PER_TASK),
    )
    return examples.repartition(num_partitions, key).sortWithinPartitions(key)
