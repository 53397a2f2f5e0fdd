"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(
    df: DataFrame, key_col: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return up to `sample_size` distinct rows with the lowest `key_col` hashes, regardless of partitioning.

    `row_count` is the number of rows in `df`. A plain top-k would collect `sample_size` rows from every task.
    Filtering by hash first means that only about twice `sample_size` rows are shuffled in total.
    """
    fraction = min((2 * sample_size + 100) / max(row_count, 1), 1)
    key_hash = xxhash64(key_col)
    return (
        df.filter(key_hash <= (2 * fraction - 1) * 2.0**63)
        .distinct()
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )
