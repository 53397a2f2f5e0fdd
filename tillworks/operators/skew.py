"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def skew_safe_join(
    df: DataFrame, aggregated: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per join key, without sending a hot key to a single task.

    This is the skew-safe equivalent of a window partitioned by `join_keys`, so the join is null-safe. Adaptive query
    execution (AQE) broadcasts the aggregate if it is small at runtime, and otherwise splits the skewed partitions of
    `df`. AQE can split them only if both sides come directly from a shuffle, so a rebalance hint discards the
    aggregate's existing partitioning.
    """
    key_aliases = {name: f"_key_{name}" for name in join_keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        aggregated.withColumnsRenamed(key_aliases).hint("rebalance"),
        join_conditions,
        how,
    ).drop(*key_aliases.values())
