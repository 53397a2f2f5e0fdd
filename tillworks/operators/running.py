"""Exact running totals and quantiles per group, where a group may be too large for a single task.

A standard window sorts each group in a single task. Here the largest groups are first range-partitioned into
consecutive blocks. Each block is windowed independently and then offset by the totals of the preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize, get_shuffle_partitions

# Groups with at most this many rows always use a standard window.
MAX_SMALL_GROUP_ROWS = 50_000

# Blocks are hash-partitioned across tasks, so using several per task balances the load.
_BLOCKS_PER_TASK = 4


def _apply_window(
    df: DataFrame,
    partition_cols: list[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: F.sum(column).over(cumulative_window) for name, column in totals.items()
    }
    return df.withColumns(
        sums | {name: lag(column).over(window) for name, column in previous.items()}
    )


def _apply_window_in_blocks(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
    num_blocks: int,
) -> DataFrame:
    # Range boundaries are sampled, so block IDs must be materialized to stay consistent across both reads.
    partitioned = df.repartitionByRange(num_blocks, group, *order)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    summaries = blocks.groupBy(group, "_block").agg(
        *(F.sum(column).alias(name) for name, column in totals.items()),
        *(
            max_by(column, struct(*order)).alias(name)
            for name, column in previous.items()
        ),
    )
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in totals
        ),
        *(last(name).over(preceding_window).alias(name) for name in previous),
    )
    # Safe to broadcast: there is one row per block and large group, and both are bounded by the number of tasks.
    offsets = broadcast(summaries.select(group, "_block", carryover.alias("_carried")))
    adjusted_cols = {name: col(name) + col(f"_carried.{name}") for name in totals}
    adjusted_cols |= {name: coalesce(name, f"_carried.{name}") for name in previous}
    windowed_blocks = _apply_window(blocks, [group, "_block"], order, totals, previous)
    return (
        windowed_blocks.join(offsets, [group, "_block"])
        .withColumns(adjusted_cols)
        .drop("_block", "_carried")
    )


def running(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add running sums and lagged values within each `group`, in ascending `order`.

    `totals` and `previous` map output column names to source columns. The source and group columns must be non-null,
    and `order` must have no ties. A group is split only if it exceeds the average partition size, so there are fewer
    split groups than shuffle partitions.
    """
    totals, previous = totals or {}, previous or {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sizes = df.groupBy(group).agg(count("*").alias("_rows"))
    avg_partition_rows = sizes.agg(F.sum("_rows") / num_partitions).scalar()
    large_groups = dict(
        sizes.filter(
            col("_rows") > greatest(avg_partition_rows, lit(small_group_rows))
        ).collect()
    )
    if not large_groups:
        return _apply_window(df, [group], order, totals, previous)
    is_large = col(group).isin(list(large_groups))
    num_blocks = _BLOCKS_PER_TASK * min(
        num_partitions, math.ceil(sum(large_groups.values()) / small_group_rows)
    )
    return _apply_window(
        df.filter(~is_large), [group], order, totals, previous
    ).unionByName(
        _apply_window_in_blocks(
            df.filter(is_large), group, order, totals, previous, num_blocks
        )
    )


def exact_quantiles(
    df: DataFrame,
    group: str,
    value_col: str,
    probabilities: Sequence[Fraction],
    small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return each group's row count n (`rows`) and `quantiles` array: the values at sorted positions ceil(q * n).

    Duplicate values are aggregated into counts before sorting. The group and value columns must be non-null.
    """
    histogram = materialize(
        df.groupBy(group, value_col).agg(count("*").alias("_equal"))
    )
    sizes = histogram.groupBy(group).agg(F.sum("_equal").alias("rows"))
    cumulative = running(
        histogram,
        group,
        [value_col],
        {"_up_to": "_equal"},
        small_group_rows=small_group_rows,
    )
    rank_conditions = (
        col("_up_to") * q.denominator >= col("rows") * q.numerator
        for q in probabilities
    )
    quantiles = array(
        *(F.min(when(condition, col(value_col))) for condition in rank_conditions)
    )
    return (
        skew_safe_join(cumulative, sizes, [group])
        .groupBy(group, "rows")
        .agg(quantiles.alias("quantiles"))
    )
