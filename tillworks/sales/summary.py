"""Summary metrics for a load, computed on enriched rows before cleaning or filtering.

Reports take the output of `compute_subtotals` so they can share a single pass over the sales. Amounts too large to sum
in cents are excluded from totals. Their rows are still counted, and are quarantined for exceeding fact column limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.functions.money import (
    exact_ratio,
    exact_total,
    from_cents,
    sum_or_zero,
    summable_or_null,
    to_cents,
)
from tillworks.operators.ranking import argmax_label, position
from tillworks.operators.reshape import unpivot_dimensions
from tillworks.vocabulary import DIMENSIONS

_AMOUNT_COLUMNS = ("gross_revenue_ghs", "net_revenue_ghs", "gross_profit_ghs")


def compute_subtotals(
    enriched_df: DataFrame, weight: Column | int = 1, *extra_group_keys: Column
) -> DataFrame:
    """Aggregate counts and sums (in hundredths) by category, region and channel. Each row counts as `weight` sales."""
    scaled_exprs = {
        name: to_cents(summable_or_null(name))
        for name in (*_AMOUNT_COLUMNS, "profit_margin_pct")
    }
    count_exprs = {
        "sales": lit(1),
        "margins": scaled_exprs["profit_margin_pct"].isNotNull().cast("int"),
        "high_value": col("is_high_value").cast("int"),
        "discounted": col("is_discounted").cast("int"),
    }
    agg_exprs = (
        F.sum(expr * weight).alias(name)
        for name, expr in (scaled_exprs | count_exprs).items()
    )
    return enriched_df.groupBy(*DIMENSIONS, *extra_group_keys).agg(*agg_exprs)


def run_summary(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals into a single row of totals, average margin and flag counts."""
    return subtotals.agg(
        sum_or_zero("sales").alias("total_transactions"),
        *(
            from_cents(sum_or_zero(name)).alias(f"total_{name}")
            for name in _AMOUNT_COLUMNS
        ),
        exact_ratio(
            from_cents(F.sum("profit_margin_pct")), F.sum("margins"), scale=1
        ).alias("avg_profit_margin_pct"),
        sum_or_zero("high_value").alias("high_value_transactions"),
        sum_or_zero("discounted").alias("discounted_transactions"),
    )


def load_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the total net revenue and gross profit of a load's enriched rows."""
    return [
        exact_total(summable_or_null(name)).alias(name)
        for name in ("net_revenue_ghs", "gross_profit_ghs")
    ]


def _aggregate_revenue_by_label(subtotals: DataFrame) -> DataFrame:
    unpivoted_df = unpivot_dimensions(subtotals, ["net_revenue_ghs"]).filter(
        col("label").isNotNull()
    )
    revenue = from_cents(sum_or_zero("net_revenue_ghs")).alias("net_revenue_ghs")
    return unpivoted_df.groupBy("dimension_name", "label").agg(revenue)


def revenue_by_dimension(subtotals: DataFrame) -> DataFrame:
    """Rank raw category, region and channel labels by net revenue within each dimension."""
    rank = position("net_revenue_ghs", "label", within=["dimension_name"])
    return _aggregate_revenue_by_label(subtotals).withColumn("revenue_rank", rank)


def get_top_labels(subtotals: DataFrame) -> DataFrame:
    """Return the top category, region and channel by net revenue."""
    return (
        _aggregate_revenue_by_label(subtotals)
        .groupBy("dimension_name")
        .agg(
            argmax_label(col("label"), "net_revenue_ghs").alias("label"),
            F.max("net_revenue_ghs").alias("net_revenue_ghs"),
        )
    )
