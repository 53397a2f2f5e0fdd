"""Approximate metrics from mergeable sketches, whose size does not grow with the number of staged sales."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillworks.sales.staging import filter_not_null, with_month_start

# 2^13 HyperLogLog registers give a standard error of about 1.2% for distinct customer counts.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _build_customer_sketches(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the `sales` count and customer HLL `sketch` per key. IDs are hashed so that an empty string is counted."""
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return (
        filter_not_null(sales, "customer_id", *keys)
        .groupBy(*keys)
        .agg(count("*").alias("sales"), sketch.alias("sketch"))
    )


def _estimate_distinct_customers() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def unique_customers(staged_sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month. Subtotals merge sketches to avoid rescanning sales."""
    sketches = _build_customer_sketches(
        with_month_start(staged_sales), "store_id", "sale_month_start"
    )
    subtotals = sketches.cube("store_id", "sale_month_start")
    return subtotals.agg(
        F.sum("sales").alias("total_transactions"),
        _estimate_distinct_customers().alias("approx_customers"),
    )


def estimate_rolling_active_customers(
    staged_sales: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct customers per channel over the `window_days` days ending on each date with a sale."""
    window_end_dates = posexplode(
        sequence("sale_date", date_add("sale_date", window_days - 1))
    ).alias("age", "sale_date")
    day_transactions = F.sum(when(col("age") == 0, col("sales")))
    return (
        _build_customer_sketches(staged_sales, "channel", "sale_date")
        .select("channel", window_end_dates, "sales", "sketch")
        .groupBy("channel", "sale_date")
        .agg(
            day_transactions.alias("day_transactions"),
            _estimate_distinct_customers().alias(f"approx_active_{window_days}d"),
        )
        .filter(col("day_transactions").isNotNull())
    )


def estimate_revenue_quantiles(
    staged_sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of net revenue per sale for each category."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("net_revenue_ghs").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    percentile_cols = (
        estimates[index].alias(f"p{percentile}_net_ghs")
        for index, percentile in enumerate(percentiles)
    )
    return staged_sales.groupBy("category").agg(
        count("*").alias("total_transactions"), *percentile_cols
    )


def find_best_sellers(
    staged_sales: DataFrame, min_share: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Return the (store, product) pairs that account for at least `min_share` of transactions.

    The counts are exact. Each task shuffles one counter per pair, and cardinality is bounded by the number of stores
    and products, so a sketch would save little and require a second scan.
    """
    pairs = filter_not_null(staged_sales, "store_id", "product_id").groupBy(
        "store_id", "product_id"
    )
    counts = pairs.agg(count("*").alias("approx_transactions"))
    total_transactions = counts.agg(F.sum("approx_transactions")).scalar()
    return counts.filter(
        col("approx_transactions") * min_share.denominator
        >= total_transactions * min_share.numerator
    )
