"""Aggregate tables for the sales dashboard, computed from staged sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    getbit,
    grouping_id,
    lit,
    sequence,
    when,
)

from tillworks.functions.bits import WORD_BITS, bit_mask, word_index
from tillworks.functions.dates import month_from_index, month_index
from tillworks.functions.money import exact_sum, from_cents
from tillworks.operators.ranking import position
from tillworks.operators.skew import skew_safe_join
from tillworks.sales.marts import measures
from tillworks.sales.staging import filter_not_null, with_month_start
from tillworks.session import get_shuffle_partitions

CUBE_DIMENSIONS = ("sale_month_start", "category", "region", "channel")

_LABEL_DIMENSIONS = CUBE_DIMENSIONS[1:]
_CUBE_KEY = ("rollup_level", *CUBE_DIMENSIONS)
_ROLLUP_BITS = dict(zip(CUBE_DIMENSIONS, (8, 4, 2, 1), strict=True))


def _null_if_rolled_up(dimension: str) -> Column:
    """Return the dimension's value, or null if the row's `rollup_level` marks it as rolled up."""
    return when(
        col("rollup_level").bitwiseAND(_ROLLUP_BITS[dimension]) == 0, col(dimension)
    )


def _count_distinct_customers(staged_sales: DataFrame) -> DataFrame:
    """Return the exact distinct customer count for each cube row with at least one customer.

    Each customer's months are encoded as bitmaps, so only the eight grouping sets of the other dimensions multiply
    the shuffled rows. A null or rolled-up month is encoded as a single bit with a null word index. Exploded rows are
    repartitioned before aggregation; otherwise a task would hold eight times its input. The partition count is
    explicit because AQE would size partitions by compressed bytes, about a tenth of the memory they need.
    """
    customer_sales = filter_not_null(staged_sales, "customer_id").withColumn(
        "month", month_index("sale_date")
    )
    grouped_sales = customer_sales.groupBy(
        *_LABEL_DIMENSIONS, "customer_id", word_index("month").alias("word")
    )
    partition_keys = ("rollup_level", *_LABEL_DIMENSIONS, "customer_id")
    customer_bitmaps = (
        grouped_sales.agg(bit_or(bit_mask("month")).alias("bits"))
        .withColumn(
            "rollup_level", explode(lit(list(range(2 ** len(_LABEL_DIMENSIONS)))))
        )
        .withColumns({name: _null_if_rolled_up(name) for name in _LABEL_DIMENSIONS})
        .repartition(get_shuffle_partitions(staged_sales.sparkSession), *partition_keys)
    )
    with_month_rollup = customer_bitmaps.withColumn(
        "any_month", explode(lit([False, True]))
    )
    word, bits = (when(~col("any_month"), col(name)) for name in ("word", "bits"))
    rollup_level = (
        col("rollup_level")
        + col("any_month").cast("int") * _ROLLUP_BITS["sale_month_start"]
    )
    return (
        with_month_rollup.groupBy(*partition_keys, "any_month", word.alias("word"))
        .agg(coalesce(bit_or(bits), lit(1)).alias("bits"))
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter(getbit("bits", "bit") == 1)
        .groupBy(
            rollup_level.alias("rollup_level"),
            (col("word") * WORD_BITS + col("bit")).alias("month"),
            *_LABEL_DIMENSIONS,
        )
        .agg(count("*").alias("unique_customers"))
        .withColumn("sale_month_start", month_from_index("month"))
        .drop("month")
    )


def build_dashboard_cube(staged_sales: DataFrame) -> DataFrame:
    """Build the sales cube over all dimension combinations, with exact distinct customer counts.

    A rolled-up dimension is null and adds 8, 4, 2 or 1 to `rollup_level`, which distinguishes it from a null in the
    data. Sales are pre-aggregated at the finest grain before expanding to the sixteen grouping sets. Customers are
    counted separately from (dimensions, customer) rows, so an account in many cells is distributed across all tasks.
    """
    amount_cols = ("total_net_revenue_ghs", "total_gross_profit_ghs")
    flag_count_cols = ("high_value_transactions", "discounted_transactions")
    base_cells = with_month_start(staged_sales).groupBy(*CUBE_DIMENSIONS)
    base_cells = base_cells.agg(
        *measures("total_transactions", *amount_cols, *flag_count_cols)
    )
    cells_in_cents = base_cells.withColumns(
        {name: (col(name) * 100).cast("bigint") for name in amount_cols}
    )
    totals = cells_in_cents.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *(F.sum(name).alias(name) for name in ("total_transactions", *flag_count_cols)),
        *(from_cents(F.sum(name)).alias(name) for name in amount_cols),
    )
    cube = skew_safe_join(
        totals, _count_distinct_customers(staged_sales), _CUBE_KEY, "left"
    ).fillna(0, "unique_customers")
    return cube.select(
        *_CUBE_KEY,
        "total_transactions",
        "unique_customers",
        *amount_cols,
        *flag_count_cols,
    )


def compute_time_of_day_sales(staged_sales: DataFrame) -> DataFrame:
    """Aggregate sales by channel, day of week and time of day, with each group's share of channel revenue."""
    time_slot_totals = staged_sales.groupBy(
        "channel", "day_of_week", "time_of_day"
    ).agg(
        *measures("total_transactions"),
        exact_sum("net_revenue_ghs").alias("net_revenue_ghs"),
    )
    channel_revenue = F.sum("net_revenue_ghs").over(Window.partitionBy("channel"))
    return time_slot_totals.withColumn(
        "channel_share", col("net_revenue_ghs").cast("double") / channel_revenue
    )


def compute_tier_discount_profitability(staged_sales: DataFrame) -> DataFrame:
    """Aggregate revenue, discount cost and margin by category, revenue tier and discount flag."""
    agg_exprs = measures(
        "total_transactions",
        "total_discounts_ghs",
        "total_net_revenue_ghs",
        "total_gross_profit_ghs",
        "avg_profit_margin_pct",
    )
    return staged_sales.groupBy("category", "revenue_tier", "is_discounted").agg(
        *agg_exprs
    )


def rank_top_products_per_store(staged_sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products for each store and month, ranked by net revenue."""
    partition_keys = ["store_id", "sale_month_start"]
    product_totals = (
        with_month_start(
            filter_not_null(staged_sales, "sale_date", "store_id", "product_id")
        )
        .groupBy(*partition_keys, "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            exact_sum("net_revenue_ghs").alias("net_revenue_ghs"),
        )
    )
    rank = position("net_revenue_ghs", "product_id", within=partition_keys).alias(
        "revenue_rank"
    )
    ranked_products = product_totals.select(
        *partition_keys, rank, "product_id", "units_sold", "net_revenue_ghs"
    )
    return ranked_products.filter(col("revenue_rank") <= top_n)
