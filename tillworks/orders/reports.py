"""Management reports computed from the order and item facts.

Revenue comes from completed orders only. Dimension values are not normalized, and a grouped report excludes
orders whose dimension is null; `tillworks.quality.reconciliation` reports how many are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillworks.functions.money import exact_ratio, exact_total, percentage, sum_or_zero
from tillworks.operators.ranking import (
    sort_descending,
    rank_top_n,
    position,
    share_of_total,
)
from tillworks.orders.facts import completed, filter_completed_items, has_status
from tillworks.vocabulary import COMPLETED, RETURNED

LEADERBOARD_SIZE = 10

# Maps each grouped report to the column that must be non-null for an order to be included.
REPORT_LABELS = {
    "monthly_revenue": "order_date",
    "salesperson_performance": "salesperson_name",
    "regional_revenue": "delivery_region",
    "payment_methods": "payment_method",
}


def _aggregate_completed_orders(
    orders: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute count, net revenue and `extra_aggs` of completed orders, dropping groups whose first key is null."""
    grouped = completed(orders).groupBy(*group_cols)
    totals = grouped.agg(
        count("*").alias("order_count"),
        exact_total("total_net").alias("net_revenue"),
        *extra_aggs,
    )
    return totals.filter(col(group_cols[0]).isNotNull())


def _gross_profit() -> Column:
    return exact_total("total_profit").alias("gross_profit")


def _customer_count() -> Column:
    return count_distinct("customer_id").alias("customer_count")


def _avg_order_value() -> Column:
    return exact_ratio(exact_total("total_net"), count("*")).alias("avg_order_value")


def _margin_pct_or_zero() -> Column:
    margin = when(
        col("net_revenue") > 0, percentage("gross_profit", "net_revenue", scale=1)
    )
    return margin.otherwise(0).alias("margin_pct")


def _return_metrics() -> list[Column]:
    returned_count = count_if(has_status(RETURNED))
    return_rate = percentage(returned_count, count("*"), scale=1)
    return [
        returned_count.alias("returned_orders"),
        return_rate.alias("return_rate_pct"),
    ]


def _total_with_status(amount_col: str, status: str) -> Column:
    return exact_total(when(has_status(status), col(amount_col)))


def executive_summary(orders: DataFrame) -> DataFrame:
    """Return the top-level KPIs in one row. The date range, total orders and customer count cover all statuses."""
    totals = orders.agg(
        F.min("order_date").cast("date").alias("first_order_date"),
        F.max("order_date").cast("date").alias("last_order_date"),
        count("*").alias("total_orders"),
        count_if(has_status(COMPLETED)).alias("completed_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        _total_with_status("total_net", COMPLETED).alias("net_revenue"),
        _total_with_status("total_profit", COMPLETED).alias("gross_profit"),
        _total_with_status("total_discount", COMPLETED).alias("total_discounts"),
        *_return_metrics(),
    )
    return totals.select(
        "first_order_date",
        "last_order_date",
        "total_orders",
        "completed_orders",
        "unique_customers",
        "net_revenue",
        "gross_profit",
        _margin_pct_or_zero(),
        exact_ratio("net_revenue", "completed_orders").alias("avg_order_value"),
        "total_discounts",
        "returned_orders",
        "return_rate_pct",
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, profit, average order value and margin by month, in chronological order."""
    monthly_totals = _aggregate_completed_orders(
        orders,
        ["order_year", "order_month", "order_month_name"],
        _gross_profit(),
        _avg_order_value(),
    )
    margin = percentage("gross_profit", "net_revenue", scale=1)
    return monthly_totals.withColumn("margin_pct", margin).orderBy(
        "order_year", "order_month"
    )


def product_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate units, revenue, profit and margin by product, excluding products without a category."""
    return (
        filter_completed_items(items.filter(col("category").isNotNull()), orders)
        .groupBy("product_id", "category")
        .agg(
            sum_or_zero("quantity").alias("units_sold"),
            exact_total("net_revenue").alias("net_revenue"),
            exact_total("gross_profit").alias("gross_profit"),
        )
        .select("*", _margin_pct_or_zero())
    )


def top_products(
    items: DataFrame, orders: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `size` products, ranked by net revenue."""
    return rank_top_n(
        product_performance(items, orders),
        "net_revenue",
        "product_id",
        size,
        "revenue_rank",
    )


def salesperson_performance(orders: DataFrame) -> DataFrame:
    """Aggregate order metrics by salesperson, highest revenue first. Salespersons with the same name share a row."""
    totals = _aggregate_completed_orders(
        orders,
        ["salesperson_name"],
        _gross_profit(),
        _avg_order_value(),
        _customer_count(),
    )
    return sort_descending(totals, "net_revenue", "salesperson_name")


def top_salespersons(orders: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `size` salesperson names, ranked by net revenue."""
    totals = _aggregate_completed_orders(
        orders, ["salesperson_name"], _customer_count()
    )
    return rank_top_n(totals, "net_revenue", "salesperson_name", size, "revenue_rank")


def regional_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, profit, customers and margin by delivery region, highest revenue first."""
    totals = _aggregate_completed_orders(
        orders, ["delivery_region"], _gross_profit(), _customer_count()
    )
    return sort_descending(
        totals.select("*", _margin_pct_or_zero()), "net_revenue", "delivery_region"
    )


def payment_methods(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and revenue share by payment method, highest revenue first."""
    totals = _aggregate_completed_orders(orders, ["payment_method"])
    shares = totals.withColumn("revenue_pct", share_of_total("net_revenue", scale=1))
    return sort_descending(shares, "net_revenue", "payment_method")


def returned_orders(orders: DataFrame) -> DataFrame:
    """Filter to returned orders, keeping all columns."""
    return orders.filter(has_status(RETURNED))


def returns_summary(orders: DataFrame, revenue_lost: Column | None = None) -> DataFrame:
    """Compute the number of returned orders, their share of all orders and the lost revenue.

    If `revenue_lost` is provided, `orders` does not need the total columns.
    """
    revenue_lost_expr = (
        _total_with_status("total_net", RETURNED)
        if revenue_lost is None
        else revenue_lost
    )
    return orders.agg(*_return_metrics(), revenue_lost_expr.alias("revenue_lost"))


def returns_by_region(orders: DataFrame) -> DataFrame:
    """Rank delivery regions by their number of returned orders."""
    returns_with_region = returned_orders(orders).filter(
        col("delivery_region").isNotNull()
    )
    return_counts = returns_with_region.groupBy("delivery_region").agg(
        count("*").alias("returned_orders")
    )
    return return_counts.withColumn(
        "return_rank", position("returned_orders", "delivery_region")
    )
