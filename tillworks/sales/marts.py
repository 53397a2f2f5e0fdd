"""The four sales marts. Each aggregates the staged sales using a subset of the shared named measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, count_if

from tillworks.functions.dates import month_name
from tillworks.functions.money import exact_mean, exact_sum, round_two_decimals
from tillworks.functions.reuse import built_once
from tillworks.operators.ranking import sort_descending, share_of_total

NET_REVENUE = "total_net_revenue_ghs"

# Comparisons use the values as normalized by staging, where `MoMo` becomes `Momo`.
MEASURES: dict[str, Callable[[], Column]] = {
    "total_transactions": lambda: count("*"),
    "unique_customers": lambda: count_distinct("customer_id"),
    "unique_products": lambda: count_distinct("product_id"),
    "total_units_sold": lambda: F.sum("quantity"),
    "total_gross_revenue_ghs": lambda: exact_sum("gross_revenue_ghs"),
    "total_discounts_ghs": lambda: exact_sum("discount_amount_ghs"),
    "total_net_revenue_ghs": lambda: exact_sum("net_revenue_ghs"),
    "total_gross_profit_ghs": lambda: exact_sum("gross_profit_ghs"),
    "avg_profit_margin_pct": lambda: exact_mean("profit_margin_pct"),
    "avg_transaction_value_ghs": lambda: exact_mean("net_revenue_ghs"),
    "avg_unit_price_ghs": lambda: exact_mean(round_two_decimals("unit_price_ghs")),
    "high_value_transactions": lambda: count_if("is_high_value"),
    "discounted_transactions": lambda: count_if("is_discounted"),
    "weekend_transactions": lambda: count_if("is_weekend"),
    "mobile_transactions": lambda: count_if(col("channel") == "Mobile App"),
    "momo_payments": lambda: count_if(col("payment_method") == "Momo"),
    "cash_payments": lambda: count_if(col("payment_method") == "Cash"),
    "card_payments": lambda: count_if(col("payment_method") == "Card"),
}


@built_once
def _build_measure(name: str) -> Column:
    return MEASURES[name]().alias(name)


def measures(*names: str) -> list[Column]:
    """Return the aggregate expressions for the named measures of staged sales."""
    return [_build_measure(name) for name in names]


def with_revenue_share(totals_df: DataFrame) -> DataFrame:
    """Add each group's percentage of total net revenue."""
    return totals_df.withColumn(
        "revenue_share_pct", share_of_total(NET_REVENUE, scale=2)
    )


def sales_by_category(staged: DataFrame) -> DataFrame:
    """Aggregate revenue, discounts, profit and distinct customers and products by category, highest net revenue first."""
    agg_exprs = measures(
        "total_transactions",
        "unique_customers",
        "unique_products",
        "total_units_sold",
        "total_gross_revenue_ghs",
        "total_discounts_ghs",
        "total_net_revenue_ghs",
        "total_gross_profit_ghs",
        "avg_profit_margin_pct",
        "avg_transaction_value_ghs",
        "avg_unit_price_ghs",
        "high_value_transactions",
        "discounted_transactions",
    )
    return sort_descending(
        with_revenue_share(staged.groupBy("category").agg(*agg_exprs)),
        NET_REVENUE,
        "category",
    )


def sales_by_region(staged: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, discounts and mobile sales by region, highest net revenue first."""
    agg_exprs = measures(
        "total_transactions",
        "unique_customers",
        "total_units_sold",
        "total_net_revenue_ghs",
        "total_gross_profit_ghs",
        "avg_profit_margin_pct",
        "avg_transaction_value_ghs",
        "total_discounts_ghs",
        "high_value_transactions",
        "mobile_transactions",
    )
    return sort_descending(
        with_revenue_share(staged.groupBy("region").agg(*agg_exprs)),
        NET_REVENUE,
        "region",
    )


def sales_by_channel(staged: DataFrame) -> DataFrame:
    """Aggregate revenue, profit and payment counts by sales channel, highest net revenue first."""
    agg_exprs = measures(
        "total_transactions",
        "unique_customers",
        "total_units_sold",
        "total_net_revenue_ghs",
        "total_gross_profit_ghs",
        "avg_profit_margin_pct",
        "avg_transaction_value_ghs",
        "momo_payments",
        "cash_payments",
        "card_payments",
        "high_value_transactions",
        "discounted_transactions",
        "weekend_transactions",
    )
    return sort_descending(
        with_revenue_share(staged.groupBy("channel").agg(*agg_exprs)),
        NET_REVENUE,
        "channel",
    )


def monthly_revenue(staged: DataFrame) -> DataFrame:
    """Aggregate revenue, discounts and profit by month, in date order. Revenue share is computed across all years."""
    agg_exprs = measures(
        "total_transactions",
        "unique_customers",
        "total_units_sold",
        "total_gross_revenue_ghs",
        "total_discounts_ghs",
        "total_net_revenue_ghs",
        "total_gross_profit_ghs",
        "avg_profit_margin_pct",
        "avg_transaction_value_ghs",
        "weekend_transactions",
        "high_value_transactions",
        "discounted_transactions",
    )
    calendar_columns = {
        name: col(name).cast("smallint") for name in ("sale_year", "sale_month")
    }
    grouped_by_month = staged.withColumns(calendar_columns).groupBy(
        *calendar_columns, "quarter_label"
    )
    totals_df = grouped_by_month.agg(
        month_name(col("sale_month")).alias("month_name"), *agg_exprs
    )
    return sort_by_month(with_revenue_share(totals_df))


def sort_by_month(monthly_df: DataFrame) -> DataFrame:
    """Sort monthly rows chronologically, with null dates last."""
    return monthly_df.orderBy(asc_nulls_last("sale_year"), "sale_month")


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_sales_by_category": sales_by_category,
    "mart_sales_by_region": sales_by_region,
    "mart_sales_by_channel": sales_by_channel,
    "mart_monthly_revenue": monthly_revenue,
}
