"""Order fact and report queries over a data directory. Each query reads only the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import from_cents, sum_or_zero
from tillworks.orders import demand, facts, reports
from tillworks.orders.inputs import (
    read_lines_with_profit,
    read_orders_with_profit,
    read_orders_with_revenue,
    read_orders_with_salesperson,
)
from tillworks.sources.tables import read_table


def fact_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its category, gross revenue, discount, net revenue and profit."""
    return facts.fact_items(read_lines_with_profit(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its date parts, salesperson and totals."""
    orders, salespersons = (
        read_table(spark, data_dir, name) for name in ("sales_orders", "salespersons")
    )
    return facts.fact_orders(
        orders, read_lines_with_profit(spark, data_dir), salespersons
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows of completed orders, the basis of all revenue reports."""
    return facts.completed(fact_orders(spark, data_dir))


def completed_items_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item fact rows that belong to a completed order."""
    return facts.filter_completed_items(
        fact_items(spark, data_dir), read_table(spark, data_dir, "sales_orders")
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level order KPIs."""
    return reports.executive_summary(read_orders_with_profit(spark, data_dir))


def monthly_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and margin of completed orders by month."""
    return reports.monthly_revenue(read_orders_with_profit(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and profit by product."""
    return reports.product_performance(
        fact_items(spark, data_dir), read_table(spark, data_dir, "sales_orders")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return reports.top_products(
        fact_items(spark, data_dir), read_table(spark, data_dir, "sales_orders")
    )


def salesperson_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, profit and customer count by salesperson."""
    return reports.salesperson_performance(fact_orders(spark, data_dir))


def top_salespersons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten salespersons by net revenue."""
    return reports.top_salespersons(read_orders_with_salesperson(spark, data_dir))


def regional_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and profit by delivery region."""
    return reports.regional_revenue(read_orders_with_profit(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of order revenue."""
    return reports.payment_methods(read_orders_with_revenue(spark, data_dir))


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, rate and lost revenue of returned orders. Revenue is calculated only for their lines."""
    orders = read_table(spark, data_dir, "sales_orders")
    items = read_table(spark, data_dir, "order_items")
    returned_lines = facts.with_line_revenue(
        items.join(reports.returned_orders(orders), "order_id", "left_semi")
    )
    return reports.returns_summary(
        orders, returned_lines.agg(from_cents(sum_or_zero("net_cents"))).scalar()
    )


def returns_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returned orders by delivery region."""
    return reports.returns_by_region(read_table(spark, data_dir, "sales_orders"))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, buyer and order counts and revenue by gender and age band."""
    customers = read_table(spark, data_dir, "customers")
    return demand.customer_demographics(
        customers, read_orders_with_revenue(spark, data_dir)
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's days of cover at its sales rate over the last 90 days."""
    tables = ("products", "sales_orders", "order_items")
    return demand.stock_cover(*(read_table(spark, data_dir, name) for name in tables))
