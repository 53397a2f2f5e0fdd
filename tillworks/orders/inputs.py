"""Readers that load orders from a data directory with only the enrichment each predefined query needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.orders import facts
from tillworks.sources.tables import read_table


def _read_orders_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.with_order_calendar(read_table(spark, data_dir, "sales_orders"))


def read_lines_with_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines with their amounts, category and profit."""
    return facts.with_line_profit(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
    )


def read_orders_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with their net revenue and discount."""
    lines = facts.with_line_revenue(read_table(spark, data_dir, "order_items"))
    return facts.with_totals(_read_orders_with_calendar(spark, data_dir), lines)


def read_orders_with_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with their net revenue, discount and profit."""
    return facts.with_totals(
        _read_orders_with_calendar(spark, data_dir),
        read_lines_with_profit(spark, data_dir),
    )


def read_orders_with_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with their net revenue and salesperson name."""
    salespersons = read_table(spark, data_dir, "salespersons")
    return facts.with_salesperson(
        read_orders_with_revenue(spark, data_dir), salespersons
    )
