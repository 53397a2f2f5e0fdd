"""Queries that fit models on the tables in a data directory. Predictive models hold out the latest months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import discounts, forecast, offers, returns, segments
from tillworks.sales.inputs import read_staged_sales
from tillworks.sources.tables import read_table

RETURN_SCORING_START_DATE = date(2024, 7, 1)
RECOMMENDATION_DATE = date(2024, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segments.segment_customers(read_staged_sales(spark, data_dir))


def return_risk_scores(
    spark: SparkSession, data_dir: str, score_from: date = RETURN_SCORING_START_DATE
) -> DataFrame:
    """Predict each recent order's return probability and report it with the actual outcome."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sales_orders", "order_items", "products")
    )
    return returns.predict_return_risk(*tables, score_from)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual revenue for the last 28 days."""
    return forecast.backtest_category_revenue(read_staged_sales(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = RECOMMENDATION_DATE
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    table_names = ("sales_orders", "order_items", "products", "customers")
    orders, items, products, customers = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return offers.recommend(
        offers.get_purchases_before(orders, items, products, customers, as_of), products
    )


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units sold vary with discount in each category."""
    return discounts.fit_discount_response(
        read_table(spark, data_dir, "raw_transactions")
    )
