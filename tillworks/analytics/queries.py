"""Analytics queries that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import cross_selling, customers, dashboard, estimates, trends
from tillworks.sales.inputs import read_staged_sales
from tillworks.sources.tables import read_table


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for every combination of month, category, region and channel."""
    return dashboard.build_dashboard_cube(read_staged_sales(spark, data_dir))


def time_of_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by channel, day of week and time of day."""
    return dashboard.compute_time_of_day_sales(read_staged_sales(spark, data_dir))


def tier_discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount cost and profitability by category and revenue tier."""
    return dashboard.compute_tier_discount_profitability(
        read_staged_sales(spark, data_dir)
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue for each store and month."""
    return dashboard.rank_top_products_per_store(read_staged_sales(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return trends.compute_monthly_revenue_trend(read_staged_sales(spark, data_dir))


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling 7-day and 28-day totals."""
    return trends.compute_rolling_store_revenue(read_staged_sales(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a region's revenue was more than double or less than half its baseline."""
    return trends.detect_daily_revenue_anomalies(read_staged_sales(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with subtotals."""
    return estimates.unique_customers(read_staged_sales(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day active customers per channel and day."""
    return estimates.estimate_rolling_active_customers(
        read_staged_sales(spark, data_dir)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of revenue per sale by category, as a guide for tier and alert thresholds."""
    return estimates.estimate_revenue_quantiles(read_staged_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (store, product) pairs with the most transactions."""
    return estimates.find_best_sellers(read_staged_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(read_staged_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.compute_cohort_retention(read_staged_sales(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's purchases with their sequence number and cumulative spend."""
    return customers.compute_running_spend(read_staged_sales(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts that belong to the same person."""
    return customers.resolve_customer_identities(
        read_table(spark, data_dir, "customers")
    )


def _read_orders_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sales_orders"), read_table(
        spark, data_dir, "order_items"
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs for cross-selling."""
    return cross_selling.find_product_pairs(*_read_orders_and_items(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets as candidate product bundles."""
    return cross_selling.find_product_bundles(*_read_orders_and_items(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return cross_selling.compute_product_centrality(
        *_read_orders_and_items(spark, data_dir)
    )
