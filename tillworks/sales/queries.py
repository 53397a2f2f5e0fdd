"""Sales queries that run against the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillworks.functions.dates import nightly_run_time_col
from tillworks.operators.evaluation import add_codegen_barrier
from tillworks.operators.ranking import sort_descending, rank_top_n
from tillworks.sales import history, marts, staging, summary
from tillworks.sales.enrich import with_calendar, with_fact_columns
from tillworks.sales.inputs import EXTRACT_DATE, read_enriched_sales, read_staged_sales
from tillworks.sales.screening import KEY, cast_to_storage_types, enforce_numeric_limits
from tillworks.session import new_temp_path
from tillworks.sources.tables import read_table


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales enriched with calendar features, amounts, margin, flags, revenue tier and load timestamp."""
    return read_enriched_sales(spark, data_dir)


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model in warehouse types. A valid sale that overflows them raises instead of being dropped."""
    valid_df = enforce_numeric_limits(
        staging.filter_valid_sales(read_enriched_sales(spark, data_dir))
    )
    return staging.clean_valid_sales(
        add_codegen_barrier(cast_to_storage_types(valid_df))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar features of each sale."""
    return with_calendar(
        read_table(spark, data_dir, "raw_transactions").select(KEY, "sale_timestamp")
    )


def revenue_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross revenue, discount amount and net revenue of each sale."""
    amount_columns = ("gross_revenue_ghs", "discount_amount_ghs", "net_revenue_ghs")
    return enrich_transactions(spark, data_dir).select(KEY, *amount_columns)


def cost_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net revenue, cost and gross profit of each sale."""
    return enrich_transactions(spark, data_dir).select(
        KEY, "net_revenue_ghs", "cost_ghs", "gross_profit_ghs"
    )


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit margin of each sale."""
    return enrich_transactions(spark, data_dir).select(KEY, "profit_margin_pct")


def sale_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value and discount flags of each sale."""
    return enrich_transactions(spark, data_dir).select(
        KEY, "is_high_value", "is_discounted"
    )


def revenue_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net revenue and revenue tier of each sale."""
    return enrich_transactions(spark, data_dir).select(
        KEY, "net_revenue_ghs", "revenue_tier"
    )


def _read_enriched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fact_columns(
        read_table(spark, data_dir, "transaction_batches"),
        nightly_run_time_col("batch_date"),
    )


def processing_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load timestamp of each row. All rows in a batch share the same value."""
    return _read_enriched_deliveries(spark, data_dir).select(
        KEY, "batch_date", "processed_at"
    )


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized customer, product, salesperson and store IDs of each sale."""
    sales_df = read_table(spark, data_dir, "raw_transactions")
    return staging.with_clean_ids(sales_df).select(KEY, *staging.ID_COLUMNS)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized labels of each sale."""
    sales_df = read_table(spark, data_dir, "raw_transactions")
    return staging.with_clean_labels(sales_df).select(KEY, *staging.LABEL_COLUMNS)


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting quarter of each staged sale."""
    return read_staged_sales(spark, data_dir).select(KEY, "sale_month", "quarter_label")


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day bucket of each staged sale."""
    return read_staged_sales(spark, data_dir).select(KEY, "sale_hour", "time_of_day")


def valid_sales_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched sales that pass the staging filter, before cleaning."""
    return staging.filter_valid_sales(enrich_transactions(spark, data_dir))


def mart_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, margin and revenue share by category."""
    return marts.sales_by_category(read_staged_sales(spark, data_dir))


def mart_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit, discounts, mobile sales and revenue share by region."""
    return marts.sales_by_region(read_staged_sales(spark, data_dir))


def mart_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and payment method usage by sales channel."""
    return marts.sales_by_channel(read_staged_sales(spark, data_dir))


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, discount and profit trends."""
    return marts.monthly_revenue(read_staged_sales(spark, data_dir))


def _aggregate_revenue_by(
    spark: SparkSession, data_dir: str, *group_keys: str
) -> DataFrame:
    agg_exprs = marts.measures("total_transactions", marts.NET_REVENUE)
    return read_staged_sales(spark, data_dir).groupBy(*group_keys).agg(*agg_exprs)


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of point-of-sale net revenue."""
    return marts.with_revenue_share(
        _aggregate_revenue_by(spark, data_dir, "payment_method")
    )


def leaderboard_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten salespeople by net revenue."""
    revenue_df = _aggregate_revenue_by(spark, data_dir, "salesperson_id").dropna(
        subset="salesperson_id"
    )
    return rank_top_n(
        revenue_df, marts.NET_REVENUE, "salesperson_id", size=10, rank="revenue_rank"
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stores sorted by net revenue in descending order."""
    return sort_descending(
        _aggregate_revenue_by(spark, data_dir, "store_id"),
        marts.NET_REVENUE,
        "store_id",
    )


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue in chronological order."""
    return marts.sort_by_month(
        _aggregate_revenue_by(spark, data_dir, "sale_year", "sale_month")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extract's totals without loading it into the warehouse."""
    return summary.run_summary(
        summary.compute_subtotals(read_enriched_sales(spark, data_dir))
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, net revenue and profit of each batch as received, before any rows are rejected."""
    grouped_batches = _read_enriched_deliveries(spark, data_dir).groupBy(
        col("batch_date").alias("run_date")
    )
    return grouped_batches.agg(
        count("*").alias("raw_rows"), *summary.load_total_aggregates()
    )


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the extract's raw category, region and channel labels by net revenue."""
    return summary.revenue_by_dimension(
        summary.compute_subtotals(read_enriched_sales(spark, data_dir))
    )


def top_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's top category, region and channel by net revenue."""
    return summary.get_top_labels(
        summary.compute_subtotals(read_enriched_sales(spark, data_dir))
    )


def _read_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    extract_df = read_table(spark, data_dir, "raw_transactions")
    return history.build_sale_versions(
        extract_df, EXTRACT_DATE, read_table(spark, data_dir, "transaction_batches")
    )


def stale_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose corrected net revenue is inconsistent with their other stored columns."""
    return history.find_stale_sales(_read_sale_versions(spark, data_dir))


def net_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the net revenue history of each sale to Parquet and read it back."""
    history_df = history.build_net_revenue_history(_read_sale_versions(spark, data_dir))
    path = new_temp_path(spark, "net_revenue_history")
    history_df.write.parquet(path)
    return spark.read.schema(history_df.schema).parquet(path)
