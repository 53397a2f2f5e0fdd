"""End-to-end runs of the batch jobs against the tables in a data directory.

Each run writes to a new warehouse or output directory under the shared directory and reads its results back.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillworks.functions.dates import nightly_run_time
from tillworks.functions.money import (
    ROW_PRECISION,
    exact_total,
    from_cents,
    sum_subtotals,
    sum_or_zero,
    to_cents,
)
from tillworks.operators.reshape import union_with_source
from tillworks.orders import queries as order_queries
from tillworks.orders.reports import returned_orders
from tillworks.plans import daily_load, order_reporting
from tillworks.plans.extract_load import (
    load_extract,
    load_landed_extract,
    store_extract,
)
from tillworks.plans.mart_refresh import (
    get_published_totals,
    rebuild_marts,
    refresh_and_publish,
    validate_staging,
)
from tillworks.plans.monthly_totals import MONTHLY_TOTALS, MonthlyTotals
from tillworks.plans.recovery import recover_snapshots
from tillworks.plans.replay import ReplayResult, replay_loads
from tillworks.sales.enrich import enrich
from tillworks.sales.inputs import (
    EXTRACT_RUN_TIME,
    read_enriched_sales,
    read_staged_sales,
)
from tillworks.sales.marts import MARTS
from tillworks.sales.screening import (
    KEY,
    filter_accepted,
    cast_to_storage_types,
    validate_delivery_keys,
    validate_column_limits,
)
from tillworks.schemas import ENRICHED_SALES, create_literal_df
from tillworks.session import checkpoint_df, run_concurrently, new_temp_path
from tillworks.sources import files, landing
from tillworks.sources.csv_files import (
    read_csv,
    format_snapshot_name,
    get_snapshots_by_run_time,
)
from tillworks.sources.fallback import save_snapshot
from tillworks.sources.tables import read_table, table_path


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_batches")


def sales_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a warehouse and return the run summary."""
    run_dir = new_temp_path(spark, "extract_load")
    extract_path = table_path(data_dir, "raw_transactions")
    return load_extract(
        spark,
        extract_path,
        f"{run_dir}/warehouse",
        f"{run_dir}/output",
        EXTRACT_RUN_TIME,
    ).summary


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four staging model checks on the extract and return their results."""
    return validate_staging(read_staged_sales(spark, data_dir)).findings


def _to_decimal_columns(*amount_columns: str) -> list[Column]:
    return [
        from_cents(to_cents(name), ROW_PRECISION).alias(name) for name in amount_columns
    ]


def order_snapshots_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item and order snapshots and return the row count and totals for each."""
    published = order_reporting.publish_snapshots(
        spark, data_dir, new_temp_path(spark, "snapshots"), EXTRACT_RUN_TIME
    )

    def compute_totals(snapshot_df: DataFrame, *amount_columns: str) -> DataFrame:
        totals_df = snapshot_df.agg(count("*"), *map(exact_total, amount_columns))
        return totals_df.toDF(
            "row_count", "total_net", "total_profit", "total_discount"
        )

    snapshot_totals = {
        order_reporting.ITEM_SNAPSHOT: compute_totals(
            published.items, "net_revenue", "gross_profit", "discount_amount"
        ),
        order_reporting.ORDER_SNAPSHOT: compute_totals(
            published.orders, "total_net", "total_profit", "total_discount"
        ),
    }
    return union_with_source(
        {
            format_snapshot_name(name, EXTRACT_RUN_TIME): df
            for name, df in snapshot_totals.items()
        },
        "snapshot_name",
    )


def _compute_export_totals(export_df: DataFrame) -> DataFrame:
    if "order_id" in export_df.columns:
        order_count = count("*")
        net_revenue = exact_total("total_net")
    else:
        order_count = (
            sum_or_zero("Orders")
            if "Orders" in export_df.columns
            else lit(None).cast("bigint")
        )
        net_revenue = sum_subtotals("Net_Revenue")
    return export_df.agg(
        count("*").alias("row_count"),
        order_count.alias("order_count"),
        net_revenue.alias("net_revenue"),
    )


def order_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order reporting pipeline end to end and return the row count and totals for each export."""
    published = order_reporting.run_order_reporting(
        spark, data_dir, new_temp_path(spark, "orders"), EXTRACT_RUN_TIME
    )
    return union_with_source(
        {name: _compute_export_totals(df) for name, df in published.exports.items()},
        "report_name",
    )


def returned_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the returned orders as CSV and read them back."""
    returned_df = returned_orders(order_queries.fact_orders(spark, data_dir))
    return order_reporting.export_report(
        returned_df, new_temp_path(spark, "reports"), "returns_analysis"
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the salesperson report as CSV with its published headers and read it back."""
    report_df = order_queries.salesperson_performance(spark, data_dir)
    return order_reporting.export_report(
        report_df, new_temp_path(spark, "reports"), "salesperson_performance"
    )
