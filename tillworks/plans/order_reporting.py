"""Order reporting jobs: publish the fact tables as timestamped snapshots and build reports from the latest ones."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.orders import facts, reports
from tillworks.quality.rules import ORDER_TABLES, run_foreign_key_checks
from tillworks.schemas import FACT_ITEMS, FACT_ORDERS
from tillworks.session import materialize, run_concurrently
from tillworks.sources import csv_files
from tillworks.sources.csv_files import (
    QUOTE_EMPTY_STRING_OPTIONS,
    SECOND_PRECISION_OPTIONS,
    get_latest_snapshot,
    read_csv,
    format_snapshot_name,
)
from tillworks.sources.tables import publish_figures, read_table

logger = logging.getLogger(__name__)

ITEM_SNAPSHOT = "fact_items"
ORDER_SNAPSHOT = "fact_orders"

# Item snapshot columns required by the product report. The reports require every column of the order snapshot.
_REPORTED_ITEM_COLUMNS = (
    "order_id",
    "product_id",
    "category",
    "quantity",
    "net_revenue",
    "gross_profit",
)

# CSV headers for each aggregated export, and the header-to-column mapping for those whose names differ.
EXPORT_HEADERS = {
    "monthly_revenue": "order_year,order_month,order_month_name,Orders,Net_Revenue,Gross_Profit,Avg_Order_Val,Margin_%",
    "top_products": "product_id,category,Units_Sold,Net_Revenue,Gross_Profit",
    "salesperson_performance": "salesperson_name,Orders,Net_Revenue,Gross_Profit,Avg_Order_Val,Customers",
    "regional_revenue": "delivery_region,Orders,Net_Revenue,Profit,Customers",
    "payment_methods": "payment_method,Orders,Net_Revenue,Revenue_%",
}
_REPORT_COLUMNS = {
    "Orders": "order_count",
    "Units_Sold": "units_sold",
    "Net_Revenue": "net_revenue",
    "Gross_Profit": "gross_profit",
    "Profit": "gross_profit",
    "Avg_Order_Val": "avg_order_value",
    "Customers": "customer_count",
    "Margin_%": "margin_pct",
    "Revenue_%": "revenue_pct",
}


class OrderSnapshots(NamedTuple):
    """The published fact snapshots, read back from storage, and orphan counts for the four foreign keys."""

    items: DataFrame
    orders: DataFrame
    foreign_keys: DataFrame


class OrderReports(NamedTuple):
    """The CSV exports and summary metrics, read back from storage and keyed by name."""

    exports: dict[str, DataFrame]
    figures: dict[str, DataFrame]


def export_report(report_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a CSV export and read it back. Aggregated reports use the headers that consumers expect."""
    if name in EXPORT_HEADERS:
        headers = EXPORT_HEADERS[name].split(",")
        report_df = report_df.select(
            *(
                col(_REPORT_COLUMNS.get(header, header)).alias(header)
                for header in headers
            )
        )
    return read_csv(
        report_df.sparkSession,
        csv_files.export_csv(report_df, output_dir, name, SECOND_PRECISION_OPTIONS),
        dict(report_df.dtypes),
    )


def publish_snapshots(
    spark: SparkSession, source_dir: str, output_dir: str, run_time: datetime
) -> OrderSnapshots:
    """Build both fact tables from the order tables in `source_dir` and write timestamped snapshots to `output_dir`.

    Neither snapshot becomes visible or replaces an existing one until both are fully written. Snapshots from other
    runs are retained. Foreign key violations are reported, but no rows are dropped.
    """
    tables = {name: read_table(spark, source_dir, name) for name in ORDER_TABLES}
    tables["order_items"] = line_items_df = materialize(
        facts.with_line_profit(tables["order_items"], tables["products"])
    )
    snapshots = {
        format_snapshot_name(ITEM_SNAPSHOT, run_time): facts.fact_items(line_items_df),
        format_snapshot_name(ORDER_SNAPSHOT, run_time): facts.fact_orders(
            tables["sales_orders"], line_items_df, tables["salespersons"]
        ),
    }
    csv_options = SECOND_PRECISION_OPTIONS | QUOTE_EMPTY_STRING_OPTIONS
    write_tasks = [
        partial(csv_files.draft_csv, df, output_dir, csv_options)
        for df in snapshots.values()
    ]
    write_tasks.append(
        lambda: publish_figures(
            run_foreign_key_checks(tables),
            output_dir,
            format_snapshot_name("foreign_keys", run_time),
        )
    )
    *staged_exports, foreign_keys_df = run_concurrently(spark, write_tasks)
    items_path, orders_path = csv_files.commit_staged_exports(
        spark, output_dir, dict(zip(snapshots, staged_exports, strict=True))
    )
    return OrderSnapshots(
        read_csv(spark, items_path, FACT_ITEMS),
        read_csv(spark, orders_path, FACT_ORDERS),
        foreign_keys_df,
    )


def publish_reports(
    spark: SparkSession, snapshot_dir: str, output_dir: str
) -> OrderReports:
    """Write exports and metrics from the latest snapshots, skipping the product report if no item snapshot exists.

    Snapshots may come from another system, so columns are resolved by name. The returns export keeps extra columns.
    """
    order_snapshot = get_latest_snapshot(spark, snapshot_dir, ORDER_SNAPSHOT)
    item_snapshot = get_latest_snapshot(
        spark, snapshot_dir, ITEM_SNAPSHOT, required=False
    )
    orders_df = materialize(
        csv_files.read_csv_by_name(spark, order_snapshot.path, FACT_ORDERS, FACT_ORDERS)
    )
    export_builders = {
        "monthly_revenue": reports.monthly_revenue,
        "salesperson_performance": reports.salesperson_performance,
        "regional_revenue": reports.regional_revenue,
        "payment_methods": reports.payment_methods,
        "returns_analysis": reports.returned_orders,
    }
    if item_snapshot:
        items_df = csv_files.read_csv_by_name(
            spark, item_snapshot.path, FACT_ITEMS, _REPORTED_ITEM_COLUMNS
        )
        export_builders["top_products"] = partial(reports.top_products, items_df)
        if item_snapshot.name.removeprefix(
            ITEM_SNAPSHOT
        ) != order_snapshot.name.removeprefix(ORDER_SNAPSHOT):
            logger.warning(
                "%s and %s are of different runs and may disagree",
                item_snapshot.name,
                order_snapshot.name,
            )
    else:
        logger.warning(
            "%s has no item snapshot; the product report is skipped", snapshot_dir
        )
    metric_builders = {
        "executive_summary": reports.executive_summary,
        "returns_summary": reports.returns_summary,
        "returns_by_region": reports.returns_by_region,
    }

    def write_report(name: str) -> DataFrame:
        if name in export_builders:
            return export_report(export_builders[name](orders_df), output_dir, name)
        return publish_figures(metric_builders[name](orders_df), output_dir, name)

    report_names = [*export_builders, *metric_builders]
    published = dict(
        zip(
            report_names,
            run_concurrently(
                spark, [partial(write_report, name) for name in report_names]
            ),
            strict=True,
        )
    )
    return OrderReports(
        {name: published[name] for name in export_builders},
        {name: published[name] for name in metric_builders},
    )


def run_order_reporting(
    spark: SparkSession, source_dir: str, output_dir: str, run_time: datetime
) -> OrderReports:
    """Publish the order facts to `<output_dir>/snapshots`, then their reports to `<output_dir>/reports`."""
    publish_snapshots(spark, source_dir, f"{output_dir}/snapshots", run_time)
    return publish_reports(spark, f"{output_dir}/snapshots", f"{output_dir}/reports")
