"""Queries that run the readers and generators against the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import run_concurrently, new_temp_path
from tillworks.sources import generate, landing
from tillworks.sources.tables import read_table, table_path


def _landing_folder(spark: SparkSession, data_dir: str) -> str:
    folder = new_temp_path(spark, "landing")
    landing.restore_landing_folder(read_table(spark, data_dir, "extract_lines"), folder)
    return folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed sales from all extracts in the landing folder, quarantining malformed lines."""
    return landing.scan_extracts(
        spark, _landing_folder(spark, data_dir), new_temp_path(spark, "quarantine")
    )


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed sales from the latest extract, or return no rows if there is no extract."""
    return landing.scan_latest_extract(
        spark, _landing_folder(spark, data_dir), required=False
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that differ between the latest extract and the previous one."""
    return landing.diff_latest_extracts(read_table(spark, data_dir, "extract_lines"))


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic extract the size of the real one, for load testing without exposing real sales."""
    return generate.generate_sales(
        spark, read_table(spark, data_dir, "raw_transactions").count()
    )


def generate_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic order tables with the real order count, and return the items joined to their parent tables.

    All joins are inner joins, so an item appears in the result only if all four foreign keys are valid.
    """
    folder = new_temp_path(spark, "generated_orders")
    tables = generate.generate_order_system(
        spark, read_table(spark, data_dir, "sales_orders").count()
    )
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, table_path(folder, name))
            for name, df in tables.items()
        ],
    )

    def read_generated(name: str, *columns: str) -> DataFrame:
        return (
            spark.read.schema(tables[name].schema)
            .parquet(table_path(folder, name))
            .selectExpr(*columns)
        )

    return (
        read_generated("order_items", "*")
        .join(read_generated("sales_orders", "*"), "order_id")
        .join(
            read_generated("products", "product_id", "product_name", "category"),
            "product_id",
        )
        .join(
            read_generated(
                "salespersons", "salesperson_id", "full_name AS salesperson_name"
            ),
            "salesperson_id",
        )
        .join(
            read_generated("customers", "customer_id", "region AS customer_region"),
            "customer_id",
        )
        .selectExpr(
            *tables["order_items"].columns,
            *tables["sales_orders"].drop("order_id").columns,
            "product_name",
            "category",
            "salesperson_name",
            "customer_region",
        )
    )
