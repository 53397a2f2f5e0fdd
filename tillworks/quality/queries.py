"""Queries that run the data quality checks and audits against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.reshape import union_with_source
from tillworks.orders.inputs import read_orders_with_salesperson
from tillworks.quality import audits, checks, reconciliation, rules
from tillworks.sales.enrich import enrich
from tillworks.sales.marts import sales_by_category
from tillworks.sales.inputs import EXTRACT_RUN_TIME, read_enriched_sales
from tillworks.sales.staging import stage_sales
from tillworks.sources.tables import read_table, table_path
from tillworks.vocabulary import DIMENSIONS, SALE_LABELS

_SALE_TABLES = ("raw_transactions", "transaction_batches")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each input table that defines a unique key."""
    unique_keys = rules.UNIQUE_KEYS
    results = {
        name: checks.count_duplicate_keys(
            read_table(spark, data_dir, name), unique_keys[name]
        )
        for name in unique_keys
    }
    return union_with_source(results, "table_name")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the ID, net revenue, category and tier columns of the enriched extract and deliveries."""
    columns = ("transaction_id", "net_revenue_ghs", "category", "revenue_tier")
    enriched_dfs = {
        name: enrich(read_table(spark, data_dir, name), EXTRACT_RUN_TIME)
        for name in _SALE_TABLES
    }
    return union_with_source(
        {name: checks.count_nulls(df, columns) for name, df in enriched_dfs.items()},
        "table_name",
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories, regions and channels in the extract that do not exactly match an accepted value."""
    accepted_values = {name: SALE_LABELS[name] for name in DIMENSIONS}
    return checks.count_unaccepted_values(
        read_table(spark, data_dir, "raw_transactions"), accepted_values
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with out-of-range values and events whose flags are inconsistent with their amounts."""
    sale_violations_df = checks.count_rule_violations(
        read_enriched_sales(spark, data_dir), rules.sale_rules()
    )
    return sale_violations_df.unionByName(
        checks.count_rule_violations(
            read_table(spark, data_dir, "sale_events"), rules.event_rules()
        )
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sales input's stored schema for the columns required by the extract load."""
    results = {
        name: checks.check_missing_columns(
            spark.read.parquet(table_path(data_dir, name)), rules.REQUIRED_SALE_COLUMNS
        )
        for name in (*_SALE_TABLES, "sale_events")
    }
    return union_with_source(results, "table_name")


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue at each stage from the extract to the category mart."""
    extract_df = read_table(spark, data_dir, "raw_transactions")
    enriched_df = enrich(extract_df, EXTRACT_RUN_TIME)
    staged_df = stage_sales(enriched_df)
    return reconciliation.reconcile_stages(
        extract_df, enriched_df, staged_df, sales_by_category(staged_df)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and line items that reference a missing customer, salesperson, order or product."""
    return rules.run_foreign_key_checks(
        {name: read_table(spark, data_dir, name) for name in rules.ORDER_TABLES}
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the aggregated order reports with the executive summary, showing what each report excludes."""
    return reconciliation.reconcile_reports(
        read_orders_with_salesperson(spark, data_dir)
    )


def suspected_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate sales, which inflate revenue."""
    return audits.find_duplicate_sales(read_table(spark, data_dir, "raw_transactions"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with outlier prices, which are likely data entry errors."""
    return audits.find_price_outliers(read_table(spark, data_dir, "raw_transactions"))


def event_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of streaming events missing from the audit log."""
    return audits.missing_events(read_table(spark, data_dir, "sale_events"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 sales per store to verify against receipts."""
    return audits.sample_per_store(read_table(spark, data_dir, "raw_transactions"))
