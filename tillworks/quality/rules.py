"""Data quality rules for sales, streaming events, the staging model and the order tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillworks.functions.money import finite_or_null
from tillworks.functions.pricing import HIGH_VALUE_THRESHOLD
from tillworks.operators.reshape import union_all, union_with_source
from tillworks.quality import checks

# Columns required to price and report a sale.
REQUIRED_SALE_COLUMNS = (
    "transaction_id",
    "sale_timestamp",
    "customer_id",
    "product_id",
    "category",
    "region",
    "channel",
    "payment_method",
    "unit_price_ghs",
    "quantity",
    "discount_pct",
)

UNIQUE_KEYS = {
    "raw_transactions": ["transaction_id"],
    "transaction_batches": ["batch_date", "transaction_id"],
    "sale_events": ["event_id"],
    "customers": ["email"],
    "order_items": ["order_id", "product_id"],
}

# Foreign keys of the order tables, as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "salesperson_id", "salespersons"),
    ("order_items", "order_id", "sales_orders"),
    ("order_items", "product_id", "products"),
)
ORDER_TABLES = ("customers", "products", "salespersons", "sales_orders", "order_items")


def sale_rules() -> dict[str, Column]:
    """Return the range validation rules for enriched sales."""
    net_revenue = col("net_revenue_ghs")
    discount = col("discount_pct")
    return {
        "price_positive": col("unit_price_ghs") > 0,
        "quantity_positive": col("quantity") > 0,
        "discount_in_range": discount.between(0, 1),
        "net_positive": net_revenue > 0,
        "margin_in_range": col("profit_margin_pct").between(0, 100),
        "net_below_gross": checks.conditional_rule(
            discount > 0, net_revenue < col("gross_revenue_ghs")
        ),
    }


def event_rules() -> dict[str, Column]:
    """Return rules checking that a streaming event's non-null flags are consistent with its amounts."""

    def build_flag_rule(flag_column: str, expected: Column) -> Column:
        return checks.conditional_rule(
            col(flag_column).isNotNull(), col(flag_column) == expected
        )

    return {
        "high_value_flag": build_flag_rule(
            "is_high_value", finite_or_null("net_revenue") >= HIGH_VALUE_THRESHOLD
        ),
        "discounted_flag": build_flag_rule(
            "is_discounted", finite_or_null("discount_pct") > 0
        ),
    }


def run_staging_checks(staged_df: DataFrame) -> DataFrame:
    """Run the four staging model checks and return a violation count and `passed` flag for each."""
    unique_check_df = checks.count_duplicate_keys(
        staged_df, ["transaction_id"]
    ).withColumn("column_name", lit("transaction_id"))
    not_null_check_df = checks.count_nulls(
        staged_df, ["transaction_id", "net_revenue_ghs", "category"]
    )
    check_dfs = {"unique": unique_check_df, "not_null": not_null_check_df}
    results = {
        name: df.select("column_name", "violations") for name, df in check_dfs.items()
    }
    return union_with_source(results, "check_name").withColumn(
        "passed", col("violations") == 0
    )


def run_foreign_key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows for each foreign key, given the order tables keyed by name."""
    return union_all(
        checks.count_orphans(tables[child], tables[parent], key).select(
            lit(child).alias("table_name"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )
