"""Staging model of cleaned, valid sales used by all marts and analyses.

Accepts fact rows in storage types or newly enriched rows. Amounts are left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworks.functions.dates import month_start
from tillworks.functions.text import clean_id, clean_label
from tillworks.schemas import FACT_SALES
from tillworks.vocabulary import SALE_LABELS

ID_COLUMNS = ("customer_id", "product_id", "salesperson_id", "store_id")
LABEL_COLUMNS = ("product_name", "category", "region", "channel", "payment_method")

# Time-of-day buckets with inclusive hour ranges. All other hours map to NIGHT.
DAY_PARTS = {
    "Morning (6-12)": (6, 11),
    "Afternoon (12-17)": (12, 16),
    "Evening (17-21)": (17, 20),
}
NIGHT = "Night (21+)"

_IS_VALID = "transaction_id IS NOT NULL AND net_revenue_ghs > 0"
_CLEAN_IDS = {name: clean_id(name) for name in ID_COLUMNS}
_CLEAN_LABELS = {
    name: clean_label(name, SALE_LABELS.get(name, ())) for name in LABEL_COLUMNS
}


def filter_valid_sales(fact_df: DataFrame) -> DataFrame:
    """Keep sales with a non-null transaction ID and positive net revenue, excluding refunds and giveaways."""
    return fact_df.filter(_IS_VALID)


def with_clean_ids(sales_df: DataFrame) -> DataFrame:
    """Trim and uppercase manually entered IDs. The transaction ID is the primary key and is left unchanged."""
    return sales_df.withColumns(
        {name: expr(sql_expr) for name, sql_expr in _CLEAN_IDS.items()}
    )


def with_clean_labels(sales_df: DataFrame) -> DataFrame:
    """Trim and title-case the labels."""
    return sales_df.withColumns(
        {name: expr(sql_expr) for name, sql_expr in _CLEAN_LABELS.items()}
    )


def _staged_columns(fact_columns: Iterable[str]) -> list[str]:
    """Build the staging select expressions. Sales without a timestamp default to Q4 and the night bucket."""
    overrides = {
        name: f"{sql_expr} AS {name}"
        for name, sql_expr in (_CLEAN_IDS | _CLEAN_LABELS).items()
    }
    overrides["sale_timestamp"] = "sale_timestamp AS transaction_timestamp"
    cases = (
        f"WHEN sale_hour BETWEEN {start} AND {end} THEN '{label}'"
        for label, (start, end) in DAY_PARTS.items()
    )
    return [
        *(overrides.get(name, f"`{name}`") for name in fact_columns),
        "'Q' || coalesce(sale_quarter, 4) AS quarter_label",
        f"CASE {' '.join(cases)} ELSE '{NIGHT}' END AS time_of_day",
    ]


def clean_valid_sales(valid_df: DataFrame) -> DataFrame:
    """Build the 33 staging columns from fact rows already filtered to valid sales."""
    return valid_df.selectExpr(*_staged_columns(valid_df.columns))


def stage_sales(fact_df: DataFrame) -> DataFrame:
    """Filter and clean fact rows to build the staging model."""
    return clean_valid_sales(filter_valid_sales(fact_df))


def build_staging_sql(fact_table: str) -> str:
    """Build the SQL equivalent of `stage_sales` for a view over `fact_table`."""
    return f"SELECT {', '.join(_staged_columns(FACT_SALES))} FROM {fact_table} WHERE {_IS_VALID}"


def with_month_start(staged_df: DataFrame) -> DataFrame:
    """Add `sale_month_start`, the first day of the sale's month."""
    return staged_df.withColumn("sale_month_start", month_start("sale_date"))


def filter_not_null(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return staged_df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
