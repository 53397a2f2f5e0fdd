"""Enrichment that derives the fact table columns from raw point-of-sale columns. No step requires a shuffle."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from tillworks.functions import pricing
from tillworks.functions.dates import day_name, timestamp_literal
from tillworks.functions.draws import SeededRandom
from tillworks.functions.money import finite_or_null
from tillworks.functions.reuse import built_once
from tillworks.schemas import FACT_SALES

# Assumed cost range, as a fraction of net revenue, for sources that do not report cost.
ASSUMED_COST_RATIO = (0.45, 0.70)

_SATURDAY = 5


def with_assumed_cost_ratio(sales_df: DataFrame) -> DataFrame:
    """Add a deterministic `cost_ratio` based on the transaction ID, so that profit is consistent across loads."""
    return sales_df.withColumn(
        "cost_ratio",
        SeededRandom(0, "transaction_id").uniform("cost", *ASSUMED_COST_RATIO),
    )


@built_once
def _finite_values(*names: str) -> dict[str, Column]:
    return {name: finite_or_null(name) for name in names}


@built_once
def _calendar_columns() -> dict[str, Column]:
    sale_date = col("sale_timestamp").cast("date")
    return {
        "sale_date": sale_date,
        "sale_month": month(sale_date),
        "sale_quarter": quarter(sale_date),
        "sale_year": year(sale_date),
        "sale_hour": hour("sale_timestamp"),
        "day_of_week": day_name(sale_date),
        "is_weekend": coalesce(weekday(sale_date) >= _SATURDAY, lit(False)),
    }


@built_once
def _pricing_steps() -> list[dict[str, Column]]:
    gross_revenue = col("gross_revenue_ghs")
    net_revenue = col("net_revenue_ghs")
    return [
        {
            "gross_revenue_ghs": pricing.multiply_amount(
                col("unit_price_ghs"), col("quantity")
            )
        },
        {
            "discount_amount_ghs": pricing.multiply_amount(
                gross_revenue, col("discount_pct")
            )
        },
        {
            "net_revenue_ghs": pricing.subtract_amount(
                gross_revenue, col("discount_amount_ghs")
            )
        },
        {"cost_ghs": pricing.multiply_amount(net_revenue, col("cost_ratio"))},
        {"gross_profit_ghs": pricing.subtract_amount(net_revenue, col("cost_ghs"))},
        {
            "profit_margin_pct": pricing.profit_margin(
                col("gross_profit_ghs"), net_revenue
            ),
            "is_high_value": pricing.is_high_value(net_revenue),
            "is_discounted": pricing.is_discounted(col("discount_pct")),
            "revenue_tier": pricing.revenue_tier(net_revenue),
        },
    ]


def with_non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null. Spark would otherwise sort NaN above all numbers."""
    return df.withColumns(
        _finite_values(*(name for name, dtype in df.dtypes if dtype == "double"))
    )


def with_calendar(sales_df: DataFrame) -> DataFrame:
    """Add calendar columns derived from `sale_timestamp`."""
    return sales_df.withColumns(_calendar_columns())


def with_amounts(sales_df: DataFrame) -> DataFrame:
    """Add revenue, discount, cost, profit, margin, flags and tier. `discount_pct` and `cost_ratio` are fractions."""
    return reduce(
        DataFrame.withColumns, _pricing_steps(), with_non_finite_as_null(sales_df)
    )


def with_fact_columns(sales_df: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Add all derived columns, keeping the input columns.

    The run time is passed in rather than read from the clock, so that every action and retry sees the same value.
    """
    derived_df = with_calendar(with_amounts(sales_df))
    processed_at = (
        timestamp_literal(run_time) if isinstance(run_time, datetime) else run_time
    )
    return derived_df.withColumn("processed_at", processed_at)


def enrich(sales_df: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Return the 31 fact columns for every row of an extract, with amounts as doubles."""
    return with_fact_columns(sales_df, run_time).selectExpr(*FACT_SALES)
