"""Change history of sales across loads.

A sale has at most one version per load, so window partition size is bounded by the number of loads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    unix_date,
)

from tillworks.functions import pricing
from tillworks.functions.dates import nightly_run_time
from tillworks.functions.money import ROW_PRECISION, from_cents, to_cents
from tillworks.operators.reshape import union_all
from tillworks.sales.enrich import enrich
from tillworks.sales.screening import KEY, filter_accepted, validate_delivery_keys

_EXTRACT_LOAD_ORDER = -(2**31)


def build_sale_versions(
    extract_df: DataFrame, extract_date: date, deliveries_df: DataFrame
) -> DataFrame:
    """Return each sale's amounts from the extract and every delivery containing it, versioned by `load_order`."""
    loads = [
        (enrich(extract_df, nightly_run_time(extract_date)), lit(_EXTRACT_LOAD_ORDER)),
        (
            filter_accepted(validate_delivery_keys(deliveries_df)),
            unix_date("batch_date"),
        ),
    ]
    return union_all(
        sales_df.select(
            KEY,
            load_order.alias("load_order"),
            col("processed_at").cast("date").alias("loaded_on"),
            to_cents("net_revenue_ghs").alias("net_cents"),
            to_cents("gross_profit_ghs").alias("profit_cents"),
        )
        for sales_df, load_order in loads
    )


def find_stale_sales(versions_df: DataFrame) -> DataFrame:
    """Return sales whose stored profit, flag or tier may be stale because their net revenue was corrected."""
    first_and_latest_df = versions_df.groupBy(KEY).agg(
        from_cents(min_by("net_cents", "load_order"), ROW_PRECISION).alias(
            "first_net_ghs"
        ),
        from_cents(max_by("net_cents", "load_order"), ROW_PRECISION).alias(
            "current_net_ghs"
        ),
        from_cents(min_by("profit_cents", "load_order"), ROW_PRECISION).alias(
            "stored_profit_ghs"
        ),
        from_cents(max_by("profit_cents", "load_order"), ROW_PRECISION).alias(
            "correct_profit_ghs"
        ),
    )
    first_net = col("first_net_ghs")
    current_net = col("current_net_ghs")
    return first_and_latest_df.filter(~first_net.eqNullSafe(current_net)).withColumns(
        {
            "flag_is_stale": pricing.is_high_value(first_net)
            != pricing.is_high_value(current_net),
            "tier_is_stale": ~pricing.revenue_tier(first_net).eqNullSafe(
                pricing.revenue_tier(current_net)
            ),
        }
    )


def build_net_revenue_history(versions_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of net revenue per sale. Each value is valid from its load until the next change."""
    version_window = Window.partitionBy(KEY).orderBy("load_order")
    is_first = row_number().over(version_window) == 1
    has_changed = ~col("net_cents").eqNullSafe(lag("net_cents").over(version_window))
    return (
        versions_df.withColumn("opens_period", is_first | has_changed)
        .filter("opens_period")
        .select(
            KEY,
            row_number().over(version_window).alias("version_number"),
            from_cents("net_cents", ROW_PRECISION).alias("net_revenue_ghs"),
            col("loaded_on").alias("valid_from"),
            lead("loaded_on").over(version_window).alias("valid_to"),
        )
    )
