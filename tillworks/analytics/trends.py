"""Revenue time series, computed from staged sales.

Sales are pre-aggregated by day or month, so each window partition has at most one row per calendar date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
    year,
)

from tillworks.functions.dates import month_index
from tillworks.functions.money import exact_ratio, from_cents, to_cents
from tillworks.sales.staging import filter_not_null, with_month_start
from tillworks.session import checkpoint_df


def compute_daily_revenue(staged_sales: DataFrame, group_col: str) -> DataFrame:
    """Sum net revenue as `net_cents` by `group_col` and `sale_date`. Dates without sales are omitted."""
    grouped_sales = filter_not_null(staged_sales, "sale_date").groupBy(
        group_col, "sale_date"
    )
    return grouped_sales.agg(F.sum(to_cents("net_revenue_ghs")).alias("net_cents"))


def _fill_missing_dates(
    daily_revenue: DataFrame, group_col: str, end_date: Column
) -> DataFrame:
    """Zero-fill dates without sales, from each group's first date through `end_date`."""
    day_before_next_sale = date_sub(
        lead("sale_date").over(Window.partitionBy(group_col).orderBy("sale_date")), 1
    )
    date_ranges = daily_revenue.withColumn(
        "until", coalesce(day_before_next_sale, end_date)
    )
    all_dates = date_ranges.select(
        group_col,
        posexplode(sequence("sale_date", "until")).alias("idle", "sale_date"),
        "net_cents",
    )
    return all_dates.withColumn(
        "net_cents", when(col("idle") == 0, col("net_cents")).otherwise(0)
    ).drop("idle")


def compute_monthly_revenue_trend(staged_sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    grouped_sales = with_month_start(
        filter_not_null(staged_sales, "sale_date")
    ).groupBy("category", "sale_month_start")
    category_window = Window.partitionBy("category").orderBy(
        month_index("sale_month_start")
    )
    ytd_window = Window.partitionBy("category", year("sale_month_start")).orderBy(
        "sale_month_start"
    )

    def compute_growth(lag_months: int) -> Column:
        return (
            col("net_cents")
            / F.max("net_cents").over(
                category_window.rangeBetween(-lag_months, -lag_months)
            )
            - 1
        )

    return grouped_sales.agg(
        F.sum(to_cents("net_revenue_ghs")).alias("net_cents")
    ).select(
        "category",
        "sale_month_start",
        from_cents("net_cents").alias("net_revenue_ghs"),
        from_cents(F.sum("net_cents").over(ytd_window)).alias("year_to_date_ghs"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def compute_rolling_store_revenue(
    staged_sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each store's daily revenue from its first to last sale, with rolling totals over `window_sizes` days."""
    daily_revenue = _fill_missing_dates(
        compute_daily_revenue(filter_not_null(staged_sales, "store_id"), "store_id"),
        "store_id",
        col("sale_date"),
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    rolling_totals = (
        from_cents(
            F.sum("net_cents").over(store_window.rowsBetween(1 - days, 0))
        ).alias(f"net_{days}d_ghs")
        for days in window_sizes
    )
    return daily_revenue.select(
        "store_id",
        "sale_date",
        from_cents("net_cents").alias("net_revenue_ghs"),
        *rolling_totals,
    )


def detect_daily_revenue_anomalies(
    staged_sales: DataFrame, baseline_weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Return the days when a region's revenue is above `baseline * factor` or below `baseline / factor`.

    The baseline is the mean revenue on the same weekday over the previous `baseline_weeks` weeks. Each region is
    zero-filled through the latest date across all regions, so a region that has stopped reporting is detected.
    """
    daily_revenue = checkpoint_df(
        compute_daily_revenue(filter_not_null(staged_sales, "region"), "region")
    )
    with_end_date = daily_revenue.withColumn(
        "last_day", daily_revenue.agg(F.max("sale_date")).scalar()
    )
    region_window = Window.partitionBy("region").orderBy("sale_date")
    same_weekday_sum = sum(
        lag("net_cents", 7 * week).over(region_window)
        for week in range(1, baseline_weeks + 1)
    )
    baseline_total = col("usual_cents")
    scaled_actual = col("net_cents") * baseline_weeks
    direction = when(scaled_actual > baseline_total * factor, "spike").when(
        scaled_actual * factor < baseline_total, "drop"
    )
    return (
        _fill_missing_dates(with_end_date, "region", col("last_day"))
        .withColumn("usual_cents", same_weekday_sum)
        .filter((baseline_total > 0) & direction.isNotNull())
        .select(
            "region",
            "sale_date",
            from_cents("net_cents").alias("net_revenue_ghs"),
            exact_ratio(from_cents(baseline_total), lit(baseline_weeks), scale=4)
            .cast("decimal(20,4)")
            .alias("baseline_ghs"),
            direction.alias("direction"),
        )
    )
