"""Daily revenue forecast per category: weekly baseline * day-of-week share * seasonal factor.

The day-of-week shares and seasonal factor are pooled across categories, because small categories are too noisy to
estimate separately. All three components use medians, so outliers such as promotions or outages do not distort them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    median,
    pmod,
    sequence,
    when,
)

from tillworks.analytics.trends import compute_daily_revenue
from tillworks.functions.money import from_cents, sum_or_zero
from tillworks.sales.staging import filter_not_null
from tillworks.session import checkpoint_df

HORIZON_WEEKS = 4

_RECENT_WEEKS = 4
_WEEKS_PER_YEAR = 52


def _sum_net_cents_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("net_cents")))


def _compute_weekly_baseline(history: DataFrame) -> DataFrame:
    """Compute each category's baseline `week_cents`: the mean of recent weeks, excluding the highest and lowest."""
    weekly_totals = [
        _sum_net_cents_where(col("week") == -lag) for lag in range(1, _RECENT_WEEKS + 1)
    ]
    trimmed_mean = (
        sum(weekly_totals) - greatest(*weekly_totals) - least(*weekly_totals)
    ) / (_RECENT_WEEKS - 2)
    return history.groupBy("category").agg(trimmed_mean.alias("week_cents"))


def _compute_seasonal_factor(weekly: DataFrame) -> Column:
    """Estimate the ratio of upcoming to recent weekly revenue from the same weeks in all prior years.

    A few years are a small sample, so the geometric mean is shrunk towards 1 by adding one year with no change.
    """
    years_back = floor((HORIZON_WEEKS - 1 - col("week")) / _WEEKS_PER_YEAR)
    aligned_week = col("week") + years_back * _WEEKS_PER_YEAR

    def median_revenue(first_week: int, last_week: int) -> Column:
        return median(when(aligned_week.between(first_week, last_week), col("total")))

    log_ratio = log(
        median_revenue(0, HORIZON_WEEKS - 1) / median_revenue(-_RECENT_WEEKS, -1)
    )
    yearly_changes = weekly.groupBy(years_back).agg(log_ratio.alias("change"))
    return yearly_changes.agg(
        exp(sum_or_zero("change") / (count("change") + 1))
    ).scalar()


def _compute_day_factor(history: DataFrame) -> Column:
    """Compute the seasonally adjusted share of the weekly baseline for each forecast `day`."""
    daily_totals = array(
        *(_sum_net_cents_where(pmod("day", lit(7)) == day) for day in range(7))
    )
    weekly = checkpoint_df(
        history.groupBy("week").agg(
            daily_totals.alias("days"), F.sum("net_cents").alias("total")
        )
    )
    shares = weekly.agg(
        array(*(median(col("days")[day] / col("total")) for day in range(7)))
    ).scalar()
    return get(shares, col("day") % 7) * _compute_seasonal_factor(weekly)


def backtest_category_revenue(staged_sales: DataFrame) -> DataFrame:
    """Forecast the last four weeks from earlier sales and return forecast and actual daily revenue per category."""
    daily = checkpoint_df(
        compute_daily_revenue(filter_not_null(staged_sales, "category"), "category")
    )
    horizon_days = 7 * HORIZON_WEEKS
    forecast_start = daily.agg(date_sub(F.max("sale_date"), horizon_days - 1)).scalar()
    indexed_daily = daily.withColumn("day", datediff("sale_date", forecast_start))
    history = indexed_daily.filter(col("day") < 0).withColumn(
        "week", floor(col("day") / 7)
    )
    forecast_cents = col("week_cents") * _compute_day_factor(history)
    return (
        _compute_weekly_baseline(history)
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(indexed_daily, ["category", "day"], "left")
        .select(
            "category",
            date_add(forecast_start, "day").alias("sale_date"),
            from_cents(coalesce("net_cents", lit(0))).alias("actual_net_ghs"),
            coalesce(forecast_cents / 100, lit(0.0)).alias("forecast_net_ghs"),
        )
    )
