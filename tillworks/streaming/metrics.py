"""Metrics computed from live sale events. These functions work on both streaming and batch DataFrames.

Every delivery is counted regardless of lateness, so there is no watermark. State still stays small: it holds one
row per label, or per label and time window, and never one per event.

Overflowing amounts never fail a stream. An amount too large to sum in cents is excluded from the sums. Its event is
still counted as usual, and also in the `outsized` count that accompanies each sum. The sums have enough precision
for billions of the largest accepted amounts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when, window

from tillworks.functions import pricing
from tillworks.functions.money import (
    WIDE_PRECISION,
    finite_or_null,
    sum_subtotals,
    sum_or_zero,
    summable_or_null,
    to_cents,
    round_two_decimals,
    sum_cents_wide,
)
from tillworks.operators.ranking import argmax_label
from tillworks.operators.reshape import unpivot_dimensions
from tillworks.sales.enrich import with_non_finite_as_null

# Assumed cost as a fraction of net revenue, used when an event's profit is missing.
DEFAULT_COST_RATIO = 0.6

# Maximum gap between consecutive alerts in the same burst.
BURST_GAP = timedelta(minutes=5)

NO_LEADER = "N/A"
OVERFLOW_COLUMN = "outsized"
_BOARD_DIMENSIONS = ("category", "channel", "region")


def fill_in_amounts(
    events: DataFrame, cost_ratio: float = DEFAULT_COST_RATIO
) -> DataFrame:
    """Derive missing amounts and flags. Values reported by the till are preserved, even if incorrect."""
    gross = col("gross_revenue")
    net = col("net_revenue")
    discount = col("discount_pct")
    derived_columns = {
        "gross_revenue": pricing.multiply_amount(
            col("unit_price_ghs"), col("quantity")
        ),
        "net_revenue": pricing.subtract_amount(
            gross, pricing.multiply_amount(gross, discount)
        ),
        "gross_profit": pricing.subtract_amount(
            net, pricing.multiply_amount(net, cost_ratio)
        ),
        "is_high_value": pricing.is_high_value(net),
        "is_discounted": pricing.is_discounted(discount),
    }
    events = with_non_finite_as_null(events)
    for name, expr in derived_columns.items():
        events = events.withColumn(name, coalesce(name, expr))
    return events


def high_value_alerts(events: DataFrame) -> DataFrame:
    """Return events that the till flagged as high-value."""
    return events.filter("is_high_value")


def _is_overflow(amount_col: str) -> Column:
    return (
        finite_or_null(amount_col).isNotNull() & summable_or_null(amount_col).isNull()
    )


def outsized_events(events: DataFrame) -> DataFrame:
    """Return events whose net revenue or gross profit is too large to include in the totals."""
    return events.filter(_is_overflow("net_revenue") | _is_overflow("gross_profit"))


def _sum_amount(amount_col: str) -> Column:
    return sum_cents_wide(to_cents(round_two_decimals(summable_or_null(amount_col))))


def _revenue_aggregates() -> tuple[Column, Column]:
    return _sum_amount("net_revenue").alias("net_revenue"), count_if(
        _is_overflow("net_revenue")
    ).alias(OVERFLOW_COLUMN)


def running_totals(events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute counts, revenue and profit since the start of the stream, overall or per group."""
    return events.groupBy(*group_cols).agg(
        count("*").alias("total_events"),
        count_if("is_high_value").alias("high_value"),
        count_if("is_discounted").alias("discounted"),
        _sum_amount("net_revenue").alias("total_revenue"),
        _sum_amount("gross_profit").alias("total_profit"),
        count_if(_is_overflow("net_revenue") | _is_overflow("gross_profit")).alias(
            OVERFLOW_COLUMN
        ),
    )


def totals_per_label(events: DataFrame) -> DataFrame:
    """Compute running totals for each category, channel and region, including null labels."""
    measures = ["is_high_value", "is_discounted", "net_revenue", "gross_profit"]
    return running_totals(
        unpivot_dimensions(events, measures, _BOARD_DIMENSIONS),
        "dimension_name",
        "label",
    )


def revenue_per_label(events: DataFrame) -> DataFrame:
    """Compute running net revenue for each category, channel and region, including null labels."""
    grouped = unpivot_dimensions(events, ["net_revenue"], _BOARD_DIMENSIONS).groupBy(
        "dimension_name", "label"
    )
    return grouped.agg(*_revenue_aggregates())


def kpi_snapshot(label_totals: DataFrame) -> DataFrame:
    """Roll up `totals_per_label` into one KPI row. Summing over any single dimension gives the overall totals."""

    def select_for_dimension(dimension: str, column: str) -> Column:
        return when(col("dimension_name") == dimension, col(column))

    counts = (
        sum_or_zero(select_for_dimension("category", name)).alias(name)
        for name in ("total_events", "high_value", "discounted")
    )
    amounts = (
        sum_subtotals(select_for_dimension("category", name), WIDE_PRECISION).alias(
            name
        )
        for name in ("total_revenue", "total_profit")
    )
    top_labels = (
        coalesce(
            argmax_label(select_for_dimension(dimension, "label"), "total_revenue"),
            lit(NO_LEADER),
        ).alias(f"top_{dimension}")
        for dimension in _BOARD_DIMENSIONS
    )
    return label_totals.agg(
        *counts,
        *amounts,
        *top_labels,
        sum_or_zero(select_for_dimension("category", OVERFLOW_COLUMN)).alias(
            OVERFLOW_COLUMN
        ),
    )


def windowed_revenue(
    events: DataFrame, length: str = "1 hour", every: str = "15 minutes"
) -> DataFrame:
    """Compute counts and revenue per region over sliding event-time windows. Null timestamps are excluded."""
    grouped = events.groupBy(
        window("event_timestamp", length, every)["start"].alias("window_start"),
        "region",
    )
    return grouped.agg(
        count("*").alias("total_events"),
        count_if("is_high_value").alias("high_value"),
        *_revenue_aggregates(),
    )


def _interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def alert_slots(alerts: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Aggregate timestamped alerts by region, channel and tumbling window of length `gap`.

    All alerts in one window belong to the same burst. Unlike a session window, this is partially aggregated before
    the shuffle, so a high-volume region does not skew a single task.
    """
    slot = window("event_timestamp", _interval(gap))["start"]
    return alerts.groupBy("region", "channel", slot.alias("slot")).agg(
        F.min("event_timestamp").alias("first_alert_at"),
        F.max("event_timestamp").alias("last_alert_at"),
        count("*").alias("alerts"),
        *_revenue_aggregates(),
    )


def bursts(slots: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize stored `alert_slots` into bursts, merging consecutive slots whose alerts are at most `gap` apart."""
    window_spec = Window.partitionBy("region", "channel").orderBy("slot")
    is_new_burst = col("first_alert_at") - lag("last_alert_at").over(
        window_spec
    ) > F.expr(f"INTERVAL {_interval(gap)}")
    return (
        slots.withColumn("after_pause", is_new_burst)
        .withColumn("burst", count_if("after_pause").over(window_spec))
        .groupBy("region", "channel", "burst")
        .agg(
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
            sum_subtotals("net_revenue", WIDE_PRECISION).alias("net_revenue"),
            F.sum(OVERFLOW_COLUMN).alias(OVERFLOW_COLUMN),
        )
        .drop("burst")
    )
