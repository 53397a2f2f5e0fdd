"""Pricing rules for a single sale. Amounts are rounded to cents after each calculation step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tillworks.functions.money import round_cents

HIGH_VALUE_THRESHOLD = 500

# Revenue tiers in ascending order, each mapped to its exclusive lower bound on net revenue.
REVENUE_TIERS = {
    "Micro (<50)": -1,
    "Small (50-200)": 50,
    "Medium (200-500)": 200,
    "Large (500-2k)": 500,
    "Premium (2k+)": 2000,
}


def multiply_amount(amount: Column, factor: Column | float) -> Column:
    """Multiply an amount by a quantity or rate and round to cents."""
    return round_cents(amount * factor)


def subtract_amount(amount: Column, deduction: Column) -> Column:
    """Subtract a deduction from an amount and round to cents."""
    return round_cents(amount - deduction)


def profit_margin(profit: Column, net_revenue: Column) -> Column:
    """Return profit as a percentage of net revenue, or 0 if undefined."""
    return coalesce(round_cents(try_divide(profit, net_revenue) * 100), lit(0.0))


def is_high_value(
    net_revenue: Column, threshold: float = HIGH_VALUE_THRESHOLD
) -> Column:
    """Return whether net revenue is at least `threshold`, or false if it is null."""
    return coalesce(net_revenue >= threshold, lit(False))


def is_discounted(discount_rate: Column) -> Column:
    """Return whether the discount rate is positive, or false if it is null."""
    return coalesce(discount_rate > 0, lit(False))


def revenue_tier(net_revenue: Column) -> Column:
    """Return the net revenue tier, or null if below the lowest tier. Boundary values fall in the lower tier."""
    return coalesce(
        *(
            when(net_revenue > threshold, tier)
            for tier, threshold in reversed(REVENUE_TIERS.items())
        )
    )
