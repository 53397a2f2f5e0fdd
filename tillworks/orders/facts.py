"""Order and item fact tables, built from the order system's source tables.

Line amounts are computed in integer cents, so they are exact. The product and salesperson tables have no broadcast
hint: Spark broadcasts them when their measured size allows it, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, month, when, year

from tillworks.functions.dates import month_name, parse_timestamp
from tillworks.functions.money import ROW_PRECISION, raw_amount_to_cents, from_cents
from tillworks.functions.reuse import built_once
from tillworks.schemas import FACT_ITEMS, FACT_ORDERS
from tillworks.vocabulary import COMPLETED

_BASIS_POINTS = 10_000

_ITEM_AMOUNTS = {
    "gross_revenue": "gross_cents",
    "discount_amount": "discount_cents",
    "net_revenue": "net_cents",
    "gross_profit": "profit_cents",
}
_ORDER_TOTALS = {
    "total_net": "net_cents",
    "total_profit": "profit_cents",
    "total_discount": "discount_cents",
}


def _apply_basis_points(cents: Column, basis_points: Column) -> Column:
    """Apply a rate in basis points to an amount, rounding half away from zero to whole cents."""
    scaled_cents = cents * basis_points
    rounding_offset = when(scaled_cents < 0, -_BASIS_POINTS // 2).otherwise(
        _BASIS_POINTS // 2
    )
    return call_function("div", scaled_cents + rounding_offset, lit(_BASIS_POINTS))


@built_once
def _pricing_steps() -> list[dict[str, Column]]:
    gross = col("gross_cents")
    return [
        {"gross_cents": col("quantity") * raw_amount_to_cents("unit_price")},
        {"discount_points": raw_amount_to_cents("discount_pct")},
        {"discount_cents": _apply_basis_points(gross, col("discount_points"))},
        {"net_cents": gross - col("discount_cents")},
    ]


def with_line_revenue(items: DataFrame) -> DataFrame:
    """Add gross, discount and net amounts in cents from the price charged. `discount_pct` is in percentage points."""
    return reduce(DataFrame.withColumns, _pricing_steps(), items)


def with_line_profit(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add revenue, category and profit to each line. Category and profit are null for an unknown product."""
    costs = products.select(
        "product_id",
        "category",
        raw_amount_to_cents("cost_price").alias("unit_cost_cents"),
    )
    lines = with_line_revenue(items).join(costs, "product_id", "left")
    return lines.withColumn(
        "profit_cents", col("net_cents") - col("quantity") * col("unit_cost_cents")
    )


def fact_items(lines: DataFrame) -> DataFrame:
    """Build one fact row per line from `with_line_profit`, including lines with an unknown order or product."""
    amounts = {
        name: from_cents(cents_col, ROW_PRECISION)
        for name, cents_col in _ITEM_AMOUNTS.items()
    }
    return lines.withColumns(amounts).selectExpr(*FACT_ITEMS)


def with_order_calendar(orders: DataFrame) -> DataFrame:
    """Parse `order_date` and add its year and month. Invalid timestamps become null."""
    return orders.withColumn(
        "order_date", parse_timestamp(col("order_date"))
    ).withColumns(
        {
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "order_month_name": month_name(month("order_date")),
        }
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add order totals for net revenue, discount and, if `lines` has it, profit. Orders without lines get zeros.

    Lines are aggregated to one row per order before the join, so large orders do not skew it.
    """
    totals = {
        name: cents_col
        for name, cents_col in _ORDER_TOTALS.items()
        if cents_col in lines.columns
    }
    order_totals = lines.groupBy("order_id").agg(
        *(F.sum(cents_col).alias(name) for name, cents_col in totals.items())
    )
    amounts = {
        name: from_cents(coalesce(name, lit(0)), ROW_PRECISION) for name in totals
    }
    return orders.join(order_totals, "order_id", "left").withColumns(amounts)


def with_salesperson(orders: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Add `salesperson_name`, which is null for an unknown salesperson."""
    names = salespersons.select(
        "salesperson_id", col("full_name").alias("salesperson_name")
    )
    return orders.join(names, "salesperson_id", "left")


def fact_orders(
    orders: DataFrame, lines: DataFrame, salespersons: DataFrame
) -> DataFrame:
    """Build one fact row per order of any status, with date parts, salesperson and totals. `lines` must have profit."""
    orders_with_totals = with_totals(with_order_calendar(orders), lines)
    return with_salesperson(orders_with_totals, salespersons).selectExpr(*FACT_ORDERS)


def has_status(status: str) -> Column:
    """Return a predicate that matches the order status exactly, including case and whitespace."""
    return col("order_status") == status


def completed(orders: DataFrame) -> DataFrame:
    """Filter to completed orders, the only ones that count as revenue."""
    return orders.filter(has_status(COMPLETED))


def filter_completed_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter to the line items of completed orders."""
    return items.join(
        completed(orders).select("order_id"), "order_id", "left_semi"
    ).selectExpr(*items.columns)
