"""Customer demographics and stock cover reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lit, when

from tillworks.functions.money import from_cents, sum_or_zero, to_cents
from tillworks.functions.text import clean_id
from tillworks.orders.facts import completed, with_order_calendar

VALID_AGE_RANGE = (18, 120)
AGE_BAND_YEARS = 10


def customer_demographics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, completed orders and revenue by gender and age band. `orders` must have totals."""
    orders_by_customer = completed(orders).groupBy("customer_id")
    buyers = orders_by_customer.agg(
        count("*").alias("orders"), F.sum(to_cents("total_net")).alias("net_cents")
    )
    age = col("age")
    age_band = when(age.between(*VALID_AGE_RANGE), age - age % AGE_BAND_YEARS)
    return (
        customers.join(buyers, "customer_id", "left")
        .groupBy(expr(clean_id("gender")).alias("gender"), age_band.alias("age_band"))
        .agg(
            count("*").alias("customer_count"),
            count("orders").alias("buyer_count"),
            sum_or_zero("orders").alias("order_count"),
            from_cents(sum_or_zero("net_cents")).alias("net_revenue"),
        )
    )


def stock_cover(
    products: DataFrame, orders: DataFrame, items: DataFrame, days: int = 90
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the `days` up to the last completed order."""
    order_dates = with_order_calendar(completed(orders)).select(
        "order_id", col("order_date").cast("date").alias("order_day")
    )
    last_order_date = order_dates.agg(F.max("order_day")).scalar()
    flagged_orders = order_dates.withColumn(
        "is_recent", datediff(last_order_date, "order_day") < days
    )
    product_sales = (
        items.join(flagged_orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(when(col("is_recent"), col("quantity"))).alias("units"),
            F.max("order_day").alias("last_sold_date"),
        )
    )
    on_hand = when(col("stock_qty") < 0, 0).otherwise(col("stock_qty"))
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        "stock_qty",
        coalesce("units", lit(0)).alias(f"units_{days}d"),
        "last_sold_date",
        when(col("units") > 0, on_hand * float(days) / col("units")).alias(
            "days_of_cover"
        ),
    )
