"""Linear regression of quantity sold on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from tillworks.sales.staging import with_clean_labels


def fit_discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category. Undefined statistics are null.

    Refunds, free items and out-of-range discounts are excluded.
    """
    quantity = col("quantity")
    discount = col("discount_pct")
    valid_sales = with_clean_labels(
        sales.filter((quantity > 0) & (discount >= 0) & (discount < 1))
    )
    discount_varies = F.min(discount) < F.max(discount)
    quantity_varies = F.min(quantity) < F.max(quantity)
    return valid_sales.groupBy("category").agg(
        count("*").alias("total_transactions"),
        when(discount_varies, regr_intercept(quantity, discount)).alias("intercept"),
        when(discount_varies, regr_slope(quantity, discount)).alias("slope"),
        when(discount_varies & quantity_varies, regr_r2(quantity, discount)).alias(
            "r_squared"
        ),
    )
