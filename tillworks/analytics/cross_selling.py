"""Market basket analysis. A basket is the set of distinct products in one completed order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, size

from tillworks.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tillworks.operators.centrality import compute_basket_centrality
from tillworks.orders.facts import filter_completed_items
from tillworks.session import materialize


def _get_basket_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return (basket, item) rows, deduplicated before the join so even large orders have one row per product."""
    distinct_items = items.select("order_id", "product_id").dropna().distinct()
    return materialize(
        filter_completed_items(distinct_items, orders).toDF("basket", "item")
    )


def _count_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.agg(count_distinct("basket"))


def find_product_pairs(
    orders: DataFrame, items: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that occur in at least `min_orders` baskets, with their confidence and lift."""
    basket_items = _get_basket_items(orders, items)
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    confidence = col("pair_orders") / col("orders_a")
    lift = confidence * _count_baskets(basket_items).scalar() / col("orders_b")
    return pairs.withColumns({"confidence_a_to_b": confidence, "lift": lift})


def find_product_bundles(
    orders: DataFrame,
    items: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_orders: int = 5,
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_support` (a fraction of baskets) and `min_orders`."""
    basket_items = _get_basket_items(orders, items)
    threshold = max(
        min_orders, math.ceil(_count_baskets(basket_items).first()[0] * min_support)
    )
    itemsets = find_frequent_itemsets(basket_items, threshold).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        col("baskets").alias("order_count"),
    )
    return itemsets.filter(col("set_size") > 1)


def compute_product_centrality(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph and its number of co-purchased products."""
    return compute_basket_centrality(_get_basket_items(orders, items)).toDF(
        "product_id", "partner_count", "centrality"
    )
