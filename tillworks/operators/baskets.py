"""Exact item co-occurrence counts. The input, `basket_items`, has distinct (`basket`, `item`) rows.

Baskets are never self-joined. Pairs are generated only from arrays of bounded length and are partially aggregated
before the shuffle, so the work per input row is also bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillworks.operators.reshape import union_all
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize

# Baskets with more items than this are treated as large and are never collected into a single array.
MAX_SMALL_BASKET_ITEMS = 256

# Maximum number of baskets that `find_frequent_pairs` handles by lookup instead of pair expansion.
_MAX_LOOKUP_BASKETS = 16


def _collect_sorted_items():
    return sort_array(collect_list("item")).alias("items")


def _explode_pairs(item_lists: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each sorted `items` array into pairs `a` < `b`."""
    exploded = item_lists.select(
        *keep_cols, "items", posexplode("items").alias("position", "a")
    )
    remaining_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select(*keep_cols, "a", explode(remaining_items).alias("b"))


def find_large_baskets(
    basket_items: DataFrame, size_threshold: int = MAX_SMALL_BASKET_ITEMS
) -> DataFrame:
    """Return the `basket` and `size` of baskets with more than `size_threshold` items."""
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    return materialize(sizes.filter(col("size") > size_threshold))


def count_small_basket_pairs(
    basket_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Count the small `baskets` that contain each pair `a` < `b`."""
    item_lists = (
        basket_items.join(large_baskets, "basket", "left_anti")
        .groupBy("basket")
        .agg(_collect_sorted_items())
    )
    return _explode_pairs(item_lists).groupBy("a", "b").agg(count("*").alias("baskets"))


def _count_large_basket_pairs(
    basket_items: DataFrame, large_baskets: DataFrame, tile_size: int
) -> DataFrame:
    """Count pairs in large baskets by splitting each basket into tiles and distributing the tile pairs across tasks."""
    tile, num_tiles = col("tile"), col("tiles")
    tiled = (
        basket_items.join(
            large_baskets.select(
                "basket", ceil(col("size") / tile_size).alias("tiles")
            ),
            "basket",
        )
        .groupBy("basket", num_tiles, pmod(xxhash64("item"), num_tiles).alias("tile"))
        .agg(_collect_sorted_items())
    )
    low_tiles = tiled.select(
        "basket", tile, explode(sequence(tile, num_tiles - 1)), "items"
    )
    high_tiles = tiled.select("basket", explode(sequence(lit(0), tile)), tile, "items")
    join_keys = ["basket", "low", "high"]
    return (
        low_tiles.toDF(*join_keys, "low_items")
        .join(high_tiles.toDF(*join_keys, "high_items").hint("merge"), join_keys)
        .withColumn("x", explode("low_items"))
        .withColumn("y", explode("high_items"))
        .filter((col("low") < col("high")) | (col("x") < col("y")))
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(count("*").alias("baskets"))
    )


def _add_lookup_counts(
    pairs: DataFrame, basket_items: DataFrame, basket_ids: list
) -> DataFrame:
    """Increment each pair's count for every basket in the short `basket_ids` list that contains both items."""
    baskets_by_item = (
        basket_items.filter(col("basket").isin(basket_ids))
        .groupBy("item")
        .agg(collect_list("basket"))
    )
    for item_col in ("a", "b"):
        pairs = skew_safe_join(
            pairs,
            baskets_by_item.toDF(item_col, f"holding_{item_col}"),
            [item_col],
            "left",
        )
    shared_count = coalesce(
        array_size(array_intersect("holding_a", "holding_b")), lit(0)
    )
    return pairs.select("a", "b", (col("baskets") + shared_count).alias("baskets"))


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = MAX_SMALL_BASKET_ITEMS,
) -> DataFrame:
    """Return pairs `a` < `b` in at least `min_baskets` baskets, with counts `baskets`, `baskets_a` and `baskets_b`.

    A frequent pair must occur in a basket outside the `min_baskets - 1` largest. Those baskets need no pair
    expansion, regardless of size: candidate pairs from the other baskets are looked up in them instead.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = materialize(item_counts.filter(col("baskets") >= min_baskets))
    basket_items = basket_items.join(frequent_items, "item", "left_semi")
    large_baskets = find_large_baskets(basket_items, size_threshold)
    pairs = count_small_basket_pairs(basket_items, large_baskets)
    if not large_baskets.isEmpty():
        num_lookups = min(min_baskets - 1, _MAX_LOOKUP_BASKETS)
        lookup_ids = [
            row.basket
            for row in large_baskets.orderBy(desc("size"), "basket").take(num_lookups)
        ]
        tiled_pairs = _count_large_basket_pairs(
            basket_items,
            large_baskets.filter(~col("basket").isin(lookup_ids)),
            size_threshold,
        )
        candidates = (
            pairs.unionByName(tiled_pairs)
            .groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
        )
        pairs = _add_lookup_counts(candidates, basket_items, lookup_ids)
    return (
        pairs.filter(col("baskets") >= min_baskets)
        .join(frequent_items.toDF("a", "baskets_a"), "a")
        .join(frequent_items.toDF("b", "baskets_b"), "b")
        .select("a", "b", "baskets", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every sorted `itemset` found in at least `min_baskets` baskets, with its support count (`baskets`).

    Itemsets grow one item at a time, as in Apriori: a basket generates a candidate only if it contains two frequent
    itemsets that differ in their last item. Collected arrays hold only frequent items, of which there are at most
    (input rows) / `min_baskets`, so the threshold should scale with the number of baskets. MLlib's FP-growth is not
    used, because a single large basket makes its tree too deep to serialise.
    """
    item_type = basket_items.schema["item"].dataType.simpleString()
    candidates = basket_items.withColumn("stem", array().cast(f"array<{item_type}>"))
    levels = []
    while True:
        counts = candidates.groupBy("stem", "item").agg(count("*").alias("baskets"))
        frequent = materialize(counts.filter(col("baskets") >= min_baskets))
        levels.append(
            frequent.select(
                array_append("stem", col("item")).alias("itemset"), "baskets"
            )
        )
        if frequent.groupBy("stem").count().filter("count > 1").isEmpty():
            return union_all(levels)
        items_by_prefix = (
            candidates.join(frequent, ["stem", "item"], "left_semi")
            .groupBy("basket", "stem")
            .agg(_collect_sorted_items())
        )
        extensions = _explode_pairs(
            materialize(items_by_prefix.filter(size("items") > 1)), "basket", "stem"
        )
        candidates = extensions.select(
            "basket",
            array_append("stem", col("a")).alias("stem"),
            col("b").alias("item"),
        )
