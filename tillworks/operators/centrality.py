"""Weighted PageRank on the item co-occurrence graph, where edge weight is the number of baskets with both items.

A large basket is not expanded into pairs. It is modelled as a hub: an auxiliary node that holds the mean of its
members' values. This requires two links per member and gives exactly the same scores.

An item node's value is its score divided by its total weight. The weights are symmetric, so the iteration matrix
has real eigenvalues and Chebyshev acceleration applies (Golub and Varga, 1961). This takes about a quarter of
the iterations that the power method can require.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillworks.functions.bits import bit_mask, word_index
from tillworks.operators.baskets import (
    MAX_SMALL_BASKET_ITEMS,
    count_small_basket_pairs,
    find_large_baskets,
)
from tillworks.operators.reshape import union_all
from tillworks.operators.skew import skew_safe_join
from tillworks.session import cached, checkpoint_df, materialize, get_shuffle_partitions

# Broadcast the node values for graphs up to this size, which avoids all shuffles within an iteration.
MAX_BROADCAST_NODES = 1_000_000

_MEMBERS_PER_TILE = 4096
_LINKS_PER_TASK = 100_000
_CHECKPOINT_INTERVAL = 6
_MAX_ITERATIONS = 1200


def _get_hub_memberships(hub_edges: DataFrame) -> DataFrame:
    """Return each hub member with its largest `hub` and a representative (`delegate`) of items with the same hubs."""
    hub_set_fingerprint = struct(
        count("*"), *(bit_xor(xxhash64(lit(seed), "hub")) for seed in range(2))
    )
    items = hub_edges.groupBy("item").agg(
        max_by("hub", struct("size", "hub")).alias("hub"),
        F.sum(col("size") - 1).alias("weight"),
        count("*").alias("hubs"),
        F.max(col("size") - 1).alias("partners"),
        hub_set_fingerprint.alias("hub_set"),
    )
    representatives = items.groupBy("hub_set").agg(F.min("item").alias("delegate"))
    return materialize(
        skew_safe_join(items, representatives, ["hub_set"]).drop("hub_set")
    )


def _clear_bits(bits: Column, mask_col: str) -> Column:
    return bits.bitwiseAND(bitwise_not(coalesce(mask_col, lit(0))))


def _compute_item_stats(edges: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Compute each connected item's total `weight`, number of `hubs` and distinct neighbour count (`partners`).

    Neighbours in an item's largest hub are counted from that hub's size. Those in its other hubs are unioned as
    bitmaps, tile by tile and only once per representative. Neighbours from small baskets count only if in neither set.
    """
    memberships = _get_hub_memberships(hub_edges)
    num_tiles = ceil(col("size") / _MEMBERS_PER_TILE)
    tiled = hub_edges.withColumn("word", word_index("item")).withColumn(
        "tile", pmod(F.hash("word"), num_tiles)
    )
    hub_bitmaps = materialize(
        tiled.groupBy("hub", "word", "tile").agg(
            bit_or(bit_mask("item")).alias("in_hub")
        )
    )
    bitmap_lookup = hub_bitmaps.drop("tile")
    representatives = memberships.filter("item = delegate").select("item", "hub")
    other_hub_bitmaps = materialize(
        hub_edges.join(representatives.toDF("item", "widest"), "item")
        .filter("hub != widest")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .join(hub_bitmaps, ["hub", "tile"])
        .groupBy(col("item").alias("delegate"), col("widest").alias("hub"), "word")
        .agg(bit_or("in_hub").alias("bits"))
        .join(bitmap_lookup, ["hub", "word"], "left")
        .select(
            "delegate",
            "word",
            _clear_bits(col("bits"), "in_hub").alias("in_other_hubs"),
        )
    )
    extra_neighbour_counts = other_hub_bitmaps.groupBy("delegate").agg(
        F.sum(bit_count("in_other_hubs")).alias("further")
    )
    hub_stats = skew_safe_join(
        memberships, extra_neighbour_counts, ["delegate"], "left"
    ).select(
        "item",
        "weight",
        "hubs",
        (col("partners") + coalesce("further", lit(0))).alias("partners"),
    )
    uncounted_bits = _clear_bits(_clear_bits(col("bits"), "in_hub"), "in_other_hubs")
    edge_stats = (
        edges.groupBy("item", word_index("partner").alias("word"))
        .agg(
            bit_or(bit_mask("partner")).alias("bits"), F.sum("baskets").alias("weight")
        )
        .join(memberships.select("item", "hub", "delegate"), "item", "left")
        .join(bitmap_lookup, ["hub", "word"], "left")
        .join(other_hub_bitmaps, ["delegate", "word"], "left")
        .select(
            "item",
            "weight",
            lit(0).alias("hubs"),
            bit_count(uncounted_bits).alias("partners"),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("weight", "hubs", "partners"))
    return edge_stats.unionByName(hub_stats).groupBy("item").agg(*totals)


def _links(
    edges: DataFrame, hub_edges: DataFrame, items: DataFrame, damping: float
) -> DataFrame:
    """Build the terms of the linear system `target = base + sum(factor * node)`. Only self-loops have a `base`."""
    scale = col("scale")
    size = col("size")
    null_base = lit(None).cast("double")
    targets = items.select("item", "node", 1 / (col("weight") + damping * col("hubs")))
    targets = targets.toDF("item", "target", "scale")
    indexed_edges = edges.join(targets, "item").join(
        items.select(col("item").alias("partner"), "node"), "partner"
    )
    indexed_hub_edges = hub_edges.join(targets, "item")
    links = [
        indexed_edges.select(
            "node", "target", damping * scale * col("baskets"), null_base
        ),
        indexed_hub_edges.select("hub", "target", damping * scale * size, null_base),
        indexed_hub_edges.select("target", "hub", 1 / size, null_base),
        targets.select("target", "target", lit(0.0), (1 - damping) * scale),
        hub_edges.select("hub").distinct().select("hub", "hub", lit(0.0), lit(0.0)),
    ]
    return union_all(link.toDF("node", "target", "factor", "base") for link in links)


def _run_iteration(
    state: DataFrame, links: DataFrame, spectral_radius: float
) -> DataFrame:
    """Run one Chebyshev iteration. Self-loops carry each node's previous values, so `state` is read only once."""
    history = (
        expr(f"max(nvl2(base, {name}, NULL)) AS {name}")
        for name in ("value", "before", "boost")
    )
    sums = (
        links.join(state, "node")
        .groupBy("target")
        .agg(expr("max(base) + sum(factor * value) AS plain"), *history)
    )
    return sums.selectExpr(
        "target AS node",
        "nvl2(before, before + boost * (plain - before), plain) AS value",
        "value AS before",
        f"1 / (1 - {spectral_radius**2 / 4!r}D * boost) AS boost",
    )


def _solve(
    links: DataFrame, spectral_radius: float, tolerance: float, broadcast_nodes: int
) -> DataFrame:
    """Iterate until convergence and return the `value` of every `node`."""
    nodes = links.filter("base IS NOT NULL")
    state = nodes.selectExpr(
        "node", "base AS value", "double(NULL) AS before", "2D AS boost"
    )
    should_broadcast = state.count() <= broadcast_nodes
    for _ in range(_MAX_ITERATIONS // _CHECKPOINT_INTERVAL):
        for _ in range(_CHECKPOINT_INTERVAL):
            state = _run_iteration(
                broadcast(state) if should_broadcast else state, links, spectral_radius
            )
        state = checkpoint_df(state)
        if not state.filter(
            F.abs(col("value") - col("before")) > tolerance * col("value")
        ).count():
            return state
    raise ArithmeticError(f"The scores did not settle within {_MAX_ITERATIONS} steps")


def compute_basket_centrality(
    basket_items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    narrow_items: int = MAX_SMALL_BASKET_ITEMS,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute the neighbour count (`partners`) and `centrality` of each connected `item`. Centralities sum to 1.

    `basket_items` must have distinct (`basket`, `item`) rows with an integer `item`. Iteration stops when no value
    changes by more than the relative `tolerance`.
    """
    large_baskets = find_large_baskets(basket_items, narrow_items)
    bidirectional_expr = "inline(array(struct(a AS item, b AS partner), struct(b AS item, a AS partner)))"
    edges = materialize(
        count_small_basket_pairs(basket_items, large_baskets).selectExpr(
            bidirectional_expr, "baskets"
        )
    )
    hubs = materialize(
        large_baskets.withColumn("hub", -1 - monotonically_increasing_id())
    )
    hub_edges = materialize(basket_items.join(hubs, "basket"))
    items = materialize(
        _compute_item_stats(edges, hub_edges).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    # A path through a hub applies damping once per two iterations and feeds part of a member's value back to it.
    hub_spectral_radius = math.sqrt(
        damping * (narrow_items + 1) / (narrow_items + damping)
    )
    num_partitions = min(
        get_shuffle_partitions(basket_items.sparkSession),
        1 + (edges.count() + 2 * hub_edges.count()) // _LINKS_PER_TASK,
    )
    with cached(
        _links(edges, hub_edges, items, damping).repartition(num_partitions, "target")
    ) as links:
        values = _solve(
            links,
            damping if hubs.isEmpty() else hub_spectral_radius,
            tolerance,
            broadcast_nodes,
        )
    scored = items.join(values, "node").withColumn(
        "score", col("value") * col("weight")
    )
    centrality = col("score") / scored.agg(F.sum("score")).scalar()
    return scored.select("item", "partners", centrality.alias("centrality"))
