"""Test the generic operators against brute-force results, lowering thresholds so small inputs hit the skew paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)
from tillworks.analytics.queries import product_copurchase_rank
from tillworks.operators import upsert
from tillworks.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tillworks.operators.centrality import compute_basket_centrality
from tillworks.operators.components import connected_components
from tillworks.operators.running import exact_quantiles, running
from tillworks.operators.sequences import find_sequence_gaps
from tillworks.operators.skew import skew_safe_join
from tillworks.session import temporary_settings


@pytest.mark.parametrize("small_group_rows", [5, 1000])
def test_running_totals(spark, small_group_rows):
    rng = random.Random(1)
    groups = ["hot", "warm"] * 200 + [f"g{rng.randint(0, 40)}" for _ in range(400)]
    rows = [
        (group, rng.randint(0, 3), row_id, rng.randint(-9, 9))
        for row_id, group in enumerate(groups)
    ]
    expected, totals, previous_ids = [], Counter(), {}
    for group, time, row_id, amount in sorted(rows):
        totals[group] += amount
        expected.append(
            (group, time, row_id, amount, totals[group], previous_ids.get(group))
        )
        previous_ids[group] = row_id
    df = create_df(spark, "g string, t int, n int, x int", rows)
    assert (
        collect_sorted_rows(
            running(
                df, "g", ["t", "n"], {"total": "x"}, {"before": "n"}, small_group_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("small_group_rows", [5, 1000])
def test_exact_quantiles(spark, small_group_rows):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randint(0, 60) for _ in range(size))
        for size in (1, 2, 5, 6, 300)
    }
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(1)]
    df = create_df(
        spark,
        "g int, x int",
        [(size, value) for size, values in groups.items() for value in values],
    )
    expected = [
        (size, size, [values[math.ceil(q * size) - 1] for q in probabilities])
        for size, values in groups.items()
    ]
    assert (
        collect_sorted_rows(
            exact_quantiles(df, "g", "x", probabilities, small_group_rows)
        )
        == expected
    )


@pytest.mark.parametrize("small_group_rows", [5, 1000])
def test_sequence_gaps(spark, small_group_rows):
    numbers = [
        -130,
        -65,
        -64,
        -1,
        *range(1, 63),
        *range(64, 256),
        *range(257, 320),
        *range(448, 500),
        10**18,
    ]
    numbers += random.Random(3).choices(range(600, 900), k=300)
    expected = [
        (low + 1, high - 1)
        for low, high in pairwise(sorted(set(numbers)))
        if high - low > 1
    ]
    assert (
        collect_sorted_rows(
            find_sequence_gaps(
                create_df(spark, "number bigint", zip(numbers)), small_group_rows
            )
        )
        == expected
    )


def test_connected_components_on_long_chain_star_and_ring(spark):
    components = [
        range(-3000, 200),
        range(1000, 1100),
        range(2000, 2005),
        range(3000, 3002),
    ]
    chain = list(pairwise(components[0]))
    star = [(1050, leaf) for leaf in components[1]]
    ring = [*pairwise(components[2]), (2004, 2000)]
    edges_df = create_df(
        spark, "a bigint, b bigint", chain + star + ring + [(3001, 3000)] * 2
    )
    expected = [
        (node, component[0], len(component))
        for component in components
        for node in component
    ]
    assert (
        collect_sorted_rows(connected_components(edges_df), "node", "smallest", "size")
        == expected
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    items = [*range(-3, 25), 64, 10**15]
    sizes = [1, 2, 2, 3, 4] * 20 + [9, 12, 14, 20, 30]
    disconnected_baskets = [
        [100, 101],
        [200],
        [300, 301],
        [301, 302],
        list(range(400, 408)),
    ]
    return (
        [sorted(rng.sample(items, size)) for size in sizes]
        + disconnected_baskets
        + [[1, 2, 3, 4, 5]] * 6
    )


@pytest.fixture(scope="module")
def members(spark, baskets):
    return create_df(
        spark,
        "basket int, item bigint",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )


@pytest.mark.parametrize(("min_baskets", "narrow_items"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs(baskets, members, min_baskets, narrow_items):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
    assert (
        collect_sorted_rows(find_frequent_pairs(members, min_baskets, narrow_items))
        == expected
    )


@pytest.fixture(scope="module")
def with_a_giant(spark):
    """Return one 60,000-item basket (1.8 billion pairs) plus two small baskets for each of 30,000 of those pairs."""
    large_basket_df = spark.range(60_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = spark.range(120_000).select(
        floor(col("id") / 2).alias("basket"), (col("id") % 60_000).alias("item")
    )
    return large_basket_df.union(small_baskets_df)


def test_frequent_pairs_include_large_basket_without_pair_explosion(with_a_giant):
    assert collect_sorted_rows(
        find_frequent_pairs(with_a_giant, 3).groupBy("baskets").count()
    ) == [(3, 30_000)]


def test_centrality_includes_large_basket_without_pair_explosion(with_a_giant):
    grouped_scores = compute_basket_centrality(with_a_giant).groupBy(
        "partners", F.round(col("centrality") * 60_000, 6)
    )
    assert collect_sorted_rows(grouped_scores.count()) == [(59_999, 1, 60_000)]


def test_frequent_itemsets(baskets, members):
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 6
    )
    assert max(len(itemset) for itemset, _ in expected) == 5
    assert collect_sorted_rows(find_frequent_itemsets(members, 6)) == expected


def assert_solves_pagerank(result, baskets):
    weights = defaultdict(Counter)
    for a, b in (pair for basket in baskets for pair in combinations(basket, 2)):
        weights[a][b] += 1
        weights[b][a] += 1
    items = sorted(weights)
    transition_matrix = np.array(
        [[weights[src][dst] for src in items] for dst in items]
    ) / [weights[src].total() for src in items]
    scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transition_matrix,
        np.full(len(items), 0.15 / len(items)),
    )
    assert [row[:2] for row in result] == [(item, len(weights[item])) for item in items]
    assert [row[2] for row in result] == pytest.approx(scores, rel=1e-7)


@pytest.mark.parametrize(
    "limits",
    [{}, {"narrow_items": 4}, {"broadcast_nodes": 0}],
    ids=["pairs", "hubs", "shuffled"],
)
def test_centrality_solves_pagerank_equations(baskets, members, limits):
    assert_solves_pagerank(
        collect_sorted_rows(compute_basket_centrality(members, **limits)), baskets
    )


def test_product_copurchase_rank_solves_pagerank_equations(spark, data_root):
    baskets = connect_duckdb(data_root / "sf0.001").sql(
        """
        SELECT list(DISTINCT product_id) FROM order_items JOIN sales_orders USING (order_id)
        WHERE order_status = 'Completed' AND product_id IS NOT NULL GROUP BY order_id"""
    )
    ranking_df = product_copurchase_rank(spark, str(data_root / "sf0.001"))
    assert_solves_pagerank(
        collect_sorted_rows(ranking_df), [basket for (basket,) in baskets.fetchall()]
    )


def test_overlapping_large_baskets_with_sparse_ids_avoid_join_explosion(spark):
    """The baskets share 40,000 items; joining each item to every item of the other basket would yield 2.4 billion rows."""
    first_df = spark.range(60_000).selectExpr("1 AS basket", "id * 1000 AS item")
    second_df = spark.range(20_000, 80_000).selectExpr(
        "2 AS basket", "id * 1000 AS item"
    )
    degree_counts_df = (
        compute_basket_centrality(first_df.union(second_df), tolerance=0.1)
        .groupBy("partners")
        .count()
    )
    assert collect_sorted_rows(degree_counts_df) == [(59_999, 40_000), (79_999, 40_000)]


def test_merge_loads_and_changelog_apply_merge_rules(spark):
    rng = random.Random(5)
    rules = {
        rule.name: rule
        for rule in (upsert.REPLACE, upsert.ADD, upsert.LEAST, upsert.GREATEST)
    }
    schema = dict.fromkeys(["key", "keep", *rules, upsert.LOAD_NUMBER], "bigint")
    rows = [
        (key, *rng.choices([None, 1, 2, 3], k=5), load)
        for load in range(4)
        for key in rng.sample(range(30), 15)
    ]
    expected_by_key, expected_changes = {}, []
    for *row, load in rows:
        if existing := expected_by_key.get(row[0]):
            non_null_values = (
                [value for value in pair if value is not None]
                for pair in zip(existing[3:], row[3:])
            )
            merged_values = (
                agg_fn(values) if values else None
                for agg_fn, values in zip((sum, min, max), non_null_values)
            )
            row = [*existing[:2], row[2], *merged_values]
            expected_changes.append((*existing, -1, load))
        expected_by_key[row[0]] = tuple(row)
        expected_changes.append((*row, 1, load))
    assert_same_rows(
        collect_sorted_rows(
            upsert.merge_loads(create_df(spark, schema, rows), "key", rules)
        ),
        list(expected_by_key.values()),
    )
    assert_same_rows(
        collect_sorted_rows(
            upsert.build_changelog(create_df(spark, schema, rows), "key", rules)
        ),
        expected_changes,
    )


def test_composite_keys_are_unambiguous(spark):
    key_parts = [None, "", "-", "1:", "a", "1:a", "0:"]
    df = create_df(
        spark, "a string, b string", [(a, b) for a in key_parts for b in key_parts]
    )
    assert (
        df.select(upsert.composite_key("a", "b")).dropna().distinct().count()
        == len(key_parts) ** 2
    )


def test_join_to_aggregate_splits_skewed_partition(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            skew_safe_join(df, df.groupBy("key").count(), ["key"])
        )
