"""Tests for the ML models: accuracy on holdout data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    RUN_TIME,
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    make_sale,
)
from tillworks.models import forecast, offers, queries, returns, segments
from tillworks.sales.enrich import enrich
from tillworks.sales.inputs import read_staged_sales
from tillworks.sales.staging import stage_sales
from tillworks.schemas import EXTRACT, ORDER_ITEMS, PRODUCTS, SALES_ORDERS
from tillworks.session import temporary_settings
from tillworks.sources.tables import read_table


def build_staged_df(spark, rows):
    return stage_sales(enrich(create_df(spark, EXTRACT, rows), RUN_TIME))


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points):
    costs, rng = [], np.random.default_rng(0)
    for _ in range(20):
        labels = (
            ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(30):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        costs.append(squared_distances_to_centroids(points, labels).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segmentation_converges_to_near_optimal_cost(spark, data_root, scale):
    rows = queries.customer_segments(spark, str(data_root / scale)).collect()
    points = np.array(
        [
            (row.recency_days, np.log(row.frequency), np.log(float(row.monetary_ghs)))
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in rows])
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[
        np.arange(len(rows)), labels
    ].sum() <= 1.15 * compute_best_kmeans_cost(points)


@pytest.mark.parametrize(
    "prices", [[10.0], [10.0, 20.0, 20.0], [10.0] * 60 + [10.01, 10.02, 10.03, 9000.0]]
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, prices):
    sales = [
        make_sale(f"T{i}", customer_id=f"C{i}", unit_price_ghs=price)
        for i, price in enumerate(prices)
    ]
    assignments = set(
        collect_sorted_rows(
            segments.segment_customers(build_staged_df(spark, sales)),
            "monetary_ghs",
            "segment",
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(prices))
    )


def test_return_risk_meets_auc_and_calibration_thresholds(spark, data_root):
    scores = queries.return_risk_scores(spark, str(data_root / "sf0.1")).collect()
    positive_scores, negative_scores = (
        np.sort([row[2] for row in scores if row.was_returned is label])
        for label in (True, False)
    )
    auc = np.searchsorted(negative_scores, positive_scores).mean() / len(
        negative_scores
    )
    assert all(0 <= row.return_probability <= 1 for row in scores)
    assert len(positive_scores) >= 300 and auc >= 0.72
    assert positive_scores.sum() + negative_scores.sum() == pytest.approx(
        len(positive_scores), rel=0.15
    )


def test_holdout_labels_do_not_leak_into_return_risk(spark, data_root):
    table_names = ("sales_orders", "order_items", "products")
    orders_df, *other_dfs = (
        read_table(spark, data_root / "sf0.01", name) for name in table_names
    )
    masked_status = when(col("order_date") >= "2024-07-01", "Pending").otherwise(
        col("order_status")
    )
    original_scores, masked_scores = (
        collect_sorted_rows(
            returns.predict_return_risk(
                df, *other_dfs, queries.RETURN_SCORING_START_DATE
            ).drop("was_returned")
        )
        for df in (orders_df, orders_df.withColumn("order_status", masked_status))
    )
    assert dict(original_scores) == pytest.approx(dict(masked_scores), rel=1e-6)


@pytest.mark.parametrize(
    ("scale", "allowed_share"), [("sf0.001", 2), ("sf0.01", 2), ("sf0.1", 0.9)]
)
def test_forecast_error_against_four_week_mean_baseline(
    spark, data_root, scale, allowed_share
):
    rows = queries.category_revenue_forecast(spark, str(data_root / scale)).collect()
    holdout_start = min(row.sale_date for row in rows)
    history_df = (
        read_staged_sales(spark, str(data_root / scale))
        .dropna(subset="category")
        .filter(col("sale_date") < holdout_start)
    )
    recent_revenue = when(
        col("sale_date") >= holdout_start - timedelta(28), col("net_revenue_ghs")
    ).otherwise(0)
    baselines = dict(
        history_df.groupBy("category").agg(F.sum(recent_revenue) / 28).collect()
    )
    assert Counter(row.category for row in rows) == dict.fromkeys(baselines, 28)
    assert all(0 <= row.forecast_net_ghs < np.inf for row in rows)
    forecast_error = sum(
        abs(row.forecast_net_ghs - float(row.actual_net_ghs)) for row in rows
    )
    assert forecast_error < allowed_share * sum(
        abs(baselines[row.category] - float(row.actual_net_ghs)) for row in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_holdout_sales(
    spark,
):
    days = [datetime(2024, 1, 3) + timedelta(offset) for offset in range(84)]
    quantities = [
        day.isoweekday() * (50 if offset == 50 or offset >= 56 else 1)
        for offset, day in enumerate(days)
    ]
    sales = [
        make_sale(str(day), sale_timestamp=day, quantity=quantity)
        for day, quantity in zip(days, quantities)
    ]
    result_df = forecast.backtest_category_revenue(build_staged_df(spark, sales))
    expected = [
        ("Electronics", day.date(), 5000 * day.isoweekday(), 100.0 * day.isoweekday())
        for day in days[56:]
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_root
):
    purchases = connect_duckdb(data_root / "sf0.1").sql(
        """
        SELECT customer_id, product_id, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') < '2024-10-01' AS is_early
        FROM sales_orders JOIN order_items USING (order_id) JOIN products USING (product_id)
        JOIN customers USING (customer_id)
        WHERE order_status = 'Completed' AND customer_id <> 1 AND is_early IS NOT NULL"""
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for customer, product, is_train in purchases.fetchall():
        (train if is_train else holdout)[customer].add(product)
    for customer, rank, product in queries.product_recommendations(
        spark, str(data_root / "sf0.1")
    ).collect():
        recommendations[customer][product] = rank
    assert set(recommendations) == set(train)
    assert all(
        sorted(ranks.values()) == list(range(1, 11))
        for ranks in recommendations.values()
    )
    assert not any(
        train[customer] & set(ranks) for customer, ranks in recommendations.items()
    )

    best_sellers = [
        product
        for product, _ in Counter(
            p for purchased in train.values() for p in purchased
        ).most_common()
    ]
    hits = sum(
        bool(holdout[customer] & set(ranks))
        for customer, ranks in recommendations.items()
    )
    baseline_candidates = (
        (customer, [p for p in best_sellers if p not in purchased])
        for customer, purchased in train.items()
    )
    assert hits >= 1.25 * sum(
        bool(holdout[customer] & set(products[:10]))
        for customer, products in baseline_candidates
    )


def test_recommendations_are_independent_of_row_order_and_holdout_orders(
    spark, data_root
):
    table_names = ("sales_orders", "order_items", "products", "customers")
    orders_df, items_df, products_df, customers_df = (
        read_table(spark, data_root / "sf0.01", name) for name in table_names
    )
    purchases_df, prefiltered_purchases_df = (
        offers.get_purchases_before(
            df, items_df, products_df, customers_df, queries.RECOMMENDATION_DATE
        )
        for df in (orders_df, orders_df.filter(col("order_date") < "2024-10-01"))
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reordered_result = collect_sorted_rows(
            offers.recommend(prefiltered_purchases_df, products_df)
        )
    assert (
        collect_sorted_rows(offers.recommend(purchases_df, products_df))
        == reordered_result
    )


def test_recommendations_cover_small_catalogue_including_unsold_products(spark):
    purchases_df = create_df(
        spark,
        "customer_id bigint, product_id bigint",
        [(2, 1), (3, 1), (3, 3), (4, 3), (5, 3)],
    )
    result = collect_sorted_rows(
        offers.recommend(purchases_df, spark.range(1, 4).toDF("product_id"))
    )
    assert result == [
        (2, 1, 3),
        (2, 2, 2),
        (3, 1, 2),
        (4, 1, 1),
        (4, 2, 2),
        (5, 1, 1),
        (5, 2, 2),
    ]


def test_sparse_product_ids_do_not_collide(spark):
    purchases_df = create_df(
        spark, "customer_id bigint, product_id bigint", enumerate([1, 8193] * 5)
    )
    assert collect_sorted_rows(
        offers._cluster_customers(purchases_df, taste_count=10, seed=0)
        .groupBy("taste")
        .count(),
        "count",
    ) == [(5,), (5,)]


def test_return_risk_handles_large_discounts_and_unseen_categorical_values(spark):
    train_cases = [
        ("Returned" if i % 2 else "Completed", 100.0 if i % 2 else 25.0, "Cash")
        for i in range(40)
    ]
    cases = list(
        enumerate(
            [
                *train_cases,
                (None, 25.0, "Cash"),
                (None, 100.0, "Cash"),
                (None, 100.0, "Barter"),
            ]
        )
    )
    orders = [
        (i, 1, 1, f"2024-0{1 if status else 8}-01 10:00:00", status, payment_method, "")
        for i, (status, _, payment_method) in cases
    ]
    items = [(i, i, 1, 1, 10.0, discount) for i, (_, discount, _) in cases]
    input_dfs = (
        create_df(spark, SALES_ORDERS, orders),
        create_df(spark, ORDER_ITEMS, items),
        create_df(spark, PRODUCTS, []),
    )
    low_discount_risk, full_discount_risk, unseen_method_risk = (
        row[2]
        for row in collect_sorted_rows(
            returns.predict_return_risk(*input_dfs, queries.RETURN_SCORING_START_DATE)
        )
    )
    assert low_discount_risk < 0.1 < 0.9 < min(full_discount_risk, unseen_method_risk)


def test_forecast_learns_strong_yearly_seasonality_from_all_prior_years(spark):
    quantity_by_day = {
        datetime(2024, 12, 1) + timedelta(offset): 16 if offset % 364 < 28 else 1
        for offset in range(-3 * 364 - 28, 28)
    }
    sales = [
        make_sale(str(day), sale_timestamp=day, quantity=quantity)
        for day, quantity in quantity_by_day.items()
    ]
    forecasts = collect_sorted_rows(
        forecast.backtest_category_revenue(build_staged_df(spark, sales)),
        "forecast_net_ghs",
    )
    assert [value for (value,) in forecasts] == pytest.approx([800] * 28)
