"""Tests for the synthetic sales extract and order table generators."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, log

from tests.support import RUN_TIME, collect_sorted_rows
from tillworks.quality import checks, rules
from tillworks.sales.enrich import enrich, with_assumed_cost_ratio
from tillworks.sales.summary import get_top_labels
from tillworks.schemas import SALE
from tillworks.session import temporary_settings
from tillworks.sources import generate, queries
from tillworks.sources.tables import read_table
from tillworks.streaming.decode import decode
from tillworks.vocabulary import SALE_LABELS

ROWS = 25_000


@pytest.fixture(scope="module")
def sales(spark):
    return generate.generate_sales(spark, ROWS)


@pytest.fixture(scope="module")
def columns(sales):
    return sales.toArrow().to_pydict()


def assert_matches_distribution(values, weights):
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) == set(weights)
    for value, weight in weights.items():
        prob = weight / total_weight
        assert abs(counts[value] / len(values) - prob) < 5 * math.sqrt(
            prob * (1 - prob) / len(values)
        )


def test_sales_have_sequential_ids_and_no_missing_values(columns):
    assert list(columns) == list(SALE) and not any(
        None in values for values in columns.values()
    )
    assert columns["transaction_id"] == [f"SALE-{i:09d}" for i in range(1, ROWS + 1)]
    assert set(columns["product_name"]) == {f"Product {i}" for i in range(1, 501)}
    assert (
        "CUST000001"
        <= min(columns["customer_id"])
        < max(columns["customer_id"])
        <= "CUST005000"
    )


def test_value_distributions_match_weights(columns):
    store_weights = {f"STR{i:03d}": 1 for i in range(1, 51)}
    column_weights = {
        "quantity": generate.SALE_QUANTITIES,
        "discount_pct": generate.SALE_DISCOUNTS,
        "store_id": store_weights,
    }
    for name, weights in (SALE_LABELS | column_weights).items():
        assert_matches_distribution(columns[name], weights)
    joint_weights = {
        (a, b): x * y
        for a, x in SALE_LABELS["region"].items()
        for b, y in SALE_LABELS["channel"].items()
    }
    assert_matches_distribution(
        list(zip(columns["region"], columns["channel"])), joint_weights
    )


def test_timestamps_span_one_year_within_business_hours(columns):
    timestamps = columns["sale_timestamp"]
    assert (min(timestamps).date(), max(timestamps).date()) == (
        date(2024, 1, 1),
        date(2024, 12, 30),
    )
    assert_matches_distribution(
        [ts.hour for ts in timestamps], dict.fromkeys(range(6, 22), 1)
    )
    assert_matches_distribution(
        [ts.minute for ts in timestamps], dict.fromkeys(range(59), 1)
    )


def test_prices_are_log_normal(sales):
    mean, stddev = sales.agg(
        avg(log("unit_price_ghs")), F.stddev(log("unit_price_ghs"))
    ).first()
    assert (mean, stddev) == pytest.approx((4.5, 1.0), abs=5 / math.sqrt(ROWS))


def test_rows_depend_on_seed_but_not_on_partitioning(spark):
    rows = collect_sorted_rows(generate.generate_sales(spark, 200))
    with temporary_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert collect_sorted_rows(generate.generate_sales(spark, 200)) == rows
    assert collect_sorted_rows(generate.generate_sales(spark, 200, seed=1)) != rows


def test_generated_sales_pass_quality_rules_and_have_expected_top_labels(sales):
    enriched_df = enrich(with_assumed_cost_ratio(sales), RUN_TIME)
    assert (
        checks.count_rule_violations(enriched_df, rules.sale_rules())
        .filter("violations > 0")
        .collect()
        == []
    )
    assert collect_sorted_rows(get_top_labels(enriched_df), "label") == [
        ("Greater Accra",),
        ("Groceries",),
        ("In-Store",),
    ]


def test_generated_messages_decode_to_generated_events(spark):
    events_df = generate.generate_events(spark, 500)
    decoded_df = decode(generate.generate_messages(spark, 500)).filter("reason IS NULL")
    assert collect_sorted_rows(decoded_df, *events_df.columns) == collect_sorted_rows(
        events_df
    )
    assert (
        checks.count_rule_violations(events_df, rules.event_rules())
        .filter("violations > 0")
        .collect()
        == []
    )


@pytest.mark.parametrize("products", [2, 7, 38])
def test_order_tables_satisfy_foreign_key_and_unique_constraints(spark, products):
    tables = generate.generate_order_system(spark, 3000, products=products)
    assert (
        rules.run_foreign_key_checks(tables)
        .filter("violations + null_keys > 0")
        .collect()
        == []
    )
    line_items = (
        tables["order_items"]
        .join(tables["products"], ["product_id", "unit_price"])
        .collect()
    )
    assert len({item.item_id for item in line_items}) == tables["order_items"].count()
    assert len({(item.order_id, item.product_id) for item in line_items}) == len(
        line_items
    )
    assert (
        checks.count_duplicate_keys(tables["customers"], ["email"]).first().violations
        == 0
    )


def test_generated_row_counts_match_real_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    real_sales_df, real_orders_df = (
        read_table(spark, data_dir, name)
        for name in ("raw_transactions", "sales_orders")
    )
    assert (
        queries.generate_transactions(spark, data_dir).count() == real_sales_df.count()
    )
    lines_per_order = Counter(
        collect_sorted_rows(
            queries.generate_order_tables(spark, data_dir), "order_id", "order_status"
        )
    )
    assert len(lines_per_order) == real_orders_df.count()
    assert_matches_distribution(
        list(lines_per_order.values()), generate.LINES_PER_ORDER
    )
    assert_matches_distribution(
        [status for _, status in lines_per_order], generate.ORDER_STATUSES
    )
