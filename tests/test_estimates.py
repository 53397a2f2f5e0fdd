"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import collect_sorted_rows
from tillworks.analytics import queries
from tillworks.quality.audits import sample_per_store
from tillworks.quality.queries import audit_sample
from tillworks.sales.inputs import read_staged_sales
from tillworks.sales.queries import normalize_ids
from tillworks.sources.tables import read_table


@pytest.fixture(scope="module", params=["real", "odd"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "real" else odd_dir


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    columns = (
        "sale_date",
        "customer_id",
        "store_id",
        "channel",
        "category",
        "net_revenue_ghs",
    )
    return read_staged_sales(spark, data_dir).select(*columns).toArrow().to_pylist()


def group_customers_by(sales, group_col):
    """Group customer IDs (one per sale) by `group_col` and sale date, skipping rows where any of these is null."""
    groups = defaultdict(list)
    for row in sales:
        if None not in (row[group_col], row["sale_date"], row["customer_id"]):
            groups[row[group_col], row["sale_date"]].append(row["customer_id"])
    return dict(groups)


def assert_estimates_close(result, sales_per_key, customers_per_key):
    estimates = {row[:2]: row[2:] for row in collect_sorted_rows(result)}
    assert {
        key: sale_count for key, (sale_count, _) in estimates.items()
    } == sales_per_key
    errors = [
        (abs(estimates[key][1] - exact), exact)
        for key, exact in customers_per_key.items()
    ]
    assert all(error <= max(3, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_unique_customers_with_subtotals(spark, data_dir, sales):
    groups = defaultdict(list)
    for (store, day), customers in group_customers_by(sales, "store_id").items():
        for key in (
            (store, day.replace(day=1)),
            (store, None),
            (None, day.replace(day=1)),
            (None, None),
        ):
            groups[key] += customers
    sale_counts, distinct_counts = (
        {key: len(container(ids)) for key, ids in groups.items()}
        for container in (list, set)
    )
    assert_estimates_close(
        queries.approx_unique_customers(spark, data_dir), sale_counts, distinct_counts
    )


def test_rolling_active_customers(spark, data_dir, sales):
    daily_customers = group_customers_by(sales, "channel")
    active_counts = {
        (channel, day): len(
            set().union(
                *(
                    daily_customers.get((channel, day - timedelta(lag)), ())
                    for lag in range(30)
                )
            )
        )
        for channel, day in daily_customers
    }
    sale_counts = {key: len(customers) for key, customers in daily_customers.items()}
    assert_estimates_close(
        queries.approx_rolling_active_customers(spark, data_dir),
        sale_counts,
        active_counts,
    )


def test_quantiles_are_within_rank_tolerance(spark, data_dir, sales):
    result = collect_sorted_rows(queries.approx_revenue_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == Counter(
        row["category"] for row in sales
    )
    for category, count, *estimates in result:
        revenues = sorted(
            row["net_revenue_ghs"] for row in sales if row["category"] == category
        )
        tolerance = 0.002 * count + 1
        assert estimates == sorted(estimates) and set(estimates) <= set(revenues)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(revenues, estimate) - tolerance
                <= quantile * count
                <= bisect_right(revenues, estimate) + tolerance
            )


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    ids_by_store = defaultdict(list)
    for transaction_id, store in collect_sorted_rows(
        normalize_ids(spark, data_dir), "transaction_id", "store_id"
    ):
        ids_by_store[store].append(transaction_id)
    sample = collect_sorted_rows(audit_sample(spark, data_dir))
    assert Counter(row[1] for row in sample) == {
        store: min(20, len(ids)) for store, ids in ids_by_store.items()
    }
    assert sum(row[4] for row in sample) == pytest.approx(
        sum(map(len, ids_by_store.values()))
    )
    first_half_count = sum(
        ids_by_store[store].index(sampled_id) < size // 2
        for sampled_id, store, _, size, _ in sample
    )
    assert (
        abs(first_half_count - sum(row[3] // 2 / row[3] for row in sample))
        < 5 * math.sqrt(len(sample)) / 2
    )
    shuffled_df = read_table(spark, data_dir, "raw_transactions").repartition(5)
    assert (
        collect_sorted_rows(sample_per_store(shuffled_df))
        == sample
        != collect_sorted_rows(sample_per_store(shuffled_df, seed=1))
    )
