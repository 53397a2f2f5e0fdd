"""Test order facts and reports against hand-calculated results."""

from decimal import Decimal

import pytest

from tests.support import make_order_tables, collect_sorted_rows, write_tables
from tillworks.orders import queries


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("orders"), **make_order_tables())


def test_half_cent_discount_rounds_away_from_zero(spark, data_dir):
    discounts = dict(
        collect_sorted_rows(
            queries.fact_items(spark, data_dir), "item_id", "discount_amount"
        )
    )
    assert (discounts[2], discounts[3]) == (Decimal("0.03"), Decimal("-0.03"))


def test_empty_order_has_zero_totals_and_unknown_product_adds_no_profit(
    spark, data_dir
):
    totals = collect_sorted_rows(
        queries.fact_orders(spark, data_dir),
        "order_id",
        "total_net",
        "total_profit",
        "total_discount",
    )
    assert totals == [(1, 180, 60, 20), (2, 0, 0, 0), (3, 100, 40, 0), (4, 100, 40, 0)]


def test_revenue_uses_completed_orders_and_return_rate_uses_all_orders(spark, data_dir):
    summary = queries.executive_summary(spark, data_dir).first()
    assert (summary.net_revenue, summary.avg_order_value, summary.margin_pct) == (
        180,
        90,
        Decimal("33.3"),
    )
    assert (summary.total_orders, summary.returned_orders, summary.return_rate_pct) == (
        4,
        1,
        25,
    )


def test_salespersons_with_same_name_are_grouped_together(spark, data_dir):
    assert collect_sorted_rows(queries.top_salespersons(spark, data_dir)) == [
        (1, "Made Up", 2, 180, 2)
    ]
