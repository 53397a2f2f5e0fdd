"""Test sales enrichment, validation, staging and marts against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    RUN_TIME,
    create_df,
    collect_sorted_rows,
    make_sale,
    write_tables,
)
from tillworks.sales import marts, screening
from tillworks.sales.enrich import enrich, with_assumed_cost_ratio
from tillworks.sales.queries import stg_sales
from tillworks.sales.staging import stage_sales
from tillworks.schemas import EXTRACT


def extract(spark, *row_overrides):
    return create_df(
        spark,
        EXTRACT,
        [
            make_sale(f"T{i:02d}") | overrides
            for i, overrides in enumerate(row_overrides)
        ],
    )


def collect_in_input_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "transaction_id", *columns)]


# Maps (price, quantity, discount) to the expected (gross, discount, net, cost, profit, margin, tier, high-value flag).
PRICED_SALES = {
    (50.0, 1, 0.0): (50.0, 0.0, 50.0, 30.0, 20.0, 40.0, "Micro (<50)", False),
    (50.01, 1, 0.0): (50.01, 0.0, 50.01, 30.01, 20.0, 39.99, "Small (50-200)", False),
    (100.0, 2, 0.0): (200.0, 0.0, 200.0, 120.0, 80.0, 40.0, "Small (50-200)", False),
    (125.0, 5, 0.2): (
        625.0,
        125.0,
        500.0,
        300.0,
        200.0,
        40.0,
        "Medium (200-500)",
        True,
    ),
    (200.0, 10, 0.0): (
        2000.0,
        0.0,
        2000.0,
        1200.0,
        800.0,
        40.0,
        "Large (500-2k)",
        True,
    ),
    (2000.01, 1, 0.0): (
        2000.01,
        0.0,
        2000.01,
        1200.01,
        800.0,
        40.0,
        "Premium (2k+)",
        True,
    ),
    (0.5, 1, 0.25): (0.5, 0.12, 0.38, 0.23, 0.15, 39.47, "Micro (<50)", False),
    (10.0, 1, 1.0): (10.0, 10.0, 0.0, 0.0, 0.0, 0.0, "Micro (<50)", False),
    (10.0, -1, 0.0): (-10.0, 0.0, -10.0, -6.0, -4.0, 40.0, None, False),
    (float("nan"), 1, 0.0): (None, None, None, None, None, 0.0, None, False),
}


def test_enriched_amounts_at_boundary_values(spark):
    row_overrides = (
        dict(zip(("unit_price_ghs", "quantity", "discount_pct"), inputs))
        for inputs in PRICED_SALES
    )
    amount_columns = (
        "gross_revenue_ghs",
        "discount_amount_ghs",
        "net_revenue_ghs",
        "cost_ghs",
        "gross_profit_ghs",
    )
    enriched_df = enrich(extract(spark, *row_overrides), RUN_TIME)
    actual = collect_in_input_order(
        enriched_df,
        *amount_columns,
        "profit_margin_pct",
        "revenue_tier",
        "is_high_value",
    )
    assert actual == list(PRICED_SALES.values())
    assert stage_sales(enriched_df).count() == 7


def test_is_weekend_flags_saturday_and_sunday(spark):
    row_overrides = [
        {"sale_timestamp": datetime(2024, 1, day) if day else None}
        for day in (5, 6, 7, 8, None)
    ]
    expected = [
        ("Friday", False),
        ("Saturday", True),
        ("Sunday", True),
        ("Monday", False),
        (None, False),
    ]
    assert (
        collect_in_input_order(
            enrich(extract(spark, *row_overrides), RUN_TIME),
            "day_of_week",
            "is_weekend",
        )
        == expected
    )


def test_time_of_day_buckets_and_null_timestamp_defaults(spark):
    hours = (5, 6, 11, 12, 16, 17, 20, 21, None)
    row_overrides = [
        {"sale_timestamp": datetime(2024, 4, 1, hour) if hour else None}
        for hour in hours
    ]
    staged_rows = collect_in_input_order(
        stage_sales(enrich(extract(spark, *row_overrides), RUN_TIME)),
        "time_of_day",
        "quarter_label",
    )
    assert "".join(time_of_day[0] for time_of_day, _ in staged_rows) == "NMMAAEENN"
    assert [quarter for _, quarter in staged_rows] == ["Q2"] * 8 + ["Q4"]


def test_assumed_cost_ratio_depends_only_on_transaction_id(spark):
    sales_df = extract(spark, *[{}] * 99).drop("cost_ratio")
    ratios = collect_in_input_order(with_assumed_cost_ratio(sales_df), "cost_ratio")
    assert ratios == collect_in_input_order(
        with_assumed_cost_ratio(sales_df.repartition(5)), "cost_ratio"
    )
    assert len(set(ratios)) == 99 and all(0.45 <= ratio < 0.70 for (ratio,) in ratios)


@pytest.mark.parametrize("screen", [screening.screen_batch, screening.screen_extract])
def test_validation_assigns_first_matching_reject_reason(spark, screen):
    rows = [
        *[make_sale("copied")] * 3,
        make_sale(None, store_id="far too long"),
        make_sale("contested", quantity=40000),
        make_sale("contested"),
        make_sale("long", store_id="S" * 9, quantity=40000),
        make_sale(
            "just fits", store_id="😀" * 8, quantity=-32768, discount_pct=999.994
        ),
        make_sale("quantity", quantity=32768),
        make_sale("discount", discount_pct=999.995),
        make_sale("margin", cost_ratio=101.0),
        make_sale("gross", unit_price_ghs=1e9, quantity=1000),
        make_sale("overflow", unit_price_ghs=1e308, quantity=9),
    ]
    validated_df = screen(create_df(spark, EXTRACT, rows), RUN_TIME)
    out_of_range_rejects = [
        (name, "number_out_of_range")
        for name in ("quantity", "discount", "margin", "gross", "overflow")
    ]
    other_rejects = [
        (None, "null_key"),
        ("contested", "repeated_key"),
        ("long", "text_too_long"),
    ]
    assert set(
        collect_sorted_rows(
            screening.rejected(validated_df), "transaction_id", "reason"
        )
    ) == {*out_of_range_rejects, *other_rejects}
    assert collect_sorted_rows(
        screening.filter_accepted(validated_df), "transaction_id", "copies"
    ) == [("copied", 3), ("just fits", 1)]
    assert (
        screening.cast_to_storage_types(screening.filter_accepted(validated_df))
        .dropna()
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("fault", "column"),
    [({"quantity": 40000}, "quantity"), ({"cost_ratio": 200.0}, "profit")],
)
def test_stg_sales_overflow_error_reports_column_and_transaction_id(
    spark, tmp_path, fault, column
):
    sales = [
        make_sale("fits"),
        make_sale("refund", quantity=-40000),
        make_sale("big", **fault),
    ]
    data_dir = write_tables(tmp_path, raw_transactions=sales)
    with pytest.raises(Exception, match=f"The {column}.* of sale big is beyond"):
        stg_sales(spark, data_dir).collect()


def test_mobile_money_is_counted_under_normalized_label(spark):
    row_overrides = [
        {"payment_method": method} for method in ("MoMo", " momo", "CASH", None)
    ]
    mart_df = marts.sales_by_channel(
        stage_sales(enrich(extract(spark, *row_overrides), RUN_TIME))
    )
    assert collect_sorted_rows(
        mart_df, "momo_payments", "cash_payments", "card_payments"
    ) == [(2, 1, 0)]


def test_mart_is_sorted_by_revenue_then_label(spark):
    sales_df = extract(
        spark, {"category": "b"}, {"category": "c", "quantity": 4}, {"category": "a"}
    )
    mart_df = marts.sales_by_category(stage_sales(enrich(sales_df, RUN_TIME))).select(
        "category", "revenue_share_pct"
    )
    assert mart_df.collect() == [
        ("C", Decimal("66.67")),
        ("A", Decimal("16.67")),
        ("B", Decimal("16.67")),
    ]
