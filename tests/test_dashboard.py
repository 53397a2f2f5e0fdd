"""Tests for the dashboard cube's exact distinct customer counts, shuffle volume and physical plan."""

import re
from datetime import datetime

from tests.support import (
    assert_matches_spec,
    get_final_plan,
    collect_sorted_rows,
    make_sale,
    write_tables,
)
from tillworks.analytics.queries import dashboard_cube


def make_monthly_sales(customer_id, month_offsets, **overrides):
    """Build one synthetic sale for the customer in each month, given as an offset from January 2023."""
    timestamps = (
        datetime(2023 + offset // 12, 1 + offset % 12, 15) for offset in month_offsets
    )
    return [
        make_sale(
            f"{customer_id} {ts}",
            customer_id=customer_id,
            sale_timestamp=ts,
            **overrides,
        )
        for ts in timestamps
    ]


def test_repeat_customers_are_not_shuffled_per_month_and_grouping_set(spark, tmp_path):
    sales = [
        row
        for customer in range(100)
        for row in make_monthly_sales(f"C{customer}", range(36))
    ]
    cube_df = dashboard_cube(spark, write_tables(tmp_path, raw_transactions=sales))
    assert {row.unique_customers for row in cube_df.collect()} == {100}
    plan = spark._jvm.PythonSQLUtils.explainString(
        cube_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = map(
        float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    )
    assert max(shuffle_row_counts) < len(sales)


def test_rollup_expansion_stage_has_no_partial_aggregation_by_customer(spark, tmp_path):
    plan = get_final_plan(
        dashboard_cube(
            spark,
            write_tables(tmp_path, raw_transactions=make_monthly_sales("C", range(3))),
        )
    )
    stages = plan.split("Exchange")
    expand_stages = [
        stage
        for stage in stages
        if re.search(r"Expand|Generate.*, \[rollup_level#\d+]", stage)
    ]
    assert expand_stages and not any(
        re.search(r"customer_id.*functions=\[partial_", stage)
        for stage in expand_stages
    )


def test_customer_is_counted_once_across_distant_and_null_months(spark, tmp_path):
    sales = [
        *make_monthly_sales("A", range(-70, 70)),
        *make_monthly_sales("B", range(-128, 129, 64), category=None),
        *make_monthly_sales(None, range(2), channel="Agent"),
        make_sale(
            "early", customer_id="A", sale_timestamp=datetime(1, 1, 1), region=None
        ),
        make_sale(
            "late",
            customer_id=" a",
            sale_timestamp=datetime(9999, 12, 31),
            channel=None,
        ),
        *(
            make_sale(f"undated {customer}", customer_id=customer, sale_timestamp=None)
            for customer in ("A", "a", "C", None)
        ),
    ]
    repeat_sales = [
        row | {"transaction_id": f"{row['transaction_id']} again"} for row in sales
    ]
    data_dir = write_tables(tmp_path, raw_transactions=sales + repeat_sales)
    assert_matches_spec(spark, dashboard_cube, data_dir)
    by_channel_df = dashboard_cube(spark, data_dir).filter("rollup_level = 14")
    assert collect_sorted_rows(by_channel_df, "channel", "unique_customers") == [
        ("Agent", 0),
        ("Online", 3),
        (None, 1),
    ]
