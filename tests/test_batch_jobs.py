"""Tests for batch job outputs, failure handling and reruns."""

from datetime import date, timedelta

import pytest

from tests.support import (
    RUN_TIME,
    inject_read_failure,
    make_order_tables,
    collect_sorted_rows,
    make_sale,
    write_parquet,
    write_tables,
)
from tillworks.orders import facts
from tillworks.plans import order_reporting
from tillworks.plans.extract_load import load_extract, load_landed_extract
from tillworks.sales.marts import measures, sales_by_region
from tillworks.schemas import EXTRACT, FACT_ORDERS, SALE
from tillworks.sources import catalog
from tillworks.sources.fallback import SNAPSHOT
from tillworks.sources.tables import MissingColumnsError

FIRST_DAY = date(2025, 1, 2)
SECOND_DAY = date(2025, 1, 3)


def stop(*args):
    raise InterruptedError("stopped on purpose")


def test_out_of_range_price_is_counted_and_quarantined_but_not_summed(spark, tmp_path):
    sales = [
        make_sale("A"),
        make_sale("B", unit_price_ghs=1e18),
        make_sale("C", unit_price_ghs=1e308, quantity=9),
        make_sale("A"),
    ]
    run = load_extract(
        spark,
        write_parquet(tmp_path / "extract.parquet", EXTRACT, sales),
        tmp_path,
        tmp_path,
        RUN_TIME,
    )
    assert collect_sorted_rows(
        run.summary, "total_transactions", "total_net_revenue_ghs"
    ) == [(4, 200)]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "transaction_id", "reason"
    )
    assert quarantined == [("B", "number_out_of_range"), ("C", "number_out_of_range")]


def test_extract_with_missing_column_is_rejected(spark, tmp_path):
    extract_path = write_parquet(tmp_path / "extract.parquet", SALE, [make_sale("A")])
    with pytest.raises(MissingColumnsError, match="cost_ratio"):
        load_extract(spark, extract_path, tmp_path / "warehouse", tmp_path, RUN_TIME)


def test_load_falls_back_to_snapshot_when_warehouse_is_unreachable(spark, tmp_path):
    extract_path = write_parquet(
        tmp_path / "extract.parquet", EXTRACT, [make_sale("A")]
    )
    # The .invalid TLD is reserved, so this host never resolves.
    run = load_extract(
        spark, extract_path, "hdfs://warehouse.invalid/sales", tmp_path, RUN_TIME
    )
    assert run.outcome.sink == SNAPSHOT and run.summary.first().total_transactions == 1
    assert collect_sorted_rows(
        spark.read.csv(run.outcome.snapshot_path, header=True), "transaction_id"
    ) == [("A",)]


def read_csv_lines(export_dir):
    return [
        line
        for part in sorted(export_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_order_exports_have_expected_headers_and_row_order(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **make_order_tables())
    published = order_reporting.run_order_reporting(
        spark, source_dir, tmp_path, RUN_TIME
    )
    exports = {
        path.stem: read_csv_lines(path) for path in (tmp_path / "reports").glob("*.csv")
    }
    headers = order_reporting.EXPORT_HEADERS | {
        "returns_analysis": ",".join(FACT_ORDERS)
    }
    assert {name: lines[0] for name, lines in exports.items()} == headers
    assert exports["monthly_revenue"][1:] == [
        "2024,1,January,1,0.00,0.00,0.00,",
        "2024,2,February,1,180.00,60.00,180.00,33.3",
    ]
    assert exports["payment_methods"] == [
        "payment_method,Orders,Net_Revenue,Revenue_%",
        "Cash,1,180.00,100.0",
        "Card,1,0.00,0.0",
    ]
    assert exports["returns_analysis"][1].startswith(
        "3,1,2024-03-01 10:00:00,2024,3,March,Returned"
    )
    assert collect_sorted_rows(published.figures["returns_summary"]) == [(1, 25, 100)]
    assert published.figures["executive_summary"].first().first_order_date == date(
        2024, 1, 1
    )


def test_rerun_overwrites_only_its_own_snapshots(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **make_order_tables())
    snapshot_dir = tmp_path / "snapshots"
    for run_time in (RUN_TIME - timedelta(days=1), RUN_TIME, RUN_TIME):
        published = order_reporting.publish_snapshots(
            spark, source_dir, snapshot_dir, run_time
        )
    assert len(list(snapshot_dir.glob("fact_*.csv"))) == 4
    assert (published.orders.count(), published.items.count()) == (4, 5)
    fk_violations_df = published.foreign_keys.filter("violations > 0")
    assert collect_sorted_rows(fk_violations_df, "column_name", "violations") == [
        ("customer_id", 1),
        ("product_id", 2),
    ]


def test_reports_require_order_snapshot_but_not_item_snapshot(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        order_reporting.publish_reports(spark, tmp_path, tmp_path / "reports")
    header = ",".join(FACT_ORDERS)
    order_template = "1,1,2024-02-01 10:00:00,2024,2,February,Completed,Cash,Volta,Made Up,{},1.00,0.00"
    for timestamp, total_net in (
        ("20250102_030000", "7.00"),
        ("20250101_030000", "5.00"),
    ):
        (tmp_path / f"fact_orders_{timestamp}.csv").write_text(
            f"{header}\n{order_template.format(total_net)}\n"
        )
    exports = order_reporting.publish_reports(
        spark, tmp_path, tmp_path / "reports"
    ).exports
    assert set(order_reporting.EXPORT_HEADERS) - set(exports) == {"top_products"}
    assert collect_sorted_rows(exports["regional_revenue"]) == [("Volta", 1, 7, 1, 1)]


@pytest.mark.parametrize("stopped_fact", ["fact_items", "fact_orders"])
def test_failed_rerun_preserves_both_previous_snapshots(
    spark, tmp_path, monkeypatch, stopped_fact
):
    order_reporting.publish_snapshots(
        spark,
        write_tables(tmp_path / "first", **make_order_tables()),
        tmp_path,
        RUN_TIME,
    )
    updated_dir = write_tables(
        tmp_path / "second",
        **make_order_tables() | {"order_items": [(1, 1, 1, 50, 100.0, 0.0)]},
    )
    build_fact = getattr(facts, stopped_fact)
    monkeypatch.setattr(
        facts, stopped_fact, lambda *tables: inject_read_failure(build_fact(*tables))
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        order_reporting.publish_snapshots(spark, updated_dir, tmp_path, RUN_TIME)
    exports = order_reporting.publish_reports(
        spark, tmp_path, tmp_path / "reports"
    ).exports
    for name in ("top_products", "payment_methods"):
        assert sum(row.Net_Revenue for row in exports[name].collect()) == 180


def test_external_fact_files_are_read_by_column_name(spark, tmp_path, caplog):
    order_fields = "1,1,2024-02-01 10:00:00,2024,2,February,Returned,Cash,Volta,Made Up,7.00,1.00,0.00".split(
        ","
    )
    lines = [
        [*reversed(FACT_ORDERS), "sent by (v1.2)"],
        [*reversed(order_fields), '"a, ""b"""'],
    ]
    (tmp_path / "fact_orders_2.csv").write_text(
        "".join(",".join(fields) + "\r\n" for fields in lines)
    )
    (tmp_path / "fact_items_1.csv").write_text(
        "quantity,order_id,product_id,category,net_revenue,gross_profit\n"
    )
    exports = order_reporting.publish_reports(spark, tmp_path, tmp_path / "out").exports
    (returned_order,) = exports["returns_analysis"].collect()
    assert (returned_order.total_net, returned_order["sent by (v1.2)"]) == (
        7,
        'a, "b"',
    ) and "different runs" in caplog.text
    (tmp_path / "fact_items_2.csv").write_text(
        "order_id,product_id,category,net_revenue,gross_profit\n"
    )
    with pytest.raises(MissingColumnsError, match="quantity"):
        order_reporting.publish_reports(spark, tmp_path, tmp_path / "out")
