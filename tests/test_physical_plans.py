"""Tests for the physical plan properties that determine performance on a large cluster."""

import re

import pytest

from tests.support import RUN_TIME, get_final_plan
from tillworks.analytics import queries as analytics
from tillworks.orders import queries as orders
from tillworks.plans import queries as jobs
from tillworks.quality import queries as quality
from tillworks.sales import queries as sales
from tillworks.sales.screening import (
    filter_accepted,
    cast_to_storage_types,
    validate_delivery_keys,
    screen_extract,
)
from tillworks.session import temporary_settings
from tillworks.sources.tables import read_table

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def data_dir(spark, data_root):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield str(data_root / "sf0.001")


@pytest.mark.parametrize("query", [sales.enrich_transactions, sales.stg_sales])
def test_row_level_transformations_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_final_plan(query(spark, data_dir))


def test_rolling_revenue_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, data_dir
):
    plan = get_final_plan(analytics.rolling_store_revenue(spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {
        "transaction_id",
        "sale_timestamp",
        "store_id",
        "unit_price_ghs",
        "quantity",
        "discount_pct",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(sale_timestamp\)", plan)


def test_limits_apply_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        orders.top_products(spark, data_dir)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(quality.audit_sample(spark, data_dir)),
    )


def test_key_validation_and_best_sellers_reuse_exchange(spark, data_dir):
    validated_df = validate_delivery_keys(
        read_table(spark, data_dir, "transaction_batches")
    )
    for df in (validated_df, analytics.approx_best_sellers(spark, data_dir)):
        assert "ReusedExchange" in get_final_plan(df)


def test_widest_projections_stay_within_jit_method_size_limit(spark, data_dir):
    validated_df = screen_extract(
        read_table(spark, data_dir, "raw_transactions"), RUN_TIME
    )
    for df in (
        sales.stg_sales(spark, data_dir),
        cast_to_storage_types(filter_accepted(validated_df)),
    ):
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
            <= MAX_COMPILED_METHOD_BYTES
        )


def get_downstream_operators(plan, text):
    """For each plan node containing `text`, yield the operator names on its path to the root, including its own."""
    path = []
    for indent, node in re.findall(r"(?m)^([ :+-]*)(?:\*\(\d+\) )?(.*)", plan):
        path = [ancestor for ancestor in path if ancestor[0] < len(indent)] + [
            (len(indent), node.split(" ")[0])
        ]
        if text in node:
            yield {name for _, name in path}


def capture_scanned_columns(spark, table_name, job):
    """Run `job` and return the columns read by each scan of the given input table."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(60)
        return {
            execution.executionId(): execution
            for execution in map(latest.apply, range(latest.size()))
        }

    prior_executions = get_recent_executions()
    with temporary_settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        job()
    plans = (
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > max(prior_executions, default=-1)
    )
    scans = (
        scan
        for plan in plans
        for scan in re.findall(r"FileScan.*", plan.split("== Initial Plan ==")[0])
    )
    return [
        re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
        for scan in scans
        if f"/{table_name}.parquet" in scan
    ]


def test_batch_jobs_avoid_redundant_scans_of_large_inputs(spark, data_dir):
    scans = capture_scanned_columns(
        spark, "raw_transactions", lambda: jobs.sales_etl_run(spark, data_dir)
    )
    assert sorted(map(len, scans)) == [1, 15, 15]
    assert (
        len(
            capture_scanned_columns(
                spark, "order_items", lambda: jobs.order_reports_run(spark, data_dir)
            )
        )
        == 1
    )


def test_returns_summary_prices_only_items_of_returned_orders(spark, data_dir):
    plan = (
        orders.returns_summary(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(order_status,Returned)" in plan and "LeftSemi" in plan


def test_dashboard_cube_never_shuffles_by_customer_alone(spark, data_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)",
        get_final_plan(analytics.dashboard_cube(spark, data_dir)),
    )
    assert shuffle_keys and all("category" in key for key in shuffle_keys)
