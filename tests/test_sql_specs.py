"""Compare every query expressible in SQL against its SQL spec on real, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_spec
from tillworks.catalogue import discover_queries
from tillworks.session import temporary_settings
from tillworks.sql_specs import has_spec

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["real_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a future for each selected query's spec comparison, keyed by query name.

    The comparisons run concurrently, which saves minutes and verifies that queries can share a session. The session
    uses a time zone with daylight saving time, because results must not depend on the session time zone.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ), ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(assert_matches_spec, spark, QUERIES[name], data_dir)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_spec(name)])
def test_query_matches_sql_spec(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_spec(name)])
def test_query_without_spec_has_same_schema_on_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    edge_case_result_df = QUERIES[name](spark, odd_dir)
    empty_result_df = QUERIES[name](spark, empty_dir)
    assert edge_case_result_df.dtypes == empty_result_df.dtypes
    assert len(edge_case_result_df.collect()) >= max(1, len(empty_result_df.collect()))
