"""Test helpers for building small inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import raise_error, rand, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.schemas import INPUT_TABLES, to_ddl
from tillworks.sources.tables import table_path
from tillworks.sql_specs import spec_sql

RUN_TIME = datetime(2025, 1, 1, 3)


def make_sale(transaction_id, **overrides):
    """Build a synthetic point-of-sale transaction, by default for 100.00 with a cost ratio of 0.6."""
    return {
        "transaction_id": transaction_id,
        "sale_timestamp": datetime(2024, 3, 5, 10, 30),
        "customer_id": "CUST0000002",
        "product_id": "PROD00001",
        "product_name": "Kettle",
        "category": "Electronics",
        "region": "Volta",
        "channel": "Online",
        "payment_method": "Cash",
        "unit_price_ghs": 100.0,
        "quantity": 1,
        "discount_pct": 0.0,
        "salesperson_id": "SP0001",
        "store_id": "STR001",
        "cost_ratio": 0.6,
    } | overrides


def event(event_id, **overrides):
    """Build a synthetic streaming sale event, by default for 100.00."""
    return {
        "event_id": event_id,
        "transaction_id": "SALE-LIVE-000000001",
        "event_timestamp": datetime(2025, 1, 1, 10, 0, 0, 123456),
        "category": "Electronics",
        "region": "Volta",
        "channel": "Online",
        "payment_method": "Cash",
        "unit_price_ghs": 100.0,
        "quantity": 1,
        "discount_pct": 0.0,
        "gross_revenue": 100.0,
        "net_revenue": 100.0,
        "gross_profit": 40.0,
        "is_high_value": False,
        "is_discounted": False,
    } | overrides


def make_order_tables():
    """Build synthetic order tables: two completed orders (one without line items), one returned and one pending."""
    return {
        "customers": [{"customer_id": 1, "first_name": "Made", "last_name": "Up"}],
        "products": [(1, "Kettle", "Electronics", 100.0, 60.0, 5)],
        "salespersons": [{"salesperson_id": i, "full_name": "Made Up"} for i in (1, 2)],
        "sales_orders": [
            (1, 1, 1, "2024-02-01 10:00:00", "Completed", "Cash", "Volta"),
            (2, 9, 2, "2024-01-01 10:00:00", "Completed", "Card", "Ashanti"),
            (3, 1, 1, "2024-03-01 10:00:00", "Returned", "Cash", "Volta"),
            (4, 1, 1, "2024-03-01 10:00:00", "Pending", "Cash", "Volta"),
        ],
        "order_items": [
            (1, 1, 1, 2, 100.0, 10.0),
            (2, 1, 9, 1, 0.5, 5.0),
            (3, 1, 9, -1, 0.5, 5.0),
            (4, 3, 1, 1, 100.0, 0.0),
            (5, 4, 1, 1, 100.0, 0.0),
        ],
    }


def inject_read_failure(df):
    """Return a DataFrame that raises as soon as a task reads it, simulating a job failure mid-write."""
    return df.filter(when(rand() < 2, raise_error("stopped on purpose")).isNull())


def _to_arrow_table(schema, rows):
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct)), struct


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(*_to_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    """Write rows as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows)[0], path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write the given tables to a data directory; all other input tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(table_path(data_dir, name), schema, tables.get(name, []))
    return str(data_dir)


def _sort_key(row):
    return [
        (value is None, value != value, value if value is not None else 0)
        for value in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(table_path(data_dir, name))
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql_spec(query_name, data_dir):
    """Run a query's SQL spec in DuckDB and return the column names and rows."""
    result = connect_duckdb(data_dir).sql(spec_sql(query_name))
    return list(result.columns), result.fetchall()


def assert_matches_spec(spark, query, data_dir):
    """Assert that a query returns the same columns and rows as its SQL spec."""
    result = query(spark, str(data_dir))
    columns, expected = run_sql_spec(query.__name__, data_dir)
    assert result.columns == columns
    assert_same_rows(collect_sorted_rows(result), expected)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
