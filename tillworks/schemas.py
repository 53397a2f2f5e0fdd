"""Schemas for all input and stored tables, as ordered mappings from column name to SQL type."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Schema = dict[str, str]

SALE: Schema = {
    "transaction_id": "string",
    "sale_timestamp": "timestamp_ntz",
    "customer_id": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "region": "string",
    "channel": "string",
    "payment_method": "string",
    "unit_price_ghs": "double",
    "quantity": "int",
    "discount_pct": "double",
    "salesperson_id": "string",
    "store_id": "string",
}
EXTRACT: Schema = SALE | {"cost_ratio": "double"}
DELIVERIES: Schema = EXTRACT | {"batch_date": "date"}

ARCHIVED_LINES: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "line_text": "string",
}

# The fact table's types also define the length and range limits for incoming rows.
FACT_SALES: Schema = {
    "transaction_id": "varchar(20)",
    "sale_timestamp": "timestamp_ntz",
    "sale_date": "date",
    "sale_month": "smallint",
    "sale_quarter": "smallint",
    "sale_year": "smallint",
    "sale_hour": "smallint",
    "day_of_week": "varchar(12)",
    "is_weekend": "boolean",
    "customer_id": "varchar(12)",
    "product_id": "varchar(10)",
    "product_name": "varchar(50)",
    "category": "varchar(30)",
    "region": "varchar(50)",
    "channel": "varchar(20)",
    "payment_method": "varchar(20)",
    "salesperson_id": "varchar(8)",
    "store_id": "varchar(8)",
    "unit_price_ghs": "decimal(12,2)",
    "quantity": "smallint",
    "discount_pct": "decimal(5,2)",
    "gross_revenue_ghs": "decimal(14,2)",
    "discount_amount_ghs": "decimal(14,2)",
    "net_revenue_ghs": "decimal(14,2)",
    "cost_ghs": "decimal(14,2)",
    "gross_profit_ghs": "decimal(14,2)",
    "profit_margin_pct": "decimal(6,2)",
    "is_high_value": "boolean",
    "is_discounted": "boolean",
    "revenue_tier": "varchar(20)",
    "processed_at": "timestamp_ntz",
}

# The fact columns in the wider types produced by enrichment, before limits are enforced.
_WIDENED_TYPES = {"varchar": "string", "smallint": "int", "decimal": "double"}
ENRICHED_SALES: Schema = {
    name: _WIDENED_TYPES.get(dtype.partition("(")[0], dtype)
    for name, dtype in FACT_SALES.items()
}

SALE_EVENTS: Schema = {
    "event_id": "string",
    "transaction_id": "string",
    "event_timestamp": "timestamp_ntz",
    "category": "string",
    "region": "string",
    "channel": "string",
    "payment_method": "string",
    "unit_price_ghs": "double",
    "quantity": "int",
    "discount_pct": "double",
    "gross_revenue": "double",
    "net_revenue": "double",
    "gross_profit": "double",
    "is_high_value": "boolean",
    "is_discounted": "boolean",
}

# Field name overrides and writer options for serializing events to JSON.
EVENT_JSON_NAMES = {"event_timestamp": "timestamp"}
EVENT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SALE_MESSAGES: Schema = {
    "message_id": "bigint",
    "topic_shard": "int",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
MESSAGE_REPAIRS: Schema = {
    "repair_id": "bigint",
    "message_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "payload": "string",
}

CUSTOMERS: Schema = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone": "string",
    "region": "string",
    "city": "string",
    "gender": "string",
    "age": "int",
    "joined_date": "string",
}
PRODUCTS: Schema = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "unit_price": "double",
    "cost_price": "double",
    "stock_qty": "int",
}
SALESPERSONS: Schema = {
    "salesperson_id": "bigint",
    "full_name": "string",
    "region": "string",
    "hire_date": "string",
    "base_salary_ghs": "double",
}
SALES_ORDERS: Schema = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "salesperson_id": "bigint",
    "order_date": "string",
    "order_status": "string",
    "payment_method": "string",
    "delivery_region": "string",
}
ORDER_ITEMS: Schema = {
    "item_id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": "double",
    "discount_pct": "double",
}

FACT_ITEMS: Schema = {
    "item_id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "category": "string",
    "quantity": "int",
    "gross_revenue": "decimal(14,2)",
    "discount_amount": "decimal(14,2)",
    "net_revenue": "decimal(14,2)",
    "gross_profit": "decimal(14,2)",
}
FACT_ORDERS: Schema = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "timestamp_ntz",
    "order_year": "int",
    "order_month": "int",
    "order_month_name": "string",
    "order_status": "string",
    "payment_method": "string",
    "delivery_region": "string",
    "salesperson_name": "string",
    "total_net": "decimal(14,2)",
    "total_profit": "decimal(14,2)",
    "total_discount": "decimal(14,2)",
}

INPUT_TABLES: dict[str, Schema] = {
    "raw_transactions": EXTRACT,
    "transaction_batches": DELIVERIES,
    "extract_lines": ARCHIVED_LINES,
    "sale_events": SALE_EVENTS,
    "sale_messages": SALE_MESSAGES,
    "message_repairs": MESSAGE_REPAIRS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "salespersons": SALESPERSONS,
    "sales_orders": SALES_ORDERS,
    "order_items": ORDER_ITEMS,
}


def parse_sql_type(sql_type: str) -> tuple[str, int | None]:
    """The name of a type and its length or precision: `decimal(14,2)` gives `("decimal", 14)`."""
    type_name, _, type_args = sql_type.rstrip(")").partition("(")
    return type_name, int(type_args.split(",")[0]) if type_args else None


def to_spark_type(sql_type: str) -> str:
    """Convert a declared SQL type to its DataFrame type, mapping `varchar` to unbounded `string`."""
    return "string" if sql_type.startswith("varchar") else sql_type


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{name}` {to_spark_type(sql_type)}" for name, sql_type in schema.items()
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows that evaluates without a Python worker."""
    records_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed_records = from_json(
        lit(records_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed_records))
