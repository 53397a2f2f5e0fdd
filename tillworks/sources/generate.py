"""Generate seeded synthetic sales, events and orders of any size, for demos and load tests.

Every value is derived from the seed and the row ID, so the tables are built without a shuffle and are
deterministic regardless of partitioning. All people and contact details are fictitious.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    exp,
    explode,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    make_dt_interval,
    sequence,
    struct,
    substring_index,
    to_json,
)

from tillworks import schemas
from tillworks.functions.dates import timestamp_literal
from tillworks.functions.draws import SeededRandom
from tillworks.functions.money import round_cents
from tillworks.sales.enrich import with_amounts, with_assumed_cost_ratio
from tillworks.sources.tables import conform_to_schema
from tillworks.vocabulary import COMPLETED, PENDING, RETURNED, SALE_LABELS

DEFAULT_SEED = 42

# Point-of-sale transactions: quantities and discount rates, weighted by percentage of sales.
SALE_QUANTITIES = {1: 35, 2: 25, 3: 15, 4: 10, 5: 6, 6: 4, 7: 2, 8: 1, 9: 1, 10: 1}
SALE_DISCOUNTS = {0.0: 75, 0.05: 10, 0.1: 6, 0.15: 4, 0.2: 3, 0.25: 2}

# Order system: categorical values, plus relative weights for statuses, lines per order and discounts.
ORDER_REGIONS = (
    "Greater Accra",
    "Ashanti",
    "Western",
    "Eastern",
    "Central",
    "Northern",
    "Volta",
)
REGIONAL_CAPITALS = (
    "Accra",
    "Kumasi",
    "Takoradi",
    "Koforidua",
    "Cape Coast",
    "Tamale",
    "Ho",
)
ORDER_PAYMENT_METHODS = ("Mobile Money", "Cash", "Bank Transfer", "POS Card", "Credit")
ORDER_STATUSES = {COMPLETED: 210, RETURNED: 10, PENDING: 5}
LINES_PER_ORDER = {1: 50, 2: 30, 3: 15, 4: 5}
LINE_DISCOUNTS = {0.0: 60, 5.0: 20, 10.0: 15, 15.0: 5}

# Minimum and maximum list price for each product category.
CATEGORY_PRICES = {
    "Electronics": (40, 6000),
    "Food & Grocery": (8, 420),
    "Clothing": (40, 600),
    "Home & Kitchen": (80, 900),
    "Health & Beauty": (15, 350),
    "Stationery": (10, 150),
}

_SYLLABLES = ("ba", "do", "fi", "ka", "lo", "ma", "ne", "ru", "sa", "te", "wo", "ya")


def _generate_ids(spark: SparkSession, num_rows: int, id_column: str) -> DataFrame:
    return spark.range(1, num_rows + 1).toDF(id_column)


def _format_id(prefix: str, number: Column, min_digits: int) -> Column:
    """Format a prefixed ID, zero-padded to at least `min_digits`; `lpad` alone would truncate longer numbers."""
    text = number.cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(min_digits)), "0"))


def _cyclic_element_at(values: Sequence, index: Column) -> Column:
    """Return the element at `index` modulo the number of values."""
    return get(lit(list(values)), (index % len(values)).cast("int"))


def _random_timestamp(
    rng: SeededRandom,
    first_day: date,
    last_day: date,
    first_hour: int,
    last_minute: int,
) -> Column:
    hour = rng.integer("hour", first_hour, 21)
    minute = rng.integer("minute", 0, last_minute)
    time_of_day = make_dt_interval(hours=hour.cast("int"), mins=minute.cast("int"))
    return rng.day("day", first_day, last_day).cast("timestamp_ntz") + time_of_day


def _random_name(rng: SeededRandom, salt: str, num_syllables: int) -> Column:
    first = rng.choice(salt, [syllable.title() for syllable in _SYLLABLES])
    return concat(
        first,
        *(
            rng.choice(f"{salt} {position}", _SYLLABLES)
            for position in range(1, num_syllables)
        ),
    )


def _generate_base_sales(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    rng = SeededRandom(seed, "number")
    columns = {
        "transaction_id": _format_id("SALE-", col("number"), 9),
        "sale_timestamp": _random_timestamp(
            rng, date(2024, 1, 1), date(2024, 12, 30), first_hour=6, last_minute=58
        ),
        "customer_id": _format_id("CUST", rng.integer("customer", 1, 5000), 6),
        "product_id": _format_id("PROD", rng.integer("product", 1, 500), 5),
        "product_name": _format_id("Product ", rng.integer("product name", 1, 500), 1),
        **{name: rng.weighted(name, weights) for name, weights in SALE_LABELS.items()},
        "unit_price_ghs": round_cents(rng.log_normal("price", mu=4.5, sigma=1.0)),
        "quantity": rng.weighted("quantity", SALE_QUANTITIES),
        "discount_pct": rng.weighted("discount", SALE_DISCOUNTS),
        "salesperson_id": _format_id("SP", rng.integer("salesperson", 1, 100), 4),
        "store_id": _format_id("STR", rng.integer("store", 1, 50), 3),
    }
    return _generate_ids(spark, num_rows, "number").withColumns(columns)


def generate_sales(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a year of point-of-sale transactions with log-normal prices and weighted categorical values."""
    return conform_to_schema(_generate_base_sales(spark, num_rows, seed), schemas.SALE)


def generate_events(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED, per_second: float = 10
) -> DataFrame:
    """Generate live sale events at a constant rate from the start of 2025, including revenue and profit."""
    sales = with_amounts(
        with_assumed_cost_ratio(_generate_base_sales(spark, num_rows, seed))
    )
    row_id = col("number")
    columns = {
        "event_id": _format_id("EVT-", row_id, 8),
        "transaction_id": _format_id("SALE-LIVE-", row_id, 9),
        "event_timestamp": timestamp_literal(datetime(2025, 1, 1))
        + make_dt_interval(secs=row_id / per_second),
        **{
            name: col(f"{name}_ghs")
            for name in ("gross_revenue", "net_revenue", "gross_profit")
        },
    }
    return conform_to_schema(sales.withColumns(columns), schemas.SALE_EVENTS)


def generate_messages(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED, num_shards: int = 3
) -> DataFrame:
    """Generate the same events as `generate_events`, serialized as topic messages with JSON payloads."""
    events = generate_events(spark, num_rows, seed).withColumnsRenamed(
        schemas.EVENT_JSON_NAMES
    )
    row_id = substring_index("event_id", "-", -1).cast("bigint")
    payload = to_json(struct(*events.columns), schemas.EVENT_JSON_OPTIONS)
    messages = events.select(row_id, row_id % num_shards, "timestamp", payload).toDF(
        *schemas.SALE_MESSAGES
    )
    return conform_to_schema(messages, schemas.SALE_MESSAGES)


def _generate_customers(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    rng = SeededRandom(seed, "customer_id")
    region_index = rng.integer("home", 0, len(ORDER_REGIONS) - 1)
    columns = {
        "first_name": _random_name(rng, "first name", 2),
        "last_name": _random_name(rng, "last name", 3),
        "phone": _format_id("+999", col("customer_id"), 9),
        "region": _cyclic_element_at(ORDER_REGIONS, region_index),
        "city": _cyclic_element_at(REGIONAL_CAPITALS, region_index),
        "gender": rng.choice("gender", ["F", "M"]),
        "age": rng.integer("age", 18, 65),
        "joined_date": rng.day("joined", date(2020, 1, 1), date(2023, 12, 31)),
    }
    email = lower(
        format_string("%s.%s%d@example.com", "first_name", "last_name", "customer_id")
    )
    return (
        _generate_ids(spark, num_rows, "customer_id")
        .withColumns(columns)
        .withColumn("email", email)
    )


def _list_price(seed: int) -> Column:
    """Sample a product's price log-uniformly from its category's range. Order items recompute it to avoid a join."""
    low, high = (
        log(_cyclic_element_at(prices, col("product_id") - 1))
        for prices in zip(*CATEGORY_PRICES.values())
    )
    return round_cents(
        exp(SeededRandom(seed, "product_id").uniform("list price", low, high))
    )


def _generate_products(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    rng = SeededRandom(seed, "product_id")
    category = _cyclic_element_at(CATEGORY_PRICES, col("product_id") - 1)
    columns = {
        "product_name": concat(category, _format_id(" Item ", col("product_id"), 1)),
        "category": category,
        "unit_price": _list_price(seed),
        "cost_price": round_cents(_list_price(seed) * rng.uniform("cost", 0.55, 0.75)),
        "stock_qty": rng.integer("stock", 20, 500),
    }
    return _generate_ids(spark, num_rows, "product_id").withColumns(columns)


def _generate_salespersons(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    rng = SeededRandom(seed, "salesperson_id")
    columns = {
        "full_name": concat_ws(
            " ",
            _random_name(rng, "staff first name", 2),
            _random_name(rng, "staff last name", 3),
        ),
        "region": _cyclic_element_at(ORDER_REGIONS, col("salesperson_id")),
        "hire_date": rng.day("hired", date(2019, 1, 1), date(2022, 12, 31)),
        "base_salary_ghs": round_cents(rng.uniform("salary", 1800, 4500)),
    }
    return _generate_ids(spark, num_rows, "salesperson_id").withColumns(columns)


def _generate_orders(
    spark: SparkSession, num_rows: int, customers: int, salespersons: int, seed: int
) -> DataFrame:
    rng = SeededRandom(seed, "order_id")
    columns = {
        "customer_id": rng.integer("buyer", 1, customers),
        "salesperson_id": rng.integer("seller", 1, salespersons),
        "order_date": _random_timestamp(
            rng, date(2023, 1, 1), date(2024, 12, 31), first_hour=7, last_minute=59
        ),
        "order_status": rng.weighted("status", ORDER_STATUSES),
        "payment_method": rng.choice("payment", ORDER_PAYMENT_METHODS),
        "delivery_region": rng.choice("delivery", ORDER_REGIONS),
    }
    return _generate_ids(spark, num_rows, "order_id").withColumns(columns)


def _generate_order_items(
    spark: SparkSession, orders: int, products: int, seed: int
) -> DataFrame:
    """Generate order items. An order's product IDs are distinct: their fixed stride never completes a full cycle."""
    order_rng = SeededRandom(seed, "order_id")
    item_rng = SeededRandom(seed, "item_id")
    max_items = max(LINES_PER_ORDER)
    num_items = least(order_rng.weighted("lines", LINES_PER_ORDER), lit(products))
    stride = order_rng.integer("step", 1, max(1, products // max_items))
    position = col("position")
    key_columns = {
        "item_id": (col("order_id") - 1) * max_items + position,
        "product_id": (order_rng.integer("start", 0, products - 1) + position * stride)
        % products
        + 1,
    }
    value_columns = {
        "quantity": item_rng.integer("units", 1, 5),
        "unit_price": _list_price(seed),
        "discount_pct": item_rng.weighted("line discount", LINE_DISCOUNTS),
    }
    items = _generate_ids(spark, orders, "order_id").withColumn(
        "position", explode(sequence(lit(1), num_items))
    )
    return items.withColumns(key_columns).withColumns(value_columns)


def generate_order_system(
    spark: SparkSession,
    orders: int,
    customers: int | None = None,
    products: int = 38,
    salespersons: int = 20,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Return the five order system tables by name, with valid foreign keys. Defaults to one customer per 100 orders."""
    customers = customers or max(1, orders // 100)
    tables = {
        "customers": _generate_customers(spark, customers, seed),
        "products": _generate_products(spark, products, seed),
        "salespersons": _generate_salespersons(spark, salespersons, seed),
        "sales_orders": _generate_orders(spark, orders, customers, salespersons, seed),
        "order_items": _generate_order_items(spark, orders, products, seed),
    }
    return {
        name: conform_to_schema(df, schemas.INPUT_TABLES[name])
        for name, df in tables.items()
    }
