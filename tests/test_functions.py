"""Tests for money, text and date column expressions."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import create_df
from tillworks.functions import money
from tillworks.functions.dates import ISO_TIMESTAMP_PATTERN, parse_timestamp
from tillworks.functions.text import clean_id, clean_label


def evaluate(spark, sql_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {sql_type}", zip(values))
        .select(expression)
        .collect()
    ]


def test_round_cents_matches_numpy(spark):
    amounts = np.arange(-5000, 20000) / 100 * 0.15
    assert (
        evaluate(spark, "double", amounts.tolist(), money.round_cents(col("x")))
        == amounts.round(2).tolist()
    )


def test_raw_amounts_round_half_away_from_zero(spark):
    values = [1.005, -1.005, 0.125, 19.99, float("nan"), float("-inf"), None]
    assert evaluate(spark, "double", values, money.raw_amount_to_cents("x")) == [
        101,
        -101,
        13,
        1999,
        None,
        None,
        None,
    ]


def test_max_stored_amount_round_trips_through_cents(spark):
    amounts = [Decimal("999999999999.99"), Decimal("-0.07")]
    assert (
        evaluate(
            spark, "decimal(14,2)", amounts, money.from_cents(money.to_cents("x"), 14)
        )
        == amounts
    )


@pytest.mark.parametrize("scale", [1, 2, 4])
def test_ratios_match_exact_arithmetic(spark, scale):
    randint = random.Random(scale).randint
    pairs = [
        (Decimal(randint(-limit, limit)) / 100, Decimal(randint(-40, 40)))
        for limit in (100, 10**14) * 300
    ]
    ratios_df = create_df(spark, "a decimal(18,2), b decimal(18,2)", pairs).select(
        money.exact_ratio("a", "b", scale)
    )
    with localcontext(prec=60):
        expected = [
            (a / b).quantize(Decimal(10) ** -scale, ROUND_HALF_UP) if b else None
            for a, b in pairs
        ]
    assert [row[0] for row in ratios_df.collect()] == expected


def test_mean_just_below_half_cent_rounds_down(spark):
    amounts_df = spark.range(20001).select((col("id") % 2 / 100).alias("x"))
    assert amounts_df.agg(money.exact_mean("x")).first()[0] == 0


def test_aggregates_over_all_null_column(spark):
    null_df = create_df(spark, "x double", [(None,)])
    aggregates_df = null_df.agg(
        money.exact_sum("x"), money.exact_total("x"), money.exact_mean("x")
    )
    assert aggregates_df.first() == (None, 0, None)


CLEANED_LABELS = {
    " in-STORE ": "In-Store",
    "MoMo": "Momo",
    "2L": "2l",
    "ÎLE VORNÉ": "Île Vorné",
    "kid's cap,  blue": "Kid'S Cap,  Blue",
    "\tsports\t": "\tSports\t",
    "a| b||c |": "A| B||C |",
    "a_b\nc": "A_B\nC",
    "  ": "",
    None: None,
}


@pytest.mark.parametrize("usual", [(), ("MoMo", "2L", "ÎLE VORNÉ")])
def test_clean_label_normalizes_and_is_idempotent(spark, usual):
    cleaned = list(CLEANED_LABELS.values())
    assert (
        evaluate(
            spark, "string", [*CLEANED_LABELS, *cleaned], expr(clean_label("x", usual))
        )
        == cleaned * 2
    )


def test_clean_id_trims_spaces_but_not_tabs(spark):
    assert evaluate(
        spark, "string", [" cust01 ", "a\t", None], expr(clean_id("x"))
    ) == ["CUST01", "A\t", None]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-1-01 10:00:00",
        "0000-01-01 10:00:00",
        "2024-01-01",
    ]
    texts = [
        "2024-02-29 23:59:59",
        "2024-01-01 10:00:00\n",
        "2024-01-01T10:00:00",
        *invalid,
    ]
    assert (
        evaluate(spark, "string", texts, parse_timestamp(col("x")))
        == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * 7
    )


def test_iso_parsing_preserves_microseconds_and_rejects_time_zones(spark):
    texts = [
        "2025-01-08T00:30:48.000001",
        "2025-01-08T00:30:48Z",
        "2025-01-08T00:30:48.0000001",
    ]
    parsed = evaluate(
        spark, "string", texts, parse_timestamp(col("x"), ISO_TIMESTAMP_PATTERN)
    )
    assert parsed == [datetime(2025, 1, 8, 0, 30, 48, 1), None, None]
