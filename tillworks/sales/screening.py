"""Validate incoming rows against the fact table's key and column constraints.

Validation adds `reason`, the rejection reason (null for valid rows), and `copies`, the number of identical
input rows before deduplication. Every row is returned by either `filter_accepted` or `rejected`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    raise_error,
    when,
)

from tillworks.functions.dates import nightly_run_time_col
from tillworks.functions.money import from_cents, to_cents, round_two_decimals
from tillworks.functions.reuse import built_once
from tillworks.operators.evaluation import (
    add_codegen_barrier,
    with_column_evaluated_once,
)
from tillworks.operators.skew import skew_safe_join
from tillworks.sales.enrich import with_fact_columns, with_non_finite_as_null
from tillworks.schemas import EXTRACT, FACT_SALES, parse_sql_type
from tillworks.session import materialize

KEY = "transaction_id"

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
TEXT_TOO_LONG = "text_too_long"
NUMBER_OUT_OF_RANGE = "number_out_of_range"

_SMALLINT_RANGE = (-32768, 32767)


def validate_keys(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate identical rows and flag those whose key is null or shared with a different row.

    `within` lists the columns that identify a batch when validating several batches at once.
    """
    key_columns = [*within, KEY]
    deduped_df = (
        with_non_finite_as_null(sales)
        .groupBy(*sales.columns)
        .agg(count("*").alias("copies"))
    )
    # Detect conflicts via `copies` so both sides of the join can reuse the deduplication shuffle.
    has_conflict = F.sum("copies") > F.max("copies")
    conflicts_df = (
        deduped_df.groupBy(*key_columns)
        .agg(has_conflict.alias("contested"))
        .filter("contested")
    )
    reason = when(col(KEY).isNull(), NULL_KEY).when(col("contested"), DUPLICATE_KEY)
    return (
        skew_safe_join(deduped_df, conflicts_df, key_columns, "left")
        .withColumn("reason", reason)
        .drop("contested")
    )


def exceeds_limit(name: str) -> Column:
    """Check whether an enriched value exceeds its fact column's limit. Nulls are allowed and evaluate to null."""
    type_name, size = parse_sql_type(FACT_SALES[name])
    if type_name == "varchar":
        return length(name) > size
    if type_name == "decimal":
        return F.abs(name) >= float("9" * (size - 2) + ".995")
    return ~col(name).between(*_SMALLINT_RANGE)


def _get_columns_of_type(type_name: str) -> list[str]:
    return [
        name
        for name, sql_type in FACT_SALES.items()
        if parse_sql_type(sql_type)[0] == type_name
    ]


@built_once
def _limit_violation_reason() -> Column:
    too_long = reduce(
        or_,
        (
            exceeds_limit(name)
            for name in _get_columns_of_type("varchar")
            if name in EXTRACT
        ),
    )
    out_of_range = reduce(
        or_, map(exceeds_limit, ["quantity", *_get_columns_of_type("decimal")])
    )
    return when(too_long, TEXT_TOO_LONG).when(out_of_range, NUMBER_OUT_OF_RANGE)


def validate_column_limits(validated_df: DataFrame) -> DataFrame:
    """Flag enriched rows that exceed a fact column's length or range, preserving any existing rejection reason."""
    return with_column_evaluated_once(
        validated_df, "reason", coalesce("reason", _limit_violation_reason())
    )


def screen_batch(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Enrich one batch and validate its keys and column limits."""
    return validate_column_limits(with_fact_columns(validate_keys(sales), run_time))


def screen_extract(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Enrich and validate a full extract like `screen_batch`, with a fast path for unique, non-null keys.

    The key column is checked on its own first. Full rows are shuffled only if it has duplicates or nulls.
    """
    invalid_keys_df = (
        sales.groupBy(KEY).count().filter((col("count") > 1) | col(KEY).isNull())
    )
    if not invalid_keys_df.isEmpty():
        return materialize(screen_batch(sales, run_time))
    unique_df = sales.withColumns(
        {"copies": lit(1).cast("bigint"), "reason": lit(None).cast("string")}
    )
    return validate_column_limits(with_fact_columns(unique_df, run_time))


def validate_delivery_keys(batches_df: DataFrame) -> DataFrame:
    """Validate keys within each daily batch and enrich its rows using that batch's nightly run time."""
    return with_fact_columns(
        validate_keys(batches_df, within=["batch_date"]),
        nightly_run_time_col("batch_date"),
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(col("reason").isNull())


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation with their first rejection reason, dropping derived fact columns."""
    derived_columns = [name for name in FACT_SALES if name not in EXTRACT]
    return validated_df.filter(col("reason").isNotNull()).drop(*derived_columns)


@built_once
def _cast_numeric_columns() -> dict[str, Column]:
    """Build casts that never fail on rejected rows, since Spark may push a downstream filter ahead of validation."""
    cast_exprs = {
        name: col(name).try_cast("smallint")
        for name in _get_columns_of_type("smallint")
    }
    for name in _get_columns_of_type("decimal"):
        cents = to_cents(round_two_decimals(name) if name in EXTRACT else name)
        cast_exprs[name] = when(
            ~exceeds_limit(name), from_cents(cents, parse_sql_type(FACT_SALES[name])[1])
        )
    return cast_exprs


def cast_to_storage_types(enriched_df: DataFrame) -> DataFrame:
    """Select the 31 fact columns in storage types. Expects rows from `filter_accepted` or `enforce_numeric_limits`."""
    return (
        add_codegen_barrier(enriched_df)
        .withColumns(_cast_numeric_columns())
        .selectExpr(*FACT_SALES)
    )


@built_once
def _assert_in_range() -> Column:
    overflow_col = coalesce(
        *(
            when(exceeds_limit(name), name)
            for name in ["quantity", *_get_columns_of_type("decimal")]
        )
    )
    message = format_string(
        "The %s of sale %s is beyond its column's limit; screen the sales first",
        overflow_col,
        KEY,
    )
    return when(overflow_col.isNotNull(), raise_error(message)).isNull()


def enforce_numeric_limits(enriched_df: DataFrame) -> DataFrame:
    """Add a lazy check that raises an error with the transaction ID if a number overflows its fact column."""
    return (
        with_column_evaluated_once(enriched_df, "fits", _assert_in_range())
        .filter("fits")
        .drop("fits")
    )
