"""Audits for sales and events that pass validation but may still need review."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    row_number,
    substring_index,
    when,
    xxhash64,
)

from tillworks.functions.draws import SeededRandom
from tillworks.operators.running import exact_quantiles
from tillworks.operators.sequences import find_sequence_gaps
from tillworks.operators.skew import skew_safe_join
from tillworks.sales.enrich import with_non_finite_as_null
from tillworks.sales.staging import with_clean_ids
from tillworks.session import materialize

# Sales that match on all of these columns are likely duplicates.
DUPLICATE_KEY_COLUMNS = [
    "sale_timestamp",
    "store_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price_ghs",
]


def find_duplicate_sales(sales_df: DataFrame) -> DataFrame:
    """Return sales that duplicate a sale with a lower transaction ID.

    Duplicates are rare, so the first pass shuffles only a hash of each sale. Sales that share a hash are then
    compared on the full key.
    """
    cleaned_df = with_clean_ids(with_non_finite_as_null(sales_df)).dropna(
        subset=DUPLICATE_KEY_COLUMNS
    )
    # Adding zero normalizes -0.0 to 0.0 so that equal prices have the same hash.
    fingerprint = xxhash64(*DUPLICATE_KEY_COLUMNS[:-1], col("unit_price_ghs") + 0.0)
    hashed_df = cleaned_df.select(
        "transaction_id", *DUPLICATE_KEY_COLUMNS, fingerprint.alias("fingerprint")
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidates_df = materialize(
        hashed_df.join(duplicate_hashes_df, "fingerprint", "left_semi")
    )
    groups_df = candidates_df.groupBy(*DUPLICATE_KEY_COLUMNS).agg(
        F.min("transaction_id").alias("original_transaction_id"),
        count("*").alias("group_size"),
    )
    return (
        skew_safe_join(candidates_df, groups_df, DUPLICATE_KEY_COLUMNS)
        .filter(col("transaction_id") != col("original_transaction_id"))
        .select("transaction_id", "original_transaction_id", "group_size")
    )


def find_price_outliers(
    sales_df: DataFrame, factor: float = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than `factor` times above or below their product's exact lower median price."""
    price = col("unit_price_ghs")
    median = col("median_price_ghs")
    priced_df = with_clean_ids(with_non_finite_as_null(sales_df)).filter(
        col("product_id").isNotNull() & (price > 0)
    )
    medians_df = (
        exact_quantiles(priced_df, "product_id", "unit_price_ghs", [Fraction(1, 2)])
        .filter(col("rows") >= min_sales)
        .select("product_id", col("quantiles")[0].alias("median_price_ghs"))
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        priced_df.join(materialize(medians_df), "product_id")
        .select(
            "transaction_id", "product_id", price, median, direction.alias("direction")
        )
        .filter(col("direction").isNotNull())
    )


def missing_events(events_df: DataFrame) -> DataFrame:
    """Return gaps in the event number sequence. IDs that are not `EVT-` followed by 1 to 18 digits are ignored."""
    valid_df = events_df.filter(col("event_id").rlike(r"\AEVT-[0-9]{1,18}\z"))
    gaps_df = find_sequence_gaps(
        valid_df.select(
            substring_index("event_id", "-", -1).try_cast("bigint").alias("number")
        )
    )
    return gaps_df.withColumn(
        "missing_events", col("last_missing") - col("first_missing") + 1
    )


def sample_per_store(
    sales_df: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of sales stratified by store, with a sampling weight for each row.

    Sales are ranked by a pseudorandom value derived from their ID, so the sample does not depend on row order. Each
    task emits only its first `sample_size` ranked rows per store, which bounds the shuffle.
    """
    cleaned_df = with_clean_ids(sales_df).select(
        "transaction_id", "store_id", "sale_timestamp"
    )
    sample_window = Window.partitionBy("store_id").orderBy(
        SeededRandom(seed, "transaction_id").uniform("audit"), "transaction_id"
    )
    sampled_df = (
        cleaned_df.withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
        .drop("place")
    )
    store_counts_df = cleaned_df.groupBy("store_id").agg(count("*").alias("store_rows"))
    weight = col("store_rows") / least("store_rows", lit(sample_size))
    return skew_safe_join(sampled_df, store_counts_df, ["store_id"]).withColumn(
        "sample_weight", weight
    )
