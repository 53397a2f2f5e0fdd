"""A fixed-size Bloom filter that avoids shuffling most rows whose join key has no match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The broadcast has at most this many rows of two longs, regardless of the number of keys.
_BITMAP_WORDS = 1 << 20


def _word_and_bit(key_col: str) -> tuple[Column, Column]:
    key_hash = xxhash64(key_col)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)), bit


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str, how: str
) -> DataFrame:
    word, bit = _word_and_bit(key_col)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0),
        how,
    )


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, null included, plus false positives, so an exact check must follow.

    The false positive rate is about 1% for 700,000 keys and nearly 100% for 300 million.
    """
    return _join_bloom_filter(df, keys_df, key_col, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return exactly the rows that `filter_possible_matches` drops."""
    return _join_bloom_filter(df, keys_df, key_col, "left_anti")
