"""Tests for exact deduplication and its pre-shuffle filter."""

import pytest
from pyspark.sql.functions import length

from tests.llm.support import documents
from tests.support import create_df, collect_sorted_rows
from tillworks.llm.exact_dedup import (
    ascii_lower,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tillworks.llm.sieve import filter_possible_matches, filter_definite_non_matches

LONG_TEXT = "long " * 400_000
ROWS = [
    (1, "Same"),
    (2, "same"),
    (3, "same"),
    (4, None),
    (5, ""),
    (6, LONG_TEXT + "a"),
    (7, LONG_TEXT + "b"),
    (8, LONG_TEXT + "a"),
    (9, "twice"),
    (9, "twice"),
    (9, "other"),
    (10, "É"),
    (11, "é"),
    (None, "same"),
    (None, "alone"),
]


def length_only(text):
    """Return a deliberately weak, length-based digest to force hash collisions."""
    return length(text).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_only])
def test_groups_by_exact_text_despite_hash_collisions(spark, digest):
    result = find_exact_duplicates(documents(spark, ROWS), digest=digest)
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 6, 2, False),
        (9, 9, 1, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (11, 11, 1, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]


def test_supports_ascii_only_case_folding_and_keeping_largest_id(spark):
    result = find_exact_duplicates(
        documents(spark, ROWS[:3] + ROWS[11:13]), normalise=ascii_lower, keep="largest"
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id") == [
        (1, 3),
        (2, 3),
        (3, 3),
        (10, 10),
        (11, 11),
    ]


@pytest.mark.parametrize("digest", [sha256, length_only])
def test_keeps_one_row_per_text_and_preserves_columns(spark, digest):
    docs = documents(spark, ROWS)
    result = drop_exact_duplicates(docs, digest=digest)
    assert result.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(result)] == [
        1,
        2,
        4,
        6,
        7,
        9,
        9,
        10,
        11,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_prefilter_separates_matching_and_non_matching_keys(spark):
    keys_df = create_df(spark, "id long", [(7,), (7,), (-3,), (None,)])
    df = spark.range(-50_000, 50_000).union(keys_df.filter("id IS NULL"))
    assert collect_sorted_rows(filter_possible_matches(df, keys_df, "id")) == [
        (-3,),
        (7,),
        (None,),
    ]
    assert filter_definite_non_matches(df, keys_df, "id").count() == 99_998
