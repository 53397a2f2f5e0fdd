"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Hashes are shuffled for every row, but texts only if their hash may be duplicated. Identical texts are aggregated
map-side first, so a text with a billion copies reaches its reducer once per task.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from tillworks.llm.columns import (
    column,
    select_id_and_text,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillworks.llm.sieve import filter_possible_matches, filter_definite_non_matches
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize

Transform = Callable[[Column], Column]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    """Return the text's SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(text, 256))


def _content_hash(digest: Column) -> Column:
    return substring(digest, 1, 16).alias("hash")


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy("hash").count().filter("count > 1").select("hash")


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Transform | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    digest: Transform = sha256,
) -> DataFrame:
    """Return each row's id, the `keep_id` and `group_size` of its duplicate group, a `kept` flag and its `digest`.

    Texts are compared after `normalise`, and grouped by the first 128 bits of their `digest`. Null text is treated
    as empty, and empty texts are duplicates of each other. Repeated rows are each counted and returned, with the
    same result. A null id is kept only if its group has no other id. Empty input gives empty output. Other columns
    are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    if normalise:
        texts = texts.withColumn("text", normalise(col("text")))
    digests = materialize(texts.select("id", digest(col("text")).alias("digest")))
    hashes = digests.select("*", _content_hash(col("digest")))

    duplicate_hashes = skew_safe_join(
        hashes, _find_duplicate_hashes(hashes), ["hash"], "left_semi"
    )
    candidates = filter_possible_matches(texts, duplicate_hashes, "id").withColumn(
        "digest", digest(col("text"))
    )
    candidates = candidates.select("*", _content_hash(col("digest")))
    agg_exprs = {"smallest": F.min, "largest": F.max}[keep]("id").alias(
        "keep_id"
    ), count("*").alias("group_size")
    text_groups = candidates.groupBy("hash", "text").agg(*agg_exprs)
    groups = materialize(text_groups.drop("text"))

    # A hash with only one distinct text is a sufficient join key. Rows with a hash collision also join on the text.
    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        annotated = hashes.join(groups, "hash", "left")
    else:
        resolved = skew_safe_join(
            candidates.join(collisions, "hash"), text_groups, ["hash", "text"]
        ).drop("text")
        annotated = (
            hashes.join(collisions, "hash", "left_anti")
            .join(groups, "hash", "left")
            .unionByName(resolved)
        )
    keep_id = coalesce("keep_id", "id")
    return annotated.select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Transform = sha256,
) -> DataFrame:
    """Deduplicate rows by text, keeping the row with the smallest id (nulls last).

    Null text is treated as empty. If rows share both id and text, one is kept. All columns pass through unchanged.
    """
    rows = docs.select(
        pack_row(), column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    content_hash = _content_hash(digest(col("text")))
    hashes = materialize(rows.select("id", content_hash))
    duplicate_hashes = skew_safe_join(
        hashes, _find_duplicate_hashes(hashes), ["hash"], "left_semi"
    )
    first_row = min_by("row", struct(isnull("id"), "id")).alias("row")
    deduped = (
        filter_possible_matches(rows, duplicate_hashes, "id")
        .groupBy(content_hash, "text")
        .agg(first_row)
    )
    return unpack_row(
        filter_definite_non_matches(rows, duplicate_hashes, "id")
        .select("row")
        .union(deduped.select("row"))
    )
