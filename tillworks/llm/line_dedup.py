"""Remove lines that are exact or near duplicates of an earlier line in the corpus, using only DataFrame functions.

Identical lines are deduplicated first, so a line with a billion copies enters the similarity join once. They are
identified by SHA-256 digest. Text is shuffled only for lines with a candidate and documents with a line to remove.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.columns import select_id_and_text
from tillworks.llm.exact_dedup import sha256
from tillworks.llm.line_join import (
    find_candidate_postings,
    find_earlier_matches,
    hash_word_sets,
)
from tillworks.llm.sieve import filter_possible_matches, filter_definite_non_matches
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize, temporary_settings

# Most stages process a small fraction of the corpus, so coalesce partitions by data size rather than core count.
_COALESCE_BY_SIZE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}


def _build_search_config(rarity_slots: int) -> dict[str, str]:
    return {
        # The candidate search's shuffle files are larger than the corpus, and not needed once its result is written.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Word counting is three times as fast with a vectorized hash map that fits all slots. Results are unaffected.
        "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
            max(16, (rarity_slots - 1).bit_length())
        ),
    }


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into non-blank lines. The `place` struct orders them by id (nulls last) and position."""
    text = col("text")
    cleaned = when(
        text.contains("\t") | text.contains("\r"), regexp_replace(text, r"[\t\r]", " ")
    ).otherwise(text)
    documents = texts.select("id", xxhash64(text).alias("text_key"), text)
    lines = documents.select(
        "id", "text_key", posexplode_outer(split(cleaned, "\n")).alias("at", "line")
    )
    location = struct(isnull("id").alias("lacks_id"), "id", "text_key", "at").alias(
        "place"
    )
    return lines.filter(ltrim("line") != "").select(
        xxhash64("line").alias("line_key"), location, "line"
    )


def _find_duplicate_candidates(
    lines: DataFrame, threshold: Fraction, rarity_slots: int
) -> DataFrame:
    """Return the postings of lines that may have an exact or near duplicate, partitioned by `line_key`."""
    word_sets = hash_word_sets(lines).groupBy("line_key", "hashes").count()
    # Filtering on the count lets both consumers reuse the shuffle that deduplicates the lines.
    return find_candidate_postings(
        word_sets.filter("count > 0"), threshold, rarity_slots
    ).repartition("line_key")


def _find_lines_to_remove(
    texts: DataFrame, threshold: Fraction, rarity_slots: int
) -> DataFrame:
    """Return the location of each duplicate line (`place`) and of an earlier line that it matches (`match`)."""
    with temporary_settings(texts.sparkSession, _build_search_config(rarity_slots)):
        postings = materialize(
            _find_duplicate_candidates(_explode_lines(texts), threshold, rarity_slots)
        )
    lines = materialize(
        filter_possible_matches(_explode_lines(texts), postings, "line_key").withColumn(
            "digest", sha256(col("line"))
        )
    )
    first_seen = materialize(lines.groupBy("digest").agg(F.min("place").alias("first")))
    exact_duplicates = (
        lines.join(first_seen, "digest")
        .filter("place != first")
        .select("place", "first")
    )

    word_postings = postings.filter("longest IS NOT NULL")
    candidates = (
        filter_possible_matches(lines.drop("place"), word_postings, "line_key")
        .distinct()
        .join(first_seen, "digest")
        .drop("digest")
    )
    candidates = materialize(
        candidates.orderBy("first").withColumn("number", monotonically_increasing_id())
    )
    near_duplicates = (
        find_earlier_matches(word_postings, candidates, threshold)
        .join(candidates.selectExpr("number", "first AS place"), "number")
        .join(candidates.selectExpr("number AS match", "first"), "match")
    )
    return exact_duplicates.union(near_duplicates.select("place", "first")).toDF(
        "place", "match"
    )


def drop_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    rarity_slots: int = 1 << 18,
) -> DataFrame:
    """Return each row's id, its `text` with duplicate lines dropped, and a `removed` array describing those lines.

    A line is dropped if the Jaccard similarity between its lowercased words and those of any earlier line, kept or
    not, is at least `threshold`. Words are delimited by spaces, tabs and carriage returns. Lines are ordered by id
    (nulls last) and position. `removed` lists each dropped `line` by zero-based index, with the `match_id` and
    `match_line` of a line that it duplicates.

    Blank lines are always kept, and null text is treated as empty. Duplicate rows count as one document and each
    get its result; different texts with the same id are ordered by hash. Empty input gives empty output. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1 or rarity_slots < 2 or rarity_slots.bit_count() != 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and rarity_slots a power of two from 2 on"
        )
    texts = select_id_and_text(docs, id_col, text_col)
    removal = struct(
        col("place.at").alias("line"),
        col("match.id").alias("match_id"),
        col("match.at").alias("match_line"),
    )
    with temporary_settings(docs.sparkSession, _COALESCE_BY_SIZE_CONFIG):
        removals = _find_lines_to_remove(
            texts, Fraction(threshold).limit_denominator(10_000), rarity_slots
        )
        edits = removals.groupBy("place.id", "place.text_key")
        edits = materialize(
            edits.agg(sort_array(collect_set(removal)).alias("removed"))
        )

    texts = texts.withColumn("text_key", xxhash64("text"))
    with_edits = skew_safe_join(
        filter_possible_matches(texts, edits, "id"), edits, ["id", "text_key"], "left"
    )
    rows = with_edits.unionByName(
        filter_definite_non_matches(texts, edits, "id"), allowMissingColumns=True
    )
    rows = rows.withColumn("lines", when(isnotnull("removed"), split("text", "\n")))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed.line")
    deduped_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return rows.select(
        col("id").alias(id_col),
        coalesce(deduped_text, "text").alias("text"),
        coalesce("removed", array()).alias("removed"),
    )
