"""Exact set-similarity self-join of lines, based on PPJoin (Xiao, Wang, Lin and Yu, WWW 2008).

Each line is treated as a set of words. With words sorted rarest first, two similar lines must share a word in their
prefixes, so only the prefixes are indexed. Length and positional filters, and parity bitmaps that give a lower bound
on the symmetric difference, prune nearly all other pairs inside the join. No filter produces false negatives: hash
collisions between different words can only make two lines look more similar than they are.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.session import materialize, get_shuffle_partitions

_FILTER_COLUMNS = ("all_bits", "half_bits", "size", "longest")

# One 64-bit bitmap is selective enough for short lines. At this size and above, a second one splits it in two.
_LONG_LINE_WORDS = 64

# Lines are only joined within a size band. Each band is wider than the previous one by this factor.
_BAND_GROWTH = 1.5

_WITNESSES_PER_KEY = 4


def _split_lowercase(line_col: str) -> Column:
    """Lowercase a line and split it on spaces. The result may contain empty tokens."""
    return split(lower(line_col), " ")


def _words(line_col: str) -> Column:
    return array_remove(array_distinct(_split_lowercase(line_col)), "")


def _select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns through a generator, so that the optimizer cannot inline the expressions downstream."""
    return df.select(struct(*columns).alias("computed")).select(
        inline_outer(array("computed"))
    )


def hash_word_sets(lines: DataFrame) -> DataFrame:
    """Return the `line_key` of each `line` and the 32-bit `hashes` of its words, deduplicated by 64-bit hash."""
    hashes64 = array_distinct(
        transform(_split_lowercase("line"), lambda token: xxhash64(token))
    )
    # If nested in another `transform`, this expression would be interpreted instead of using codegen.
    word_sets = _select_with_barrier(
        lines, "line_key", array_remove(hashes64, xxhash64(lit(""))).alias("wide")
    )
    return word_sets.selectExpr(
        "line_key", "transform(wide, word -> int(word >> 32)) AS hashes"
    )


def _slot_shift(num_slots: int) -> int:
    """Return the right shift that extracts the slot index from the leading bits of a 32-bit hash."""
    return 32 - (num_slots - 1).bit_length()


def _build_rarity_masks(word_sets: DataFrame, num_slots: int) -> Column:
    """Build an XOR mask for each hash slot that replaces the slot bits with the slot's rank by line frequency.

    Masked hashes stay distinct and sort from rare to frequent. Words in the same slot share a count, which affects
    performance but not results, since any fixed ordering is correct.
    """
    spark = word_sets.sparkSession
    shift = _slot_shift(num_slots)
    # Every task emits a count for nearly every slot, so fewer, larger partitions shuffle less data.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 8
    )
    hashes = word_sets.coalesce(num_partitions).select(
        explode_outer("hashes").alias("hash")
    )
    counts = hashes.groupBy(
        shiftrightunsigned("hash", shift).cast("long").alias("id")
    ).count()
    by_count = sort_array(
        collect_list(coalesce("count", lit(0)) * num_slots + col("id"))
    )
    by_slot = sort_array(
        transform(by_count, lambda entry, rank: entry % num_slots * num_slots + rank)
    )

    def build_mask(entry: Column, slot: Column) -> Column:
        signed_rank = (entry % num_slots - num_slots // 2).cast("int")
        return shiftleft(signed_rank.bitwiseXOR(slot), shift)

    return (
        spark.range(num_slots)
        .join(counts, "id", "left")
        .agg(transform(by_slot, build_mask))
        .scalar()
    )


def _parity_bitmap(predicate: str) -> str:
    return f"aggregate(hashes, 0L, (bits, hash) -> bits ^ shiftleft(bigint({predicate}), hash))"


def _build_prefix_postings(
    word_sets: DataFrame, threshold: Fraction, num_slots: int
) -> DataFrame:
    """Build one posting, with a join `key`, for each prefix word of a line and each size band it could match in.

    A line with exact duplicates gets an extra sentinel posting that has no word and a null `longest`.
    """
    numerator, denominator = threshold.as_integer_ratio()
    by_rarity = f"sort_array(transform(hashes, hash -> coalesce(hash ^ masks[hash >>> {_slot_shift(num_slots)}], 0)))"
    prefix = f"slice({by_rarity}, 1, int(size(hashes) * {denominator - numerator}L DIV {denominator}) + 1)"
    lines = _select_with_barrier(
        word_sets.withColumn("masks", _build_rarity_masks(word_sets, num_slots)),
        "line_key",
        expr(f"{_parity_bitmap('true')} AS all_bits"),
        expr(
            f"if(size(hashes) < {_LONG_LINE_WORDS}, NULL, {_parity_bitmap('hash < 0')}) AS half_bits"
        ),
        expr("size(hashes) AS size"),
        expr(f"concat({prefix}, if(count > 1, array(NULL), array())) AS prefix"),
    )
    postings = lines.select("*", posexplode_outer("prefix").alias("position", "code"))
    max_match_size = expr(
        f"(size - position) * {numerator + denominator}L DIV {numerator} - size"
    )
    postings = postings.withColumn("longest", when(isnotnull("code"), max_match_size))
    band_bounds = (
        log(_BAND_GROWTH, size).cast("int")
        for size in (col("size"), greatest("size", "longest"))
    )
    postings = postings.withColumn("band", explode_outer(sequence(*band_bounds)))
    return postings.select(
        "line_key",
        *_FILTER_COLUMNS,
        F.hash(coalesce("code", "line_key"), "band").alias("key"),
    )


def _join_keys_match() -> Column:
    return col("own.key") == col("other.key")


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Build the filter condition for two postings, aliased `own` and `other`, that share a join key.

    `longest` is the size of the longest line that can still match if this is the first shared word, so it serves
    as both the positional and the length filter.
    """
    numerator, denominator = threshold.as_integer_ratio()
    diff_bits = "own.all_bits ^ other.all_bits"
    half_diff_bits = "own.half_bits ^ other.half_bits"
    within_bound = f"* {denominator + numerator}L <= (own.size + other.size) * {denominator - numerator}L"
    return expr(
        f"bit_count({diff_bits}) {within_bound}"
        " AND other.size <= own.longest AND own.size <= other.longest"
        f" AND coalesce(bit_count({half_diff_bits}) + bit_count({diff_bits} ^ {half_diff_bits}), 0) {within_bound}"
    )


def find_candidate_postings(
    word_sets: DataFrame, threshold: Fraction, num_slots: int
) -> DataFrame:
    """Return the postings of distinct lines (`line_key`, `hashes`, `count`) that pass all filters with another line.

    Each line with a `count` above one is also returned once with a null `longest`. Word frequencies are counted over
    all lines in a table of `num_slots` hash slots (a power of two), which every task holds in memory.
    """
    postings = _build_prefix_postings(word_sets, threshold, num_slots)
    is_candidate_pair = _passes_candidate_filters(threshold) & (
        col("own.line_key") != col("other.line_key")
    )
    condition = _join_keys_match() & (is_candidate_pair | isnull("own.longest"))
    return postings.alias("own").join(
        postings.alias("other").hint("merge"), condition, "left_semi"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the earliest `match` for each `number` whose exact Jaccard similarity meets the threshold."""
    texts = pairs.join(lines.select("number", "line"), "number")
    texts = texts.join(
        lines.selectExpr("number AS match", "line AS match_line"), "match"
    )
    word_sets = _select_with_barrier(
        texts,
        "number",
        "match",
        _words("line").alias("one"),
        _words("match_line").alias("other"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    is_similar = f"size(array_intersect(one, other)) * {numerator + denominator}L >= (size(one) + size(other)) * {numerator}L"
    return materialize(
        word_sets.filter(is_similar)
        .groupBy("number")
        .agg(F.min("match").alias("match"))
    )


def find_earlier_matches(
    postings: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match `lines` (`line_key`, `number`, `line`) to a similar lower-numbered line, returning (`number`, `match`).

    One match per line is enough, so each line is first verified against a single candidate, taken from the few
    earliest lines under its keys. Only lines still unmatched are verified against all their candidates. This avoids
    all-pairs comparison within large clusters of near-duplicates.
    """
    postings = materialize(
        postings.join(lines.select("line_key", "number"), "line_key").drop("line_key")
    )

    def find_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        condition = (
            _join_keys_match()
            & _passes_candidate_filters(threshold)
            & (col("other.number") < col("own.number"))
        )
        return (
            left.alias("own")
            .join(right.alias("other"), condition)
            .selectExpr("own.number", "other.number AS match")
        )

    buckets = postings.groupBy("key", pmod(F.hash("number"), lit(_WITNESSES_PER_KEY)))
    earliest = buckets.agg(
        *(min_by(name, "number").alias(name) for name in ("number", *_FILTER_COLUMNS))
    )
    initial_pairs = (
        find_pairs(postings, earliest.hint("rebalance"))
        .groupBy("number")
        .agg(F.min("match").alias("match"))
    )
    matched = _verify_candidate_pairs(initial_pairs, lines, threshold)
    unmatched = postings.join(matched, "number", "left_anti")
    return matched.union(
        _verify_candidate_pairs(
            find_pairs(unmatched, postings).distinct(), lines, threshold
        )
    )
