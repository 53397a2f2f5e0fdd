"""Tests for line deduplication against a brute-force reference."""

import random
from fractions import Fraction

import pytest

from tests.llm.support import documents, replace_random_words, jaccard, prose
from tests.support import create_df, collect_sorted_rows
from tillworks.llm import line_dedup, line_join
from tillworks.llm.line_dedup import drop_similar_lines


def to_word_set(line):
    return set(line.lower().split())


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_drops_exactly_the_lines_with_an_earlier_match(spark, threshold):
    rng = random.Random(0)
    lines = [prose(seed, rng.randint(1, 14), vocabulary=14) for seed in range(300)]
    for size in (9, 64, 400):
        lines += [
            replace_random_words(prose(size, size), seed, rng.randint(0, size // 5))
            for seed in range(60)
        ]
    lines += [
        " ".join(f"v{i}" for i in range(size))
        for size in (4, 5, 16, 20, 25, 32, 40, 51, 64, 80, 100, 126)
    ]
    rng.shuffle(lines)
    lines_by_key = {(i // 6, i % 6): line for i, line in enumerate(lines)}
    rows = [
        (doc_id, "\n".join(lines[6 * doc_id : 6 * doc_id + 6]))
        for doc_id in range(len(lines) // 6)
    ]

    def is_duplicate_of(key, other_key):
        return other_key < key and jaccard(
            to_word_set(lines_by_key[key]), to_word_set(lines_by_key[other_key])
        ) >= Fraction(str(threshold))

    duplicate_keys = {
        key
        for key in lines_by_key
        if any(is_duplicate_of(key, other_key) for other_key in lines_by_key)
    }
    result = drop_similar_lines(
        documents(spark, rows), threshold, rarity_slots=256
    ).collect()
    matches = {
        (row.doc_id, removed.line): (removed.match_id, removed.match_line)
        for row in result
        for removed in row.removed
    }
    assert set(matches) == duplicate_keys and all(
        is_duplicate_of(*pair) for pair in matches.items()
    )
    assert sorted((row.doc_id, row.text) for row in result) == [
        (
            doc_id,
            "\n".join(
                lines_by_key[doc_id, line_number]
                for line_number in range(6)
                if (doc_id, line_number) not in duplicate_keys
            ),
        )
        for doc_id, _ in rows
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 50_000, vocabulary=10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b\n\n \nB\tA\r\n\nÉ\n"),
        (4, "twice\né"),
        (4, "twice\né"),
        (5, long_text),
    ]
    rows += [
        (6, replace_random_words(long_text, 0, 2000) + "\nend"),
        (7, "same\n" * 5000),
        (None, "twice\nlast"),
    ]
    result = drop_similar_lines(documents(spark, rows), rarity_slots=256)
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "text", "size(removed)")
    ) == [
        (1, "", 0),
        (2, "", 0),
        (3, "a b\n\n \n\nÉ\n", 1),
        (4, "twice", 1),
        (4, "twice", 1),
        (5, long_text, 0),
        (6, "end", 1),
        (7, "same\n", 4999),
        (None, "last", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(documents(spark, []), rarity_slots=256).collect() == []


def test_candidate_plan_reuses_exchanges_without_python_udfs_or_masks_column(
    spark, tmp_path
):
    create_df(
        spark, "id long, text string", [(1, "a b"), (2, "b a\nb a")]
    ).write.parquet(f"{tmp_path}/texts")
    candidates_df = line_dedup._find_duplicate_candidates(
        line_dedup._explode_lines(spark.read.parquet(f"{tmp_path}/texts")),
        Fraction(4, 5),
        256,
    )
    assert len(candidates_df.collect()) == 3
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange") >= 3
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "AS masks")
    )


def test_line_with_exact_duplicates_can_match_an_earlier_line(spark):
    rows = [(1, "a b c d e\nalone"), (2, "a b c d\nx y"), (3, "a b c d\nX  Y\nx y")]
    result = drop_similar_lines(documents(spark, rows), rarity_slots=2)
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (1, "a b c d e\nalone"),
        (2, "x y"),
        (3, ""),
    ]


def test_masked_hashes_stay_distinct_and_sort_from_rare_to_frequent(spark):
    frequent = -(1 << 31)
    mid_frequency = 5
    rare = (1 << 31) - 2
    rare_same_bucket = (1 << 31) - 1
    lines = [
        ([frequent, mid_frequency, rare, rare_same_bucket],),
        *[([frequent, mid_frequency],)] * 2,
        ([frequent],),
    ]
    hashes_df = create_df(spark, "hashes array<int>", lines)
    masks = hashes_df.select(line_join._build_rarity_masks(hashes_df, 16)).first()[0]
    by_rarity = sorted(
        lines[0][0],
        key=lambda word_hash: word_hash ^ masks[word_hash % (1 << 32) >> 28],
    )
    assert by_rarity == [rare, rare_same_bucket, mid_frequency, frequent]
    assert {(mask >> 28 ^ bucket) % 16 for bucket, mask in enumerate(masks)} == set(
        range(16)
    )


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"threshold": 1.5}, {"rarity_slots": 1000}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        drop_similar_lines(documents(spark, []), **arguments)
