"""Tests for near-duplicate detection against brute force, with lowered limits so small inputs trigger skew handling."""

import numpy as np
import pytest

from tests.llm.support import (
    compute_expected_components,
    documents,
    replace_random_words,
    jaccard,
    prose,
    shingles,
)
from tests.support import create_df, collect_sorted_rows
from tillworks.llm import clusters
from tillworks.llm.chosen_path import ChosenPathForest
from tillworks.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillworks.llm.shingles import hash_shingles, signature

LONG_TEXT = prose(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (5, "two\n WORDS"),
    (6, "É"),
    (7, "é"),
    (8, LONG_TEXT),
    (9, replace_random_words(LONG_TEXT, 1, 300)),
    (10, LONG_TEXT[: len(LONG_TEXT) // 2] + prose(1, 30_000)),
    (11, prose(2, 50)),
    (11, prose(2, 50)),
    (11, "two words"),
    (None, prose(2, 50)),
    (None, prose(3, 50)),
]


@pytest.fixture(scope="module")
def corpus():
    """Build pairs around the threshold, a large near-duplicate cluster, a chain, and texts sharing a long prefix."""
    texts = [
        replace_random_words(prose(seed, 150), seed, num_replacements)
        for seed in range(60)
        for num_replacements in (0, seed % 8)
    ]
    texts += [
        replace_random_words(prose(100, 200), seed, seed % 8) for seed in range(150)
    ]
    texts.append(prose(101, 120))
    for seed in range(15):
        texts.append(replace_random_words(texts[-1], seed, 2))
    texts += [prose(102, 70) + " " + prose(200 + seed, 30) for seed in range(80)]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("leaf_size", "block_shingles"),
    [(256, 500_000), (8, 10_000)],
    ids=["roomy", "crowded"],
)
def test_components_match_brute_force(spark, corpus, leaf_size, block_shingles):
    forest = ChosenPathForest(0.85, leaf_size=leaf_size)
    result = find_near_duplicates(
        documents(spark, corpus),
        shingle_words=3,
        forest=forest,
        block_shingles=block_shingles,
    )
    component_ids = compute_expected_components(corpus, 3, 0.85)
    expected = [
        (
            doc_id,
            len(shingles(text, 3)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in corpus
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_detects_pairs_at_threshold_but_not_below(spark):
    def make_pair(pair_id, num_shared):
        words = [f"p{pair_id}w{position}" for position in range(100)]
        return [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[:num_shared])),
        ]

    rows = [
        row
        for pair_id in range(2000)
        for row in make_pair(pair_id, 85 if pair_id < 1500 else 84)
    ]
    result = find_near_duplicates(
        documents(spark, rows), shingle_words=1, forest=ChosenPathForest(0.85)
    )
    dropped_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(result.filter("NOT kept"), "doc_id")
    ]
    assert len(dropped_ids) >= 1495 and max(dropped_ids) < 3000


def test_handles_edge_case_rows(spark):
    result = find_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(result, "doc_id", "component_id", "kept") == [
        *[(doc_id, doc_id, True) for doc_id in (1, 2, 2, 3, 4)],
        (5, 4, False),
        *[(doc_id, doc_id, True) for doc_id in (6, 7, 8)],
        (9, 8, False),
        (10, 10, True),
        (11, 4, False),
        (11, 11, True),
        (11, 11, True),
        (None, 11, False),
        (None, None, True),
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(result)] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("edges_in_one_task", [0, 1000])
def test_finds_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, edges_in_one_task
):
    monkeypatch.setattr(clusters, "_EDGES_IN_ONE_TASK", edges_in_one_task)
    nodes = [bytes([node_id]) for node_id in np.random.default_rng(0).permutation(100)]
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *zip(nodes[40:69], nodes[41:70]),
        *((nodes[70], node) for node in nodes[70:]),
    ]
    components_df = clusters.find_connected_components(
        create_df(spark, "a binary, b binary", edges)
    )
    components = {
        frozenset(row[1])
        for row in components_df.groupBy("cluster")
        .agg({"node": "collect_list"})
        .collect()
    }
    assert components == {
        frozenset(nodes[:40]),
        frozenset(nodes[40:70]),
        frozenset(nodes[70:]),
    }


def test_signatures_estimate_jaccard_similarity():
    pairs = [
        (prose(seed, 300), replace_random_words(prose(seed, 300), seed, seed % 30))
        for seed in range(200)
    ]
    errors = [
        np.equal(*(signature(hash_shingles(text.encode(), 3)) for text in pair)).mean()
        - float(jaccard(*(shingles(text, 3) for text in pair)))
        for pair in pairs
    ]
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert ChosenPathForest(1.0).trees == 1
    assert (
        ChosenPathForest(0.85, 0.9).trees
        < ChosenPathForest(0.85).trees
        < ChosenPathForest(0.7).trees
    )
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathForest(0.1)
