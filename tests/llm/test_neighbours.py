"""Tests for nearest-neighbour search with multi-index hashing against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillworks.llm.binary_codes import BinaryEncoder, MultiIndex, hamming_distances
from tillworks.llm.neighbours import IndexConfig, find_nearest_neighbours


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


def test_hamming_radius_search_matches_brute_force():
    codes = np.random.default_rng(0).integers(64, size=(3000, 4)).astype(np.uint16)
    index = MultiIndex(codes, 6)
    for code in codes[:10]:
        for radius in range(27):
            assert (
                index.within(code, radius).tolist()
                == np.flatnonzero(hamming_distances(codes, code) <= radius).tolist()
            )


def test_learned_rotation_recovers_axes_of_rotated_square():
    rng = np.random.default_rng(1)
    corners = rng.choice([-1.0, 1.0], (400, 2))
    points = (corners + rng.normal(0, 0.1, corners.shape)) @ np.array([[1, 1], [-1, 1]])
    codes = BinaryEncoder.fit(points, 1, 2).codes(points)[:, 0]
    assert (
        len(set(codes))
        == len({(*corner, code) for corner, code in zip(corners, codes)})
        == 4
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_across_multiple_shards(spark, clustered):
    rng = np.random.default_rng(2)
    centroids = rng.normal(50, 3, (20, 32)) * clustered
    vectors = rng.normal(size=(3000, 32)) + rng.choice(centroids, 3000)
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = IndexConfig(sample_rows=800, least_shard_rows=800)
    actual = collect_sorted_rows(
        find_nearest_neighbours(df, df.filter("vec_id % 50 = 0"), plan=config)
    )
    distances = {
        query_id: np.linalg.norm(vectors - vectors[query_id], axis=1)
        for query_id in range(0, 3000, 50)
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in distances for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [distances[query_id][vec_id] for query_id, _, vec_id, _ in actual], 1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, query_distances in distances.items()
        for vec_id in np.argsort(query_distances)[1:11]
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.95 * len(ground_truth)


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (3, [1.0, -3.0]),
        (4, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (5, [1.0, 1.0, 1.0]),
        (6, [1.0, 1.0, 3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = embeddings(spark, rows)
    result = find_nearest_neighbours(df, df.filter("vec_id IN (1, 5) OR vec_id >= 10"))
    assert collect_sorted_rows(result) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 3.0),
        (5, 1, 6, 2.0),
    ]


def test_many_identical_vectors_are_ranked_by_id(spark):
    df = embeddings(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(500)])
    result = find_nearest_neighbours(
        df, df.filter("vec_id = 1"), 3, IndexConfig(shard_components=200)
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_rows(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )
