"""Tests for Hilbert curve indexing and shard assignment."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, floor

from tests.llm.support import with_conflicting_columns
from tests.support import get_final_plan, create_df, collect_sorted_rows
from tillworks.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards

SCHEMA = "doc_id long, source string, quality double, bytes long"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{axis}" for axis in range(dimensions)]
    cells_df = create_df(
        spark, dict.fromkeys(axes, "int"), product(range(1 << bits), repeat=dimensions)
    )
    indexed_cells = collect_sorted_rows(
        cells_df.select(hilbert_index([col(axis) for axis in axes], bits), *axes)
    )
    assert [cell[0] for cell in indexed_cells] == list(range(1 << dimensions * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in pairwise(indexed_cells)
    )


@pytest.fixture(scope="module")
def rows():
    """Build skewed rows: a third share one cell, and the rest include null values, duplicates and null ids."""
    rng = random.Random(0)
    sources = [None, "", *"abcdef"]
    qualities = [None, float("inf"), *(rng.random() for _ in range(3000))]
    random_rows = [
        (n, rng.choice(sources), rng.choice(qualities), rng.choice([None, -1, 10, 500]))
        for n in range(4000)
    ]
    return (
        random_rows
        + [(n, "hot", 0.5, 100) for n in range(4000, 6000)]
        + [(None, "a", 0.1, 5)] * 11
    )


def test_shards_are_balanced_curve_ranges_with_consecutive_slots(spark, rows):
    df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    sharded_df = assign_hilbert_shards(df, ["source", "quality"], 7, ["doc_id"])
    assert collect_sorted_rows(
        sharded_df.select(*df.columns[:4])
    ) == collect_sorted_rows(df.select(*df.columns[:4]))
    sorted_rows = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in sorted_rows:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert list(slots_by_shard) == list(range(7)) and {
        len(slots) for slots in slots_by_shard.values()
    } == {858, 859}
    assert all(previous[2] <= current[2] for previous, current in pairwise(sorted_rows))
    assert not any(
        keyword in get_final_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_shards_can_be_balanced_by_size(spark, rows):
    sizes = Counter()
    for row in assign_hilbert_shards(
        create_df(spark, SCHEMA, rows), ["source", "bytes"], 5, ["doc_id"], "bytes"
    ).collect():
        sizes[row.shard] += max(row.bytes or 0, 0)
    assert len(sizes) == 5 and all(
        abs(size - sizes.total() / 5) < 500 for size in sizes.values()
    )


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).select(
        "id", (col("id") % 32).alias("x"), floor(col("id") / 32).alias("y")
    )
    write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16, ["id"]), f"{tmp_path}/shards"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert stored_df.count() == 1024
    assert [
        stored_df.filter(f"{axis} = 5").select("shard").distinct().count()
        for axis in "xy"
    ] == [4, 4]


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_hilbert_shards(
        create_df(spark, SCHEMA, [(None,) * 4] * count),
        ["source", "quality"],
        24,
        ["doc_id"],
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [(0, 0), (12, 0)][:count]
