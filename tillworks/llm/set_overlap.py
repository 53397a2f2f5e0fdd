"""Exact Jaccard verification of candidate clusters using full shingle sets.

A cluster that fits in one task is verified there. In a larger one, all members are first compared with one anchor,
which handles large groups of near-duplicates in linear time. Shingle counts then prune members that share only
boilerplate. Only the rest are compared with the cluster, block by block. Tasks return spanning forests, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.batches import Batches, concat_group_batches, map_groups
from tillworks.llm.clusters import find_connected_components
from tillworks.llm.ragged import lengths_to_offsets, concat_ranges
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize

BLOCK_SHINGLES = 500_000

# Short texts count as this many shingles, which also bounds the number of members in a block.
_MIN_WEIGHT = 500

_ROOT_SCHEMA = "set_key binary, root binary"


def find_component_roots(
    size: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each member's connected component. `is_linked(member, others)` returns a mask."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return roots


def _diff_from_majority(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (member, shingle id) pairs where each set differs from the majority set, ordered by member.

    Two sets have the same symmetric difference as their diffs, and near-duplicates have small diffs.
    """
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    members = np.repeat(np.arange(len(sizes)), sizes)
    is_majority = doc_freqs > len(sizes) / 2
    in_majority = is_majority[shingle_ids]
    missing = np.ones((len(sizes), is_majority.sum()), bool)
    missing[
        members[in_majority], (np.cumsum(is_majority) - 1)[shingle_ids[in_majority]]
    ] = False
    missing_members, missing_indices = np.nonzero(missing)
    members = np.concatenate((members[~in_majority], missing_members))
    shingle_ids = np.concatenate(
        (shingle_ids[~in_majority], np.flatnonzero(is_majority)[missing_indices])
    )
    order = np.argsort(members, kind="stable")
    return members[order], shingle_ids[order]


def _compute_exact_roots(block: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    sizes = np.diff(block["shingles"].offsets.to_numpy()).astype(np.int64)
    members, shingle_ids = _diff_from_majority(
        block["shingles"].flatten().to_numpy(), sizes
    )
    member_counts = np.bincount(members, minlength=len(block))
    shingle_counts = np.bincount(shingle_ids)
    member_offsets = lengths_to_offsets(member_counts)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    postings = members[np.argsort(shingle_ids)]

    def is_similar(member: int, others: np.ndarray) -> np.ndarray:
        ids = shingle_ids[member_offsets[member] : member_offsets[member + 1]]
        overlap = np.bincount(
            postings[concat_ranges(shingle_offsets[ids], shingle_counts[ids])],
            minlength=len(block),
        )
        symmetric_diff = len(ids) + member_counts[others] - 2 * overlap[others]
        intersection = (sizes[member] + sizes[others] - symmetric_diff) // 2
        return (
            intersection * threshold.denominator
            >= (intersection + symmetric_diff) * threshold.numerator
        )

    roots = block["set_key"].take(find_component_roots(len(block), is_similar))
    return pa.record_batch({"set_key": block["set_key"], "root": roots})


def _compute_roots_by_group(
    df: DataFrame, keys: list[str], threshold: Fraction
) -> DataFrame:
    def verify_group(group: Batches) -> Batches:
        yield _compute_exact_roots(concat_group_batches(group), threshold)

    return map_groups(
        df, xxhash64(*keys), verify_group, _ROOT_SCHEMA, order=["set_key"]
    )


def _with_shingle_occurrences(
    block: pa.RecordBatch, roots: pa.RecordBatch
) -> pa.RecordBatch:
    """Attach each distinct shingle to the first member containing it: in `alone` if unique to it, else in `shared`."""
    shingles = block["shingles"].flatten().to_numpy()
    offsets = block["shingles"].offsets.to_numpy()
    _, first_seen, counts = np.unique(shingles, return_index=True, return_counts=True)
    for name, indices in (
        ("alone", np.sort(first_seen[counts == 1])),
        ("shared", np.sort(first_seen[counts > 1])),
    ):
        list_offsets = pa.array(
            np.searchsorted(indices, offsets - offsets[0]), pa.int32()
        )
        roots = roots.append_column(
            name, pa.ListArray.from_arrays(list_offsets, shingles[indices])
        )
    return roots.append_column("cluster", block["cluster"]).append_column(
        "n_shingles", block["n_shingles"]
    )


def _required_block_count(block_shingles: int, condition: Column) -> Column:
    weight = when(condition, greatest("n_shingles", lit(_MIN_WEIGHT))).otherwise(0)
    return least(ceil(F.sum(weight) / block_shingles), count_if(condition))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("set_key"), col(block_count_col))


def _explode_block_range(start: Column, end: Column) -> Column:
    return explode(sequence(start.cast("long"), end - 1))


def _compare_blocks_with_anchor(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute roots for each block together with its cluster's anchor, and record the block's shingle occurrences."""

    def verify_block(group: Batches) -> Batches:
        block = concat_group_batches(group)
        yield _with_shingle_occurrences(block, _compute_exact_roots(block, threshold))

    is_anchor = col("set_key") == col("anchor")
    start = when(is_anchor, 0).otherwise(_assign_block("blocks"))
    blocks = members.withColumn(
        "block",
        _explode_block_range(
            start, when(is_anchor, col("blocks")).otherwise(start + 1)
        ),
    )
    schema = f"{_ROOT_SCHEMA}, alone array<long>, shared array<long>, cluster binary, n_shingles long"
    return materialize(
        map_groups(
            blocks,
            xxhash64("cluster", "block"),
            verify_block,
            schema,
            [~is_anchor, "set_key"],
        )
    )


def _find_unmatchable_sets(block_results: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `set_key` of each member with too many unique shingles to match anything in its cluster."""
    exploded = block_results.select(
        "*", posexplode(concat("alone", "shared")).alias("place", "shingle")
    )
    owner = when(col("place") < F.size("alone"), struct("set_key", "n_shingles")).alias(
        "of"
    )
    grouped = exploded.select(
        xxhash64("cluster", "shingle").alias("shingle"), owner
    ).groupBy("shingle")
    unique = grouped.agg(count("*").alias("blocks"), F.min("of").alias("of")).filter(
        "blocks = 1 AND of IS NOT NULL"
    )
    scaled_max_overlap = (col("n_shingles") - col("count")) * threshold.denominator
    unique_counts = unique.groupBy("of.set_key", "of.n_shingles").count()
    return unique_counts.filter(
        scaled_max_overlap < col("n_shingles") * threshold.numerator
    ).select("set_key")


def _link_oversized_clusters(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return spanning edges (`set_key`, `root`) for the clusters that are too large for one task."""
    block_results = _compare_blocks_with_anchor(members, threshold)
    block_edges = block_results.select("set_key", "root")
    candidates = materialize(
        block_edges.join(
            _find_unmatchable_sets(block_results, threshold), "set_key", "left_anti"
        )
    )
    members = members.join(candidates, "set_key").withColumn(
        "reached", col("root") == col("anchor")
    )

    # Blocks of members not connected to the anchor are numbered first. Each pairs with itself and every later block.
    block_counts = members.groupBy("cluster").agg(
        _required_block_count(block_shingles, ~col("reached")).alias("open_blocks"),
        _required_block_count(block_shingles, col("reached")).alias("reached_blocks"),
    )
    block_id = when(
        col("reached"), col("open_blocks") + _assign_block("reached_blocks")
    )
    pair_count = col("open_blocks") + when(col("reached"), 0).otherwise(
        col("reached_blocks")
    )
    block_pairs = skew_safe_join(
        members, block_counts.filter("open_blocks > 0"), ["cluster"]
    ).select(
        "cluster",
        "set_key",
        "shingles",
        block_id.otherwise(_assign_block("open_blocks")).alias("own"),
        _explode_block_range(lit(0), pair_count).alias("other"),
    )
    block_pairs = block_pairs.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    )
    return block_edges.union(
        _compute_roots_by_group(block_pairs, ["cluster", "low", "high"], threshold)
    )


def verify_components(
    members: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return the `root` of each `set_key`, given materialized (`cluster`, `set_key`, `id`, `n_shingles`, `shingles`).

    Two sets share a root if and only if pairs with Jaccard similarity >= `threshold` connect them within their cluster.
    """
    anchor = min_by("set_key", struct("id", "set_key")).alias("anchor")
    sizes = members.groupBy("cluster").agg(
        _required_block_count(block_shingles, lit(True)).alias("blocks"), anchor
    )
    oversized = materialize(sizes.filter("blocks > 1"))
    if oversized.isEmpty():
        return _compute_roots_by_group(members, ["cluster"], threshold)
    edges = _link_oversized_clusters(
        members.join(oversized, "cluster"), threshold, block_shingles
    )
    oversized_roots = find_connected_components(edges.toDF("a", "b"))
    return _compute_roots_by_group(
        members.join(oversized, "cluster", "left_anti"), ["cluster"], threshold
    ).union(oversized_roots)
