"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each node of a random tree samples 1 / threshold signature positions on average, and assigns every member to one
child per position, keyed by the member's MinHash token at that position. Similar sets tend to share a path down to
a leaf, while dissimilar sets diverge early. Small nodes are compared by brute force, and oversized nodes are split
further. Enough independent trees are built for a pair at the threshold to collide with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, pmod, xxhash64
from xxhash import xxh3_64_digest

from tillworks.llm.batches import Batches, concat_group_batches, map_groups, map_slices
from tillworks.llm.ragged import concat_ranges
from tillworks.llm.set_overlap import find_component_roots
from tillworks.llm.shingles import SIGNATURE_SIZE, splitmix64
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize

# Nodes near the root are oversized anyway, so descend several levels per shuffle.
_LEVELS_PER_ROUND = 5

# Number of independent subtrees per oversized node, so that recall does not degrade with depth.
_SUBTREES = 3

# Central members are pruned from the tree when they make up _DENSE_SHARE of a node's partition. Each partition is a
# random sample, so all the others then reach at least _MAYBE_DENSE_SHARE, which tells them to link theirs as well.
_DENSE_SHARE, _MAYBE_DENSE_SHARE = 0.3, 0.05

_STEP_SCHEMA = "set_key binary, child long, partner binary"


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(
        -1, SIGNATURE_SIZE
    )


def _steps(
    set_keys: pa.Array, child: np.ndarray | None = None, partner: pa.Array | None = None
) -> pa.RecordBatch:
    """Build rows that either route a set to a `child` node or link it to a `partner`."""
    child = pa.nulls(len(set_keys), pa.int64()) if child is None else child
    partner = pa.nulls(len(set_keys), pa.binary()) if partner is None else partner
    return pa.record_batch({"set_key": set_keys, "child": child, "partner": partner})


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find pairs of Jaccard similarity `threshold` with probability `recall`, higher for closer pairs."""

    threshold: float
    recall: float = 0.999
    leaf_size: int = 256

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in [0.5, 1] and the recall in (0, 1)"
            )

    @cached_property
    def trees(self) -> int:
        """The minimum number of trees that achieves the target recall at any depth, accounting for MinHash variance."""
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        match_counts = np.arange(SIGNATURE_SIZE + 1)
        binom_coeffs = np.array(
            [float(math.comb(SIGNATURE_SIZE, k)) for k in match_counts]
        )
        pmf = (
            binom_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SIGNATURE_SIZE - match_counts)
        )

        def propagate_round(collision_prob: np.ndarray) -> np.ndarray:
            for _ in range(_LEVELS_PER_ROUND):
                split_prob = 1 - collision_prob * match_counts / SIGNATURE_SIZE
                collision_prob = 1 - split_prob**min_branches * (
                    1 - extra_branch_prob + extra_branch_prob * split_prob
                )
            return collision_prob

        subtree_recall = np.ones(len(match_counts))
        for _ in range(100):
            subtree_recall = 1 - (1 - propagate_round(subtree_recall)) ** _SUBTREES
        miss_prob = 1 - propagate_round(subtree_recall)
        return next(
            num_trees
            for num_trees in count(1)
            if pmf @ miss_prob**num_trees <= 1 - self.recall
        )

    def _differing_tokens(self, num_stddevs: float) -> float:
        """Return the mean Hamming distance of a pair at the threshold, plus `num_stddevs` standard deviations."""
        mean = SIGNATURE_SIZE * (1 - self.threshold)
        return mean + num_stddevs * math.sqrt(mean * self.threshold)

    def _descend(
        self, batch: pa.RecordBatch, node: int, num_trees: int
    ) -> pa.RecordBatch:
        """Expand all paths of each member by one round of levels, in `num_trees` trees rooted at `node`."""
        signatures = _decode_signatures(batch)
        roots = splitmix64(
            np.full(num_trees, node).view(np.uint64)
            + np.arange(num_trees, dtype=np.uint64)
        )
        members = np.repeat(np.arange(len(batch)), num_trees)
        paths = np.tile(roots, len(batch))
        for _ in range(_LEVELS_PER_ROUND):
            fanout = (1 / self.threshold + (paths >> 40) / (1 << 24)).astype(np.int64)
            seeds = splitmix64(
                np.repeat(paths, fanout)
                + concat_ranges(np.ones_like(fanout), fanout).view(np.uint64)
            )
            members = np.repeat(members, fanout)
            paths = splitmix64(seeds ^ signatures[members, seeds % SIGNATURE_SIZE])
        return _steps(batch["set_key"].take(members), child=paths.view(np.int64))

    def _compare_all(self, leaf: pa.RecordBatch) -> pa.RecordBatch:
        """Compare all signatures in a leaf and return a spanning forest of the pairs that may reach the threshold."""
        signatures = _decode_signatures(leaf)
        max_distance = self._differing_tokens(4)

        def is_candidate(member: int, others: np.ndarray) -> np.ndarray:
            return (signatures[others] != signatures[member]).sum(
                axis=1
            ) <= max_distance

        roots = find_component_roots(len(leaf), is_candidate)
        non_roots = np.flatnonzero(roots != np.arange(len(leaf)))
        return _steps(
            leaf["set_key"].take(non_roots),
            partner=leaf["set_key"].take(roots[non_roots]),
        )

    def _thin_out(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split a random partition of an oversized node, pruning the members that splitting would never separate.

        These central members are close to the node's majority signature. They are removed from the tree and compared
        on their full sets instead, along with every member close enough to match one of them. All of these are linked
        to the node through a hub keyed by the majority signature, so that a large cluster of near-duplicates produces
        the same edges in every tree.
        """
        signatures = _decode_signatures(batch)
        node = batch["node"][0].as_py()
        majority = np.sort(signatures, axis=0)[len(batch) // 2]
        distance = (signatures != majority).sum(axis=1)
        is_central = distance <= self._differing_tokens(2)
        if is_central.mean() >= _MAYBE_DENSE_SHARE:
            candidate_keys = batch["set_key"].filter(
                distance <= self._differing_tokens(2) + self._differing_tokens(4)
            )
            linked_keys = pa.concat_arrays(
                [candidate_keys, pa.array([node.to_bytes(8, signed=True)])]
            )
            yield _steps(
                linked_keys,
                partner=pa.repeat(xxh3_64_digest(majority), len(linked_keys)),
            )
        yield self._descend(
            batch.filter(~is_central) if is_central.mean() >= _DENSE_SHARE else batch,
            node,
            _SUBTREES,
        )

    def _visit(self, group: Batches) -> Batches:
        members = concat_group_batches(group)
        return (
            [self._compare_all(members)]
            if members["parts"][0].as_py() == 1
            else self._thin_out(members)
        )

    def candidate_edges(self, sets: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) that connect similar (`set_key`, `signature`) rows, directly or transitively.

        The edge count is bounded by the number of node visits. An endpoint may also be the 8-byte id of a hub or node.
        """
        steps = materialize(
            map_slices(
                sets,
                "signature",
                lambda batch: self._descend(batch, 0, self.trees),
                _STEP_SCHEMA,
            )
        )
        rounds = []
        while not rounds or not steps.filter("child IS NOT NULL").isEmpty():
            members = steps.filter("child IS NOT NULL").select(
                "set_key", col("child").alias("node")
            )
            node_sizes = members.groupBy("node").count().filter("count > 1")
            nodes = node_sizes.select(
                "node", ceil(col("count") / self.leaf_size).alias("parts")
            )
            visits = skew_safe_join(members, nodes, ["node"]).join(sets, "set_key")
            salted_key = xxhash64(
                "node", pmod(xxhash64("set_key", "node"), col("parts"))
            )
            steps = materialize(
                map_groups(visits, salted_key, self._visit, _STEP_SCHEMA)
            )
            rounds.append(steps)
        edges = reduce(DataFrame.union, rounds).filter("partner IS NOT NULL")
        return edges.select(
            col("set_key").alias("a"), col("partner").alias("b")
        ).distinct()
