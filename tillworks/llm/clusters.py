"""Connected components for graphs made up mostly of stars and small cliques, such as near-duplicate graphs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit

from tillworks.llm.batches import Batches, concat_group_batches, map_groups
from tillworks.operators.components import connected_components
from tillworks.session import materialize

# Finish with single-task union-find if at most this many edges remain after the first contraction.
_EDGES_IN_ONE_TASK = 250_000


def _union_find(group: Batches) -> Batches:
    edges = concat_group_batches(group)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    parents = list(range(len(endpoints.dictionary)))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in zip(*endpoints.indices.to_numpy().reshape(2, -1).tolist()):
        parents[find(a)] = find(b)
    roots = endpoints.dictionary.take([find(node) for node in range(len(parents))])
    yield pa.record_batch({"root": endpoints.dictionary, "cluster": roots})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to the representative node of its `cluster`. Node ids are binary.

    Merging every node into its smallest neighbour resolves nearly all clusters. The remaining edges between merged
    nodes are contracted further in the same distributed way, unless they fit in a single task.
    """
    edges = materialize(edges)
    endpoints = explode(array("a", "b"))
    roots = materialize(
        edges.withColumn("node", endpoints)
        .groupBy("node")
        .agg(F.min(least("a", "b")).alias("root"))
    )
    root_edges = edges.join(roots.toDF("a", "root_a"), "a").join(
        roots.toDF("b", "root_b"), "b"
    )
    remaining = materialize(
        root_edges.filter("root_a != root_b")
        .select("root_a", "root_b")
        .distinct()
        .toDF("a", "b")
    )
    if remaining.count() <= _EDGES_IN_ONE_TASK:
        clusters = map_groups(
            remaining,
            lit(0),
            _union_find,
            "root binary, cluster binary",
            order=["a", "b"],
        )
    else:
        clusters = connected_components(remaining).select(
            col("node").alias("root"), col("smallest").alias("cluster")
        )
    return roots.join(clusters, "root", "left").select(
        "node", coalesce("cluster", "root").alias("cluster")
    )
