"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. The graph
shrinks by a constant factor regardless of topology, so even a long chain takes a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
)

from tillworks.functions.draws import SeededRandom
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize


def _find_merge_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` that has an edge to the `root` it merges into.

    The hash seed changes only every second iteration, so a star graph of any size collapses in two iterations.
    """
    endpoints = explode(array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("option", endpoints)
    return candidates.groupBy("node").agg(
        min_by("option", SeededRandom(iteration // 2, "option").bits("merge")).alias(
            "root"
        )
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    edges_with_roots = edges.join(merges.toDF("a", "root_a"), "a").join(
        merges.toDF("b", "root_b"), "b"
    )
    endpoints = least("root_a", "root_b").alias("a"), greatest(
        "root_a", "root_b"
    ).alias("b")
    return (
        edges_with_roots.filter(col("root_a") != col("root_b"))
        .select(*endpoints)
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its component's `smallest` node and `size`."""
    # Materialize each iteration instead of checkpointing it. A checkpoint retains Spark's join size estimates,
    # which would compound into numbers so large that query planning takes minutes.
    edges, merge_history = materialize(edges), []
    while not merge_history or not edges.isEmpty():
        merge_history.append(materialize(_find_merge_roots(edges, len(merge_history))))
        edges = materialize(_contract_edges(edges, merge_history[-1]))

    roots = merge_history.pop()
    for merges in reversed(merge_history):
        resolved = merges.join(roots.toDF("root", "final_root"), "root", "left")
        roots = resolved.select("node", coalesce("final_root", "root").alias("root"))
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return skew_safe_join(roots, components, ["root"]).drop("root")
