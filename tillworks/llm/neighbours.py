"""Approximate nearest neighbours by multi-index hashing, reranked on the original vectors.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Each shard is
indexed in one task, and the queries are streamed through that index. Neither side is broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tillworks.llm.batches import Batches, concat_group_batches, map_groups
from tillworks.llm.binary_codes import BinaryEncoder, MultiIndex, hamming_distances
from tillworks.llm.columns import column
from tillworks.llm.sampling import hash_sample
from tillworks.session import materialize, get_shuffle_partitions

_CALIBRATION_QUERIES = 200
_MATCH_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for the nearest-neighbour index.

    The rotation and the Hamming radius are fitted on at most `sample_rows` rows, sampled by id hash. The radius is
    calibrated to reach the target `recall` against a brute-force search of that sample.

    Every query is replicated to every shard, so shards are as large as a task can hold: about `shard_components`
    vector elements. If that would leave tasks idle, they shrink to a minimum of `least_shard_rows` rows.
    """

    substrings: int = 20
    substring_bits: int = 12
    recall: float = 0.98
    sample_rows: int = 8192
    shard_components: int = 1 << 23
    least_shard_rows: int = 8192


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        column(id_col).cast("long"), column(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vectors = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _fit_encoder_and_radius(
    vectors: DataFrame, row_count: int, k: int, plan: IndexConfig
) -> tuple[BinaryEncoder, int]:
    sample_table = hash_sample(vectors, "id", plan.sample_rows, row_count).toArrow()
    sample = np.unique(_to_matrix(sample_table["vector"].combine_chunks()), axis=0)
    coder = BinaryEncoder.fit(sample, plan.substrings, plan.substring_bits)
    codes = coder.codes(sample)
    neighbour_distances = [np.zeros(1, np.int32)]
    for query_idx in np.random.default_rng(0).permutation(len(sample))[
        :_CALIBRATION_QUERIES
    ]:
        nearest = np.argsort(_euclidean_distances(sample, sample[query_idx]))[1 : k + 1]
        neighbour_distances.append(hamming_distances(codes[nearest], codes[query_idx]))
    return coder, math.ceil(
        np.quantile(np.concatenate(neighbour_distances), plan.recall)
    )


class _ShardIndex:
    """In-memory index over the vectors of one shard."""

    def __init__(self, rows: pa.RecordBatch, coder: BinaryEncoder):
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"])
        self._index = MultiIndex(coder.codes(self._vectors), coder.substring_bits)
        self._bits = coder.directions.shape[1]

    def nearest(
        self, query_id: int, query: np.ndarray, code: np.ndarray, radius: int, k: int
    ) -> pa.RecordBatch:
        """Rerank the candidates within `radius` and return the top `k`, widening the radius if there are too few."""
        for search_radius in range(radius, self._bits + len(code), len(code)):
            candidates = self._index.within(code, search_radius)
            candidates = candidates[self._ids[candidates] != query_id]
            if len(candidates) >= k:
                break
        ids = self._ids[candidates]
        scores = _euclidean_distances(self._vectors[candidates], query)
        top_k = np.lexsort((ids, scores))[:k]
        return pa.record_batch(
            {
                "query_id": np.full(len(top_k), query_id),
                "id": ids[top_k],
                "score": scores[top_k],
            }
        )


def _search_shard(coder: BinaryEncoder, radius: int, k: int, rows: Batches) -> Batches:
    """Index the shard's vectors, which must precede the queries in `rows`, then run the queries block by block."""
    blocks = (
        batch.filter(pc.equal(batch["is_query"], query_flag))
        for batch in rows
        for query_flag in (False, True)
    )
    shard_index = None
    for is_query, block_group in groupby(
        filter(len, blocks), lambda block: block["is_query"][0].as_py()
    ):
        if not is_query:
            shard_index = _ShardIndex(concat_group_batches(block_group), coder)
        elif shard_index:
            for block in block_group:
                queries = _to_matrix(block["vector"])
                for query in zip(block["id"].to_numpy(), queries, coder.codes(queries)):
                    yield shard_index.nearest(*query, radius, k)


def _search_all_shards(
    vectors: DataFrame,
    queries: DataFrame,
    dimension: int,
    row_count: int,
    k: int,
    plan: IndexConfig,
) -> DataFrame:
    """Return each shard's top `k` matches per query, among the `row_count` vectors of the given `dimension`."""
    parallelism = min(
        get_shuffle_partitions(vectors.sparkSession), row_count // plan.least_shard_rows
    )
    num_shards = max(
        math.ceil(row_count * dimension / plan.shard_components), parallelism
    )
    vectors, queries = (
        rows.filter(size("vector") == dimension) for rows in (vectors, queries)
    )
    index_rows = vectors.withColumns(
        {"is_query": lit(False), "shard": pmod(F.hash("id"), lit(num_shards))}
    )
    query_rows = queries.withColumn("is_query", lit(True))
    query_rows = query_rows.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    search = partial(
        _search_shard, *_fit_encoder_and_radius(vectors, row_count, k, plan), k
    )
    return map_groups(
        index_rows.unionByName(query_rows),
        col("shard"),
        search,
        _MATCH_SCHEMA,
        order=["is_query"],
    )


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    plan: IndexConfig = IndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours: `query_id`, `rank`, the row's id and Euclidean `score`.

    A query never matches its own id, and gets all other rows if there are fewer than `k`. Ties go to the smaller id.
    Rows are excluded if the id is null or the vector is null, empty, all zeros or has a null or non-finite element.
    Rows are deduplicated by id, keeping the vector that sorts first. Each vector dimension is indexed separately.
    Empty input gives an empty result; other columns are ignored.
    """
    vectors, queries = materialize(
        _select_valid_vectors(rows, id_col, vector_col)
    ), _select_valid_vectors(queries, id_col, vector_col)
    dimension_counts = vectors.groupBy(size("vector")).count().collect()
    matches_per_dimension = (
        _search_all_shards(vectors, queries, dimension, row_count, k, plan)
        for dimension, row_count in dimension_counts
    )
    matches = reduce(
        DataFrame.union,
        matches_per_dimension,
        rows.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0),
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = matches.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")
