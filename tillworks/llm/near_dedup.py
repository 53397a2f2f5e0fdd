"""Near-duplicate detection using MinHash signatures, a chosen-path join and exact verification of shingle sets.

Documents with identical shingle sets share one representative, so exact duplicates only cost their signature.
The corpus is scanned twice: once for the signatures, and once for the full sets of the few candidate documents.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillworks.llm.batches import map_slices
from tillworks.llm.chosen_path import ChosenPathForest
from tillworks.llm.clusters import find_connected_components
from tillworks.llm.columns import (
    column,
    select_id_and_text,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillworks.llm.set_overlap import BLOCK_SHINGLES, verify_components
from tillworks.llm.shingles import hash_shingles, signature
from tillworks.llm.sieve import filter_possible_matches, filter_definite_non_matches
from tillworks.operators.skew import skew_safe_join
from tillworks.session import materialize

DEFAULT_FOREST = ChosenPathForest(threshold=0.8)

_SET_METADATA_SCHEMA = "id long, text_key long, set_key binary, n_shingles long"


def _build_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Return each row's set metadata and shingle set.

    `set_key` is a 128-bit hash of the set. Empty sets are keyed by row id so that they never match across ids.
    """
    shingle_sets = [hash_shingles(text, width) for text in batch["text"].to_pylist()]
    ids = batch["id"].to_pylist()
    set_keys = [
        (
            xxh3_128_digest(shingles)
            if len(shingles)
            else f"empty set of row {id_}".encode()
        )
        for shingles, id_ in zip(shingle_sets, ids)
    ]
    metadata = batch.drop_columns("text").append_column(
        "set_key", pa.array(set_keys, pa.binary())
    )
    return (
        metadata.append_column(
            "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
        ),
        shingle_sets,
    )


def _with_signatures(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    metadata, shingle_sets = _build_shingle_sets(batch, width)
    return metadata.append_column(
        "signature",
        pa.array(
            [signature(shingles).tobytes() for shingles in shingle_sets], pa.binary()
        ),
    )


def _with_shingles(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    metadata, shingle_sets = _build_shingle_sets(batch, width)
    return metadata.append_column(
        "shingles",
        pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        ),
    )


def _assign_components(
    texts: DataFrame, width: int, forest: ChosenPathForest, block_shingles: int
) -> DataFrame:
    """Return each row's `id`, `text_key` and `n_shingles` with its component's `root`, `component_id` and `group_size`."""
    texts = texts.select(
        "id", xxhash64("text").alias("text_key"), col("text").cast("binary")
    )
    signatures = materialize(
        map_slices(
            texts,
            "text",
            partial(_with_signatures, width),
            f"{_SET_METADATA_SCHEMA}, signature binary",
        )
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0").select("set_key", "signature").distinct()
    )
    clusters = find_connected_components(forest.candidate_edges(distinct_sets)).toDF(
        "set_key", "cluster"
    )
    candidates = materialize(
        signatures.groupBy("set_key")
        .agg(F.min("id").alias("id"))
        .join(clusters, "set_key")
    )

    candidate_texts = filter_possible_matches(texts, candidates, "id")
    full_sets = map_slices(
        candidate_texts,
        "text",
        partial(_with_shingles, width),
        f"{_SET_METADATA_SCHEMA}, shingles array<long>",
    )
    members = materialize(
        full_sets.drop("id", "text_key")
        .dropDuplicates(["set_key"])
        .join(candidates, "set_key")
    )
    threshold = Fraction(forest.threshold).limit_denominator(10_000)
    roots = materialize(verify_components(members, threshold, block_shingles))

    with_roots = (
        signatures.drop("signature")
        .join(roots, "set_key", "left")
        .withColumn("root", coalesce("root", "set_key"))
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("id").alias("component_id"), count("*").alias("group_size")
    )
    return skew_safe_join(with_roots, component_stats, ["root"])


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    forest: ChosenPathForest = DEFAULT_FOREST,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its component), `kept` and `group_size`.

    Rows are linked if the Jaccard similarity of their full shingle sets is at least the forest's threshold. A text
    that is null or has no words is linked to no other id. Duplicate rows are all returned, and rows that share only
    an id are each evaluated on their own text. A null id is kept only if its component has no non-null id. Empty
    input gives an empty result; other columns are ignored.
    """
    components = _assign_components(
        select_id_and_text(docs, id_col, text_col),
        shingle_words,
        forest,
        block_shingles,
    )
    is_representative = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias(id_col),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    forest: ChosenPathForest = DEFAULT_FOREST,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component of `find_near_duplicates`.

    Duplicate rows are reduced to one. All columns pass through unchanged.
    """
    components = _assign_components(
        select_id_and_text(docs, id_col, text_col),
        shingle_words,
        forest,
        BLOCK_SHINGLES,
    )
    duplicate_keys = materialize(
        components.filter("group_size > 1").select("id", "text_key", "root").distinct()
    )
    text_key = xxhash64(text_or_empty(text_col)).alias("text_key")
    keyed_rows = docs.select(
        pack_row(), column(id_col).cast("long").alias("id"), text_key
    )
    candidates = skew_safe_join(
        filter_possible_matches(keyed_rows, duplicate_keys, "id"),
        duplicate_keys,
        ["id", "text_key"],
        "left",
    )
    singleton_key = when(isnull("root"), struct("id", "text_key"))
    first_row = min_by("row", struct(isnull("id"), "id", "text_key")).alias("row")
    representatives = candidates.groupBy("root", singleton_key).agg(first_row)
    return unpack_row(
        filter_definite_non_matches(keyed_rows, duplicate_keys, "id")
        .select("row")
        .union(representatives.select("row"))
    )
