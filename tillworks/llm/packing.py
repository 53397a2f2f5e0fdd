"""Pack documents into training sequences in id order, using dynamic programming.

A sequence may end at a document or sentence boundary. Cuts are chosen to minimize padding plus the penalties for
splitting documents. The corpus is range-partitioned by id and the ranges are packed in parallel, each as a stream
of bounded chunks. This costs at most one partially filled sequence per chunk. A skewed id, such as null, is salted
across as many ranges as its rows need.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.llm.batches import Batches, map_groups, map_slices
from tillworks.llm.columns import select_id_and_text
from tillworks.llm.ragged import lengths_to_offsets
from tillworks.llm.sampling import hash_sample
from tillworks.llm.word_bpe import tokenizer_for
from tillworks.session import materialize, get_shuffle_partitions

# Matches a word ending in a full stop, question mark or exclamation mark, plus any closing quotes or brackets.
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)\]]* $""")

# Above this limit, ranges grow in size instead of number. This bounds the id sample used to find their boundaries.
_MAX_RANGES = 1 << 16
_SAMPLED_IDS_PER_RANGE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings, including sequence `length`, end-of-document token id and cut penalties (in padding tokens)."""

    length: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 32
    forced_cut_penalty: int = 256
    documents_per_range: int = 4096
    tokens_per_stretch: int = 2_000_000


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of the ascending `positions`, at most `max_length` apart.

    A window from i to j costs `max_length - (positions[j] - positions[i]) + penalties[j]`. The position terms cancel
    along any chain of windows, so the best start for j is the cheapest one in range: the head of a monotonic queue.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        while queue[0][1] < positions[index] - max_length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += max_length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, positions[index], index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


@lru_cache(maxsize=2)
def _build_sentence_end_mask(definition: str) -> np.ndarray:
    token_texts = (
        token.decode(errors="replace")
        for token in tokenizer_for(definition).token_bytes.to_pylist()
    )
    return np.array([_SENTENCE_END.search(text) is not None for text in token_texts])


def _get_token_id_dtype(definition: str) -> np.dtype:
    """Return the narrowest dtype that fits every token id, to reduce shuffle size."""
    return np.min_scalar_type(len(tokenizer_for(definition).token_bytes))


def _find_allowed_cuts(
    ends_sentence: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and their penalties. `doc_offsets` are the document boundaries."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[1:][ends_sentence] = config.sentence_cut_penalty
    # Keep the end-of-document token with the document's last sentence.
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = max(1, config.length // 128)
    for span_idx in np.flatnonzero(np.diff(boundaries) > config.length):
        penalties[boundaries[span_idx] + step : boundaries[span_idx + 1] : step] = (
            config.forced_cut_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _chunk_documents(
    documents: Batches, token_dtype: np.dtype, config: PackingConfig
) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    chunk, token_count = [], 0
    for batch in documents:
        for id_range, doc_id, token_buffer in zip(
            *(batch[name].to_pylist() for name in ("group", "id", "ids"))
        ):
            chunk.append((id_range, doc_id, np.frombuffer(token_buffer, token_dtype)))
            token_count += len(token_buffer) // token_dtype.itemsize + 1
            if token_count >= config.tokens_per_stretch:
                yield chunk
                chunk, token_count = [], 0
    if chunk:
        yield chunk


def _pack_range(documents: Batches, definition: str, config: PackingConfig) -> Batches:
    sequence_count = 0
    for chunk in _chunk_documents(documents, _get_token_id_dtype(definition), config):
        (id_range, *_), doc_ids, encoded_docs = zip(*chunk)
        text_token_ids = np.concatenate(encoded_docs)
        text_ends = np.cumsum([len(tokens) for tokens in encoded_docs])
        token_ids = np.insert(text_token_ids.astype("<u4"), text_ends, config.end_id)
        doc_offsets = lengths_to_offsets([len(tokens) + 1 for tokens in encoded_docs])
        ends_sentence = np.insert(
            _build_sentence_end_mask(definition)[text_token_ids], text_ends, False
        )
        cuts = np.array(
            find_optimal_cuts(
                *_find_allowed_cuts(ends_sentence, doc_offsets, config), config.length
            )
        )

        segment_offsets = np.union1d(doc_offsets, cuts)
        starts = segment_offsets[:-1]
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        sequence_idx = np.searchsorted(cuts, starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer((4 * segment_offsets).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "id": pa.array(doc_ids, pa.int64()).take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(segment_offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": (id_range << 32) + sequence_count + sequence_idx,
                "offset": starts - cuts[sequence_idx],
            }
        )
        sequence_count += len(cuts) - 1


def _to_sort_keys(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ids.fill_null(np.iinfo(np.int64).min).to_numpy()


def _find_skewed_ids(texts: DataFrame, rows_per_range: int) -> DataFrame:
    """Return each id with more than `rows_per_range` rows (`crowded_id`) and the number of ranges it needs (`parts`).

    There are always fewer skewed ids than ranges.
    """
    counts = (
        texts.groupBy(col("id").alias("crowded_id"))
        .count()
        .filter(col("count") > rows_per_range)
    )
    return materialize(
        counts.select("crowded_id", ceil(col("count") / rows_per_range).alias("parts"))
    )


def _compute_range_boundaries(
    texts: DataFrame, skewed_ids: DataFrame, row_count: int, rows_per_range: int
) -> np.ndarray:
    """Return the starting id of each range after the first. Hash sampling makes the boundaries deterministic."""
    sample_size = math.ceil(row_count / rows_per_range) * _SAMPLED_IDS_PER_RANGE
    sample = hash_sample(
        texts.select("id").dropna(), "id", sample_size, row_count
    ).toArrow()
    starts = np.sort(_to_sort_keys(sample["id"]))[
        _SAMPLED_IDS_PER_RANGE::_SAMPLED_IDS_PER_RANGE
    ]
    skewed_id_values, range_counts = skewed_ids.toArrow().columns
    return np.sort(
        np.concatenate(
            [
                starts,
                np.repeat(_to_sort_keys(skewed_id_values), range_counts.to_numpy()),
            ]
        )
    )


def _salt_skewed_ids(
    texts: DataFrame, skewed_ids: DataFrame, rows_per_range: int
) -> DataFrame:
    """Add a salt column, `part`, that assigns each row to one of its id's ranges. It is 0 unless the id is skewed.

    Duplicate rows are counted and re-expanded with a copy index, so they are also spread across ranges and the salt
    is deterministic when a task is retried.
    """
    join_condition = col("id").eqNullSafe(col("crowded_id"))
    counts = (
        texts.join(broadcast(skewed_ids), join_condition)
        .groupBy("id", "text", "parts")
        .count()
    )
    blocks = counts.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, lit(rows_per_range)))
    )
    last_copy = least(col("first") + rows_per_range, "count") - 1
    repartitioned = blocks.repartition(
        get_shuffle_partitions(texts.sparkSession), "id", "text", "first"
    )
    copies = repartitioned.withColumn("copy", explode(sequence("first", last_copy)))
    salted = copies.select(
        "id", "text", pmod(xxhash64("text", "copy"), "parts").alias("part")
    )
    return (
        texts.join(broadcast(skewed_ids), join_condition, "left_anti")
        .withColumn("part", lit(0))
        .union(salted)
    )


def pack_sequences(
    docs: DataFrame,
    definition: str,
    config: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment. `definition` is the tokenizer file content.

    Each segment has its document's id, its `start` in that document, its `length`, its token `ids` as little-endian
    32-bit integers, the document's `doc_tokens` count including the end-of-document token, its `sequence_id` and its
    `offset` in that sequence. Sequence ids increase with document ids but are not consecutive. A sentence is split
    only if it is longer than a sequence.

    A null or empty text produces only the end-of-document token. Every row is packed, including duplicates. Null ids
    sort first, and rows that share an id are adjacent and in a deterministic order. Empty input gives an empty
    result; other columns are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    row_count = texts.count()
    rows_per_range = max(config.documents_per_range, math.ceil(row_count / _MAX_RANGES))
    skewed_ids = _find_skewed_ids(texts, rows_per_range)
    range_starts = _compute_range_boundaries(
        texts, skewed_ids, row_count, rows_per_range
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = tokenizer_for(broadcast_definition.value).encode(
            batch["text"].to_pylist()
        )
        downcast_ids = token_ids.values.to_numpy().astype(
            _get_token_id_dtype(broadcast_definition.value)
        )
        buffers = [
            None,
            pa.py_buffer(token_ids.offsets.to_numpy() * downcast_ids.itemsize),
            pa.py_buffer(downcast_ids),
        ]
        id_range = (
            np.searchsorted(range_starts, _to_sort_keys(batch["id"]), "right")
            - batch["part"].to_numpy()
        )
        serialized_ids = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        return pa.record_batch(
            {"id_range": id_range, "id": batch["id"], "ids": serialized_ids}
        )

    segments = map_groups(
        map_slices(
            _salt_skewed_ids(texts, skewed_ids, rows_per_range),
            "text",
            encode_batch,
            "id_range long, id long, ids binary",
        ),
        col("id_range"),
        lambda documents: _pack_range(documents, broadcast_definition.value, config),
        "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        order=["id", "ids"],
    )
    return segments.withColumnRenamed("id", id_col)
