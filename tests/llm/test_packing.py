"""Tests for sequence packing: split points are optimal, and chunks reproduce the input tokens exactly."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tests.llm.support import documents
from tests.support import collect_sorted_rows
from tillworks.llm.packing import PackingConfig, find_optimal_cuts, pack_sequences


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cut_cost_matches_brute_force(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *rng.choices(range(1, 8), k=11)]).tolist()
    penalties = dict(zip(positions, rng.choices([0, 0, 3, 9], k=12)))

    def compute_cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else 1e9
            for start, end in pairwise(cuts)
        )

    candidate_cuts = (
        [0, *inner_cuts, positions[-1]]
        for size in range(11)
        for inner_cuts in combinations(positions[1:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 10)
    ) == min(map(compute_cost, candidate_cuts))


def generate_sentences(seed, count):
    rng = random.Random(seed)
    words = ["cats", "chase", "small", "mice"]
    return " ".join(
        " ".join(rng.choices(words, k=rng.randint(1, 9))) + "." for _ in range(count)
    )


def test_chunks_preserve_tokens_in_order_and_end_at_sentence_boundaries(
    spark, definition, library_tokenizer
):
    rows = [
        (None, "no id."),
        (0, None),
        (1, ""),
        (2, "twice."),
        (2, "twice."),
        (3, "unending " * 3000),
    ]
    rows += [
        (doc_id, generate_sentences(doc_id, doc_id % 25)) for doc_id in range(10, 300)
    ]
    config = PackingConfig(
        length=64,
        sentence_cut_penalty=2,
        documents_per_range=100,
        tokens_per_stretch=4000,
    )
    chunks = (
        pack_sequences(documents(spark, rows), definition, config)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    expected = [
        (doc_id, position, token, len(ids))
        for doc_id, text in rows
        for ids in [
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        ]
        for position, token in enumerate(ids)
    ]
    actual = [
        (chunk.doc_id, position, token, chunk.doc_tokens)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    ]
    assert actual == expected

    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        end_offsets = np.cumsum([chunk.length for chunk in sequence]).tolist()
        assert [chunk.offset for chunk in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 64
    last_token_ids = {
        int(np.frombuffer(chunk.ids, "<u4")[-1])
        for chunk in chunks
        if chunk.doc_id != 3
    }
    assert last_token_ids == {1, library_tokenizer.token_to_id(".</w>")}
    assert len(actual) / (64 * len(sequences)) > 0.92


def test_does_not_split_documents_unnecessarily(spark, definition):
    rows = [(doc_id, "cats chase mice. " * 10) for doc_id in range(2)]
    chunks_df = pack_sequences(
        documents(spark, rows), definition, PackingConfig(length=64)
    )
    assert collect_sorted_rows(chunks_df, "doc_id", "length", "sequence_id") == [
        (0, 41, 0),
        (1, 41, 1),
    ]


def test_output_is_independent_of_input_partitioning(spark, definition):
    docs = documents(spark, [(n, generate_sentences(n, 5)) for n in range(200)])
    config = PackingConfig(64, documents_per_range=50)
    assert collect_sorted_rows(
        pack_sequences(docs, definition, config)
    ) == collect_sorted_rows(pack_sequences(docs.repartition(7), definition, config))


def test_skewed_ids_are_spread_across_ranges_in_order(
    spark, definition, library_tokenizer
):
    rows = [(None, generate_sentences(n, 1)) for n in range(500)] + [
        (20, "the same row.")
    ] * 500
    rows += [(n, generate_sentences(n, 1)) for n in range(40)]
    docs = documents(spark, rows)
    config = PackingConfig(64, documents_per_range=50)
    chunks = (
        pack_sequences(docs, definition, config)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    actual = Counter(
        (chunk.doc_id, *np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    )
    assert actual == Counter(
        (n, *library_tokenizer.encode(text, add_special_tokens=False).ids, 1)
        for n, text in rows
    )
    assert [doc_id for doc_id, _ in groupby(chunk.doc_id for chunk in chunks)] == [
        None,
        *range(40),
    ]
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) <= 100
    assert (
        chunks
        == pack_sequences(docs.repartition(7), definition, config)
        .orderBy("sequence_id", "offset")
        .collect()
    )


def test_empty_input_returns_no_rows(spark, definition):
    assert pack_sequences(documents(spark, []), definition).collect() == []
