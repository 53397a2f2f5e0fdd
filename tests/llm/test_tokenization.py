"""Tests for the BPE transducer against the `tokenizers` library and a naive merge implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tests.llm.support import documents, prose
from tests.support import create_df, collect_sorted_rows
from tillworks.llm import tokenization
from tillworks.llm.merge_transducer import MergeTransducer, compute_lookahead_bound
from tillworks.llm.word_bpe import WordBpe, read_tokenizer_file, tokenizer_for

FRAGMENTS = [
    *"'srtevmldA1 .\n\t\x1c\x85\xa0ÉİΣßǅ²½\u0301\u200d中😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'ll",
]


@pytest.fixture(scope="module")
def tokenizer(definition):
    return tokenizer_for(definition)


def encode_with_reference(library_tokenizer, text):
    return library_tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(
    tokenizer, library_tokenizer, texts
):
    expected = [encode_with_reference(library_tokenizer, text) for text in texts]
    assert tokenizer.encode(texts).to_pylist() == expected
    for ids in expected:
        expected_text = library_tokenizer.decode(ids, skip_special_tokens=False)
        assert tokenizer.decode(np.array(ids, int), spelled=True) == expected_text


def test_latin_character_normalisation_matches_reference(tokenizer, library_tokenizer):
    texts = [f"a{chr(code_point)}b {chr(code_point)}'s" for code_point in range(0x400)]
    assert tokenizer.encode(texts).to_pylist() == [
        encode_with_reference(library_tokenizer, text) for text in texts
    ]


def test_encodes_words_longer_than_window(tokenizer, library_tokenizer):
    rng = random.Random(1)
    length = 12 * tokenizer.transducer.window
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "ha", "etaoinshr", "!?.", "😂❤é")
    ]
    assert tokenizer.encode(words).to_pylist() == [
        encode_with_reference(library_tokenizer, word) for word in words
    ]


def apply_merges_naively(tokens, merges):
    for left, right, merged in merges:
        result = []
        for token in tokens:
            result[-1:] = (
                [merged]
                if (result[-1:], token) == ([left], right)
                else [*result[-1:], token]
            )
        tokens = result
    return tokens


def apply_merges_streaming(merges, widths, word):
    byte_token_ids = np.arange(256, dtype=np.int32)
    transducer = MergeTransducer(
        np.array(merges), np.array(widths), byte_token_ids, byte_token_ids
    )
    # Use the smallest window that still makes progress, so that an insufficient lookahead is exposed.
    transducer.window = transducer.lookahead + max(widths)
    batches = transducer.stable_tokens(np.array(word), np.array([0, len(word)]))
    return [token for tokens, _ in batches for token in tokens]


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    widths = [1, 1, 1]
    merges = {}
    while len(merges) < 12:
        pair = tuple(
            rng.choices(range(len(widths)), [1 / width**2 for width in widths], k=2)
        )
        if pair not in merges:
            merges[pair] = len(widths)
            widths.append(widths[pair[0]] + widths[pair[1]])
    rules = [(*pair, merged) for pair, merged in merges.items()]
    word = rng.choices(range(3), k=400)
    assert apply_merges_streaming(rules, widths, word) == apply_merges_naively(
        word, rules
    )


def test_merge_chain_requires_full_length_lookahead():
    chain = [(token, token + 1, 20 + token) for token in reversed(range(19))]
    widths = [1] * 20 + [2] * 19
    assert compute_lookahead_bound(np.array(chain), np.array(widths)) == 20
    for word in ([*range(20)] * 4, [*range(19)] * 4):
        assert apply_merges_streaming(chain, widths, word) == apply_merges_naively(
            word, chain
        )
    with pytest.raises(ValueError, match="no lookahead"):
        compute_lookahead_bound(
            np.array([(2, 0, 3), (0, 1, 2)]), np.array([1, 1, 2, 3])
        )


def test_decoder_buffers_incomplete_utf8_sequences(tokenizer):
    text = "größe 中文字 😀🙈 naïve"
    decoder = tokenizer.decoder()
    ids = tokenizer.encode([text]).values.to_numpy()
    chunks = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert "" in chunks and "".join(chunks) + decoder.finish() == text


def test_rejects_vocabulary_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="mark word ends"):
        WordBpe(read_tokenizer_file("byte_bpe_50k.json"))


def test_edge_case_rows_round_trip_exactly(spark, definition, library_tokenizer):
    long_text = (
        prose(0, 100_000)
        .replace("w", "wörd ")
        .translate(str.maketrans("0123456789", "abcdefghij"))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (3, "two words"),
        (4, long_text),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    expected = [
        (doc_id, encode_with_reference(library_tokenizer, text or ""), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(tokenization.round_trip(docs, definition)) == expected
    decoded_df = tokenization.decode(tokenization.encode(docs, definition), definition)
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text) for doc_id, _, text in expected
    ]
    assert tokenization.round_trip(documents(spark, []), definition).collect() == []


def test_invalid_token_ids_and_bytes_do_not_fail_job(spark, definition):
    sequences_df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, 320, -1, 10**6])]
    )
    assert collect_sorted_rows(tokenization.decode(sequences_df, definition)) == [
        (1, ""),
        (2, "a"),
    ]
    # Synthetic input with a deliberately invalid UTF-8 byte (0xFF).
    corrupt_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF")).cast("string").alias("text")
    )
    assert tokenization.round_trip(corrupt_df, definition).first().decoded == "a �"
