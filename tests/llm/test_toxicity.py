"""Tests for toxicity scoring, using synthetic text with invented words as the toxic terms."""

import numpy as np
import pytest

from tests.llm.support import documents, insulting, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillworks.llm.compression_distance import DictionaryPair, build_dictionary
from tillworks.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, (insulting if n % 5 == 0 else prose)(n, 20 + n % 300)) for n in range(600)
    ]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (700, 1), (600, 0), (601, 0)]
    labels_df = labels(
        spark, [(n, int(n % 5 == 0)) for n in range(600)] + edge_case_labels
    )
    return fit_toxicity(
        documents(spark, [*texts, texts[0], (600, None), (601, "")]),
        labels_df,
        max_examples=500,
    )


def test_classifies_unseen_texts(model):
    assert (
        np.mean(
            [
                model.score(insulting(seed, 20 + seed % 400)) >= TOXICITY_THRESHOLD
                for seed in range(1000, 1200)
            ]
        )
        > 0.97
    )
    assert (
        max(model.score(prose(seed, 20 + seed % 400)) for seed in range(1000, 1200))
        < 0.1
    )


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} {insulting(1, 100)}"),
        (6, "a"),
        (6, "a"),
    ]
    docs = documents(spark, [*rows, (None, "“GRUBNIK” " * 20)])
    scores = collect_sorted_rows(score_toxicity(docs, model))
    assert all(0 <= score <= 1 for _, score in scores) and len(scores) == 8
    assert [doc_id for doc_id, score in scores if score >= TOXICITY_THRESHOLD] == [
        5,
        None,
    ]
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id != 5")
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.1)]
)
def test_rejects_nothing_when_training_data_lacks_a_class(spark, known, low, high):
    model = fit_toxicity(
        documents(spark, [(1, prose(1, 50)), (2, prose(2, 50))]), labels(spark, known)
    )
    assert low <= model.score("") == model.score(insulting(0, 100)) <= high


def test_compression_gain_requires_word_prefix_unique_to_toxic_dictionary():
    pair = DictionaryPair(build_dictionary([b"grubnik "]), build_dictionary([b"grub"]))
    gains = [
        pair.gains(f"what a {word} he is")[0]
        for word in ("grubnik", "grubby", "beatnik")
    ]
    assert gains[0] >= 3 and gains[1:] == [0, 0]
