"""Toxicity scoring by compression distance.

A window is flagged if the toxic dictionary compresses it better than the non-toxic one. Toxic documents consist
mostly of non-toxic words, so dictionaries of each class's most frequent content would be almost identical. They are
trained contrastively instead: the toxic one holds word prefixes (stems) that are typical of toxic text, and the
non-toxic one holds prefixes from non-toxic text that could be mistaken for them.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    sequence,
    substring,
    xxhash64,
)

from tillworks.llm.batches import map_slices, prepare_workers
from tillworks.llm.columns import column, select_id_and_text, text_or_empty
from tillworks.llm.compression_distance import (
    MIN_STEM_LENGTH,
    Calibration,
    DictionaryPair,
    build_dictionary,
    split_words,
)
from tillworks.llm.sampling import hash_sample
from tillworks.session import materialize

TOXICITY_THRESHOLD = 0.7

_MAX_STEM_LENGTH = 16
_MAX_THRESHOLD = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and their calibration. A score depends only on the input text."""

    dictionaries: DictionaryPair
    calibration: Calibration

    def score(self, text: str) -> float:
        """Return the probability that `text` is toxic."""
        return self.calibration.score(self.dictionaries.gains(text))


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct (`text`, `toxic`) rows for at most `max_examples` ids, which also bounds the broadcast size."""
    labels_by_id = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled = broadcast(
        hash_sample(labels_by_id, "id", max_examples, labels_by_id.count())
    )
    return materialize(
        texts.join(sampled, "id")
        .select(make_valid_utf8("text").alias("text"), "toxic")
        .distinct()
    )


def _extract_word_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per word occurrence, with a hash of the adjacent words."""
    labels, occurrences, contexts = [], [], []
    for text, is_toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
        words = split_words(text)
        labels += [is_toxic] * len(words)
        occurrences += [word[:_MAX_STEM_LENGTH] + b" " for word in words]
        contexts += [
            crc32(before + b" " + after)
            for before, after, _ in zip([b"", *words], [*words[1:], b""], words)
        ]
    columns = [
        pa.array(labels, pa.bool_()),
        pa.array(occurrences, pa.binary()),
        pa.array(contexts, pa.int64()),
    ]
    return pa.record_batch(columns, names=["toxic", "word", "context"])


def _count_stem_contexts(examples: DataFrame) -> DataFrame:
    """Count each `stem`'s distinct contexts in `toxic` and `ordinary` text, so duplicated passages count once."""
    contexts = map_slices(
        examples,
        "text",
        _extract_word_contexts,
        "toxic boolean, word binary, context long",
    )
    contexts = contexts.filter(F.length("word") >= MIN_STEM_LENGTH).distinct()
    words = contexts.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("ordinary")
    )
    lengths = explode(
        sequence(lit(MIN_STEM_LENGTH), least(F.length("word"), lit(_MAX_STEM_LENGTH)))
    )
    stems = words.withColumn("length", lengths).groupBy(
        substring("word", 1, "length").alias("stem")
    )
    return materialize(
        stems.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def _train_dictionaries(
    examples: DataFrame, min_ratio: float, max_stems: int
) -> DictionaryPair:
    counts = _count_stem_contexts(examples)
    stem_count, total_toxic, total_nontoxic = counts.agg(
        count("*"), F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not (total_toxic and total_nontoxic):
        return DictionaryPair(build_dictionary([]), build_dictionary([]))

    # To correct for multiple comparisons, a stem's log-likelihood ratio must exceed the maximum expected by chance.
    pooled_rate = (col("toxic") + col("ordinary")) / (total_toxic + total_nontoxic)
    llr = sum(
        col(name) * log(greatest(name, lit(1)) / (pooled_rate * total))
        for name, total in (("toxic", total_toxic), ("ordinary", total_nontoxic))
    )
    meets_min_ratio = (
        col("toxic") / total_toxic >= min_ratio * col("ordinary") / total_nontoxic
    )
    candidates = counts.filter(meets_min_ratio & (llr > np.log(stem_count) + 1))
    toxic, toxic_prefixes = {}, set()
    for stem, _, nontoxic_count in candidates.orderBy(
        -llr, -F.length("stem"), "stem"
    ).take(max_stems):
        prefixes = {
            bytes(stem[:length]) for length in range(MIN_STEM_LENGTH, len(stem))
        }
        if stem not in toxic_prefixes and prefixes.isdisjoint(toxic):
            toxic[bytes(stem)] = nontoxic_count
            toxic_prefixes |= prefixes

    # A prefix is non-toxic if, in non-toxic text, it also starts words that have no toxic stem.
    prefix_rows = counts.filter(col("stem").isin(list(toxic_prefixes))).collect()
    nontoxic = [
        row.stem
        for row in prefix_rows
        if row.ordinary
        > sum(n for stem, n in toxic.items() if stem.startswith(row.stem))
    ]
    longest = [
        stem
        for stem in nontoxic
        if not any(other != stem and other.startswith(stem) for other in nontoxic)
    ]
    return DictionaryPair(
        build_dictionary(reversed(toxic)), build_dictionary(sorted(longest))
    )


def _calibrate(
    examples: DataFrame, dictionaries: DictionaryPair, max_examples: int
) -> Calibration:
    def count_flagged_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        gains = [dictionaries.gains(text) for text in batch["text"].to_pylist()]
        flagged = [
            (doc_gains[:, None] > np.arange(_MAX_THRESHOLD)).sum(axis=0)
            for doc_gains in gains
        ]
        return pa.record_batch(
            {
                "flagged": flagged,
                "windows": list(map(len, gains)),
                "toxic": batch["toxic"],
            }
        )

    counts = map_slices(
        examples,
        "text",
        count_flagged_windows,
        "flagged array<long>, windows long, toxic boolean",
    )
    table = counts.orderBy(xxhash64(*counts.columns)).limit(max_examples).toArrow()
    flagged = np.array(table["flagged"].to_pylist()).reshape(-1, _MAX_THRESHOLD)
    return Calibration.fit(
        flagged, table["windows"].to_numpy(), table["toxic"].to_numpy()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 10_000,
    min_ratio: float = 10.0,
    max_stems: int = 4096,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by a hash of their id.

    The toxic dictionary is built from the top `max_stems` stems that are at least `min_ratio` times as frequent in
    toxic text. Null labels and ids are ignored, and an id with conflicting labels is toxic. Without examples of both
    classes every text gets the same score: roughly the fraction of toxic examples, or 0.5 if there are no examples.
    """
    labels = labels.select(
        column(id_col).cast("long").alias("id"),
        (column(label_col).cast("int") == 1).alias("toxic"),
    )
    examples = _sample_training_examples(
        select_id_and_text(docs, id_col, text_col), labels, max_examples
    )
    dictionaries = _train_dictionaries(examples, min_ratio, max_stems)
    return ToxicityModel(dictionaries, _calibrate(examples, dictionaries, max_examples))


def _build_score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(text.as_py()) for text in texts), pa.float64())

    prepare_workers(docs.sparkSession)
    return arrow_udf(score_batch, "double")(make_valid_utf8(text_or_empty(text_col)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the toxicity `score` of its full text, from 0 to 1. Does not shuffle.

    Text that is null or has no words scores like any text with no flagged windows. Duplicate rows and null ids are
    scored normally. Empty input gives empty output, and other columns are ignored.
    """
    return docs.select(
        column(id_col), _build_score_column(docs, model, text_col).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged. Does not shuffle."""
    return docs.filter(_build_score_column(docs, model, text_col) < threshold)
