"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, and sequence packing.

Every stage takes `(spark, docs, sf_dir)`. All but the last return a subset of the rows of `docs` with the same schema.
Null text is treated as empty, null ids sort last when choosing which duplicate to keep, deduplication keeps one
of any identical rows, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.near_dedup import drop_near_duplicates
from tillworks.llm.packing import pack_sequences
from tillworks.llm.queries import TOKENIZER_FILE, toxicity_model
from tillworks.llm.toxicity import drop_toxic
from tillworks.llm.word_bpe import read_tokenizer_file
from tillworks.session import materialize
from tillworks.sources.tables import table_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def as_training_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize and pack documents into sequences of up to 2,048 tokens, returning each chunk with its token ids."""
    return pack_sequences(docs, read_tokenizer_file(TOKENIZER_FILE))


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", as_training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
