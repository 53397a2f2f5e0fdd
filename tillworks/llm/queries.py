"""Predefined corpus queries over a data directory with the tables `documents`, `labels`, `pages` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, lower, sha2, size

from tillworks.llm import (
    exact_dedup,
    html_extraction,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    sharding,
    tokenization,
    toxicity,
    url_filter,
)
from tillworks.llm.chosen_path import ChosenPathForest
from tillworks.llm.columns import text_or_empty
from tillworks.llm.url_filter import ALLOW, BLOCK, UrlRule
from tillworks.llm.word_bpe import read_tokenizer_file
from tillworks.session import materialize
from tillworks.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _read_parquet(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using three-word shingles and a Jaccard threshold of 0.85."""
    documents = _read_parquet(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents, shingle_words=3, forest=ChosenPathForest(threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the rules, falling back to path templates learned from them."""
    return url_filter.classify_urls(_read_parquet(spark, data_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = _read_parquet(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded tokens."""
    round_tripped = tokenization.round_trip(
        _read_parquet(spark, data_dir, "documents"),
        read_tokenizer_file(TOKENIZER_FILE),
        spelled=True,
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line in the corpus."""
    return line_dedup.drop_similar_lines(_read_parquet(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a third of them for evaluation."""
    train_labels = _read_parquet(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(
        _read_parquet(spark, data_dir, "documents"), train_labels
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, and whether it was held out from training."""
    scores = toxicity.score_toxicity(
        _read_parquet(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the newest (largest id)."""
    documents = _read_parquet(spark, data_dir, "documents")
    groups = exact_dedup.find_exact_duplicates(
        documents, normalise=exact_dedup.ascii_lower, keep="largest"
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    segments = packing.pack_sequences(
        _read_parquet(spark, data_dir, "documents"), read_tokenizer_file(TOKENIZER_FILE)
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = _read_parquet(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.fit_labeller(pages)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    text_bytes = text_or_empty("text").cast("binary")
    metadata = _read_parquet(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        "lang",
        "source",
    )
    assignments = sharding.assign_hilbert_shards(
        materialize(metadata),
        ["lang", "source", "size"],
        SHARDS,
        tie_breakers=["text_crc32", "doc_id"],
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )
