"""Integration tests for the predefined corpus queries and the corpus pipeline."""

import re
from hashlib import sha256
from html import unescape
from urllib.parse import urlsplit
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    compute_expected_components,
    documents,
    replace_random_words,
    insulting,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_parquet
from tillworks.llm import queries
from tillworks.session import materialize
from tillworks.sql_specs import spec_sql


def table(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copy_groups, queries.near_duplicate_components]
)
def test_query_matches_sql_spec(spark, real_dir, query):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{real_dir}/documents.parquet'")
    result = query(spark, real_dir)
    expected = connection.sql(spec_sql(query.__name__))
    assert result.columns == list(expected.columns)
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def test_url_verdicts_use_longest_matching_rule(spark, real_dir):
    def match_longest_rule(url):
        _, host, path, *_ = urlsplit(url)
        host_rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        verdicts_by_rule = {
            rule.host + rule.path: rule.verdict
            for rule in host_rules
            if path.startswith(rule.path)
        }
        longest_rule = max(verdicts_by_rule, key=len, default=None)
        return host, path, longest_rule, verdicts_by_rule.get(longest_rule)

    verdict_rows = queries.url_verdicts(spark, real_dir).collect()
    assert {row.verdict for row in verdict_rows} == {"allow", "block"}
    actual = sorted((*row[:4], row.rule and row.verdict) for row in verdict_rows)
    assert actual == sorted(
        (page_id, *match_longest_rule(url))
        for page_id, url in table(real_dir, "pages", "page_id", "url")
    )


def test_token_digests_match_reference_tokenizer(spark, real_dir, library_tokenizer):
    def compute_digests(text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in table(real_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(queries.token_digests(spark, real_dir)) == sorted(
        expected
    )


def test_packed_sequences_contain_all_tokens_with_little_padding(
    spark, real_dir, library_tokenizer
):
    doc_rows = table(real_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*library_tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in doc_rows
    }
    chunks = queries.packed_sequences(spark, real_dir).collect()
    assert all(
        chunk.ids_crc32
        == crc32(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 2048 * len({chunk.sequence_id for chunk in chunks})
    )


def test_nearest_embeddings_recall_against_brute_force(spark, data_root):
    ids, vectors = map(
        np.array, zip(*table(data_root / "sf0.1", "embeddings", "vec_id", "embedding"))
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for vec_id in ids[np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]]
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, str(data_root / "sf0.1")),
        "query_id",
        "vec_id",
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.95 * len(ground_truth)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    labels = dict(table(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    scores = queries.document_toxicity(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out]
    ).T
    assert (
        predicted @ actual >= 0.95 * predicted.sum()
        and predicted @ actual >= 0.85 * actual.sum()
    )


def test_page_texts_match_article_content(spark, data_root):
    def extract_article(html):
        inner_html = re.search("<article>(.*?)(</article>|$)", html, re.DOTALL)[1]
        blocks = (
            unescape(re.sub("</?b>", "", block)).split()
            for block in re.split("</?(?:h1|p|br)>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = table(data_root / "sf0.1", "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted_rows(
        queries.page_texts(spark, str(data_root / "sf0.1"))
    ) == sorted(expected)


def test_assigns_all_documents_to_balanced_shards(spark, real_dir):
    doc_rows = table(real_dir, "documents", "doc_id", "text")
    sharded_df = queries.document_shards(spark, real_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in doc_rows
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
    counts = dict(sharded_df.groupBy("shard").count().collect())
    assert (
        set(counts) == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path):
    training_rows = [
        (n, (insulting if n % 4 == 0 else prose)(n, 150)) for n in range(200)
    ]
    write_parquet(
        tmp_path / "documents.parquet", "doc_id long, text string", training_rows
    )
    write_parquet(
        tmp_path / "labels.parquet",
        "doc_id long, toxic int",
        [(n, int(n % 4 == 0)) for n in range(200)],
    )
    clean_rows = [
        (1, prose(1, 30_000)),
        (2, prose(2, 200)),
        (3, None),
        (4, replace_random_words(prose(2, 200), 0, 30)),
    ]
    near_duplicates = [(5, replace_random_words(prose(1, 30_000), 0, 50))]
    exact_duplicates = [
        clean_rows[1],
        (6, clean_rows[1][1]),
        (7, ""),
        (None, clean_rows[0][1]),
    ]
    assert compute_expected_components(clean_rows + near_duplicates, 5, 0.8) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 1,
    }

    docs = documents(
        spark,
        [*clean_rows, *near_duplicates, *exact_duplicates, (8, insulting(8, 300))],
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_outputs.append(docs := materialize(stage(spark, docs, str(tmp_path))))
    assert [collect_sorted_rows(df) for df in stage_outputs[:3]] == [
        collect_sorted_rows(documents(spark, rows))
        for rows in (
            clean_rows + near_duplicates + exact_duplicates,
            clean_rows + near_duplicates,
            clean_rows,
        )
    ]
    assert collect_sorted_rows(stage_outputs[3].select("doc_id").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", "doc_id long, text string", [])
    write_parquet(tmp_path / "labels.parquet", "doc_id long, toxic int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
