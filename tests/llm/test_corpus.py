"""Tests for the named queries and the pipeline on the sample corpus and edge-case corpora."""

import hashlib
import html
import math
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logkiln.llm import queries
from logkiln.storage import scratch
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, replace_random_words, random_text


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


def read_corpus_columns(corpus: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_duplicate_span_removal_matches_brute_force(spark, corpus):
    docs = read_corpus_columns(corpus, "documents", "doc_id", "text")
    word_results = collect_by_id(queries.repeated_word_removal(spark, corpus))
    expected_texts = brute_force.remove_duplicate_word_spans(
        [text for _, text in docs], 35
    )
    assert [word_results[doc_id][2] for doc_id, _ in docs] == [
        sha256_hex(text.encode()) for text in expected_texts
    ]
    byte_results = collect_by_id(queries.repeated_byte_removal(spark, corpus))
    assert [byte_results[doc_id][2:] for doc_id, _ in docs] == [
        (n_spans, sha256_hex(data))
        for data, n_spans in brute_force.remove_duplicate_byte_spans(docs, 50)
    ]


def test_bm25_and_vector_search_match_brute_force(spark, corpus):
    docs = read_corpus_columns(corpus, "documents", "doc_id", "text")
    items = read_corpus_columns(corpus, "benchmark", "item_id", "text")
    actual = sorted(queries.benchmark_search(spark, corpus).collect())
    assert actual == sorted(brute_force.bm25_ranking(docs, items))

    embeddings = read_corpus_columns(corpus, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    query_vectors = [row for row in vectors if row[0] % 50 == 0]
    actual = sorted(queries.nearest_embeddings(spark, corpus).collect())
    assert actual == brute_force.top_k_dot_products(query_vectors, vectors)


def test_near_duplicates_repetition_counts_and_pii_spans_match_brute_force(
    spark, corpus
):
    docs = read_corpus_columns(corpus, "documents", "doc_id", "text")
    groups = collect_by_id(queries.near_duplicate_groups(spark, corpus))
    assert groups == brute_force.near_duplicate_groups(docs)
    quality = collect_by_id(queries.repetition_quality(spark, corpus))
    pii = collect_by_id(queries.personal_data(spark, corpus))
    for doc_id, text in docs:
        assert quality[doc_id][:5] == brute_force.repetition_counts(text)
        spans = ",".join(
            ":".join(map(str, span)) for span in brute_force.base_personal_data(text)
        )
        assert pii[doc_id][4] == sha256_hex(spans.encode())


def test_identifies_languages_and_extracts_article_text(spark, corpus):
    labels = dict(read_corpus_columns(corpus, "documents", "doc_id", "lang"))
    held_out = queries.document_languages(spark, corpus).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
    extracted = collect_by_id(queries.page_main_text(spark, corpus))
    for page_id, page in read_corpus_columns(corpus, "pages", "page_id", "html"):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        assert extracted[page_id][1] == " ".join(html.unescape(article).split())


def write_corpus(spark, folder, rows) -> str:
    padded_rows = [(doc_id, text, None, None, None, "other") for doc_id, text in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    spark.createDataFrame(padded_rows, schema).write.parquet(
        f"{folder}/documents.parquet"
    )
    items_df = spark.createDataFrame(
        [(0, random_text(0, 20))], "item_id long, text string"
    )
    items_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rows = [
        *EDGE_CASE_DOCS,
        (1, random_text(1, 100)),
        (1, random_text(1, 100)),
        (2, replace_random_words(random_text(1, 100), 0, 1)),
        (3, f"{random_text(3, 50)} {random_text(0, 20)}"),
        (4, f"{random_text(4, 50)} made.up@mail.example"),
        (5, "again and " * 50),
        (None, random_text(6, 30)),
        (7, random_text(7, 80_000, vocabulary=10**6)),
    ]
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "shared"))
    mixed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert [folder.name[:4] for folder in (tmp_path / "shared").iterdir()] == ["mix-"]
    first_copies = {row.doc_id: row.text for row in mixed if row.copy == 1}
    assert first_copies.pop(7) == rows[-1][1]
    assert first_copies == {
        1: random_text(1, 100),
        4: f"{random_text(4, 50)} [EMAIL]",
        None: random_text(6, 30),
    }
    assert (
        len({(row.doc_id, row.copy) for row in mixed}) == len(mixed) > len(first_copies)
    )
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
