"""Tests for BM25 lexical search. All text is synthetic."""

from collections import Counter

import numpy as np
import pytest

from logkiln.llm import lexical_index, lexical_search, ranking
from logkiln.llm.lexical_index import build_index
from logkiln.llm.lexical_search import search
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, make_documents_df, random_text


def run_search(spark, docs, items, limit=20, clashing=()) -> Counter:
    index = build_index(make_documents_df(spark, docs, *clashing))
    queries_df = make_documents_df(spark, items, *clashing).withColumnRenamed(
        "doc_id", "item_id"
    )
    return Counter(map(tuple, search(index, queries_df, limit).collect()))


@pytest.mark.parametrize("in_tiles", [False, True], ids=["broadcast", "in tiles"])
def test_ranking_matches_brute_force(spark, monkeypatch, request, in_tiles):
    monkeypatch.setattr(lexical_index, "SHARD_BYTES", 1)
    if in_tiles:
        request.getfixturevalue("shuffled_lookups")
        monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 10_000)
        monkeypatch.setattr(lexical_search, "SHARDS_PER_TILE", 2)
        monkeypatch.setattr(ranking, "LISTS_PER_MERGE", 2)
    docs = [(n, random_text(n, 1 + n % 700, 900)) for n in range(800)]
    docs += [(3000 - n, "Twins: the SAME, all-of-them") for n in range(400)]
    docs += [
        (5000, random_text(5000, 200_000, 900)),
        (5001, "ÉCOLE école_2 İ"),
        *EDGE_CASE_DOCS,
    ]
    items = [(n, random_text(9000 + n, n**2, 1200)) for n in range(15)]
    items += [
        (20, "same SAME twins"),
        (21, "École 2 i"),
        (22, "東京 naïve"),
        (23, "unheard"),
    ]
    items += [(24, None), (None, "one"), (20, "same SAME twins"), (21, "odd")]

    results = run_search(
        spark, docs, items, clashing=("term", "score", "count", "place")
    )

    assert results == Counter(brute_force.bm25_ranking(docs, items))
    assert {doc_id for item_id, _, doc_id, _ in results if item_id == 20} == {
        *range(2601, 2621)
    }


def test_term_in_every_document_has_zero_weight(spark):
    docs = [(n, "everywhere" + " rare" * (n == 7)) for n in range(600)]
    results = run_search(spark, docs, [(1, "everywhere"), (2, "everywhere rare")])
    assert [row[:3] for row in results] == [(2, 1, 7)]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, "?!")], [(1, "")])],
)
def test_empty_documents_or_queries_produce_no_matches(spark, docs, items):
    assert not run_search(spark, docs, items)


def test_groups_are_ordered_by_descending_upper_bound_and_pruned_below_threshold(
    monkeypatch,
):
    monkeypatch.setattr(lexical_search, "_DOCS_PER_STEP", 1)
    presence = np.array([[1, 0, 1, 0, 1, 0], [0, 1, 1, 0, 0, 0], [1, 1, 1, 1, 1, 0]])
    max_scores = np.array([10, 4, 1])
    groups = lexical_search._iter_groups_by_upper_bound(
        np.packbits(presence, axis=1), max_scores, bar=6
    )
    assert [
        (doc_indices[0], upper_bound) for doc_indices, _, upper_bound in groups
    ] == [(2, 15), (0, 11), (4, 11)]
