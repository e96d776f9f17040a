import numpy as np
import pytest

from logkiln.llm import near_duplicates
from logkiln.llm.arrays import mix64
from logkiln.llm.count_tree import CountTree, count_vectors, pack_counts, unpack_counts
from logkiln.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_random_words,
    random_text,
    make_templated_docs,
)

WORDS = random_text(1, 400).split()
ROWS = [
    *(row for row in EDGE_CASE_DOCS if row[0]),
    (1, "Four Words Or Fewer"),
    (2, "four words\nor fewer"),
    (3, "ÉCOLE is not lower-cased"),
    (4, "école is not lower-cased"),
    # Threshold boundary: doc 6 shares 75 of doc 5's 100 shingles, and doc 7 shares 74.
    (5, " ".join(WORDS[:104])),
    (6, " ".join(WORDS[:79])),
    (7, " ".join(WORDS[26:104])),
    (8, random_text(2, 30_000)),
    (9, replace_random_words(random_text(2, 30_000), 0, 500)),
    # A transitive chain whose ends share no shingles, then variants near the similarity threshold.
    *(
        (60 - n, " ".join(random_text(3, 600).split()[10 * n : 10 * n + 100]))
        for n in range(40)
    ),
    *(
        (100 + n, replace_random_words(random_text(4, 150), n, 1 + n % 4))
        for n in range(200)
    ),
    *((400 + n, random_text(n, 30, vocabulary=2)) for n in range(100)),
    *((600 + n, random_text(5, 40)) for n in range(100)),
]


@pytest.mark.parametrize("page_documents", [500, 16])
def test_groups_match_brute_force(spark, monkeypatch, page_documents):
    monkeypatch.setattr(near_duplicates, "PAGE_DOCUMENTS", page_documents)
    result = group_near_duplicates(
        make_documents_df(spark, ROWS, "group", "component_id")
    ).collect()
    assert len(result) == len(ROWS)
    groups = {row.doc_id: (row.n_shingles, row.component_id) for row in result}
    assert groups == brute_force.near_duplicate_groups(ROWS)
    assert [groups[doc_id][1] for doc_id in (2, 4, 6, 7, 60)] == [1, 4, 5, 7, 21]


def test_templated_docs_match_brute_force_with_bounded_replication(spark, monkeypatch):
    rows = make_templated_docs(800, paragraphs=24)
    member_counts = []
    join_tiles = near_duplicates._join_tiles

    def join_tiles_spy(members_df, threshold_percent):
        member_counts.append(members_df.count())
        return join_tiles(members_df, threshold_percent)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    monkeypatch.setattr(near_duplicates, "VOLUME_DOCUMENTS", 50)
    result = group_near_duplicates(make_documents_df(spark, rows)).collect()
    groups = {row.doc_id: (row.n_shingles, row.component_id) for row in result}
    assert groups == brute_force.near_duplicate_groups(rows)
    assert len({row.component_id for row in result}) < len(rows)
    within_page_count, cross_page_count = member_counts
    assert within_page_count <= 2 * len(rows) and 0 < cross_page_count < len(rows)


@pytest.mark.parametrize("size", [1, 32, 33, 700, 1024])
def test_pack_round_trip_preserves_count_vectors_at_coarser_granularity(size):
    tokens = np.sort(mix64(np.arange(size)))
    for subset in (tokens, tokens[: size // 3 + 1]):
        original, unpacked, _ = count_vectors(
            [tokens, unpack_counts(pack_counts(tokens)), subset]
        )
        assert original.tolist() == unpacked.tolist()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (None, random_text(1, 20)),
        (1, random_text(1, 20)),
        (2, random_text(1, 20).upper().lower()),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows, "row", "place")
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        0,
        1,
        901,
        902,
        903,
        904,
        905,
    ]
    assert {(row.row, row.place) for row in deduplicated} == {("other", "other")}


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_count_tree_prunes_most_sets_without_false_negatives():
    sets = [mix64(np.arange(3 * n, 3 * n + 50 + n % 60)) for n in range(600)]
    points = count_vectors(sets)
    tree = CountTree(points)
    for n in range(0, 600, 37):
        query, candidates = set(sets[n]), tree.search(points[n], 75, np.ones(600, bool))
        similar = {
            m
            for m, s in enumerate(sets)
            if 4 * len(query & set(s)) >= 3 * len(query | set(s))
        }
        assert similar <= set(candidates) and len(candidates) < 60
