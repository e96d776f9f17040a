from collections import Counter

import numpy as np
import pytest

from logkiln.llm import contamination, item_routing
from logkiln.llm.contamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from logkiln.llm.item_index import MatchConfig
from logkiln.llm.simhash import FINGERPRINT_BITS, HammingIndex
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_random_words,
    random_text,
)

BENCHMARK_ITEMS = [
    *((n, random_text(n, 15 + 3 * n)) for n in range(30)),
    (30, "two odd words"),
    (31, None),
    (32, "?"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.fixture(params=["sent to every task", "in tiles"])
def any_benchmark_size(request, monkeypatch):
    if request.param == "in tiles":
        monkeypatch.setattr(contamination, "SHARD_BYTES", 1000)
        monkeypatch.setattr(item_routing, "TILE_BYTES", 4000)


def test_results_match_brute_force(spark, any_benchmark_size):
    passages = [
        replace_random_words(BENCHMARK_ITEMS[n % 30][1], n, n // 30) for n in range(200)
    ]
    rows = [
        (n, f"{random_text(100 + n, n % 4 * 9)} {passage} {random_text(-n, n % 3)}")
        for n, passage in enumerate(passages)
    ]
    rows += [
        (200, BENCHMARK_ITEMS[20][1].rpartition(" ")[0]),
        (201, "just two odd words"),
    ]
    matches = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).collect()
    expected = {
        (doc_id, item_id): similarity
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS[:31]
        if (similarity := brute_force.max_window_similarity(text, item)) >= 0.75
    }
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == expected
    assert 100 < len(expected) < 190


def test_detects_items_regardless_of_case_punctuation_and_doc_length(
    spark, any_benchmark_size
):
    item = BENCHMARK_ITEMS[5][1]
    rows = [
        *EDGE_CASE_DOCS,
        (1, f'"{item.upper().replace(" ", ", ")}"'),
        (2, f"{random_text(99, 150_000)} {item} {BENCHMARK_ITEMS[6][1]}"),
        (3, item[: len(item) // 2]),
        (4, item[len(item) // 2 :]),
    ]
    docs_df = make_documents_df(spark, rows, "similarity", "matches")
    flagged = flag_contaminated(docs_df, make_benchmark_df(spark)).collect()
    assert len(flagged) == len(rows)
    assert {row.doc_id: row.n_items for row in flagged if row.contaminated} == {
        1: 1,
        2: 2,
    }
    assert drop_contaminated(docs_df, make_benchmark_df(spark)).count() == len(rows) - 2


def test_duplicate_rows_and_null_ids_each_produce_a_match(spark, any_benchmark_size):
    item = BENCHMARK_ITEMS[3][1]
    docs_df = make_documents_df(spark, [(1, item), (1, item), (None, item)])
    matches_df = find_benchmark_items(
        docs_df,
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3], (None, item)]),
    )
    counts = Counter((row.doc_id, row.item_id) for row in matches_df.collect())
    assert counts == {(1, 3): 4, (1, None): 2, (None, 3): 2, (None, None): 1}


def test_finds_sample_items_with_middle_word_changed(spark, data_root):
    items_df = spark.read.parquet(str(data_root / "sf0.01" / "benchmark.parquet"))
    rows = []
    for item_id, text in items_df.select("item_id", "text").collect():
        words = text.split()
        words[len(words) // 2] = "changed"
        rows.append(
            (
                item_id,
                " ".join([random_text(item_id, 30), *words, random_text(-item_id, 30)]),
            )
        )
    matches_df = find_benchmark_items(make_documents_df(spark, rows), items_df).filter(
        "doc_id = item_id"
    )
    assert matches_df.count() >= 0.99 * len(rows)


def test_empty_inputs_produce_no_matches(spark, any_benchmark_size):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCS)


def test_hamming_index_returns_exactly_the_fingerprints_within_radius():
    fingerprints = np.random.default_rng(0).integers(0, 256, (400, 8), np.uint8)
    distances = np.unpackbits(fingerprints[:50, None] ^ fingerprints, axis=2).sum(
        axis=2
    )
    for radius in (7, 23, 26):
        neighbors = HammingIndex(fingerprints, radius).near(fingerprints[:50])
        assert sorted(neighbors) == [
            tuple(pair) for pair in np.argwhere(distances <= radius).tolist()
        ]


def test_candidate_generation_prunes_most_unrelated_fingerprints():
    shape = (2, 300, FINGERPRINT_BITS // 8)
    entries, queries = np.random.default_rng(0).integers(0, 256, shape, np.uint8)
    candidates, _ = HammingIndex(entries, MatchConfig().radius).candidates(queries)
    assert len(candidates) < 0.05 * len(entries) * len(queries)
