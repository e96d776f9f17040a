import random
from collections import Counter
from dataclasses import replace
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from logkiln.llm import blocks, exchange, lempel_ziv, passages, suffix_sort
from logkiln.llm.lempel_ziv import (
    ReferenceBlock,
    remove_repeated_words,
    find_repeated_windows,
)
from logkiln.llm.suffix_sort import remove_repeated_bytes, sort_suffixes
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_random_words,
    random_text,
)

PASSAGE = random_text(1, 60)
ROWS = [
    *EDGE_CASE_DOCS,
    (1, f"{random_text(2, 40)} {PASSAGE} {random_text(3, 5)}"),
    (2, PASSAGE.replace(" ", " \n")),
    (3, " ".join(PASSAGE.split()[:34])),
    (4, f"{random_text(4, 35)} between {random_text(4, 35)}"),
    (5, "same " * 36),
    (6, "ab" * 400),
    (7, "ab" * 30),
    (8, random_text(5, 30_000)),
    (9, replace_random_words(random_text(5, 30_000), 0, 300)),
    (10, "x" * 70_000),
    (11, random_text(6, 50)),
    (11, random_text(6, 50)),
    (None, random_text(6, 50)),
    *(
        (20 + n, f"{random_text(n, n % 7)} {PASSAGE} {random_text(-n, n % 5)}")
        for n in range(60)
    ),
    *((100 + n, random_text(n, 200, vocabulary=2)) for n in range(30)),
]


@pytest.fixture(params=["directly by anchor", "in hops by window"])
def routing(request, monkeypatch):
    if request.param == "in hops by window":
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(exchange, "MAX_FANOUT", 4)
        monkeypatch.setattr(passages, "COMMON_ANCHOR", 3)


@pytest.mark.parametrize("min_words", [35, 12, 1])
def test_remove_repeated_words_matches_brute_force(spark, routing, min_words):
    result = remove_repeated_words(
        make_documents_df(spark, ROWS, "block", "spans"), min_words
    ).collect()
    expected = brute_force.remove_duplicate_word_spans(
        [text for _, text in ROWS], min_words
    )
    assert Counter((row.doc_id, row.kept_text) for row in result) == Counter(
        (doc_id, kept_text) for (doc_id, _), kept_text in zip(ROWS, expected)
    )
    for row in result:
        assert row.n_removed == sum(span.end - span.start for span in row.spans)
        assert row.n_words == row.n_removed + len(
            brute_force.split_words(row.kept_text)
        )


@pytest.mark.parametrize("min_bytes", [50, 7, 1])
def test_remove_repeated_bytes_matches_brute_force(spark, routing, min_bytes):
    result = remove_repeated_bytes(
        make_documents_df(spark, ROWS, "block", "kept"), min_bytes
    ).collect()
    expected = brute_force.remove_duplicate_byte_spans(ROWS, min_bytes)
    assert Counter(
        (row.doc_id, bytes(row.kept), len(row.spans)) for row in result
    ) == Counter(
        (doc_id, *expected_row) for (doc_id, _), expected_row in zip(ROWS, expected)
    )
    assert all(row.n_bytes == row.n_removed + len(row.kept) for row in result)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_preserves_row_count_for_empty_input_and_null_text(spark, remove):
    assert remove(make_documents_df(spark, [])).count() == 0
    assert remove(make_documents_df(spark, [(1, None)])).select(
        "n_removed", "spans"
    ).first() == (0, [])


def test_highly_repetitive_texts_match_brute_force(spark, routing):
    phrase = random_text(7, 45) + " "
    texts = [
        phrase[30:130],
        "=" * 60,
        phrase * 900,
        "=" * 70_000 + "end",
        "-" * 70_000,
        "-" * 50,
    ]
    rows = list(enumerate([*texts, "a b " * 20_000 + "c", phrase[20:120] * 2]))
    result = sorted(remove_repeated_bytes(make_documents_df(spark, rows)).collect())
    expected = brute_force.remove_duplicate_byte_spans(rows, 50)
    assert [(bytes(row.kept), len(row.spans)) for row in result] == expected
    result = sorted(remove_repeated_words(make_documents_df(spark, rows)).collect())
    expected = brute_force.remove_duplicate_word_spans([text for _, text in rows], 35)
    assert [row.kept_text for row in result] == expected


def test_long_single_byte_run_produces_few_segments():
    run = np.zeros(2_000_000, np.uint8)
    tokenized = passages.TokenizedTexts(run, np.array([0, len(run)]), run)
    matcher_args = (50, 20, True, None, None)
    assert (
        len(
            passages._find_anchor_segments(tokenized, passages.Matcher(*matcher_args))[
                0
            ]
        )
        < 200
    )


def patch_remove_passages(monkeypatch, module, find_keepers) -> None:
    def patched_remove_passages(docs, matcher):
        return passages.remove_passages(
            docs, replace(matcher, find_keepers=find_keepers)
        )

    monkeypatch.setattr(module, "remove_passages", patched_remove_passages)


def test_exact_duplicates_are_kept_unless_suffix_sort_flags_them(
    spark, monkeypatch, routing
):
    def keep_all(texts, *_):
        return np.full(sum(len(text) - 49 for text in texts.to_pylist()), 2**63 - 1)

    patch_remove_passages(monkeypatch, suffix_sort, keep_all)
    assert (
        remove_repeated_bytes(make_documents_df(spark, ROWS))
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_duplicate_document_is_parsed_whole_and_removed_only_by_lz_parse(
    spark, monkeypatch
):
    def remove_only_long_segments(texts, *_):
        word_counts = np.array([len(text.split()) for text in texts.to_pylist()])
        return np.repeat(np.where(word_counts == 3000, -1, 0), word_counts - 34)

    patch_remove_passages(monkeypatch, lempel_ziv, remove_only_long_segments)
    rows = list(enumerate([random_text(8, 3000)] * 3 + [PASSAGE] * 3))
    result = sorted(remove_repeated_words(make_documents_df(spark, rows)).collect())
    assert [row.n_removed for row in result] == [3000] * 3 + [0] * 3


@pytest.mark.parametrize("seed", range(20))
def test_factors_are_longest_matches_in_block(seed):
    rng = random.Random(seed)
    texts = [
        rng.choices("ab"[: 1 + seed % 4], k=rng.randint(1, 40))
        for _ in range(1 + seed % 5)
    ]
    copy_counts = rng.choices([1, 1, 2], k=len(texts))
    suffixes = [
        (words[pos:], n)
        for words, n in zip(texts, copy_counts)
        for pos in range(len(words))
    ]
    candidates = [suffix for suffix, n in suffixes for _ in range(n)] + [[]]
    expected = [
        sorted(len(commonprefix([suffix, s])) for s in candidates)[-2]
        for suffix, _ in suffixes
    ]

    block = ReferenceBlock(pa.array(map(" ".join, texts)), 1, np.array(copy_counts))
    assert block.longest_match(np.arange(len(suffixes))).tolist() == expected


def test_finds_repeat_spanning_two_factors():
    texts = pa.array(["a b c d e f g", "a b c d x", "y c d e f z"])
    assert find_repeated_windows(texts, 4).tolist() == [1, 0, 1, 0, 1, 0, 0, 1, 0]


@pytest.mark.parametrize("base", [1_000_003, 1], ids=["good hash", "colliding hash"])
def test_suffixes_are_sorted_within_groups(base):
    data = bytes(random.Random(0).choices(b"ab\0", k=3000))
    starts = np.arange(len(data) - 6)
    groups = starts // 700
    order, is_repeat = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, groups, 6, base
    )
    sort_keys = [(groups[pos], data[pos : pos + 6]) for pos in order]
    assert sort_keys == sorted((groups[pos], data[pos : pos + 6]) for pos in starts)
    assert is_repeat.tolist() == [
        False,
        *(a == b for a, b in zip(sort_keys, sort_keys[1:])),
    ]
