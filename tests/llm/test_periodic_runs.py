"""Tests for periodic run detection. All repetitive texts are synthetic."""

import random

import numpy as np
import pytest

from logkiln.llm.periodic_runs import find_periodic_runs
from logkiln.llm.substring_index import NOT_FOUND, WaveletTree, build_suffix_array
from tests.builders import physical_plan
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, make_documents_df, random_text


def random_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 4))
    prefix, body, suffix = (random_nested_repeats(rng, depth - 1) for _ in range(3))
    return prefix + (body * 6)[: rng.randint(0, 6 * len(body))] + suffix


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 65, 300])
def test_suffix_array_and_successor_queries_match_brute_force(count):
    rng = np.random.default_rng(count)
    symbols = rng.integers(0, 2, count)
    suffixes, levels = build_suffix_array(symbols)
    assert suffixes.tolist() == sorted(
        range(count), key=lambda pos: symbols[pos:].tolist()
    )
    for blocks in levels:
        windows = brute_force.sliding_windows(symbols.tolist(), blocks.width)
        for start, first, end in zip(blocks.starts, blocks.firsts, blocks.ends):
            occurrences = {
                pos for pos, window in enumerate(windows) if window == windows[start]
            }
            assert set(suffixes[first:end]) == occurrences

    firsts, ends = np.sort(rng.integers(0, count + 1, (2, 500)), axis=0)
    lower_bounds = rng.integers(0, count + 1, 500)
    assert WaveletTree(suffixes).successors(firsts, ends, lower_bounds).tolist() == [
        min(
            (value for value in suffixes[first:end] if value >= lower_bound),
            default=NOT_FOUND,
        )
        for first, end, lower_bound in zip(firsts, ends, lower_bounds)
    ]


@pytest.mark.parametrize("limits", [(6, 4), (1, 4), (12, 5)])
def test_runs_match_brute_force(spark, limits):
    rng = random.Random(7)
    texts = [
        " ".join(random_nested_repeats(rng, depth))
        for depth in (1, 2, 3)
        for _ in range(150)
    ]
    texts += ["\n".join(rng.choices("ab", k=400)) for _ in range(30)]
    texts += [
        " ".join(
            ["x"] * offset
            + (random_text(period, period).split() * 4)[: 4 * period - n_trimmed]
        )
        for period in range(1, 35)
        for offset in (0, 1, 3)
        for n_trimmed in (0, 1)
    ]
    result = find_periodic_runs(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS]), *limits
    ).collect()

    assert len(result) == len(texts) + len(EDGE_CASE_DOCS)
    for row in result:
        words = brute_force.split_words(row.text)
        expected_runs = brute_force.periodic_runs(words, *limits)
        assert (row.n_words, row.runs) == (len(words), expected_runs)
        assert row.collapsed_text == brute_force.collapse_runs(words, expected_runs)


def test_runs_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "ho ho ho") for doc_id in range(8)]
    ).coalesce(1)
    assert [row.runs for row in find_periodic_runs(docs_df).collect()] == [[]] * 8


def test_handles_very_long_texts_and_periods(spark):
    passage = random_text(1, 50_000)
    docs_df = make_documents_df(
        spark, [(1, "la " * 1_000_000), (2, f"intro {f'{passage} ' * 4}end")]
    )
    first, second = (
        find_periodic_runs(docs_df, keep=["doc_id"]).orderBy("doc_id").collect()
    )
    assert (first.runs, first.collapsed_text) == ([(0, 1_000_000, 1)], "la")
    assert (second.runs, second.collapsed_text) == (
        [(1, 200_000, 50_000)],
        f"intro {passage} end",
    )


def test_replaces_conflicting_columns_and_does_not_shuffle(spark):
    result_df = find_periodic_runs(
        make_documents_df(spark, [(1, "a " * 6)], "RUNS", "n_words", "c0")
    )
    assert result_df.collect() == [(1, "a " * 6, "other", 6, [(0, 6, 1)], "a")]
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "null"])
def test_handles_empty_input_and_null_text(spark, rows):
    result_df = find_periodic_runs(make_documents_df(spark, rows), keep=[])
    assert result_df.collect() == [(0, [], "")] * len(rows)


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError, match="4 or more repeats"):
        find_periodic_runs(make_documents_df(spark, []), min_repeats=3)
