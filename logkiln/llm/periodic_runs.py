"""Detect periodic runs of words (tandem repeats) and collapse each to a single period.

A run of four or more periods contains a dyadic block at least one and less than two periods wide,
with room for another period on one side. Within one block width, the block's occurrences form an
arithmetic progression whose common difference is the period. For each block, a wavelet tree over
the suffix array is queried for the progression on either side, and the candidate periods are
extended into runs. Words are compared exactly, and a text of n words takes O(n log^2 n) time
regardless of its periods.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.arrays import (
    buffers_to_texts,
    expand_segments,
    factorize_texts,
    lengths_to_offsets,
)
from logkiln.llm.frames import add_text_metrics
from logkiln.llm.substring_index import DyadicBlocks, WaveletTree, build_suffix_array
from logkiln.llm.words import TokenizedTexts, split_words

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_OUTPUT_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(_RUN_TYPE)),
        ("collapsed_text", pa.binary()),
    ]
)


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed_text` to the columns in `keep` (default: all).

    A run is a maximal periodic span of at least `min_words` words and at least `min_repeats` times
    its smallest period. `runs` lists the `start`, `length` and `period` of each run in words, sorted
    by start and then period; runs may overlap and nest. `collapsed_text` drops every word that
    falls after the first period of any run and joins the remaining words with single spaces.

    Null and blank texts yield no words, no runs and an empty collapsed text. Rows are processed
    independently, so duplicate rows are preserved and empty input gives empty output. Existing
    columns with the same names are overwritten. No shuffle is required, and a task needs about
    150 bytes of memory per word of its longest text.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"dyadic blocks are sure to find only {MIN_REPEATS} or more repeats"
        )
    compute_runs = partial(
        _compute_run_columns, min_words=min_words, min_repeats=min_repeats
    )
    runs_df = add_text_metrics(docs, F.col("text"), compute_runs, _OUTPUT_SCHEMA, keep)
    return runs_df.withColumn("collapsed_text", F.col("collapsed_text").cast("string"))


def _compute_run_columns(texts: pa.Array, min_words: int, min_repeats: int) -> dict:
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    doc_idx, _ = expand_segments(word_counts)
    # Give each text its own symbol range so that matches cannot cross text boundaries.
    symbols = doc_idx * len(doc_idx) + factorize_texts(
        buffers_to_texts(words.data, words.offsets)
    )
    intervals = _find_periodic_intervals(symbols)
    is_run = intervals[:, 2] >= np.maximum(min_words, min_repeats * intervals[:, 1])
    starts, periods, lengths = np.unique(intervals[is_run], axis=0).T.copy()

    fields = [starts - words.bounds[doc_idx[starts]], lengths, periods]
    runs = pa.StructArray.from_arrays(fields, fields=list(_RUN_TYPE))
    coverage_deltas = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    return {
        "n_words": word_counts,
        "runs": pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), runs),
        "collapsed_text": _join_kept_words(words, np.cumsum(coverage_deltas[:-1]) == 0),
    }


def _find_periodic_intervals(symbols: np.ndarray) -> np.ndarray:
    """Return candidate (start, period, length) rows that include every run at least once."""
    suffix_array, levels = build_suffix_array(symbols)
    tree = WaveletTree(suffix_array.astype(np.int32))
    intervals = [np.empty((0, 3), np.int64)]
    for blocks in levels:
        starts, periods = _find_candidate_periods(tree, blocks)
        if len(starts):
            intervals.append(
                _merge_and_extend_blocks(symbols, starts, periods, blocks.width)
            )
    return np.concatenate(intervals)


def _find_candidate_periods(
    tree: WaveletTree, blocks: DyadicBlocks
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and periods of block-width substrings that recur one period later.

    Periods that narrower blocks can detect are skipped.
    """
    block_starts, width = blocks.starts, blocks.width
    step_after = (
        tree.successors(blocks.firsts, blocks.ends, block_starts + 1) - block_starts
    )
    first_match = tree.successors(
        blocks.firsts, blocks.ends, np.maximum(block_starts - width, 0)
    )
    has_previous = first_match < block_starts
    first_match = first_match[has_previous]
    step_before = (
        tree.successors(
            blocks.firsts[has_previous], blocks.ends[has_previous], first_match + 1
        )
        - first_match
    )

    starts = np.concatenate([block_starts, block_starts[has_previous] - step_before])
    periods = np.concatenate([step_after, step_before])
    in_range = (periods <= width) & ((periods > width // 2) | (width == 2))
    return starts[in_range], periods[in_range]


def _merge_and_extend_blocks(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray, width: int
) -> np.ndarray:
    """Merge adjacent blocks with the same period and extend both ends by any partial block."""
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    breaks = (np.diff(periods) != 0) | (np.diff(starts) > width)
    is_first = np.append(True, breaks)
    is_last = np.append(breaks, True)
    starts, ends, periods = starts[is_first], starts[is_last] + width, periods[is_first]

    def count_leading_matches(positions: np.ndarray) -> np.ndarray:
        shifted = positions + periods[:, None]
        is_same = symbols.take(positions, mode="clip") == symbols.take(
            shifted, mode="clip"
        )
        return (is_same & (positions >= 0) & (shifted < len(symbols))).argmin(axis=1)

    starts = starts - count_leading_matches(starts[:, None] - 1 - np.arange(width))
    ends = ends + count_leading_matches(ends[:, None] + np.arange(width))
    return np.column_stack([starts, periods, ends - starts + periods])


def _join_kept_words(words: TokenizedTexts, is_kept: np.ndarray) -> pa.Array:
    sizes = np.diff(words.offsets)
    data = words.data[np.repeat(is_kept, sizes)]
    offsets = lengths_to_offsets(sizes * is_kept)[words.bounds]
    has_words = np.diff(offsets) > 0
    return buffers_to_texts(
        np.delete(data, offsets[1:][has_words] - 1),
        offsets - lengths_to_offsets(has_words),
    )
