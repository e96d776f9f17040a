"""Remove repeated word sequences using relative Lempel-Ziv parsing.

The parsing follows Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes"
(2010). Document segments that could share a window are co-located, unsplit, in one reference block
(see `passages`), so parsing against that block finds the same matches as parsing against them all.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.arrays import (
    buffers_to_texts,
    expand_segments,
    factorize_texts,
    concat_ranges,
)
from logkiln.llm.passages import Matcher, TokenizedTexts, remove_passages
from logkiln.llm.substring_index import build_suffix_array
from logkiln.llm.words import split_words


def remove_repeated_words(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that occurs more than once.

    All occurrences are removed, including the first and those within the same document. Returns
    each row's `doc_id`, `n_words`, `n_removed`, removed `spans` (word offsets, end exclusive) and
    `kept_text` (the remaining words joined by single spaces). Words are compared exactly.

    A null text has no words. Every row is a separate document regardless of its id, so duplicate
    rows match each other. Columns other than `doc_id` and `text` are ignored, and empty input
    yields no rows. A task holds one block of documents, so its memory grows with the longest text.
    """

    def mark_repeated_windows(
        segments: pa.Array, _: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        return np.where(find_repeated_windows(segments, min_words, copies), -1, 0)

    matcher = Matcher(
        window=min_words,
        anchor=max(1, min_words // 3),
        spares_first=False,
        units_of=_tokenize_words,
        find_keepers=mark_repeated_windows,
    )
    kept_text = F.rtrim(F.col("kept").cast("string")).alias("kept_text")
    return remove_passages(docs, matcher).select(
        "doc_id", F.col("length").alias("n_words"), "n_removed", "spans", kept_text
    )


class ReferenceBlock:
    """Texts encoded as word ids and indexed by a suffix array. Each text occurs `copies` times."""

    def __init__(
        self, texts: pa.Array, min_words: int, copies: np.ndarray | int = 1
    ) -> None:
        words = split_words(texts)
        word_ids = factorize_texts(buffers_to_texts(words.data, words.offsets))
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        symbols = np.insert(word_ids, words.bounds[1:], -1 - np.arange(len(texts)))

        word_counts = np.diff(words.bounds)
        self.windows = np.maximum(word_counts - min_words + 1, 0)
        text_indices, positions = expand_segments(self.windows)
        match_lengths = _longest_matches(symbols)[
            words.bounds[text_indices] + text_indices + positions
        ]
        has_duplicate = np.broadcast_to(copies, len(texts))[text_indices] > 1
        self._longest = np.where(
            has_duplicate, word_counts[text_indices] - positions, match_lengths
        )

    def longest_match(self, windows: np.ndarray) -> np.ndarray:
        """Return the longest match, in words, from each window's start to another block suffix."""
        return self._longest[windows]


def _longest_matches(symbols: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with either suffix array neighbour.

    Matches that only continue the previous position's match are not compared again (Kärkkäinen,
    Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    suffix_array = build_suffix_array(symbols)[0]
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    match_ends, width = positions.copy(), 1
    active = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    while len(active):
        suffix_indices = match_ends[active, None] + np.arange(width)
        predecessor_indices = suffix_indices + (predecessors[active] - active)[:, None]
        is_equal = symbols.take(suffix_indices, mode="clip") == symbols.take(
            predecessor_indices, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        match_ends[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        active, width = active[all_equal], 2 * width
    lcp = np.maximum.accumulate(match_ends) - positions
    lcp[predecessors] = np.maximum(lcp[predecessors], lcp)
    return lcp


def find_repeated_windows(
    texts: pa.Array, min_words: int, copies: np.ndarray | int = 1
) -> np.ndarray:
    """Return a boolean mask of the windows that occur more than once in the block of `texts`.

    All texts are parsed in lockstep, one factor at a time. Windows fully inside a factor are
    repeats. A greedy parse can split a repeat across two factors, so windows that cross a factor
    boundary are looked up individually.
    """
    block = ReferenceBlock(texts, min_words, copies)
    ends = np.cumsum(block.windows)
    cursors = ends - block.windows
    is_repeated = np.zeros(block.windows.sum(), bool)
    while (unparsed := cursors < ends).any():
        cursors, ends = cursors[unparsed], ends[unparsed]
        factor_lengths = np.maximum(block.longest_match(cursors), 1)
        num_contained = np.maximum(factor_lengths - min_words + 1, 0)
        is_repeated[concat_ranges(cursors, num_contained)] = True
        next_cursors = np.minimum(cursors + factor_lengths, ends)
        boundary_windows = concat_ranges(
            cursors + num_contained, next_cursors - cursors - num_contained
        )
        is_repeated[boundary_windows] = (
            block.longest_match(boundary_windows) >= min_words
        )
        cursors = next_cursors
    return is_repeated


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    return TokenizedTexts(words.hashes(), words.bounds, words.data, words.offsets)
