"""Find the next occurrence of a substring using a wavelet tree over a suffix array.

Suffixes that start with the same substring form a contiguous range of the suffix array. The next
occurrence from a given position is therefore the smallest value in that range that is at least
that position (a range successor query).
"""

from dataclasses import dataclass

import numpy as np

from logkiln.llm.arrays import run_bounds

NOT_FOUND = 2**62

# Queries traverse the tree in batches of this size so that their arrays stay in the CPU cache.
_QUERY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class DyadicBlocks:
    """Repeated substrings of length `width` that start at a multiple of `width`.

    Suffixes prefixed by the block at `starts[i]` have ranks in the half-open range
    `[firsts[i], ends[i])`.
    """

    width: int
    starts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[DyadicBlocks]]:
    """Return the suffix array of an integer sequence and its repeated blocks of width 2, 4, 8, etc.

    Uses prefix doubling: each pass doubles the compared width and sorts only the suffixes that are
    still tied.
    """
    count = len(symbols)
    suffixes = np.arange(count)
    ranks = np.full(count + 1, -1)
    tied = np.arange(count)
    keys = symbols
    width = 1
    levels = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][order]
        bounds = run_bounds(keys[order])
        sizes = np.diff(bounds)
        ranks[starts] = np.repeat(tied[bounds[:-1]], sizes)
        sizes = np.repeat(sizes, sizes)
        is_tied = sizes > 1
        tied = tied[is_tied]
        starts = starts[is_tied]
        sizes = sizes[is_tied]
        if width > 1:
            aligned = starts & (width - 1) == 0
            first_ranks = ranks[starts[aligned]]
            levels.append(
                DyadicBlocks(
                    width, starts[aligned], first_ranks, first_ranks + sizes[aligned]
                )
            )
        keys = ranks[starts] * (count + 1) + ranks[starts + width]
        width *= 2
    return suffixes, levels


class _WaveletLevel:
    """Packed bit vector for one tree level, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self._zeros = len(bits) - counts.sum()

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the next level, for both the left (bit 0) and right (bit 1) child."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones = self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )
        return positions - ones, self._zeros + ones


class WaveletTree:
    """Answers range successor queries over a permutation, using two bits per value per level.

    The nodes of each level are stored contiguously, so traversal is vectorized across queries.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels: list[tuple[int, _WaveletLevel]] = []
        for shift in reversed(range(len(values).bit_length())):
            bits = values & (1 << shift) != 0
            self._levels.append((shift, _WaveletLevel(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def successors(
        self, starts: np.ndarray, ends: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `lower_bound` in each `values[start:end]`, or `NOT_FOUND`.

        Lower bounds may range from 0 to the number of values, inclusive.
        """
        results = np.full(len(lower_bounds), NOT_FOUND)
        for offset in range(0, len(lower_bounds), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            spans = np.stack([starts[batch], ends[batch]])
            num_below = self._count_below(spans, lower_bounds[batch])
            exists = num_below < spans[1] - spans[0]
            results[batch][exists] = self._select(
                spans.compress(exists, axis=1), num_below[exists]
            )
        return results

    def _count_below(self, spans: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(thresholds), np.int64)
        for shift, level in self._levels:
            left, right = level.children(spans)
            goes_right = thresholds & (1 << shift) != 0
            counts += (left[1] - left[0]) * goes_right
            spans = np.where(goes_right, right, left)
        return counts

    def _select(self, spans: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for _, level in self._levels:
            left, right = level.children(spans)
            left_counts = left[1] - left[0]
            goes_right = ranks >= left_counts
            ranks = ranks - left_counts * goes_right
            values = 2 * values + goes_right
            spans = np.where(goes_right, right, left)
        return values
