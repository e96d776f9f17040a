"""Exact substring deduplication across documents, using hash-based suffix sorting.

Follows Lee et al., "Deduplicating training data makes language models better" (2022), but keeps
the first occurrence. Suffixes that could share a window are shuffled to the same bucket (see
`passages`) and sorted by their window-length prefix. Each run of equal prefixes determines which
document keeps that window.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from logkiln.llm.arrays import (
    GOLDEN_GAMMA,
    texts_to_buffers,
    expand_segments,
    concat_ranges,
    run_bounds,
)
from logkiln.llm.passages import Matcher, TokenizedTexts, remove_passages

_PROBE_BYTES = 8


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every window of `min_bytes` UTF-8 bytes that also occurs under a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the removed `spans` (end
    exclusive) and the `kept` bytes, which may split a multi-byte character. Matching is exact.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Columns other than `doc_id` and `text` are ignored, and empty input
    returns no rows. Each task holds one block of documents, so memory grows with the longest text.
    """
    matcher = Matcher(
        window=min_bytes,
        anchor=max(1, min_bytes // 2),
        spares_first=True,
        units_of=_to_byte_units,
        find_keepers=lambda segments, owners, _: find_min_window_owners(
            segments, owners, min_bytes
        ),
    )
    return remove_passages(docs, matcher).withColumnRenamed("length", "n_bytes")


class PrefixHashes:
    """Polynomial prefix hashes of a byte array, for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._data = data
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at `depth`.

        Hash collisions can make the result too large.
        """
        lcp = np.where(self._same(left, right, depth), depth, 0)
        mismatch_idx = np.flatnonzero(lcp == 0)
        left = left[mismatch_idx]
        right = right[mismatch_idx]
        matched_len = lcp[mismatch_idx]
        for bit in reversed(range((depth - 1).bit_length())):
            candidate_len = np.minimum(matched_len + (1 << bit), depth)
            matched_len = np.where(
                self._same(left, right, candidate_len), candidate_len, matched_len
            )
        lcp[mismatch_idx] = matched_len
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the right, barring collisions."""
        offset = np.minimum(self.common_extension(left, right, depth), depth - 1)
        return self._data[left + offset] < self._data[right + offset]

    def _same(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        left_hash = (self._sums[left + length] - self._sums[left]) * self._powers[right]
        return (
            left_hash
            == (self._sums[right + length] - self._sums[right]) * self._powers[left]
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int = GOLDEN_GAMMA,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, within each run of `groups`.

    Returns the sort order and a mask of the sorted suffixes that equal their predecessor. The order
    is verified against the raw bytes, with a fallback to a direct sort if a hash collision broke it.
    """
    bounds = run_bounds(groups)
    order = _merge_sort(PrefixHashes(data, base), starts, bounds, depth)
    windows = sliding_window_view(data, depth)

    def get_prefixes(indices: np.ndarray) -> np.ndarray:
        return windows[starts[indices]].view(f"S{depth}").ravel()

    prefixes = get_prefixes(order)
    same_group = groups[1:] == groups[:-1]
    if (same_group & (prefixes[1:] < prefixes[:-1])).any():
        order = np.lexsort(
            (get_prefixes(np.arange(len(starts))), expand_segments(np.diff(bounds))[0])
        )
        prefixes = get_prefixes(order)
    return (
        order,
        np.concatenate([[False], same_group & (prefixes[1:] == prefixes[:-1])])[
            : len(order)
        ],
    )


def _merge_sort(
    hashes: PrefixHashes, starts: np.ndarray, bounds: np.ndarray, depth: int
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all groups."""
    order = np.arange(len(starts))
    sizes = np.diff(bounds)
    width = 1
    while (sizes > width).any():
        group_idx, pair_idx = expand_segments((sizes + width - 1) // (2 * width))
        low = bounds[group_idx] + 2 * width * pair_idx
        middle = low + width
        high = np.minimum(low + 2 * width, bounds[group_idx + 1])
        needs_merge = hashes.precedes(
            starts[order[middle]], starts[order[middle - 1]], depth
        )
        low = low[needs_merge]
        middle = middle[needs_merge]
        high = high[needs_merge]

        # Binary search the left run for each right-run suffix; left-run suffixes fill the gaps.
        merge_idx, right_offsets = expand_segments(high - middle)
        right_suffixes = order[middle[merge_idx] + right_offsets]
        insert_pos = np.zeros(len(right_suffixes), np.int64)
        for bit in reversed(range(width.bit_length())):
            candidate_pos = np.minimum(insert_pos + (1 << bit), width)
            left_suffixes = order[low[merge_idx] + candidate_pos - 1]
            insert_pos = np.where(
                hashes.precedes(starts[right_suffixes], starts[left_suffixes], depth),
                insert_pos,
                candidate_pos,
            )
        # Force monotonic positions: hash collisions could otherwise map two suffixes to one slot.
        targets = np.maximum.accumulate(low[merge_idx] + insert_pos) + right_offsets
        is_gap = np.zeros(len(order), bool)
        is_gap[concat_ranges(low, high - low)] = True
        is_gap[targets] = False
        order[is_gap] = order[concat_ranges(low, middle - low)]
        order[targets] = right_suffixes
        width *= 2
    return order


def find_min_window_owners(
    texts: pa.Array, owners: np.ndarray, min_bytes: int
) -> np.ndarray:
    """For each window of each text, return the minimum owner among all texts that contain it."""
    data, offsets = texts_to_buffers(texts)
    text_idx, window_offsets = expand_segments(np.diff(offsets) - min_bytes + 1)
    starts = offsets[text_idx] + window_offsets

    # As in a radix pass, first bucket the suffixes by a few bytes from each end of the window.
    probe_bytes = min(_PROBE_BYTES, min_bytes)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    mask = np.uint64(2 ** (8 * probe_bytes) - 1)
    bucket_keys = (uint64_view[starts] & mask) * np.uint64(GOLDEN_GAMMA) + (
        uint64_view[starts + min_bytes - probe_bytes] & mask
    )
    bucket_order = np.argsort(bucket_keys)

    order, is_duplicate = sort_suffixes(
        data, starts[bucket_order], bucket_keys[bucket_order], min_bytes
    )
    suffixes = bucket_order[order]
    run_min_owners = np.minimum.reduceat(
        owners[text_idx[suffixes]], np.flatnonzero(~is_duplicate)
    )
    min_owners = np.empty(len(starts), owners.dtype)
    min_owners[suffixes] = run_min_owners[np.cumsum(~is_duplicate) - 1]
    return min_owners


def _to_byte_units(texts: pa.Array) -> TokenizedTexts:
    data, offsets = texts_to_buffers(texts)
    return TokenizedTexts(data, offsets, data)
