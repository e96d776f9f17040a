"""SimHash fingerprints of sliding windows, and an index for searching them by Hamming distance.

Fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012).
"""

from functools import cache

import numpy as np

from logkiln.llm.arrays import HashLookup, concat_ranges, mix64

FINGERPRINT_BITS = 256

_BLOCK_BITS = 16
_POPCOUNT_TABLE = np.array(
    [value.bit_count() for value in range(2**_BLOCK_BITS)], np.uint8
)
_LANES = np.arange(FINGERPRINT_BITS // 64, dtype=np.uint64)


def compute_simhashes(
    features: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute the SimHash of each window of `length` features, as one row of bytes per window.

    `starts` holds the window start positions and must be sorted.
    """
    disjoint_starts = np.maximum(starts, np.concatenate([[0], starts + length])[:-1])
    positions = concat_ranges(disjoint_starts, starts + length - disjoint_starts)
    offsets = np.searchsorted(positions, starts)
    bit_sums = np.zeros((len(positions) + 1, 64), np.int32)
    lanes = []
    for lane in _LANES:
        hash_bytes = mix64(features[positions] + lane).view(np.uint8).reshape(-1, 8)
        np.cumsum(np.unpackbits(hash_bytes, axis=1), axis=0, out=bit_sums[1:])
        lanes.append(
            np.packbits(
                2 * (bit_sums[offsets + length] - bit_sums[offsets]) > length, axis=1
            )
        )
    return np.hstack(lanes)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into m blocks. Any match has at least one block that differs by at most
    `radius // m` bits, so it is enough to probe each query block with up to that many bits flipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._keys = HashLookup(mix64(_compute_block_keys(fingerprints).ravel()))

    def candidates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of pairs within the per-block radius in any block."""
        keys = _compute_block_keys(queries)
        num_blocks = keys.shape[1]
        num_entries = len(self._fingerprints)
        flip_masks = _get_flip_masks(self._radius // num_blocks)
        probe_idx, key_idx = self._keys.find(
            mix64((keys[:, :, None] ^ flip_masks).ravel())
        )
        pair_ids = (
            probe_idx // (num_blocks * len(flip_masks)) * num_entries
            + key_idx // num_blocks
        )
        return np.divmod(np.unique(pair_ids), num_entries)

    def near(self, queries: np.ndarray, slack: int = 0) -> list[tuple[int, int]]:
        """Return the (query, entry) index pairs within the radius, nearest first.

        Candidates up to `slack` bits beyond the radius are also returned, but recall is not
        guaranteed in that range.
        """
        query_idx, entry_idx = self.candidates(queries)
        distances = _POPCOUNT_TABLE[
            queries[query_idx] ^ self._fingerprints[entry_idx]
        ].sum(axis=1)
        num_matches = np.count_nonzero(distances <= self._radius + slack)
        order = np.argsort(distances, kind="stable")[:num_matches]
        return list(zip(query_idx[order].tolist(), entry_idx[order].tolist()))


def _compute_block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Build one key per block, with the block value in the low bits and its index in the high."""
    blocks = fingerprints.view(np.uint16)
    return blocks + (np.arange(blocks.shape[1]) << _BLOCK_BITS)


@cache
def _get_flip_masks(max_bits: int) -> np.ndarray:
    return np.flatnonzero(_POPCOUNT_TABLE <= max_bits)
