"""Hashing and index arithmetic on numpy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash of each integer."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA)
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every `length` consecutive values, built by doubling the hashed width."""
    hashes, width = values.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_GAMMA, width, 2**64)) + hashes[step:]
        )
        width += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive pieces, the number of its piece and its place in it."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def batch_bounds(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Split consecutive pieces into batches of about `size` elements; a piece is never cut."""
    bounds = run_bounds(offsets[:-1] // size).tolist()
    return list(zip(bounds, bounds[1:]))


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each one's offset in them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary Arrow array that `bytes_of` would take apart into these two."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize_texts(texts: pa.Array) -> np.ndarray:
    """A number for each text, the same exactly for equal texts, in order of first appearance."""
    return texts.dictionary_encode().indices.to_numpy()


class HashLookup:
    """Finds evenly spread 64-bit hashes among known ones. A bit filter spares most searches."""

    def __init__(self, known: np.ndarray) -> None:
        self._order = np.argsort(known, kind="stable")
        self._sorted = known[self._order]
        self._shift = np.uint64(60 - len(known).bit_length())
        self._filter = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._filter[known >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every two equal hashes, the place among the given and that among the known ones."""
        at = np.flatnonzero(self._filter[hashes >> self._shift])
        first = np.searchsorted(self._sorted, hashes[at])
        hit, place = expand_segments(
            np.searchsorted(self._sorted, hashes[at], "right") - first
        )
        return at[hit], self._order[first[hit] + place]
