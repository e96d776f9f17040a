"""An in-memory index of benchmark items by word count and fingerprint, searched within a task."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logkiln.llm.arrays import (
    HashLookup,
    expand_segments,
    lengths_to_offsets,
    rolling_hashes,
    run_bounds,
)
from logkiln.llm.simhash import HammingIndex, compute_simhashes
from logkiln.llm.words import WITHOUT_PUNCTUATION, split_words

MATCHES_SCHEMA = pa.schema(
    [
        (
            "matches",
            pa.list_(
                pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])
            ),
        )
    ]
)

_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to a benchmark item.

    Every window whose fingerprint is within Hamming distance `radius` of the item's is verified, as
    is any other candidate the index returns within `radius + slack`. Of the 256 bits, an exact copy
    differs in none, a copy with similarity 0.75 in about 44, and an unrelated text in about 128.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 47
    slack: int = 33

    def least_shared(self, item_size: int) -> int:
        """Return the minimum number of item words that shared shingles must cover in a match."""
        return max(1, math.floor(self.min_similarity * item_size))


class ItemIndex:
    """An index of `item_id` and `text` rows, grouped by word count.

    A window is fingerprinted only if enough of it is covered by shingles from items of its size.
    Any other window would fail verification, so this prefilter causes no false negatives.
    """

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        words, bounds = word_hashes(items["text"].combine_chunks())
        ids = np.array(items["item_id"].to_pylist(), object)
        sizes = np.diff(bounds)
        groups_by_width = defaultdict(list)
        for size in sorted(set(sizes.tolist()) - {0}):
            members = np.flatnonzero(sizes == size)
            group_words = words[bounds[members, None] + np.arange(size)]
            group = _ItemSizeGroup(ids[members], group_words, config)
            groups_by_width[group.width].append(group)
        self._tables = [_ShingleTable(groups) for groups in groups_by_width.values()]

    def search(self, texts: pa.Array) -> dict[str, list]:
        """Return the items found in each text, as the `matches` column of `MATCHES_SCHEMA`."""
        words, bounds = word_hashes(texts)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for table in self._tables:
            for text_idx, group, hit_positions in table.promising(words, bounds):
                matches[text_idx] += group.matches(
                    words[bounds[text_idx] : bounds[text_idx + 1]], hit_positions
                )
        return {"matches": matches}


class _ItemSizeGroup:
    """Items with the same word count, which are therefore compared against the same windows."""

    def __init__(
        self, ids: Sequence[int | None], words: np.ndarray, config: MatchConfig
    ) -> None:
        self._ids = ids
        self._matching = config
        self._size = words.shape[1]
        self.width = min(self._size, config.shingle_words)
        self.least_shared = config.least_shared(self._size)
        self.shingles = rolling_hashes(words.T, self.width).T
        batches = np.array_split(words, math.ceil(len(words) / _WINDOW_BATCH_SIZE))
        fingerprints = [
            compute_simhashes(
                batch.ravel(), self._size * np.arange(len(batch)), self._size
            )
            for batch in batches
        ]
        self._index = HammingIndex(np.vstack(fingerprints), config.radius)

    def matches(self, words: np.ndarray, hit_positions: np.ndarray) -> list[dict]:
        """Return the items found in one text, given the positions of their shingles in it."""
        window_size = min(self._size, len(words))
        covered = np.zeros(len(words), bool)
        covered[hit_positions[:, None] + np.arange(self.width)] = True
        prefix_sums = lengths_to_offsets(covered)
        starts = np.flatnonzero(
            prefix_sums[window_size:] - prefix_sums[:-window_size] >= self.least_shared
        )
        best_scores: dict[int, float] = defaultdict(float)
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
            fingerprints = compute_simhashes(words, batch, window_size)
            for i, item_idx in self._index.near(fingerprints, self._matching.slack):
                if best_scores[item_idx] < 1:
                    window = words[batch[i] : batch[i] + window_size]
                    best_scores[item_idx] = max(
                        best_scores[item_idx], self._similarity(window, item_idx)
                    )
        return [
            {"item_id": self._ids[item_idx], "similarity": similarity}
            for item_idx, similarity in sorted(best_scores.items())
            if similarity >= self._matching.min_similarity
        ]

    def _similarity(self, window: np.ndarray, item_idx: int) -> float:
        window_shingles = rolling_hashes(window, self.width).tolist()
        item_shingles = self.shingles[item_idx].tolist()
        overlap = min(
            self._shared_weight(window_shingles, item_shingles),
            self._shared_weight(item_shingles, window_shingles),
        )
        return overlap / (len(window) + self._size - overlap)

    def _shared_weight(self, shingles: list[int], other_shingles: list[int]) -> int:
        """Count the words covered by shingles matched one-to-one with `other_shingles`."""
        unmatched = Counter(other_shingles)
        weight = 0
        covered_end = 0
        for end, shingle in enumerate(shingles, self.width):
            if unmatched.get(shingle):
                unmatched[shingle] -= 1
                weight = weight + min(self.width, end - covered_end)
                covered_end = end
        return weight


class _ShingleTable:
    """An inverted index from shingles of one width to the item size groups that contain them."""

    def __init__(self, groups: Sequence[_ItemSizeGroup]) -> None:
        distinct_shingles = [np.unique(group.shingles) for group in groups]
        self._groups = groups
        self._width = groups[0].width
        self._shingles = HashLookup(np.concatenate(distinct_shingles))
        self._group_of = expand_segments(
            np.array([len(shingles) for shingles in distinct_shingles])
        )[0]

    def promising(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, _ItemSizeGroup, np.ndarray]]:
        """Yield (text index, size group, shingle positions) for pairs sharing enough shingles."""
        positions, shingle_idx = self._shingles.find(rolling_hashes(words, self._width))
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + self._width <= bounds[text_idx + 1]
        pair_keys = (text_idx * len(self._groups) + self._group_of[shingle_idx])[
            in_bounds
        ]
        positions = (positions - bounds[text_idx])[in_bounds]
        order = np.argsort(pair_keys, kind="stable")
        runs = run_bounds(pair_keys[order]).tolist()
        for start, end in zip(runs, runs[1:]):
            text_idx, group_idx = divmod(
                int(pair_keys[order[start]]), len(self._groups)
            )
            if (end - start) * self._width >= self._groups[group_idx].least_shared:
                yield text_idx, self._groups[group_idx], positions[order[start:end]]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and ASCII punctuation, and each text's offset into them."""
    words = split_words(pc.utf8_lower(texts), WITHOUT_PUNCTUATION)
    return words.hashes(), words.bounds
