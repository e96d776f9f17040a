"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
The overlap of two sets is at most the sum of their element-wise minimum counts, and the upper
corner of a bounding box gives that bound for every point inside it. See Zhang et al.,
"A transformation-based framework for KNN set similarity search" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from logkiln.llm.arrays import concat_ranges

FANOUT = 16
_MIN_GROUP_BITS = 5


def group_bits(size: int) -> int:
    """Return the number of leading hash bits used as the group id.

    Using about one group per token keeps the overlap bound tight.
    """
    return max((size - 1).bit_length(), _MIN_GROUP_BITS)


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector for each set of hashes, with dimensions based on the smallest set."""
    bits = group_bits(min(map(len, sets)))
    points = np.stack(
        [np.bincount(_groups(tokens, bits), minlength=2**bits) for tokens in sets]
    )
    return points.astype(np.min_scalar_type(points.max()))


def pack_counts(tokens: np.ndarray) -> bytes:
    """Encode a sorted set's count vector in unary, using one bit per token and one per group."""
    positions = _groups(tokens, group_bits(len(tokens))) + np.arange(len(tokens))
    bitmap = np.zeros(positions[-1] + 1, bool)
    bitmap[positions] = True
    return np.packbits(bitmap).tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    """Decode a packed set into placeholder tokens with the same count vectors as the original."""
    positions = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))
    groups = (positions - np.arange(len(positions))).astype(np.uint64)
    return groups << np.uint64(64 - group_bits(len(positions)))


def find_candidate_pairs(
    sets: Sequence[np.ndarray],
    side: np.ndarray,
    cluster: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with its candidate matches from a different side and cluster.

    Each pair is yielded once. The caller may merge clusters in place during iteration. A separate
    tree is built for each size class.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    bits = np.array([group_bits(len(tokens)) for tokens in sets])
    sides, side_counts = np.unique(side, return_counts=True)
    is_probe = side != sides[side_counts.argmax()]
    for class_bits in set(bits.tolist()):
        set_ids = np.flatnonzero(
            (bits >= class_bits) & (threshold_pct * sizes <= 100 << class_bits)
        )
        if (
            not is_probe[set_ids].any()
            or cluster[set_ids].min() == cluster[set_ids].max()
        ):
            continue
        points = count_vectors([sets[i] for i in set_ids])
        in_class = bits[set_ids] == class_bits
        tree = CountTree(points)
        is_searchable = ~is_probe[set_ids]
        set_sides = side[set_ids]
        for i in np.flatnonzero(is_probe[set_ids]):
            mask = (
                is_searchable
                & (set_sides != set_sides[i])
                & (cluster[set_ids] != cluster[set_ids[i]])
            )
            mask &= in_class | in_class[i]
            is_searchable[i] = True
            if mask.any() and len(
                candidates := tree.search(points[i], threshold_pct, mask)
            ):
                yield set_ids[i], set_ids[candidates]


def _groups(tokens: np.ndarray, bits: int) -> np.ndarray:
    return (tokens >> np.uint64(64 - bits)).view(np.int64)


class CountTree:
    """A packed R-tree. Each level stores the upper corner and minimum set size of its boxes."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(points, sizes)
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[-1][0]) > FANOUT:
            corners, min_sizes = self._levels[-1]
            starts = np.arange(0, len(corners), FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def search(
        self, point: np.ndarray, threshold_pct: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices of points in `mask` whose Jaccard similarity may reach `threshold_pct`.

        The most likely matches come first.
        """
        size = int(point.sum())
        boxes = np.arange(len(self._levels[-1][0]))
        for level in reversed(range(len(self._levels))):
            corners, min_sizes = self._levels[level]
            boxes = boxes[boxes < len(corners)]
            if level == 0:
                boxes = boxes[mask[self._order[boxes]]]
            min_counts = np.minimum(corners[boxes], point)
            overlap = min_counts.sum(axis=1, dtype=np.min_scalar_type(size)).astype(
                np.int64
            )
            slack = (100 + threshold_pct) * overlap - threshold_pct * (
                size + min_sizes[boxes]
            )
            boxes = boxes[slack >= 0]
            slack = slack[slack >= 0]
            if level:
                boxes = concat_ranges(boxes * FANOUT, np.full(len(boxes), FANOUT))
        return self._order[boxes[np.argsort(-slack, kind="stable")]]


def _packing_order(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sort-tile packing order: by set size, then by each box's widest dimension."""
    order = np.argsort(sizes, kind="stable")
    box_size = FANOUT**2
    while box_size * FANOUT < len(points):
        box_size *= FANOUT
    while FANOUT < box_size < len(points):
        for start in range(0, len(points), box_size):
            members = order[start : start + box_size]
            widest_dim = np.ptp(points[members], axis=0).argmax()
            order[start : start + box_size] = members[
                np.argsort(points[members, widest_dim], kind="stable")
            ]
        box_size //= FANOUT
    return order
