"""Voronoi partitioning and distance bounds for an exact nearest-neighbour join.

Maximum inner product search is reduced to Euclidean search on a sphere. Stored vectors are mapped
onto the sphere by adding one dimension, and queries are scaled to its radius, so a smaller distance
means a larger inner product. Distances are used only for pruning, and every comparison allows for
floating-point error.
"""

from dataclasses import dataclass

import numpy as np

# Relative to the sphere's radius, floating-point error in a distance is well below this value.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class BoundingSphere:
    """An origin-centred sphere that contains every stored vector."""

    radius: float

    @property
    def slack(self) -> float:
        """Absolute tolerance added to a bound to allow for floating-point error."""
        return self.radius * _TOLERANCE

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Map stored vectors onto the sphere by appending one coordinate."""
        extra_coord = np.sqrt(np.maximum(self.radius**2 - _squared_norms(vectors), 0))
        return np.column_stack([vectors, extra_coord])

    def stretch(self, queries: np.ndarray) -> np.ndarray:
        """Scale queries onto the sphere. A zero vector stays at the equidistant centre."""
        return np.column_stack(
            [queries * self._factors(queries)[:, None], np.zeros(len(queries))]
        )

    def distance_at(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return, per query, a search radius covering all vectors with at least the given score."""
        return np.sqrt(
            np.maximum(2 * self.radius**2 - 2 * scores * self._factors(queries), 0)
        )

    def _factors(self, queries: np.ndarray) -> np.ndarray:
        return self.radius / np.sqrt(np.maximum(_squared_norms(queries), 1))


@dataclass(frozen=True)
class CellStats:
    """The point count and maximum point-to-pivot distance of each Voronoi cell."""

    sizes: np.ndarray
    radii: np.ndarray


@dataclass(frozen=True)
class RoutingPlan:
    """Bounds that determine which stored points are routed to each group of query cells.

    Cell `i` belongs to `groups[i]`. A point in cell `j` is routed to group `g` only if its
    distance to its own pivot is between `inner[j, g]` and `outer[g]`.
    """

    groups: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def needs(self, cell_ids: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return a (points, groups) routing mask, given each point's cell and distance to pivot."""
        return (distances[:, None] >= self.inner[cell_ids]) & (
            distances[:, None] <= self.outer
        )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    squared = _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


def compute_knn_radii(
    pivot_distances: np.ndarray,
    cell_ids: np.ndarray,
    point_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a radius per pivot that covers at least `k` points, or infinity if there are fewer.

    `pivot_distances` is the pivot-to-pivot distance matrix. Each point is described only by its
    cell and its distance to that cell's pivot.
    """
    if len(cell_ids) < k:
        return np.full(len(pivot_distances), np.inf)
    return np.array(
        [
            np.partition(row[cell_ids] + point_distances, k - 1)[k - 1]
            for row in pivot_distances
        ]
    )


def plan_routes(
    pivot_distances: np.ndarray, query_stats: CellStats, sure: np.ndarray, capacity: int
) -> RoutingPlan:
    """Pack neighbouring cells into groups of up to `capacity` queries and compute routing bounds.

    `sure` is each pivot's kNN radius. A query at distance r from its pivot has its neighbours
    within `sure` + r of itself, and therefore within `sure` + 2r of the pivot. A stored point's
    distance to that pivot is at least its distance d to its own pivot, and at least the distance
    between the two pivots minus d. A cell that exceeds the capacity forms its own group.
    """
    search_radii = sure + 2 * query_stats.radii
    groups = np.full(len(pivot_distances), -1)
    inner = []
    outer = []
    while len(unassigned := np.flatnonzero((groups < 0) & (query_stats.sizes > 0))):
        nearest = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = np.searchsorted(
            np.cumsum(query_stats.sizes[nearest]), capacity, "right"
        )
        members = nearest[: max(num_cells, 1)]
        groups[members] = len(outer)
        inner.append(
            (pivot_distances[members] - search_radii[members, None]).min(axis=0)
        )
        outer.append(search_radii[members].max())
    return RoutingPlan(groups, np.column_stack(inner), np.array(outer))


def compute_distance_lower_bounds(
    points: np.ndarray,
    assigned_pivots: np.ndarray,
    pivots: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the distance from each point to any member of each given cell.

    `assigned_pivots` holds each point's own pivot. A cell's members lie within its radius and on
    the far side of the hyperplane that bisects the two pivots.
    """
    to_pivots = pairwise_distances(points, pivots)
    pivot_distances = pairwise_distances(assigned_pivots, pivots)
    # Clamp the denominator: the hyperplane between near-identical pivots is numerically unstable.
    denominators = 2 * np.maximum(
        pivot_distances, np.sqrt(_squared_norms(assigned_pivots) * _TOLERANCE)[:, None]
    )
    return np.maximum(
        to_pivots - radii,
        (to_pivots**2 - _squared_norms(points - assigned_pivots)[:, None])
        / denominators,
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
