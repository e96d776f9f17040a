"""Exact maximum inner product search, implemented as a kNN join over Voronoi cells.

Queries and vectors are assigned to their nearest pivot. `voronoi` uses per-cell statistics to bound
the neighbor distance for each query group, and a vector is replicated only to the groups that might
need it. Each group's work is split into tiles of bounded size, regardless of cell skew. Pruning
depends on the data: without clusters, every vector is replicated to every group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from logkiln.llm import voronoi
from logkiln.llm.arrays import (
    buffers_to_texts,
    texts_to_buffers,
    expand_segments,
    lengths_to_offsets,
    run_bounds,
)
from logkiln.llm.ranking import top_k_per_query
from logkiln.llm.voronoi import CellStats, RoutingPlan, BoundingSphere
from logkiln.operators.skew import top_n_per_key
from logkiln.storage.scratch import store

DEFAULT_TOP_K = 5

# The pivot count is the square root of the vector count, capped by both of these limits.
MAX_PIVOTS = 2048
MAX_PIVOT_COMPONENTS = 2**21

# Approximate number of components per tile, on each of the query and vector sides.
TILE_COMPONENTS = 2**22

_ROWS_PER_STEP = 1024
_INT64_MAX = 2**63 - 1
_SENTINEL_SCORE = -_INT64_MAX
_MATCH_SCHEMA = "query_id long, wording long, vec_id long, score long"
_CELL_ASSIGNMENT_SCHEMA = "id long, vector binary, cell int, offset double"


@dataclass(frozen=True)
class _SearchSpace:
    """The vector packing format, plus the bounding sphere and pivots used for cell assignment."""

    width: int
    kind: np.dtype
    sphere: BoundingSphere
    pivots: np.ndarray

    def unpack(self, packed: pa.ChunkedArray) -> np.ndarray:
        data, _ = texts_to_buffers(packed.combine_chunks())
        return np.frombuffer(data.tobytes(), self.kind).reshape(-1, self.width)


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Values that overflow int64 become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(_INT64_MAX), F.floor(scaled))

    return F.transform(vector, quantize_component)


def nearest_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    limit: int = DEFAULT_TOP_K,
    skip_own: bool = True,
) -> DataFrame:
    """Return the `query_id`, `rank`, `vec_id` and `score` of each query's top `limit` vectors.

    Both inputs need a `vec_id` and an integer `vector` (see `quantize`); other columns are ignored.
    With `skip_own`, a query never matches a row with its own id. Ties go to the lower id. Short and
    empty vectors are zero-padded. Rows with a null id, vector or component are dropped. Scores that
    overflow 64 bits are clamped. Duplicate queries are deduplicated, but duplicate vectors are
    ranked individually.

    If either input is empty, so is the result. Each task holds one tile (tens of megabytes).
    """
    spark = vectors.sparkSession
    queries, vectors = _filter_valid_vectors(queries).distinct(), _filter_valid_vectors(
        vectors
    )
    query_stats = _compute_vector_stats(queries)
    vector_stats = _compute_vector_stats(vectors)
    if not query_stats.rows or not vector_stats.rows:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    space = _build_search_space(vectors, query_stats, vector_stats)
    queries = _materialize_assignments(
        _assign_cells(queries, space, space.sphere.stretch)
    )
    vectors = _materialize_assignments(
        _limit_duplicate_vectors(
            _assign_cells(vectors, space, space.sphere.lift), limit + skip_own
        )
    )
    query_cells, vector_cells = (
        _compute_cell_stats(df, len(space.pivots)) for df in (queries, vectors)
    )
    pivot_distances = voronoi.pairwise_distances(space.pivots, space.pivots)
    knn_radii = (
        _compute_pivot_knn_radii(vectors, pivot_distances, limit + skip_own)
        + space.sphere.slack
    )
    capacity = max(TILE_COMPONENTS // space.width, 1)
    routes = voronoi.plan_routes(pivot_distances, query_cells, knn_radii, capacity)

    has_queries = routes.groups >= 0
    group_sizes = np.bincount(
        routes.groups[has_queries], query_cells.sizes[has_queries]
    )
    candidate_counts = vector_cells.sizes @ (
        vector_cells.radii[:, None] >= routes.inner
    )
    query_splits = np.ceil(group_sizes / capacity).astype(int)
    min_vector_splits = spark.sparkContext.defaultParallelism / query_splits.sum()
    vector_splits = np.ceil(
        np.maximum(candidate_counts / capacity, min_vector_splits)
    ).astype(int)

    grouped = queries.withColumn(
        "group", _to_array_literal(routes.groups)[F.col("cell")]
    )
    grouped = grouped.withColumn("wording", F.xxhash64("vector"))
    query_side = _assign_tiles(
        grouped, ("slice", query_splits), ("lane", vector_splits)
    )
    vector_side = _assign_tiles(
        _replicated(vectors, routes), ("lane", vector_splits), ("slice", query_splits)
    )
    tile_keys = ("group", "slice", "lane")
    search_fn = partial(
        _search_tile, space=space, sure=knn_radii, limit=limit, skip_own=skip_own
    )
    tiles = query_side.groupBy(*tile_keys).cogroup(vector_side.groupBy(*tile_keys))
    matches = tiles.applyInArrow(
        lambda left, right: search_fn(left, right), _MATCH_SCHEMA
    )
    ranked = top_k_per_query(
        matches, ["query_id", "wording"], "vec_id", limit, int(vector_splits.max())
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    # The explode blocks predicate pushdown, which would evaluate the vector expression again.
    typed = typed.withColumn("vector", F.explode(F.array("vector")))
    return typed.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _compute_vector_stats(rows: DataFrame) -> Row:
    return rows.agg(
        F.count("*").alias("rows"),
        F.max(F.size("vector")).alias("width"),
        F.sqrt(F.max(_squared_norm())).alias("length"),
    ).first()


def _build_search_space(
    vectors: DataFrame, query_stats: Row, vector_stats: Row
) -> _SearchSpace:
    """Build the search space, using the origin and a deterministic sample of vectors as pivots."""
    width = max(query_stats.width, vector_stats.width, 1)
    sphere = BoundingSphere(max(vector_stats.length, 1.0))
    dtype = np.min_scalar_type(
        -min(math.ceil(max(query_stats.length, vector_stats.length)), _INT64_MAX) - 1
    )
    sample_size = min(
        math.isqrt(vector_stats.rows), MAX_PIVOTS, MAX_PIVOT_COMPONENTS // width + 1
    )
    sample_key = F.pmod(F.xxhash64("id"), F.lit(vector_stats.rows))
    sample = (
        vectors.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
        .toArrow()
    )
    matrix = np.pad(
        _as_matrix(sample["vector"].combine_chunks(), width), ((1, 0), (0, 0))
    )
    return _SearchSpace(width, dtype, sphere, sphere.lift(np.unique(matrix, axis=0)))


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_segments(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_STEP):
            yield batch.slice(start, _ROWS_PER_STEP)


def _assign_cells(
    rows: DataFrame, space: _SearchSpace, to_points: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Pack each vector and add its Voronoi `cell` and its distance to the pivot (`offset`)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            matrix = _as_matrix(batch["vector"], space.width)
            distances = voronoi.pairwise_distances(to_points(matrix), space.pivots)
            packed = matrix.astype(space.kind).view(np.uint8)
            encoded = buffers_to_texts(
                packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
            )
            cells = distances.argmin(axis=1).astype(np.int32)
            offsets = distances.min(axis=1)
            columns = [batch["id"], encoded.cast(pa.binary()), cells, offsets]
            yield pa.record_batch(columns, names=["id", "vector", "cell", "offset"])

    return rows.mapInArrow(assign_batches, _CELL_ASSIGNMENT_SCHEMA)


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the `count` lowest ids among identical vectors, as they outrank the rest for any query.

    Spark applies the limit within each task before the shuffle, so a heavily duplicated vector
    costs one pass rather than one per query.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("place", rank).filter(F.col("place") <= count).drop("place")
    )


def _materialize_assignments(assignments: DataFrame) -> DataFrame:
    """Write cell assignments to shared storage and add a `spread` hash for partitioning."""
    partition_hash = F.xxhash64("id", "_metadata.row_index").alias("spread")
    return store(assignments, "voronoi-cells").rows.select("*", partition_hash)


def _compute_cell_stats(assignments: DataFrame, num_pivots: int) -> CellStats:
    stats = CellStats(np.zeros(num_pivots, np.int64), np.zeros(num_pivots))
    for cell, size, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("offset")).collect()
    ):
        stats.sizes[cell], stats.radii[cell] = size, radius
    return stats


def _compute_pivot_knn_radii(
    vectors: DataFrame, pivot_distances: np.ndarray, count: int
) -> np.ndarray:
    """Compute a radius around each pivot that contains at least `count` distinct ids.

    The bound uses only the vectors closest to the pivot in each cell.
    """
    projected = vectors.select("cell", "offset", "id")
    nearest = top_n_per_key(projected, ["cell"], ["offset", "id"], count).toArrow()
    nearest = nearest.take(np.unique(nearest["id"].to_numpy(), return_index=True)[1])
    return voronoi.compute_knn_radii(
        pivot_distances, nearest["cell"].to_numpy(), nearest["offset"].to_numpy(), count
    )


def _replicated(vectors: DataFrame, routes: RoutingPlan) -> DataFrame:
    """Replicate each vector to every query `group` that needs it."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            group_mask = routes.needs(
                batch["cell"].to_numpy(), batch["offset"].to_numpy()
            )
            groups = np.nonzero(group_mask)[1].astype(np.int32)
            group_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(group_mask.sum(axis=1)), groups
            )
            yield batch.append_column("group", group_lists)

    routed = vectors.mapInArrow(
        route_batches, f"{_CELL_ASSIGNMENT_SCHEMA}, spread long, group array<int>"
    )
    return routed.withColumn("group", F.explode("group"))


def _to_array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<int>")


def _assign_tiles(
    rows: DataFrame,
    partition_axis: tuple[str, np.ndarray],
    replica_axis: tuple[str, np.ndarray],
) -> DataFrame:
    """Hash-partition each group's rows along one tile grid axis and replicate them along the other.

    Each axis is a tuple of its column name and its size for each group.
    """
    num_partitions, num_replicas = (
        _to_array_literal(sizes)[F.col("group")]
        for _, sizes in (partition_axis, replica_axis)
    )
    rows = rows.withColumn(
        partition_axis[0], F.pmod("spread", num_partitions).cast("int")
    ).drop("spread")
    return rows.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )


def _search_tile(
    queries: pa.Table,
    vectors: pa.Table,
    space: _SearchSpace,
    sure: np.ndarray,
    limit: int,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top `limit` matches within one tile.

    Vectors are scanned in batches in cell order. A batch is scored only for queries whose search
    radius it may fall within. `sure` holds the upper bound on each pivot's kNN radius.
    """
    vectors = vectors.sort_by([("cell", "ascending"), ("offset", "ascending")])
    ids, cells, offsets = (
        vectors[name].to_numpy() for name in ("id", "cell", "offset")
    )
    query_matrix = space.unpack(queries["vector"])
    vector_matrix = space.unpack(vectors["vector"])
    query_ids = queries["id"].to_numpy()
    query_cells = queries["cell"].to_numpy()
    radii = sure[query_cells] + queries["offset"].to_numpy()
    best_ids = np.zeros((len(query_matrix), limit), np.int64)
    best_scores = np.full((len(query_matrix), limit), _SENTINEL_SCORE)

    for query_batch in _iter_index_batches(len(query_matrix)):
        points = space.sphere.stretch(query_matrix[query_batch])
        query_pivots = space.pivots[query_cells[query_batch]]
        for vector_batch in _iter_index_batches(len(vector_matrix)):
            farthest_idx = vector_batch[run_bounds(cells[vector_batch])[1:] - 1]
            pivots = space.pivots[cells[farthest_idx]]
            lower_bounds = voronoi.compute_distance_lower_bounds(
                points, query_pivots, pivots, offsets[farthest_idx]
            ).min(axis=1)
            active_idx = query_batch[lower_bounds <= radii[query_batch]]
            vector_batch = vector_batch[np.argsort(ids[vector_batch])]
            if not len(active_idx):
                continue
            scores = _compute_inner_products(
                query_matrix[active_idx], vector_matrix[vector_batch]
            )
            if skip_own:
                scores[query_ids[active_idx, None] == ids[vector_batch]] = (
                    _SENTINEL_SCORE
                )
            best_ids[active_idx], best_scores[active_idx] = _merge_top_k(
                best_ids[active_idx], best_scores[active_idx], ids[vector_batch], scores
            )
            kth_distances = space.sphere.distance_at(
                query_matrix[active_idx], best_scores[active_idx, -1].astype(float)
            )
            radii[active_idx] = np.minimum(
                radii[active_idx], kth_distances + space.sphere.slack
            )

    query_idx, rank_idx = np.nonzero(best_scores != _SENTINEL_SCORE)
    columns = [query_ids[query_idx], queries["wording"].take(query_idx)]
    columns += [best_ids[query_idx, rank_idx], best_scores[query_idx, rank_idx]]
    return pa.table(columns, names=["query_id", "wording", "vec_id", "score"])


def _iter_index_batches(count: int) -> Iterator[np.ndarray]:
    for start in range(0, count, _ROWS_PER_STEP):
        yield np.arange(start, min(start + _ROWS_PER_STEP, count))


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the fastest dtype that can hold every partial sum."""
    operands = queries.astype(np.float64), vectors.astype(np.float64)
    bound = math.prod(np.linalg.norm(operand, axis=1).max() for operand in operands)
    if bound < 2**52:
        return (operands[0] @ operands[1].T).astype(np.int64)
    dtype = np.int64 if bound < 2**62 else object
    products = queries.astype(dtype) @ vectors.astype(dtype).T
    return products.clip(_SENTINEL_SCORE + 1, _INT64_MAX).astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a batch of `scores` into each row's running top-k. `ids` must be sorted ascending."""
    limit = best_ids.shape[1]
    k = min(limit, len(ids))
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    columns = np.nonzero(
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )[1]
    columns = columns.reshape(-1, k)
    merged_ids = np.hstack([best_ids, ids[columns]])
    merged_scores = np.hstack(
        [best_scores, np.take_along_axis(scores, columns, axis=1)]
    )
    order = np.lexsort((merged_ids, -merged_scores), axis=1)[:, :limit]
    return np.take_along_axis(merged_ids, order, 1), np.take_along_axis(
        merged_scores, order, 1
    )
