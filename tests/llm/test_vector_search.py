import numpy as np
import pytest
from pyspark.sql import functions as F

from logkiln.llm import ranking, vector_search
from logkiln.llm.vector_search import nearest_by_inner_product, quantize
from tests.llm import brute_force


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors_df.withColumns(
        dict.fromkeys(("id", "cell", "score", "group"), F.lit("other"))
    )


def collect_nearest_neighbors(spark, queries, vectors, *options) -> list[tuple]:
    neighbors_df = nearest_by_inner_product(
        table(spark, queries), table(spark, vectors), *options
    )
    return sorted(map(tuple, neighbors_df.collect()))


@pytest.mark.parametrize(("largest", "tile"), [(3, 600), (300, 2**22), (10**8, 2**22)])
def test_neighbors_match_brute_force_with_ties_and_skew(
    spark, monkeypatch, largest, tile
):
    monkeypatch.setattr(vector_search, "TILE_COMPONENTS", tile)
    monkeypatch.setattr(vector_search, "_ROWS_PER_STEP", 16)
    monkeypatch.setattr(ranking, "LISTS_PER_MERGE", 3)
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (900, 4))
    matrix[::3], matrix[10] = matrix[0], 0
    vectors = list(enumerate(matrix.tolist()))
    assert collect_nearest_neighbors(
        spark, vectors[::2], vectors
    ) == brute_force.top_k_dot_products(vectors[::2], vectors)


@pytest.fixture
def copies(monkeypatch) -> list:
    """Capture the DataFrame of vectors that each search replicates to its query groups."""
    replicated_dfs = []
    replicate = vector_search._replicated

    def replicate_spy(*args):
        replicated_dfs.append(replicate(*args))
        return replicated_dfs[-1]

    monkeypatch.setattr(vector_search, "_replicated", replicate_spy)
    return replicated_dfs


def test_duplicate_vectors_that_cannot_reach_top_k_are_not_scored(spark, copies):
    vectors = [(n, [7, 7]) for n in (0, 0, *range(3000))] + [
        (5000, [9, -9]),
        (5001, [8, 8]),
    ]
    queries = [(0, [7, 7]), (3, [1, 0]), (2999, [-1, 2])]
    assert collect_nearest_neighbors(
        spark, queries, vectors
    ) == brute_force.top_k_dot_products(queries, vectors)
    assert {row.id for row in copies[0].collect()} <= {*range(6), 5000, 5001}


def test_clustered_vectors_are_replicated_only_to_nearby_groups(
    spark, monkeypatch, copies
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    matrix = centroids[rng.integers(0, 12, 3000)] + rng.normal(0, 1, (3000, 16))
    vectors = list(enumerate(matrix.astype(int).tolist()))
    monkeypatch.setattr(vector_search, "TILE_COMPONENTS", 16 * 30)
    result = collect_nearest_neighbors(spark, vectors[::10], vectors)

    assert result == brute_force.top_k_dot_products(vectors[::10], vectors)
    n_groups = copies[0].select("group").distinct().count()
    assert n_groups >= 10 and copies[0].count() < n_groups * len(vectors) / 4


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [-1] * 20_000),
        (5, [2, 2]),
        (5, [2, 2]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9])]
    rows = valid_rows + invalid_rows
    assert collect_nearest_neighbors(
        spark, rows, rows, 9
    ) == brute_force.top_k_dot_products(valid_rows[:-1], valid_rows, 9)


def test_large_components_score_exactly_until_dot_product_overflows(spark):
    vectors = [(1, [2**61 + 1, -(2**61)]), (2, [2**62, 2**62]), (3, [1, 1])]
    result = collect_nearest_neighbors(spark, [(0, [3, 3])], vectors)
    assert result == [(0, 1, 2, 2**63 - 1), (0, 2, 3, 6), (0, 3, 1, 3)]


def test_self_matches_are_excluded_unless_enabled(spark):
    rows = [(1, [3, 4])]
    assert collect_nearest_neighbors(spark, rows, rows) == []
    assert collect_nearest_neighbors(spark, rows, rows, 5, False) == [(1, 1, 1, 25)]


def test_empty_input_returns_no_neighbors(spark):
    assert (
        collect_nearest_neighbors(spark, [], [(1, [1])])
        == collect_nearest_neighbors(spark, [(1, [1])], [])
        == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    components = [0.5, -0.001, None, float("nan"), float("-inf"), 3e38]
    vectors_df = spark.createDataFrame([(components,)], "embedding array<float>")
    assert vectors_df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]
