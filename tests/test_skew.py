"""Check skew-resistant operators against brute force, with a third of the rows on one hot key."""

import math
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from logkiln.operators import skew
from logkiln.operators.components import connected_components
from logkiln.operators.percentiles import exact_percentiles
from tests.builders import make_df, values

COLUMNS = {"key": "string", "n": "bigint"}


def make_skewed_rows(count: int, value_fn) -> list[dict]:
    random = Random(3)
    keys = ["busy"] * 4 + ["a", "b", "c", "d", "e", "f", "", None]
    return [
        {"key": random.choice(keys), "n": value_fn(random, n)} for n in range(count)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize("is_large", [False, True])
def test_lookup_matches_null_safe_join(spark, request, how, is_large):
    if is_large:
        request.getfixturevalue("shuffled_lookups")
    df = make_df(
        spark, COLUMNS, make_skewed_rows(120, lambda random, n: n % 5)
    ).repartition(5)
    labels = [
        {"key": key, "label": f"is {key}"} for key in ("busy", "a", "unused", None)
    ]
    lookup_df = make_df(spark, {"key": "string", "label": "string"}, labels)

    expected = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert values(skew.lookup(df, lookup_df, ["key"], how)) == values(expected)


def test_salted_lookup_spreads_identical_rows_across_tasks(spark, shuffled_lookups):
    df = spark.range(400, numPartitions=8).select(F.lit("busy").alias("key"))
    lookup_df = make_df(spark, COLUMNS, [{"key": "busy", "n": 1}])
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        joined_df = skew.lookup(df, lookup_df, ["key"])
        partition_ids = values(joined_df.select(F.spark_partition_id()))
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    assert len(partition_ids) == 400 and len(set(partition_ids)) > 1


def test_running_aggregates_span_chunk_boundaries(spark):
    rows = make_skewed_rows(300, lambda random, n: n - 100)
    result = skew.running(
        make_df(spark, COLUMNS, rows),
        ["key"],
        order=[F.col("n")],
        chunk=F.floor(F.col("n") / 16),
        results={"total": (F.sum, "n"), "lowest": (F.min, "n")},
    )
    expected = set()
    for key in {row["key"] for row in rows}:
        numbers = [row["n"] for row in rows if row["key"] == key]
        expected |= {
            (key, n, total, numbers[0])
            for n, total in zip(numbers, accumulate(numbers))
        }
    assert set(values(result)) == expected and result.count() == len(rows)


def test_percentiles_are_exact(spark):
    def sample_long_tailed(random, _):
        return random.choice(
            [0, 4095, 4096, -4097, 2**50, int(random.lognormvariate(8, 2))]
        )

    rows = make_skewed_rows(3000, sample_long_tailed) + [{"key": "single", "n": 7}]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result = exact_percentiles(
        make_df(spark, COLUMNS, rows), ["key"], F.col("n"), percentiles
    )

    for key, count, *actual, maximum, mean in values(result):
        numbers = sorted(row["n"] for row in rows if row["key"] == key)
        assert actual == [
            numbers[math.ceil(len(numbers) * p / 100) - 1] for p in percentiles.values()
        ]
        assert (count, maximum) == (len(numbers), numbers[-1])
        assert mean == pytest.approx(sum(numbers) / len(numbers))
    assert result.count() == 10


def test_connected_components_handles_chain_star_cycle_and_self_loop(
    spark, shuffled_lookups
):
    subgraphs = [
        [(f"chain-{n}", f"chain-{n + 1}") for n in range(120)],
        [("hub", f"spoke-{n}") for n in range(70)] * 2,
        [("x", "y"), ("y", "z"), ("z", "x")],
    ]
    edges = [{"a": a, "b": b} for subgraph in subgraphs for a, b in subgraph] + [
        {"a": "loop", "b": "loop"}
    ]
    nodes_by_component = defaultdict(set)
    edges_df = make_df(spark, {"a": "string", "b": "string"}, edges)
    for node, component in values(connected_components(edges_df)):
        nodes_by_component[component].add(node)

    expected = [{node for edge in subgraph for node in edge} for subgraph in subgraphs]
    assert sorted(nodes_by_component.values(), key=len) == sorted(expected, key=len)
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_lookup_preserves_columns_that_collide_with_internal_names(
    spark, shuffled_lookups
):
    df = spark.range(3).selectExpr(
        "0 AS key", "id AS _salt", "7 AS _SLICES", "8 AS _right_0"
    )
    joined_df = skew.lookup(
        df, spark.range(1).selectExpr("0 AS key", "9 AS value"), ["key"]
    )
    assert sorted(joined_df.collect()) == [(0, number, 7, 8, 9) for number in range(3)]
