from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from logkiln.llm.mixing import mix_sources, explode_copies, allocate_targets
from logkiln.llm.queries import build_standard_mix
from tests.llm.builders import EDGE_CASE_DOCS

SCHEMA = "doc_id long, text string, source string, target string"
ROWS = [
    *(
        (n, "w " * (1 + n % 20), ["hot", "hot", "Zed", "é", None][n % 5], "other")
        for n in range(6000)
    ),
    *(
        (doc_id and doc_id + 6000, text, "odd", "other")
        for doc_id, text in EDGE_CASE_DOCS
    ),
    (7000, None, "empty", "other"),
]


def compute_expected_targets(sizes, weights, share, max_repeats):
    """Allocate the word budget one source at a time, starting with those that hit their cap first."""
    active_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight
    }
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        uncapped_target = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_repeats * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def test_redistributes_budget_above_source_cap(spark):
    def collect_targets(rows, share=1):
        sources_df = spark.createDataFrame(
            rows, "source string, source_size long, weight double"
        )
        return {
            row.source: row.target
            for row in allocate_targets(sources_df, share, 2).collect()
        }

    rows = [("a", 10, 3.0), ("b", 40, 3.0), ("c", 100, 1.0), ("d", 50, 0.0)]
    assert collect_targets(rows) == {"a": 20, "b": 80, "c": 100, "d": 0}
    assert collect_targets(rows, share=5) == {"a": 20, "b": 80, "c": 200, "d": 0}
    assert collect_targets([("a", 5, 1.0), ("b", 5, 2.0)])["a"] == 10 / 3
    assert collect_targets([("a", 5, None)]) == {"a": 0}
    with pytest.raises(ValueError):
        collect_targets([("a", 1, -1.0)])


def test_each_source_is_within_half_a_document_of_target(spark):
    mixed = build_standard_mix(spark.createDataFrame(ROWS, SCHEMA)).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    weights = {"Zed": 3, "empty": 1, "hot": 2, "odd": 3, "é": 1, None: 2}
    targets = compute_expected_targets(sizes, weights, 1.5, 2)
    assert len(mixed) == len(ROWS) and {row.copies for row in mixed} == {0, 1, 2}
    assert {(r.source, r.source_size, r.target) for r in mixed} == {
        (source, sizes[source], float(targets[source])) for source in weights
    }
    assert all(abs(sampled_sizes[source] - targets[source]) <= 10 for source in weights)


def test_smaller_budget_samples_a_subset_regardless_of_partitioning(spark):
    docs_df = spark.createDataFrame(ROWS, SCHEMA)

    def sample_keys(df, share):
        mixed_df = explode_copies(mix_sources(df, {"hot": 1, None: 1}, share, 2))
        return {tuple(row) for row in mixed_df.select("doc_id", "copy").collect()}

    assert (
        set()
        < sample_keys(docs_df, 0.2)
        == sample_keys(docs_df.repartition(5), 0.2)
        < sample_keys(docs_df, 0.9)
    )


def test_mixes_many_sources_without_broadcast(spark, shuffled_lookups):
    rows = [
        (n, "w " * (1 + n % 7), f"host{n % 401 * (n % 3)}", "other")
        for n in range(3000)
    ]
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_key, "false")
    try:
        mixed = build_standard_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.unset(coalesce_key)
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_expected_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5, 2
    )
    assert len(mixed) == len(rows)
    assert all(row.target == pytest.approx(float(targets[row.source])) for row in mixed)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 3.5 for source in sizes)


def test_empty_input_produces_empty_mix(spark):
    assert build_standard_mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sampled_documents_match_sorted_cumulative_sum(spark):
    rows = [*ROWS[:6000], (9000, "w " * 300_000, "hot", "other")]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "_threshold", F.lit("other")
    )
    mixed_df = mix_sources(docs_df, {"hot": 30, "Zed": 1, None: 1}, share=0.5)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 1)
    sorted_rows = mixed_df.orderBy(sort_key).drop("text").collect()
    for source in ("hot", "Zed", None):
        source_rows = [row for row in sorted_rows if row.source == source]
        prefix_sums = list(accumulate((row.size for row in source_rows), initial=0))
        n_sampled = min(
            range(len(prefix_sums)),
            key=lambda count: (abs(prefix_sums[count] - source_rows[0].target), -count),
        )
        assert [row.copies for row in source_rows] == [1] * n_sampled + [0] * (
            len(source_rows) - n_sampled
        )
    assert {row["_threshold"] for row in sorted_rows} == {"other"}
