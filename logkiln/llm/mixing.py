"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document gets a deterministic hash (`draw`). A source is repeated in full as many times as fits
in its target, and the remainder is filled with the documents whose hash is below a threshold. The
threshold is found from a histogram of word counts by hash, refining only the boundary bucket.

Per-source state stays in DataFrames, so any number of sources is supported, such as one per host.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.llm.frames import materialize_step
from logkiln.llm.words import WORD_PATTERN
from logkiln.operators.skew import lookup, running, unique_column_name
from logkiln.storage.scratch import Stored

_HASH_BITS = 60
_BUCKET_BITS = 10

# Sum weights as decimals so that the total does not depend on row order.
_WEIGHT_TYPE = "decimal(28,12)"

Weights = Mapping[str | None, float] | Column


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add `size` in words, `source_size`, the source's `target` and the number of `copies` to emit.

    A budget of `share` times the total word count is allocated to the sources by `weights`, which
    is either a mapping or an expression over `source`, `source_size` and `place` (the zero-based
    source index in code point order, nulls last). Sources with a missing or null weight are left
    out of the mix. Targets are capped at `max_repeats` times the source size, and the excess is
    redistributed. Each source's sampled word count is within half a document of its target, and a
    smaller target selects a subset of a larger one.

    A null source is treated as a separate source, and a null text has size 0. Rows with the same
    `doc_id`, or with a null id and the same text, hash alike and are sampled as one document.
    Existing columns with the output names are overwritten. Empty input yields an empty mix. Texts
    are only counted and passed through, so a task needs little more memory than the words of its
    longest text.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    sample_hash = F.shiftrightunsigned(doc_hash, 64 - _HASH_BITS)
    sizes_df = materialize_step(
        docs.select("source", word_count.alias("size"), sample_hash.alias("draw")),
        "sizes",
    ).rows

    sources_df = _add_source_index(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets_df = allocate_targets(
        sources_df.withColumn("weight", _weight_column(weights)), share, max_repeats
    )
    words_per_copy = F.greatest("source_size", F.lit(1))
    remainder = (F.col("target") % words_per_copy).alias("missing")
    full_copies = (
        F.round((F.col("target") - remainder) / words_per_copy)
        .cast("long")
        .alias("copies")
    )
    thresholds_df = _find_sampling_thresholds(
        sizes_df, targets_df.select("source", remainder).filter(F.col("missing") > 0)
    )
    plan_df = lookup(
        targets_df.select("source", "source_size", "target", full_copies),
        thresholds_df,
        ["source"],
    )

    threshold_col = unique_column_name("_threshold", docs)
    plan_df = plan_df.withColumnRenamed("_threshold", threshold_col)
    joined_df = lookup(docs.drop(*plan_df.columns[1:]), plan_df, ["source"], "inner")
    extra_copy = (sample_hash < F.coalesce(threshold_col, F.lit(0))).cast("long")
    mixed_df = joined_df.withColumns(
        {"size": word_count, "copies": F.col("copies") + extra_copy}
    )
    return mixed_df.drop(threshold_col)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the repeats from 1 in `copy`."""
    selected_df = mixed_df.filter(F.col("copies") > 0)
    return selected_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )


def allocate_targets(
    sources_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` word count for each source, based on its `source_size` and `weight`.

    Each iteration caps the sources whose allocation reaches their limit and redistributes the
    remaining budget. Allocations only grow, so the loop ends once no further source is capped.
    """
    weight = F.coalesce(F.col("weight").cast(_WEIGHT_TYPE), F.lit(0))
    cap = F.col("source_size") * max_repeats
    df = materialize_step(sources_df, "sources").rows
    total_words, total_weight, min_weight = df.agg(
        F.sum("source_size"), F.sum(weight), F.min(weight)
    ).first()
    if share < 0 or (min_weight or 0) < 0:
        raise ValueError("the share and the weights must not be negative")

    budget = share * (total_words or 0)
    prev_num_capped = 0
    remaining_words = budget
    remaining_weight = total_weight
    while remaining_weight:
        allocation = remaining_words * weight.cast("double") / float(remaining_weight)
        capped_df = df.filter((weight > 0) & (allocation >= cap))
        num_capped, capped_words, capped_weight = capped_df.agg(
            F.count("*"), F.sum(cap), F.sum(weight)
        ).first()
        if num_capped <= prev_num_capped:
            return df.withColumn("target", F.least(allocation, cap))
        prev_num_capped = num_capped
        remaining_words = budget - capped_words
        remaining_weight = total_weight - capped_weight
    return df.withColumn("target", F.when(weight > 0, cap).otherwise(0).cast("double"))


def _weight_column(weights: Weights) -> Column:
    if isinstance(weights, Column):
        return weights
    map_args = [
        F.lit(value)
        for pair in weights.items()
        if pair[0] is not None
        for value in pair
    ]
    source_weight = F.create_map(*map_args).cast("map<string,double>")[F.col("source")]
    return F.when(F.col("source").isNull(), weights.get(None)).otherwise(source_weight)


def _add_source_index(sources_df: DataFrame) -> DataFrame:
    """Add each source's zero-based sort index as `place`.

    The range partitions are materialized because Spark may pick different boundaries on each pass.
    """
    order = F.asc_nulls_last("source")
    partitioned_df = sources_df.repartitionByRange(order).withColumn(
        "range", F.spark_partition_id()
    )
    df = materialize_step(partitioned_df, "source-ranges").rows.withColumn(
        "one", F.lit(1)
    )
    numbered_df = running(df, [], [order], F.col("range"), {"count": (F.sum, "one")})
    return numbered_df.select(
        "source", "source_size", (F.col("count") - 1).alias("place")
    )


def _find_sampling_thresholds(
    sizes_df: DataFrame, remainders_df: DataFrame
) -> DataFrame:
    """Find the per-source hash threshold whose sampled word count is closest to `missing`."""
    searches = materialize_step(
        remainders_df.withColumn("parent", F.lit(0).cast("long")), "searches"
    )
    is_resolved = F.col("least") == F.col("most")
    include_boundary = (2 * F.col("missing") >= F.col("words")).cast("long")
    threshold = (F.col("least") + include_boundary).alias("_threshold")
    threshold_dfs = []
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        buckets_df = materialize_step(
            _find_boundary_buckets(sizes_df, searches, shift), "boundaries"
        ).rows
        threshold_dfs.append(buckets_df.filter(is_resolved).select("source", threshold))
        unresolved_df = buckets_df.filter(~is_resolved)
        if unresolved_df.isEmpty():
            break
        searches = materialize_step(
            unresolved_df.select("source", "missing", F.col("prefix").alias("parent")),
            "searches",
        )
    return reduce(DataFrame.union, threshold_dfs)


def _find_boundary_buckets(
    sizes_df: DataFrame, searches: Stored, shift: int
) -> DataFrame:
    """For each search, find the bucket in `parent` where the cumulative words reach `missing`."""
    histogram_df = (
        lookup(sizes_df, searches, ["source"], "inner")
        .filter(F.shiftright("draw", shift + _BUCKET_BITS) == F.col("parent"))
        .groupBy("source", "missing", F.shiftright("draw", shift).alias("prefix"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least"),
            F.max("draw").alias("most"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    )
    remaining_df = histogram_df.withColumn(
        "missing", F.col("missing") - (cumulative_words - F.col("words"))
    )
    return remaining_df.filter(
        (F.col("missing") > 0) & (F.col("missing") <= F.col("words"))
    )
