"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.operators.skew import null_safe_join

_BUCKET_BITS = 12


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `row_count`, `maximum`, `mean` and a column per entry of `percentiles`, by group.

    Uses the nearest-rank method: a percentile is the smallest value with at least that percentage
    of the group's values at or below it. `value` must be a non-null integer.

    Spark's built-in exact percentile buffers each group in a single task's memory. This function
    instead aggregates the rows into a histogram, then into buckets of width 4096. Cumulative
    counts identify the bucket containing each percentile, and only those buckets are sorted.
    """
    histogram = (
        df.groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("rows"))
        .withColumn("band", F.shiftright("value", _BUCKET_BITS))
    )
    group_window = Window.partitionBy(*keys)
    buckets = (
        histogram.groupBy(*keys, "band")
        .agg(
            F.sum("rows").alias("in_band"),
            F.max("value").alias("top"),
            F.sum(F.col("value").cast("double") * F.col("rows")).alias("mass"),
        )
        .select(
            *keys,
            "band",
            "in_band",
            (
                F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band")
            ).alias("below"),
            F.sum("in_band").over(group_window).alias("row_count"),
            F.max("top").over(group_window).alias("maximum"),
            (
                F.sum("mass").over(group_window) / F.sum("in_band").over(group_window)
            ).alias("mean"),
        )
    )

    def reaches_percentile(cumulative_count: Column, percent: int) -> Column:
        return cumulative_count * 100 >= F.col("row_count") * percent

    count_below = F.col("below")
    contains_percentile = [
        reaches_percentile(count_below + F.col("in_band"), p)
        & ~reaches_percentile(count_below, p)
        for p in percentiles.values()
    ]
    candidates = null_safe_join(
        histogram,
        buckets.filter(F.array_contains(F.array(*contains_percentile), True)),
        [*keys, "band"],
        "inner",
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        candidates.withColumn(
            "at_or_below", count_below + F.sum("rows").over(bucket_window)
        )
        .groupBy(*keys)
        .agg(
            F.first("row_count").alias("row_count"),
            *(
                F.min(
                    F.when(
                        reaches_percentile(F.col("at_or_below"), percent),
                        F.col("value"),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            ),
            F.first("maximum").alias("maximum"),
            F.first("mean").alias("mean"),
        )
    )
