"""Request latency reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.fields import url_path
from logkiln.operators.percentiles import exact_percentiles
from logkiln.operators.skew import top_n_per_key, lookup


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per service and path, excluding negative latencies."""
    valid_events = events.filter(F.col("latency_ms") >= 0).withColumn(
        "path", url_path()
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    summary = exact_percentiles(
        valid_events, ["service", "path"], F.col("latency_ms"), percentiles
    )
    return summary.withColumnsRenamed(
        {"row_count": "requests", "maximum": "max_ms", "mean": "mean_ms"}
    )


def slowest_requests(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the slowest requests per service and day. Ties share a rank and are all included.

    Ranks are computed from counts per latency value, so the events are never sorted or shuffled,
    even when a timeout causes many of them to have the same latency.
    """
    group_cols = ["service", "date"]
    valid_events = events.filter(F.col("latency_ms").isNotNull())
    latency_counts = valid_events.groupBy(*group_cols, "latency_ms").agg(
        F.count("*").alias("tied")
    )
    sort_order = [F.desc("latency_ms")]
    cumulative_count = F.sum("tied").over(
        Window.partitionBy(*group_cols).orderBy(*sort_order)
    )
    ranks = (
        top_n_per_key(latency_counts, group_cols, sort_order, places)
        .withColumn("slow_rank", cumulative_count - F.col("tied") + 1)
        .filter(F.col("slow_rank") <= places)
        .select(*group_cols, "latency_ms", F.col("slow_rank").cast("int"))
    )
    return lookup(valid_events, ranks, [*group_cols, "latency_ms"], "inner").select(
        *group_cols,
        "slow_rank",
        "latency_ms",
        "event_time",
        "endpoint",
        "status",
        "request_id"
    )
