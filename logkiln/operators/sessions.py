"""Sessionize each client's requests using an inactivity gap.

Requests are pre-aggregated into time buckets as wide as the gap. A session boundary cannot fall
between two requests in the same bucket, so only the aggregates need sorting. With the default gap,
a client has at most 48 buckets per day, regardless of request volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import times

SESSION_GAP_SECONDS = 30 * times.MINUTE


def aggregate_activity_spans(
    events: DataFrame, keys: Sequence[str], gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Compute first and last event time, request count and `agg_exprs` per key and time bucket."""
    time_bucket = times.period_index("event_time", gap_seconds).alias("slot")
    spans = events.groupBy(*keys, time_bucket).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("requests"),
        *agg_exprs,
    )
    return spans.drop("slot")


def merge_spans(
    spans: DataFrame, client_col: str, gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Merge a client's spans that overlap or are at most `gap_seconds` apart into sessions.

    A span may itself be a session, so stored sessions can be merged with new activity.
    """
    client_window = Window.partitionBy(client_col).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("session_start") <= times.add_seconds(
        max_prior_end, gap_seconds
    )
    new_session_start = F.when(
        ~F.coalesce(is_within_gap, F.lit(False)), F.col("session_start")
    )
    return (
        spans.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(client_window))
        .groupBy(client_col, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            *agg_exprs,
        )
    )
