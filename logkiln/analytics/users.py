"""User analytics: active users, sessions and endpoint transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.functions.fields import is_non_empty, is_server_error, route
from logkiln.operators.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_activity_spans,
    merge_spans,
)
from logkiln.operators.skew import assign_overlapping_slots

DAYS_PER_WEEK = 7


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily active, trailing-week active and new user counts for each active date.

    A visit counts toward weekly users until that user's next visit, for at most a week. No user
    is counted twice, so visits can be pre-aggregated before being exploded across the week.
    """
    visits = events.filter(is_non_empty("user_id")).select("user_id", "date").distinct()
    user_window = Window.partitionBy("user_id").orderBy("date")
    days_covered = F.least(
        F.datediff(F.lead("date").over(user_window), "date"), F.lit(DAYS_PER_WEEK)
    )
    cohorts = (
        visits.select(
            "date",
            days_covered.alias("days_covered"),
            F.lag("date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("date", "days_covered")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )
    is_visit_date = F.col("offset") == 0
    return (
        cohorts.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .groupBy(F.date_add("date", F.col("offset")).alias("date"))
        .agg(
            F.sum(F.when(is_visit_date, F.col("users"))).alias("daily_users"),
            F.sum("users").alias("weekly_users"),
            F.sum(F.when(is_visit_date, F.col("newcomers"))).alias("new_users"),
        )
        .filter(F.col("daily_users").isNotNull())
    )


def user_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize events by user, counting requests, server errors and distinct services."""
    spans = aggregate_activity_spans(
        events.filter(is_non_empty("user_id")),
        ["user_id", "service"],
        gap_seconds,
        F.count_if(is_server_error()).alias("errors"),
    )
    return merge_spans(
        spans,
        "user_id",
        gap_seconds,
        F.sum("errors").alias("errors"),
        F.count_distinct("service").alias("services"),
    )


def endpoint_transitions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count user transitions between consecutive routes within `gap_seconds`.

    Deduplicated requests are windowed by user and time slot to limit skew from very active users.
    """
    requests = (
        events.filter(is_non_empty("user_id") & is_non_empty("endpoint"))
        .select("user_id", "event_time", route().alias("path"))
        .distinct()
    )
    slot_window = Window.partitionBy("user_id", "slot").orderBy("event_time", "path")
    cutoff_time = times.add_seconds(F.lag("event_time").over(slot_window), gap_seconds)
    transitions = (
        assign_overlapping_slots(requests, "event_time", gap_seconds)
        .select(
            "user_id",
            F.lag("path").over(slot_window).alias("from_path"),
            F.col("path").alias("to_path"),
            (~F.col("is_copy") & (F.col("event_time") <= cutoff_time)).alias("is_move"),
        )
        .filter("is_move")
    )
    transition_counts = transitions.groupBy("from_path", "to_path").agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users")
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_path"))
    return transition_counts.withColumn("share", F.col("transitions") / outgoing_total)
