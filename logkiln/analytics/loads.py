"""Ingestion reports: source file lineage, duplicates, ingestion lag and partition statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions import keys, times
from logkiln.operators.percentiles import exact_percentiles
from logkiln.operators.skew import null_safe_join
from logkiln.schemas import PARTITION_COLUMNS


def describe_partitions(events: DataFrame) -> DataFrame:
    """Return the row count, source file count and event time range of each partition."""
    return events.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("source_files"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def count_populated_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null values per column and day, which shows when each column was added."""
    non_null_counts = (F.count(name).alias(f"with_{name}") for name in columns)
    return events.groupBy("date").agg(F.count("*").alias("row_count"), *non_null_counts)


def source_file_lineage(events: DataFrame, raw_objects: DataFrame) -> DataFrame:
    """Summarize each source file's rows, events and loads, and whether the file still exists.

    `shared_events` counts events that also appear in another file. It is computed by subtracting
    the events exclusive to the file from its total, which avoids a join on the event hash.
    """
    per_load = events.groupBy(
        "source_file", "ingestion_time_utc", *PARTITION_COLUMNS
    ).agg(
        F.count("*").alias("rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    load_stats = per_load.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("ingestion_time_utc").alias("loads"),
        F.count_distinct(*PARTITION_COLUMNS).alias("partitions_touched"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    event_files = events.select("event_hash", "source_file").distinct()
    event_counts = event_files.groupBy("source_file").agg(
        F.count("event_hash").alias("events")
    )
    exclusive_counts = (
        event_files.groupBy("event_hash")
        .agg(F.count("*").alias("files"), F.min("source_file").alias("source_file"))
        .filter(F.col("files") == 1)
        .groupBy("source_file")
        .agg(F.count("*").alias("own_events"))
    )
    listing = raw_objects.select(
        keys.object_uri("object_key").alias("source_file"), "modified_at"
    )
    return (
        # A null-safe join infers no not-null filter, so both uses of `event_files` share a shuffle.
        null_safe_join(load_stats, event_counts, ["source_file"], "inner")
        .join(exclusive_counts, "source_file", "left")
        .join(listing, "source_file", "left")
        .select(
            *("source_file", "row_count", "events", "loads", "partitions_touched"),
            *("first_event", "last_event"),
            (F.col("events") - F.coalesce("own_events", F.lit(0))).alias(
                "shared_events"
            ),
            F.col("modified_at").isNotNull().alias("still_listed"),
        )
    )


def duplicate_causes(events: DataFrame) -> DataFrame:
    """Break down each day's duplicate rows by root cause.

    `replayed` counts duplicates within a single load, `reloaded` counts those from loading the same
    file again, and `resent` counts those from the same event arriving in another file.
    """
    per_event = (
        events.groupBy("event_hash", "date", "source_file")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("ingestion_time_utc").alias("loads"),
        )
        .groupBy("event_hash", "date")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("loads").alias("loads"),
            F.count("*").alias("files"),
        )
    )
    return per_event.groupBy("date").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("events"),
        F.sum(F.col("rows") - F.col("loads")).alias("replayed"),
        F.sum(F.col("loads") - F.col("files")).alias("reloaded"),
        F.sum(F.col("files") - 1).alias("resent"),
    )


def ingestion_lag(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag in seconds, per service and day."""
    lag_seconds = times.seconds_between("event_time", "ingestion_time_utc")
    percentiles = {"p50_lag_s": 50, "p95_lag_s": 95}
    summary = exact_percentiles(events, ["service", "date"], lag_seconds, percentiles)
    return summary.withColumnRenamed("maximum", "max_lag_s").drop("mean")


def late_appends(events: DataFrame, grace_seconds: int = times.HOUR) -> DataFrame:
    """Summarize the rows loaded more than `grace_seconds` after their partition's hour ended."""
    late_cutoff = times.add_seconds(
        times.period_start("event_time", times.HOUR), times.HOUR + grace_seconds
    )
    is_late = F.col("ingestion_time_utc") > late_cutoff
    return events.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late).alias("late_rows"),
        F.count_distinct(F.when(is_late, F.col("source_file"))).alias("late_files"),
        (F.count_if(is_late) / F.count("*")).alias("late_share"),
        F.max("ingestion_time_utc").alias("last_append"),
    )
