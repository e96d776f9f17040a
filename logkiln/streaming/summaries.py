"""Incrementally maintained summary tables that handle arbitrarily late data."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.fields import is_server_error
from logkiln.sources.curated import collect_distinct_dates
from logkiln.storage.scratch import cached
from logkiln.storage.versioned import VersionedTable
from logkiln.streaming.batches import Progress, each_batch_once

HEALTH_KEYS = ("date", "hour", "service")
HEALTH_COLUMNS = {
    "date": "date",
    "hour": "string",
    "service": "string",
    "requests": "bigint",
    "server_errors": "bigint",
    "max_latency_ms": "bigint",
    "mean_latency_ms": "double",
    "timed_requests": "bigint",
    "total_latency_ms": "decimal(38,0)",
}


def maintain_summary(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
    date_col: Column,
    progress: Progress,
) -> StreamingQuery:
    """Upsert one summary row per group into `table`, partitioned by `date_col`.

    `aggregate_fn` reduces a batch to partial aggregates, and `merge_fn` merges a group's partial
    aggregates into one row. Each batch reads and rewrites only the dates it has rows for.
    """

    def upsert(batch_df: DataFrame, metadata: Mapping) -> None:
        with cached(aggregate_fn(batch_df)) as updates_df:
            dates = collect_distinct_dates(updates_df.select(date_col.alias("date")))
            merged_df = merge_fn(
                table.read(dates).unionByName(updates_df, allowMissingColumns=True)
            )
            table.replace_parts(dates, merged_df, date_col, metadata)

    return each_batch_once(stream, table, upsert, progress)


def open_health_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table maintained by `stream_service_health`."""
    return VersionedTable(spark, location, HEALTH_COLUMNS)


def stream_service_health(
    events: DataFrame, table: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Maintain hourly request counts, server error counts and latency metrics per service.

    Each mean is stored with its exact sum and count so that late rows can be merged in.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*HEALTH_KEYS).agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.max("latency_ms").alias("max_latency_ms"),
            F.count("latency_ms").alias("timed_requests"),
            F.sum(F.col("latency_ms").cast("decimal(38,0)")).alias("total_latency_ms"),
        )

    def merge_summaries(summaries: DataFrame) -> DataFrame:
        additive_cols = (
            "requests",
            "server_errors",
            "timed_requests",
            "total_latency_ms",
        )
        mean_latency = F.try_divide(
            F.col("total_latency_ms").cast("double"), "timed_requests"
        )
        return (
            summaries.groupBy(*HEALTH_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in additive_cols),
                F.max("max_latency_ms").alias("max_latency_ms"),
            )
            .withColumn("mean_latency_ms", mean_latency)
        )

    input_df = events.select(*HEALTH_KEYS, "status", "latency_ms")
    return maintain_summary(
        input_df, table, aggregate_batch, merge_summaries, F.col("date"), progress
    )
