"""Traffic analytics: request volume, top clients and activity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.functions.fields import is_non_empty, is_server_error
from logkiln.operators.skew import top_n_per_key


def request_and_error_aggs() -> tuple[Column, Column]:
    """Return the `requests` (row count) and `errors` (server error count) aggregates."""
    return F.count("*").alias("requests"), F.count_if(is_server_error()).alias("errors")


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Aggregate requests, server errors and maximum latency per service and hour."""
    return events.groupBy("date", "hour", "service").agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def status_rollup(events: DataFrame) -> DataFrame:
    """Roll up traffic by service, method and status class, with subtotals and a grand total.

    `depth` is the number of grouping columns, which distinguishes subtotals from null-key groups.
    """
    dimensions = ("service", "method", "status_class")
    base_counts = (
        events.withColumn("status_class", F.floor(F.col("status") / 100).cast("int"))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("rows"))
    )
    # Roll up pre-aggregated counts to avoid expanding every event into four grouping sets.
    totals = base_counts.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("rows").alias("requests"),
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("depth"))
    return totals.select("depth", *dimensions, "requests", share.alias("share"))


def week_over_week(events: DataFrame) -> DataFrame:
    """Compare each service's daily requests and server errors with those seven days earlier."""
    week_ago = (
        Window.partitionBy("service").orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    )
    daily = events.groupBy("service", "date").agg(*request_and_error_aggs())
    return daily.withColumns(
        {
            f"{metric}_before": F.coalesce(F.sum(metric).over(week_ago), F.lit(0))
            for metric in ("requests", "errors")
        }
    ).withColumn("traffic_ratio", F.try_divide("requests", "requests_before"))


def top_clients(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top IPs by request count, with failure counts and share of requests."""
    ip_counts = (
        events.filter(is_non_empty("ip"))
        .groupBy("date", "ip")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") >= 400).alias("failed"),
        )
    )
    top_ips = top_n_per_key(ip_counts, ["date"], [F.desc("requests"), "ip"], top_n)
    daily_totals = (
        events.filter(is_non_empty("ip"))
        .groupBy("date")
        .agg(F.count("*").alias("all_requests"))
    )
    share = F.col("requests") / F.col("all_requests")
    return top_ips.join(daily_totals, "date").select(
        "date", "place", "ip", "requests", "failed", share.alias("share")
    )


def find_activity_gaps(events: DataFrame) -> DataFrame:
    """Find gaps of one or more whole hours with no events between a service's active hours."""
    active_hours = (
        events.filter(F.col("service").isNotNull())
        .select("service", times.period_index("event_time", times.HOUR).alias("active"))
        .distinct()
    )
    next_active_hour = F.lead("active").over(
        Window.partitionBy("service").orderBy("active")
    )
    gap_start_hour = F.col("active") + 1
    return active_hours.select(
        "service",
        F.timestamp_seconds(gap_start_hour * times.HOUR).alias("gap_start"),
        F.timestamp_seconds(next_active_hour * times.HOUR).alias("gap_end"),
        (next_active_hour - gap_start_hour).alias("hours_missing"),
    ).filter(F.col("hours_missing") > 0)
