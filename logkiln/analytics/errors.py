"""Server error metrics: error rates, error budgets, spikes and recovery times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.analytics.traffic import request_and_error_aggs
from logkiln.functions import fields, times
from logkiln.functions.fields import is_non_empty, is_server_error, null_if_empty

_RECOVERY_BUCKET_SECONDS = 10 * times.MINUTE


def rolling_error_rate(events: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Compute each service's errors and trailing one-hour error rate per non-empty time bucket."""
    bucket_counts = (
        events.filter(F.col("status").isNotNull())
        .groupBy(
            "service",
            times.period_start("event_time", step_seconds).alias("window_start"),
        )
        .agg(*request_and_error_aggs())
    )
    trailing_hour = (
        Window.partitionBy("service")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(step_seconds - times.HOUR, 0)
    )
    return bucket_counts.withColumns(
        {
            f"{name}_1h": F.sum(name).over(trailing_hour)
            for name in ("requests", "errors")
        }
    ).withColumn("error_rate_1h", F.col("errors_1h") / F.col("requests_1h"))


def error_budget(
    events: DataFrame, slo_target: float = 0.98, days: int = 7
) -> DataFrame:
    """Compute daily availability and error budget consumption per service.

    `budget_spent` is the ratio of server errors in the trailing `days` to the number allowed by
    `slo_target`; a value above 1 means the SLO is breached. Events with a null status are excluded.
    """
    daily = (
        events.filter(F.col("status").isNotNull())
        .groupBy("service", "date")
        .agg(*request_and_error_aggs())
    )
    window = (
        Window.partitionBy("service")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    allowed_errors = (1 - slo_target) * F.sum("requests").over(window)
    return daily.withColumns(
        {
            "availability": 1 - F.col("errors") / F.col("requests"),
            "budget_spent": F.try_divide(F.sum("errors").over(window), allowed_errors),
        }
    )


def hourly_errors(events: DataFrame) -> DataFrame:
    """Count server `errors` per service for each hour in which the service has events."""
    hour_start = times.period_start("event_time", times.HOUR).alias("hour_start")
    return events.groupBy("service", hour_start).agg(
        F.count_if(is_server_error()).alias("errors")
    )


def error_spike_scores(events: DataFrame, min_baseline_hours: int = 6) -> DataFrame:
    """Compute the z-score of each service's hourly error count against its previous 24 hours.

    The baseline excludes hours without events. The score is null if the baseline is constant or
    has fewer than `min_baseline_hours` hours.
    """
    baseline_window = (
        Window.partitionBy("service")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-times.DAY, -times.HOUR)
    )
    baseline_hours, mean, min_errors, max_errors, stddev = (
        agg_fn("errors").over(baseline_window)
        for agg_fn in (F.count, F.avg, F.min, F.max, F.stddev_pop)
    )
    has_valid_baseline = (baseline_hours >= min_baseline_hours) & (
        min_errors < max_errors
    )
    return hourly_errors(events.filter(F.col("service").isNotNull())).withColumns(
        {
            "baseline_hours": baseline_hours,
            "baseline_mean": mean,
            "z_score": F.when(has_valid_baseline, (F.col("errors") - mean) / stddev),
        }
    )


def recovery_times(events: DataFrame) -> DataFrame:
    """For each server error, find the next success for the same user and endpoint, if any.

    Events are grouped into ten-minute buckets, each with at most 600 distinct timestamps. A failure
    is matched to the next success in its own bucket, or else to the first one in a later bucket.
    """
    key_cols = ["user_id", "endpoint"]
    is_success = fields.is_success()
    is_failure = is_server_error()
    buckets = (
        events.filter(
            is_non_empty("user_id")
            & is_non_empty("endpoint")
            & (is_success | is_failure)
        )
        .groupBy(
            *key_cols,
            times.period_index("event_time", _RECOVERY_BUCKET_SECONDS).alias("slot"),
        )
        .agg(
            F.collect_set(F.when(is_failure, F.col("event_time"))).alias("failures"),
            F.collect_set(F.when(is_success, F.col("event_time"))).alias("successes"),
        )
    )

    def find_recovery_in_bucket(failed_at):
        later_successes = F.filter(
            "successes", lambda succeeded_at: succeeded_at > failed_at
        )
        return F.struct(
            failed_at.alias("failed_at"), F.array_min(later_successes).alias("in_slot")
        )

    later_buckets_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.select(
            *key_cols,
            "slot",
            F.transform("failures", find_recovery_in_bucket).alias("failures"),
            F.array_min("successes").alias("first_success"),
        )
        .withColumn("next_success", F.min("first_success").over(later_buckets_window))
        .select(*key_cols, "next_success", F.inline("failures"))
        .select(
            *key_cols,
            "failed_at",
            F.coalesce("in_slot", "next_success").alias("recovered_at"),
        )
        .withColumn("wait_s", times.seconds_between("failed_at", "recovered_at"))
    )


def agent_error_rates(events: DataFrame) -> DataFrame:
    """Compute the server error rate and distinct IP count per user agent product and version."""
    return (
        events.filter(F.col("status").isNotNull())
        .groupBy(
            fields.agent_product().alias("product"),
            fields.agent_version().alias("version"),
        )
        .agg(
            *request_and_error_aggs(),
            (F.count_if(is_server_error()) / F.count("*")).alias("error_rate"),
            F.count_distinct(null_if_empty("ip")).alias("addresses"),
        )
    )
