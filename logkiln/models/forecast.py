"""Forecast each service's hourly log volume."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import times

# Event count at which a service's own seasonality and the global seasonality get equal weight.
_SMOOTHING_PSEUDOCOUNT = 100.0

# Training counts are capped at this multiple of the median for that hour of day, plus a margin.
_OUTLIER_CAP_MULTIPLIER = 2
_NOISE_MARGIN = 10


def forecast_hourly_traffic(
    events: DataFrame, start: datetime, cutoff: datetime, hours_ahead: int = 48
) -> DataFrame:
    """Return each service's `forecast` and `actual` event counts for the hours after `cutoff`.

    The model is fitted only on events from `start` up to `cutoff`, both of which must be on the
    hour. The forecast is the service's mean level times an hour-of-day factor and a weekend or
    weekday factor. For low-volume services, both factors shrink towards those of all services.
    """
    start_hour = _to_epoch_hour(start)
    cutoff_hour = _to_epoch_hour(cutoff)
    if start_hour >= cutoff_hour:
        raise ValueError("there must be at least an hour to learn from")
    hourly = _build_hourly_series(
        events, start_hour, cutoff_hour, last=cutoff_hour + hours_ahead - 1
    )

    # Cap outliers so that past traffic spikes are not learned as seasonality.
    training_count = F.when(F.col("is_past"), F.col("actual"))
    median_count = F.median(training_count).over(
        Window.partitionBy("service", "hour_of_day")
    )
    cap = _OUTLIER_CAP_MULTIPLIER * median_count + _NOISE_MARGIN
    fitted = hourly.withColumn(
        "observed", F.when(F.col("is_past"), F.least("actual", cap))
    )

    fitted = fitted.withColumn(
        "forecast", F.avg("observed").over(Window.partitionBy("service"))
    )
    for season_col in ("hour_of_day", "is_weekend"):
        fitted = fitted.withColumn(
            "forecast", F.col("forecast") * _seasonal_factor(season_col)
        )
    return fitted.filter(~F.col("is_past")).select(
        "service", "hour_start", "actual", "forecast"
    )


def _to_epoch_hour(timestamp: datetime) -> int:
    return int(times.as_utc(timestamp).timestamp()) // times.HOUR


def _build_hourly_series(
    events: DataFrame, start_hour: int, cutoff_hour: int, last: int
) -> DataFrame:
    """Return zero-filled hourly `actual` counts for each service seen before `cutoff_hour`."""
    hour = F.col("hour_number")
    hour_start = F.timestamp_seconds(hour * times.HOUR)
    counts = (
        events.filter(
            F.col("service").isNotNull()
            & (
                F.col("event_time")
                >= F.timestamp_seconds(F.lit(start_hour * times.HOUR))
            )
            & (
                F.col("event_time")
                < F.timestamp_seconds(F.lit((last + 1) * times.HOUR))
            )
        )
        .groupBy(
            "service", times.period_index("event_time", times.HOUR).alias("hour_number")
        )
        .agg(F.count("*").alias("actual"))
    )
    return (
        counts.groupBy("service")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(hour, "actual"))).alias(
                "by_hour"
            ),
            F.min(hour).alias("first_active"),
        )
        .filter(F.col("first_active") < cutoff_hour)
        .withColumn(
            "hour_number",
            F.explode(F.sequence(F.lit(start_hour).cast("bigint"), F.lit(last))),
        )
        .select(
            "service",
            hour_start.alias("hour_start"),
            F.coalesce(F.col("by_hour")[hour], F.lit(0)).alias("actual"),
            (hour < cutoff_hour).alias("is_past"),
            (F.weekday(times.utc_date(hour_start)) >= 5).alias("is_weekend"),
            times.utc_hour(hour_start).alias("hour_of_day"),
        )
    )


def _seasonal_factor(season_col: str) -> Column:
    """Return the smoothed ratio of observed to fitted training counts per service and season."""

    def training_sum(col_name: str, *keys: str) -> Column:
        total = F.sum(F.when(F.col("is_past"), F.col(col_name))).over(
            Window.partitionBy(*keys)
        )
        return F.coalesce(total, F.lit(0))

    global_factor = (training_sum("observed", season_col) + 1) / (
        training_sum("forecast", season_col) + 1
    )
    observed = (
        training_sum("observed", "service", season_col)
        + _SMOOTHING_PSEUDOCOUNT * global_factor
    )
    return observed / (
        training_sum("forecast", "service", season_col) + _SMOOTHING_PSEUDOCOUNT
    )
