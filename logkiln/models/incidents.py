"""Detect anomalous periods for each service and attribute them to an endpoint and a client.

Four signals are counted per service and hour: requests, server errors, denials and slow requests.
Each count is compared with a baseline from the service's own history. Baselines use medians or
exclude anomalous hours, so that an incident does not skew its own baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import fields, times
from logkiln.operators.skew import lookup
from logkiln.storage.scratch import Stored, store

TRAFFIC = "requests"
SIGNALS = (TRAFFIC, "server_errors", "denials", "slow_requests")

# A request is slow if its latency exceeds this quantile for its route.
SLOW_QUANTILE = 0.95

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE = 0.6745
# Gaps up to this length are scored hour by hour. Longer gaps are collapsed into one interval.
_MAX_FILLED_HOURS = 24
_SERIES_KEYS = ("service", "signal")
_INCIDENT_KEYS = (*_SERIES_KEYS, "started_at")
_ATTRIBUTION_DIMENSIONS = ("endpoint", "client")


def detect_incidents(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return runs of hours where a `signal` is `threshold` or more standard deviations off baseline.

    Traffic is flagged in either `direction`, the other signals only when high. For a high signal,
    `top_endpoint` and `top_client` are those whose share most exceeded their baseline share.
    """
    observations = _build_observations(events)
    hourly = observations.groupBy("service", "hour").agg(
        *(F.count_if(signal).alias(signal) for signal in SIGNALS)
    )
    filled = _fill_missing_hours(
        store(hourly, "hourly", F.max("hour").alias("last_hour"))
    )
    scored = _collapse_long_gaps(
        _score_signals(_add_baseline_traffic(filled), threshold)
    )
    anomaly_score = F.when(F.col("signal") == TRAFFIC, F.abs("score")).otherwise(
        F.col("score")
    )
    anomalies = store(
        _group_consecutive_hours(scored.filter(anomaly_score >= threshold)),
        "abnormal-hours",
    ).rows
    incidents = anomalies.groupBy(*_INCIDENT_KEYS, "direction").agg(
        F.timestamp_seconds((F.max("last_hour") + 1) * times.HOUR).alias("ended_at"),
        F.sum("observed").alias("observed"),
        F.sum("expected").alias("expected"),
        F.max(F.abs("score")).alias("peak_score"),
    )
    top_contributors = _find_top_contributors(
        _compute_contributor_shares(
            observations, anomalies.filter(F.col("direction") == "high")
        )
    )
    return incidents.join(top_contributors, list(_INCIDENT_KEYS), "left").select(
        *("service", "signal", "direction", "started_at", "ended_at"),
        *("observed", "expected", "peak_score"),
        *("top_endpoint", "top_endpoint_share", "top_client", "top_client_share"),
    )


def _build_observations(events: DataFrame) -> DataFrame:
    """Return each event's service, hour, endpoint and client, with a boolean flag per signal."""
    with_routes = events.filter(F.col("service").isNotNull()).withColumn(
        "endpoint", fields.route()
    )
    latency_thresholds = (
        with_routes.filter(F.col("latency_ms") >= 0)
        .groupBy("service", "endpoint")
        .agg(F.percentile_approx("latency_ms", SLOW_QUANTILE, 1000).alias("slow_above"))
    )
    return lookup(with_routes, latency_thresholds, ["service", "endpoint"]).select(
        "service",
        times.period_index("event_time", times.HOUR).alias("hour"),
        "endpoint",
        F.col("ip").alias("client"),
        F.lit(True).alias(TRAFFIC),
        fields.is_server_error().alias("server_errors"),
        fields.is_denied().alias("denials"),
        (F.col("latency_ms") > F.col("slow_above")).alias("slow_requests"),
    )


def _fill_missing_hours(hourly: Stored) -> DataFrame:
    """Zero-fill the first day of each gap. A trailing gap ends at the table's last hour.

    The filled rows of a longer gap record its end in `silent_until`, so an outlier timestamp
    cannot inflate the row count.
    """
    next_active_hour = F.lead("hour").over(
        Window.partitionBy("service").orderBy("hour")
    )
    gap_end = F.coalesce(next_active_hour - 1, F.lit(hourly.metrics["last_hour"]))
    last_filled = F.least("until", F.col("hour") + _MAX_FILLED_HOURS)
    is_active = F.col("filled") == F.col("hour")
    return (
        hourly.rows.withColumn("until", gap_end)
        .withColumn("filled", F.explode(F.sequence("hour", last_filled)))
        .select(
            "service",
            F.col("filled").alias("hour"),
            F.when(~is_active & (F.col("until") > last_filled), F.col("until")).alias(
                "silent_until"
            ),
            *(
                F.when(is_active, F.col(signal)).otherwise(0).alias(signal)
                for signal in SIGNALS
            ),
        )
    )


def _collapse_long_gaps(scored: DataFrame) -> DataFrame:
    """Add `last_hour` to each row and collapse each long gap into a single row.

    A gap's expected count is based on the service's mean rate. For scoring, it is capped at the
    service's total request count, so a rarely seen service is not reported as an outage.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    gap_end = F.col("silent_until")
    is_long_gap = gap_end.isNotNull() & (F.col("signal") == TRAFFIC)
    is_gap_start = is_long_gap & ~F.lag(gap_end).over(
        series_window.orderBy("hour")
    ).eqNullSafe(gap_end)
    expected_in_gap = F.avg("observed").over(series_window) * (
        gap_end - F.col("hour") + 1
    )
    gap_score = F.sqrt(
        2 * F.least(expected_in_gap, F.sum("observed").over(series_window))
    )
    rescored = scored.withColumns(
        {
            "last_hour": F.coalesce(gap_end, "hour"),
            "expected": F.when(is_long_gap, expected_in_gap).otherwise(
                F.col("expected")
            ),
            "score": F.when(is_long_gap, -gap_score).otherwise(F.col("score")),
            "is_kept": gap_end.isNull() | is_gap_start,
        }
    )
    return rescored.filter("is_kept")


def _add_baseline_traffic(hourly: DataFrame) -> DataFrame:
    """Add `usual`, the baseline request count: the hour-of-day median scaled to the day's level."""
    hour_of_day_window = Window.partitionBy("service", F.pmod("hour", F.lit(24)))
    day_window = Window.partitionBy("service", times.floor_div(F.col("hour"), 24))
    # A pseudocount of 0.5 avoids division by zero for low-volume services.
    requests = F.col(TRAFFIC) + 0.5
    day_level = F.median(requests / F.col("usual")).over(day_window)
    # Allow for day-to-day variation, but clamp it so the baseline cannot mask a day-long outage.
    clamped_level = F.least(F.greatest(day_level, F.lit(0.5)), F.lit(2.0))
    with_baseline = hourly.withColumn(
        "usual", F.median(requests).over(hour_of_day_window)
    )
    return with_baseline.withColumn("usual", F.col("usual") * clamped_level)


def _score_signals(hourly: DataFrame, threshold: float) -> DataFrame:
    """Return one row per service, hour and signal, with `observed`, `expected` and `score`.

    For signals other than traffic, `expected` uses the service's baseline rate per request.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)

    def sum_normal_hours(col_name: str) -> Column:
        return F.sum(F.when(F.col("score") < threshold, F.col(col_name))).over(
            series_window
        )

    rate = (sum_normal_hours("observed") + 0.5) / (sum_normal_hours("volume") + 1)
    expected = F.when(F.col("signal") == TRAFFIC, F.col("usual")).otherwise(
        rate * F.col("volume")
    )
    id_cols = ["service", "hour", "silent_until", "usual", "volume"]
    scored = (
        hourly.withColumn("volume", F.col(TRAFFIC))
        .unpivot(id_cols, list(SIGNALS), "signal", "observed")
        .withColumn("score", F.lit(0.0))
    )
    # The second pass re-estimates each rate without the hours that the first flagged as anomalous.
    for _ in range(2):
        scored = scored.withColumn("expected", expected).withColumn(
            "score", _poisson_score()
        )

    # Correct for overdispersion: real traffic varies more than Poisson, especially at high volume.
    dispersion = F.greatest(
        F.median(F.abs("score")).over(series_window) / _MAD_SCALE, F.lit(1.0)
    )
    return scored.withColumn("score", F.col("score") / dispersion)


def _poisson_score() -> Column:
    """Return the Poisson deviance residual, which is approximately normal even for small counts."""
    observed = F.col("observed")
    expected = F.col("expected")
    log_term = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
    deviance = F.greatest(2 * (log_term - (observed - expected)), F.lit(0.0))
    return F.signum(observed - expected) * F.sqrt(deviance)


def _group_consecutive_hours(anomalies: DataFrame) -> DataFrame:
    """Label each anomalous hour with its `direction` and the start of its consecutive run."""
    run_window = Window.partitionBy(*_SERIES_KEYS, "direction").orderBy("hour")
    is_consecutive = F.lag("last_hour").over(run_window) == F.col("hour") - 1
    return (
        anomalies.withColumn(
            "direction", F.when(F.col("score") > 0, "high").otherwise("low")
        )
        .withColumn(
            "opening", F.when(~F.coalesce(is_consecutive, F.lit(False)), F.col("hour"))
        )
        .withColumn(
            "started_at",
            F.timestamp_seconds(F.max("opening").over(run_window) * times.HOUR),
        )
        .select(
            *_INCIDENT_KEYS,
            "direction",
            "hour",
            "last_hour",
            "observed",
            "expected",
            "score",
        )
    )


def _compute_contributor_shares(observations: DataFrame, hours: DataFrame) -> DataFrame:
    """Return each endpoint's and client's `share` of a signal in each incident.

    Rows with a null `started_at` hold the baseline share outside of incidents.
    """
    active_signals = F.array_compact(
        F.array(*(F.when(F.col(signal), signal) for signal in SIGNALS))
    )
    signals = observations.select(
        "service",
        "hour",
        *_ATTRIBUTION_DIMENSIONS,
        F.explode(active_signals).alias("signal"),
    )
    counts = (
        lookup(signals, hours.select(*_INCIDENT_KEYS, "hour"), [*_SERIES_KEYS, "hour"])
        .unpivot(list(_INCIDENT_KEYS), list(_ATTRIBUTION_DIMENSIONS), "role", "suspect")
        .groupBy(*_INCIDENT_KEYS, "role", "suspect")
        .agg(F.count("*").alias("events"))
    )
    counts = store(counts, "suspects").rows
    totals = counts.groupBy(*_INCIDENT_KEYS, "role").agg(F.sum("events").alias("total"))
    with_totals = lookup(counts, totals, [*_INCIDENT_KEYS, "role"])
    return with_totals.withColumn("share", F.col("events") / F.col("total"))


def _find_top_contributors(shares: DataFrame) -> DataFrame:
    """Return, per incident, the endpoint and client whose share most exceeded their baseline."""
    in_incident = F.col("started_at").isNotNull()
    contributor_window = Window.partitionBy("suspect", "role", *_SERIES_KEYS)
    baseline_share = F.max(F.when(in_incident, 0.0).otherwise(F.col("share"))).over(
        contributor_window
    )

    def top_contributor_cols(dimension: str) -> list[Column]:
        top = F.max(
            F.when(F.col("role") == dimension, F.struct("excess", "suspect", "share"))
        )
        return [
            top["suspect"].alias(f"top_{dimension}"),
            top["share"].alias(f"top_{dimension}_share"),
        ]

    return (
        shares.filter(F.col("suspect") != "")
        .withColumn("excess", F.col("share") - baseline_share)
        .filter(in_incident)
        .groupBy(*_INCIDENT_KEYS)
        .agg(
            *(
                column
                for dimension in _ATTRIBUTION_DIMENSIONS
                for column in top_contributor_cols(dimension)
            )
        )
    )
