"""Named analytics queries on a snapshot's curated table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import (
    abuse,
    correlation,
    errors,
    latency,
    loads,
    messages,
    traces,
    traffic,
    users,
)
from logkiln.sources.snapshot import read_table
from logkiln.storage.scratch import create_scratch_folder

LATEST_RELEASE = datetime(2025, 3, 12, tzinfo=UTC)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_history")


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by service, method and status class, with subtotals."""
    return traffic.status_rollup(_read_events(spark, data_dir))


def traffic_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's daily traffic with the same day of the previous week."""
    return traffic.week_over_week(_read_events(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 IP addresses by request count for each day."""
    return traffic.top_clients(_read_events(spark, data_dir))


def silent_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more hours in which a service logged no events."""
    return traffic.find_activity_gaps(_read_events(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per service and path."""
    return latency.latency_percentiles(_read_events(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 slowest requests per service and day, including ties."""
    return latency.slowest_requests(_read_events(spark, data_dir))


def rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's trailing one-hour server error rate at five-minute intervals."""
    return errors.rolling_error_rate(_read_events(spark, data_dir))


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day error budget consumption per service and day."""
    return errors.error_budget(_read_events(spark, data_dir))


def error_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each service's hourly error count against its previous 24 hours."""
    return errors.error_spike_scores(_read_events(spark, data_dir))


def service_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of hourly error counts between services."""
    return correlation.error_correlation(_read_events(spark, data_dir))


def error_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each server error to the user's next success on that endpoint."""
    return errors.recovery_times(_read_events(spark, data_dir))


def agent_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server error rate per user agent product and version."""
    return errors.agent_error_rates(_read_events(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, trailing-week active and new users."""
    return users.active_users(_read_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting after more than 30 minutes of inactivity."""
    return users.user_sessions(_read_events(spark, data_dir))


def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the routes that users call consecutively."""
    return users.endpoint_transitions(_read_events(spark, data_dir))


def auth_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with at least 10 denied requests within five minutes."""
    return abuse.detect_denial_bursts(_read_events(spark, data_dir))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users that are connected by shared IP addresses."""
    return abuse.group_linked_users(_read_events(spark, data_dir))


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each request across services."""
    return traces.request_traces(_read_events(spark, data_dir))


def sample_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all failed requests and a 10% sample of the rest, and return the requests written."""
    return traces.write_sample(
        _read_events(spark, data_dir), create_scratch_folder(spark, "sample")
    )


def search_messages(
    spark: SparkSession, data_dir: str, term: str = "timeout"
) -> DataFrame:
    """Return events whose message contains `term`."""
    return messages.search_messages(_read_events(spark, data_dir), term)


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message patterns per log level, with numbers masked."""
    return messages.message_patterns(_read_events(spark, data_dir))


def new_error_patterns(
    spark: SparkSession, data_dir: str, since: datetime = LATEST_RELEASE
) -> DataFrame:
    """Find the error patterns that each service first logged at or after a release."""
    return messages.new_error_patterns(_read_events(spark, data_dir), since)


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data loaded from each source file and whether the file still exists."""
    raw_objects = read_table(spark, data_dir, "raw_objects")
    return loads.source_file_lineage(_read_events(spark, data_dir), raw_objects)


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's duplicate rows by cause: replayed, reloaded or resent."""
    return loads.duplicate_causes(_read_events(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag percentiles per service and day."""
    return loads.ingestion_lag(_read_events(spark, data_dir))


def late_partition_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving data for each hourly partition."""
    return loads.late_appends(_read_events(spark, data_dir))
