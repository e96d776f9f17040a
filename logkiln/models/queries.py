"""Named queries that fit models on the curated table of a snapshot.

Predictors are trained on the days before a cutoff and score the days from the cutoff onwards.
Results include the ground-truth values, so each one doubles as a holdout evaluation.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.fields import is_server_error
from logkiln.models import forecast, incidents, requests, segments, templates
from logkiln.models.requests import LOAD_KEY
from logkiln.operators.curation import VALID_LEVELS
from logkiln.sources.snapshot import read_table

TRAINING_CUTOFF = date(2025, 3, 11)
HISTORY_START = datetime(2025, 3, 1, tzinfo=UTC)
FORECAST_START = datetime(2025, 3, 13, tzinfo=UTC)

_REQUEST_COLUMNS = ("service", "endpoint", "method", "user_agent", "event_time")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_history")


def predict_server_errors(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted server error probability and actual outcome of each holdout request."""
    with_status = _read_events(spark, data_dir).filter(F.col("status").isNotNull())
    events = requests.select_distinct_events(with_status, [*_REQUEST_COLUMNS, "status"])
    predictor = requests.learn_error_risk(events.filter(F.col("date") < cutoff))
    scored = predictor.apply(events.filter(F.col("date") >= cutoff))
    return scored.select(*LOAD_KEY, is_server_error().alias("is_error"), "risk")


def predict_latency(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted latency of each holdout request."""
    with_latency = _read_events(spark, data_dir).filter(F.col("latency_ms") >= 0)
    events = requests.select_distinct_events(
        with_latency, [*_REQUEST_COLUMNS, "latency_ms"]
    )
    predictor = requests.learn_latency(events.filter(F.col("date") < cutoff))
    scored = predictor.apply(events.filter(F.col("date") >= cutoff))
    return scored.select(*LOAD_KEY, "latency_ms", "expected_ms")


def infer_missing_levels(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the log level of events without a valid one, and of holdout events for evaluation."""
    columns = ["level", "message", "status", "latency_ms"]
    events = requests.select_distinct_events(_read_events(spark, data_dir), columns)
    is_training_row = (F.col("date") < cutoff) & F.col("level").isin(*VALID_LEVELS)
    predictor = requests.learn_levels(events.filter(is_training_row))
    scored = predictor.apply(events.filter(~F.coalesce(is_training_row, F.lit(False))))
    return scored.select(*LOAD_KEY, "level", "predicted_level")


def forecast_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    cutoff: datetime = FORECAST_START,
) -> DataFrame:
    """Return each service's forecast and actual log volume for the 48 hours after the cutoff."""
    return forecast.forecast_hourly_traffic(
        _read_events(spark, data_dir), start, cutoff
    )


def cluster_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client IP addresses into five behavioural segments."""
    return segments.segment_clients(_read_events(spark, data_dir))


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log templates from the stored messages."""
    return templates.mine_templates(_read_events(spark, data_dir))


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's anomalous periods, with the top contributing endpoint and client."""
    return incidents.detect_incidents(_read_events(spark, data_dir))
