"""Check that each model beats a simple baseline on held-out days of the sample data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from logkiln.models import queries
from logkiln.models.requests import LOAD_KEY
from tests.oracle import connect

MODELS = (
    queries.predict_server_errors,
    queries.predict_latency,
    queries.infer_missing_levels,
    queries.forecast_hourly_traffic,
    queries.cluster_clients,
)


@pytest.fixture(scope="module")
def history(data_root) -> pd.DataFrame:
    conn = connect(str(data_root / "sf0.1"))
    return (
        conn.sql("SELECT * EXCLUDE (message) FROM log_history")
        .to_arrow_table()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def training(history) -> pd.DataFrame:
    return history[history.date < queries.TRAINING_CUTOFF].drop_duplicates(
        list(LOAD_KEY)
    )


@pytest.fixture(scope="module")
def results(spark, data_root) -> dict:
    def run_model(model) -> pd.DataFrame:
        return model(spark, str(data_root / "sf0.1")).toArrow().to_pandas()

    with ThreadPoolExecutor() as pool:
        return dict(zip(MODELS, pool.map(run_model, MODELS)))


def service_mean_baseline(
    predictions, history, training, target: pd.Series
) -> pd.Series:
    """Return the training mean of `target` for each prediction row's service."""
    service_by_hash = (
        history.drop_duplicates("event_hash").set_index("event_hash").service
    )
    service_means = target.groupby(training.service).mean()
    return (
        predictions.event_hash.map(service_by_hash)
        .map(service_means)
        .fillna(target.mean())
    )


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_error_model_auc_beats_service_mean_baseline(results, history, training):
    predictions = results[queries.predict_server_errors]
    baseline = service_mean_baseline(
        predictions, history, training, training.status.dropna().between(500, 599)
    )
    y_true = predictions.is_error
    assert roc_auc(y_true, predictions.risk) > roc_auc(y_true, baseline)


def test_latency_model_mae_beats_service_mean_baseline(results, history, training):
    predictions = results[queries.predict_latency]
    y_train = np.log1p(training.latency_ms[training.latency_ms >= 0])
    y_true = np.log1p(predictions.latency_ms)
    baseline_mae = (
        (service_mean_baseline(predictions, history, training, y_train) - y_true)
        .abs()
        .mean()
    )
    assert (
        np.log1p(predictions.expected_ms) - y_true
    ).abs().mean() <= 0.8 * baseline_mae


def test_level_model_halves_majority_class_error_rate(results, training):
    predictions = results[queries.infer_missing_levels].dropna(subset="level")
    baseline_error_rate = (predictions.level != training.level.mode()[0]).mean()
    assert (
        predictions.level != predictions.predicted_level
    ).mean() <= 0.5 * baseline_error_rate


def test_forecast_mae_beats_hourly_mean_baseline(results, history):
    predictions = results[queries.forecast_hourly_traffic]
    training_hours = (
        queries.FORECAST_START - queries.HISTORY_START
    ).total_seconds() / 3600
    hourly_means = (
        history[history.event_time < queries.FORECAST_START].service.value_counts()
        / training_hours
    )
    baseline_mae = (
        (predictions.service.map(hourly_means) - predictions.actual).abs().mean()
    )
    assert (
        predictions.forecast - predictions.actual
    ).abs().mean() <= 0.8 * baseline_mae


def test_clusters_are_compact_and_clients_are_assigned_to_nearest_centroid(results):
    clients = results[queries.cluster_clients]
    features = clients.filter(like="_share").assign(volume=np.log(clients.requests))
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clients.segment).mean()
    squared_distances = centroids.apply(
        lambda centroid: ((scaled_features - centroid) ** 2).sum(axis=1), axis=1
    )

    assert (squared_distances.idxmin() == clients.segment).mean() >= 0.95
    within_cluster_sse = (
        ((scaled_features - centroids.loc[clients.segment].to_numpy()) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.65 * (scaled_features**2).to_numpy().sum()
