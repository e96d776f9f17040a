"""Predict a request's server error probability, latency and log level.

These are regularized linear models over hashed features, so model size is independent of the
number of endpoints, user agents or words, and values unseen in training contribute nothing.
Training uses one weighted row per distinct feature combination instead of the raw events.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import fields, times
from logkiln.operators.curation import VALID_LEVELS
from logkiln.storage.scratch import Stored, create_scratch_folder, store

NUM_FEATURES = 2**15
MAX_ITERATIONS = 40

# Deduplication key: rows that match on these columns are duplicates from a replayed append.
LOAD_KEY = ("source_file", "ingestion_time_utc", "event_hash")


def select_distinct_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the load key, the date and the given columns, and drop duplicate rows."""
    return events.select(*LOAD_KEY, "date", *columns).distinct()


def _build_term(name: str, *values: Column | str) -> Column:
    return F.concat_ws("|", F.lit(name), *values)


def _request_terms() -> Column:
    """Build feature terms from the fields that are known before a request is served."""
    return F.array(
        _build_term("service", "service"),
        _build_term("route", "service", fields.route()),
        _build_term("method", "method"),
        _build_term("product", fields.agent_product()),
        _build_term("release", fields.agent_product(), fields.agent_version()),
        _build_term("hours", F.floor(times.utc_hour("event_time") / 4)),
    )


def _record_terms() -> Column:
    """Build feature terms from a record's full message, status and log-scale latency bucket."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("message", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    latency_bucket = F.floor(F.log2(F.greatest("latency_ms", F.lit(1))))
    response_terms = F.array(
        _build_term("status", "status"),
        _build_term("class", F.floor(F.col("status") / 100)),
        _build_term("latency", F.when(F.col("latency_ms").isNotNull(), latency_bucket)),
    )
    return F.concat(F.array_sort(F.array_distinct(words)), response_terms)


def _add_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(numFeatures=NUM_FEATURES, binary=True)
    return hasher.setInputCol("terms").setOutputCol("features").transform(df)


def _aggregate_training_rows(events: DataFrame, terms: Column, label: Column) -> Stored:
    grouped = events.groupBy(terms.alias("terms"), label.cast("double").alias("label"))
    return store(grouped.agg(F.count("*").cast("double").alias("weight")), "training")


def _sum_weights_by_label(training_data: Stored) -> dict[float, float]:
    return dict(training_data.rows.groupBy("label").sum("weight").collect())


def _settings(total_weight: float, prior_strength: float) -> dict:
    """Return estimator params with a fixed-strength prior, which mainly shrinks rare features."""
    return {
        "weightCol": "weight",
        "regParam": prior_strength / total_weight,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-5,
    }


def _fit_classifier(
    classifier: LogisticRegression, training_data: Stored
) -> LogisticRegressionModel:
    """Fit the classifier, then save and reload it via shared storage to drop its training summary.

    The summary references the SparkSession, which cannot be serialized to executors with the model.
    """
    model_path = create_scratch_folder(training_data.rows.sparkSession, "model")
    classifier.fit(_add_features(training_data.rows)).save(model_path)
    return LogisticRegressionModel.load(model_path)


@dataclass(frozen=True)
class Predictor:
    """A trained model that adds one prediction column, which is constant if `model` is None."""

    name: str
    answer: Column
    terms: Column | None = None
    model: Transformer | None = None

    def apply(self, events: DataFrame) -> DataFrame:
        """Add the prediction column to the events. Does not require a shuffle."""
        scored = events
        if self.model is not None:
            scored = self.model.transform(
                _add_features(events.withColumn("terms", self.terms))
            )
        return scored.select(*events.columns, self.answer.alias(self.name))


def learn_error_risk(events: DataFrame) -> Predictor:
    """Train a predictor of server error probability (`risk`) on events that have a status."""
    labelled = events.filter(F.col("status").isNotNull())
    training_data = _aggregate_training_rows(
        labelled, _request_terms(), fields.is_server_error()
    )
    label_weights = _sum_weights_by_label(training_data)
    if len(label_weights) < 2:
        return Predictor("risk", F.lit(max(label_weights, default=0.0)))
    regression = LogisticRegression(
        **_settings(sum(label_weights.values()), prior_strength=4.0)
    )
    model = _fit_classifier(regression, training_data)
    return Predictor(
        "risk", vector_to_array(F.col("probability"))[1], _request_terms(), model
    )


def learn_latency(events: DataFrame) -> Predictor:
    """Train a latency predictor (`expected_ms`), on a log scale to limit the effect of outliers."""
    training_data = (
        events.filter(F.col("latency_ms") >= 0)
        .groupBy(_request_terms().alias("terms"))
        .agg(F.avg(F.log1p("latency_ms")).alias("label"), F.count("*").alias("weight"))
    )
    training_data = store(training_data, "training").rows
    total_weight, min_label, max_label = training_data.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return Predictor("expected_ms", F.expm1(F.lit(min_label or 0.0)))
    regression = LinearRegression(
        solver="l-bfgs", **_settings(total_weight, prior_strength=1.0)
    )
    model = regression.fit(_add_features(training_data))
    clamped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return Predictor(
        "expected_ms", F.expm1(clamped_prediction), _request_terms(), model
    )


def learn_levels(events: DataFrame) -> Predictor:
    """Train a log level classifier (`predicted_level`) on message, status and latency."""
    levels = F.lit(list(VALID_LEVELS))
    labelled = events.filter(F.col("level").isin(*VALID_LEVELS))
    training_data = _aggregate_training_rows(
        labelled, _record_terms(), F.array_position(levels, F.col("level")) - 1
    )
    label_weights = _sum_weights_by_label(training_data)
    if len(label_weights) < 2:
        return Predictor(
            "predicted_level", F.lit(VALID_LEVELS[int(max(label_weights, default=0))])
        )
    regression = LogisticRegression(
        family="multinomial",
        **_settings(sum(label_weights.values()), prior_strength=1.0)
    )
    model = _fit_classifier(regression, training_data)
    predicted_level = F.get(levels, F.col("prediction").cast("int"))
    return Predictor("predicted_level", predicted_level, _record_terms(), model)
