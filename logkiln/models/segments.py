"""Cluster client IP addresses by behaviour to separate out scanners and brute-force clients."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.fields import is_non_empty, is_client_error, is_server_error
from logkiln.storage.scratch import store

_SHARE_COLUMNS = ("client_error_share", "server_error_share", "get_share")


def build_client_profiles(events: DataFrame) -> DataFrame:
    """Return each IP's request count and its shares of client errors, server errors and GETs."""
    conditions = (is_client_error(), is_server_error(), F.col("method") == "GET")
    return (
        events.filter(is_non_empty("ip"))
        .groupBy("ip")
        .agg(
            F.count("*").alias("requests"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in zip(_SHARE_COLUMNS, conditions)
            ),
        )
    )


def segment_clients(
    events: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return client profiles with a k-means `segment`, using standardized log(requests) and shares."""
    profiles = store(build_client_profiles(events), "client-profiles").rows
    features = [F.log("requests"), *map(F.col, _SHARE_COLUMNS)]
    feature_stats = profiles.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = {
        f"trait_{i}": (feature - mean) / stddev if has_variance else F.lit(0.0)
        for i, (feature, (mean, stddev, has_variance)) in enumerate(
            zip(features, feature_stats)
        )
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    assembled = assembler.transform(profiles.withColumns(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(assembled)
    return model.transform(assembled).select(*profiles.columns, "segment")
