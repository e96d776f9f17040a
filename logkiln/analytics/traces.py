"""Summarize and sample request traces: events that share a request ID across services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.draws import SeededRandom
from logkiln.functions.fields import is_non_empty, is_server_error
from logkiln.operators.skew import lookup
from logkiln.schemas import EVENT_COLUMNS
from logkiln.sinks.curated import write_curated
from logkiln.sources.curated import read_date_partitioned
from logkiln.storage import files


def request_traces(events: DataFrame) -> DataFrame:
    """Return each request's distinct event count, time range, services, max status and latency."""
    return (
        events.filter(is_non_empty("request_id"))
        .groupBy("request_id")
        .agg(
            F.count_distinct("event_hash").alias("events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.sort_array(F.collect_set("service")).alias("services"),
            F.max("status").alias("worst_status"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def sample_requests(events: DataFrame, one_in_n: int = 10, seed: int = 42) -> DataFrame:
    """Keep all events of requests with a server error, and of 1/`one_in_n` of the other requests.

    `weight` is the number of requests that each sampled request represents. Sampling depends only
    on the seed and request ID, so the same requests are selected across days and tables.
    """
    traced = events.filter(is_non_empty("request_id"))
    failed = traced.filter(is_server_error()).select(
        "request_id", F.lit(1).alias("weight")
    )
    is_sampled = SeededRandom(seed, "request_id").integer("sample", 1, one_in_n) == 1
    weight = F.coalesce("weight", F.when(is_sampled, one_in_n))
    weighted = lookup(traced, failed.distinct(), ["request_id"]).withColumn(
        "weight", weight
    )
    return weighted.filter(F.col("weight").isNotNull())


def write_sample(
    events: DataFrame, path: str, one_in_n: int = 10, seed: int = 42
) -> DataFrame:
    """Write sampled requests to a new curated table and return the rows written per request."""
    spark = events.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    write_curated(sample_requests(events, one_in_n, seed), path)
    written = read_date_partitioned(spark, path, {**EVENT_COLUMNS, "weight": "int"})
    return written.groupBy("request_id", "weight").agg(F.count("*").alias("row_count"))
