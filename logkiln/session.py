"""Build a Spark session with defaults tuned for log tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results do not depend on the time zone; UTC makes displayed times match the partition folders.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type carries statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch runs the same plans, and the default codegen cache cannot hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("logkiln")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a short list of expensive work items.

    Spark sizes tasks by input bytes, so it would otherwise assign the whole list to one task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
