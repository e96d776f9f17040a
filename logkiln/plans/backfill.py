"""Backfill parsed records into an existing table by append, merge or partition overwrite.

If a catalog `table` is given, its schema and partitions are refreshed after a successful load.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.operators import curation
from logkiln.operators.curation import SINGLE_RUN_RULES, PER_FILE_RULES, Rules
from logkiln.operators.skew import find_missing_rows
from logkiln.schemas import PARTITION_COLUMNS
from logkiln.sinks import catalog
from logkiln.sinks.curated import (
    PREPARTITIONED_LAYOUT,
    dedup_in_hour_order,
    compute_partition_sizes,
    overwrite_partitions,
    write_curated,
)
from logkiln.sinks.rewrites import finish_rewrite
from logkiln.sinks.switching import switch_partitions
from logkiln.sources.curated import (
    collect_distinct_hours,
    in_hours,
    read_curated,
    read_hours,
)
from logkiln.storage import files
from logkiln.storage.scratch import store


def append_events(events: DataFrame, location: str, table: str) -> int:
    """Append curated rows with schema evolution and return the number of rows written.

    The same job adds new columns, widens types, registers new partitions and drops those that no
    longer exist. Types that the table cannot be widened to are rejected before the write.
    """
    spark = events.sparkSession
    columns = dict(events.dtypes)
    catalog.check_types(spark, table, columns)
    hours = collect_distinct_hours(events)
    rows_written = write_curated(events, location) if hours else 0
    catalog.publish_load(spark, table, location, hours, columns)
    return rows_written


def append_backlog(
    records: DataFrame, location: str, as_of: datetime, table: str | None = None
) -> int:
    """Append many files in one job, as if each had its own run. Returns the number of rows added.

    Rows are deduplicated within each file only, not against the existing table.
    """
    rows_written = write_curated(
        curation.curate_logs(records, as_of, PER_FILE_RULES), location
    )
    _publish_to_catalog(records.sparkSession, table, location)
    return rows_written


def merge_events(
    records: DataFrame,
    location: str,
    as_of: datetime,
    rules: Rules = SINGLE_RUN_RULES,
    search_whole_table: bool = False,
    table: str | None = None,
) -> int:
    """Insert the events missing from the table and return the number of rows inserted.

    The merge is idempotent, even after a partial write. The event hash includes the event time,
    so only the hourly partitions of the incoming events are scanned. Set `search_whole_table`
    if another writer may have put rows in the wrong partition.
    """
    spark = records.sparkSession
    finish_rewrite(spark, location)
    if search_whole_table:
        existing_df = read_curated(spark, location)
    else:
        hours = collect_distinct_hours(
            curation.build_valid_events(records, as_of, rules)
        )
        existing_df = read_hours(spark, location, hours)
    events = curation.curate_logs(records, as_of, rules)
    rows_written = write_curated(
        find_missing_rows(events, existing_df, rules.keys), location
    )
    _publish_to_catalog(spark, table, location)
    return rows_written


def replace_hours(
    records: DataFrame, location: str, as_of: datetime, table: str | None = None
) -> DataFrame:
    """Overwrite only the hourly partitions that the records fall into with their curated events.

    With a catalog `table`, each partition is swapped atomically and stays queryable throughout.
    Returns every partition with its `rows_before` and `rows_after` and whether it was `replaced`.
    """
    spark = records.sparkSession

    def count_partition_rows(count_col: str) -> DataFrame:
        partitions = read_curated(spark, location).groupBy(*PARTITION_COLUMNS)
        return partitions.agg(F.count("*").alias(count_col))

    finish_rewrite(spark, location)
    counts_before = store(count_partition_rows("rows_before"), "row-counts").rows
    partition_sizes = compute_partition_sizes(
        curation.build_valid_events(records, as_of)
    )
    hours = collect_distinct_hours(partition_sizes.rows)
    dedup = partial(dedup_in_hour_order, hours=partition_sizes)
    events = curation.curate_logs(records, as_of, dedup=dedup)
    if hours and table:
        write = partial(write_curated, events, layout=PREPARTITIONED_LAYOUT)
        switch_partitions(spark, table, location, hours, write)
    elif hours:
        overwrite_partitions(events, location, layout=PREPARTITIONED_LAYOUT)
    _publish_to_catalog(spark, table, location)
    return (
        counts_before.join(
            count_partition_rows("rows_after"), list(PARTITION_COLUMNS), "full"
        )
        .fillna(0, ["rows_before", "rows_after"])
        .withColumn("replaced", in_hours(hours))
    )


def describe_replacement(
    changes: DataFrame, partitions_before: DataFrame, table: str
) -> DataFrame:
    """Report the effect of `replace_hours` on each previous or current catalog partition."""
    spark = changes.sparkSession
    partition_cols = list(PARTITION_COLUMNS)
    counts = spark.table(table).groupBy(*partition_cols)
    counts = counts.agg(F.count("*").alias("row_count"), F.count("ip").alias("with_ip"))
    return (
        catalog.diff_partitions(
            partitions_before, catalog.list_partitions(spark, table)
        )
        .join(changes.select(*partition_cols, "replaced"), partition_cols, "left")
        .join(counts, partition_cols, "left")
        .fillna({"replaced": False, "row_count": 0, "with_ip": 0})
    )


def describe_latencies(partitions_before: DataFrame, table: str) -> DataFrame:
    """Report each partition's `action` since `partitions_before` and its latency statistics.

    Latencies are read by table name, through the catalog.
    """
    spark = partitions_before.sparkSession
    partition_cols = list(PARTITION_COLUMNS)
    events = spark.table(table)
    latency_stats = events.groupBy(*partition_cols).agg(
        F.count("*").alias("row_count"),
        F.count("latency_ms").alias("with_latency"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return (
        catalog.diff_partitions(
            partitions_before, catalog.list_partitions(spark, table)
        )
        .join(latency_stats, partition_cols, "left")
        .fillna(0, ["row_count", "with_latency"])
        .withColumn("latency_type", F.lit(dict(events.dtypes)["latency_ms"]))
    )


def _publish_to_catalog(spark: SparkSession, table: str | None, location: str) -> None:
    if table:
        catalog.publish_load(spark, table, location, hours=())
        if files.exists(spark, location):
            catalog.refresh_table(spark, table, location)
