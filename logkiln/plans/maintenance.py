"""Maintenance jobs for the curated table: compaction, deduplication, retention and rollback.

Each job touches only the affected partitions and is safe to rerun after a failure. Partitions of a
catalog `table` are swapped by `logkiln.sinks.switching` and stay queryable throughout. Those of a
path-based table are replaced in place by `logkiln.sinks.rewrites`. A rewrite that conflicts with a
concurrent load raises `ConcurrentWriteError` and publishes nothing.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import keys
from logkiln.functions.fields import is_server_error
from logkiln.functions.times import as_utc
from logkiln.operators import intake
from logkiln.operators.curation import get_first_loaded_events
from logkiln.operators.skew import top_n_per_key
from logkiln.schemas import EVENT_COLUMNS, PARTITION_COLUMNS
from logkiln.sinks import catalog, rewrites
from logkiln.sinks.curated import (
    ROWS_PER_FILE,
    partitioned_writer,
    size_partitions,
    write_curated,
)
from logkiln.sinks.switching import switch_partitions
from logkiln.sources.curated import (
    collect_distinct_hours,
    in_hours,
    read_curated,
    read_date_partitioned,
    read_events,
)
from logkiln.storage import files
from logkiln.storage.once import write_once
from logkiln.storage.placement import Hour
from logkiln.storage.versioned import VersionedTable

RETENTION_DAYS = 7
SUMMARY_KEYS = (*PARTITION_COLUMNS, "service")
SUMMARY_COLUMNS = {name: EVENT_COLUMNS[name] for name in SUMMARY_KEYS} | dict.fromkeys(
    ("requests", "server_errors", "max_latency_ms"), "bigint"
)


def compact_table(
    spark: SparkSession,
    location: str,
    rows_per_file: int = ROWS_PER_FILE,
    dates: Collection[str] | None = None,
    table: str | None = None,
) -> None:
    """Compact partitions with over rows // rows_per_file + 1 files, optionally limited to `dates`.

    All rows and columns are preserved, including columns that only newer files have.
    """
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_position"
    )
    file_name = F.col("_metadata.file_name").alias("_file")
    events = _read_stored_events(spark, location, dates, [position_hash, file_name])
    sizes = events.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("rows"), F.count_distinct("_file").alias("files")
    )
    hours = collect_distinct_hours(
        sizes.filter(F.col("files") > F.floor(F.col("rows") / rows_per_file) + 1)
    )

    def write(folder: str) -> None:
        repartitioned_df = size_partitions(
            events.filter(in_hours(hours)), F.col("_position"), rows_per_file
        )
        partitioned_writer(repartitioned_df.drop("_position", "_file")).save(
            folder, mode="append"
        )

    _rewrite_partitions(events, location, hours, write, table)


def deduplicate_table(
    spark: SparkSession,
    location: str,
    dates: Collection[str] | None = None,
    table: str | None = None,
) -> None:
    """Keep the first-loaded row of each event. Duplicates always share an hourly partition."""
    events = _read_stored_events(spark, location, dates)
    dedup_keys = [*PARTITION_COLUMNS, "event_hash"]
    hours = collect_distinct_hours(
        events.groupBy(*dedup_keys).count().filter(F.col("count") > 1)
    )

    def write(folder: str) -> None:
        order_by = ["ingestion_time_utc", "source_file"]
        write_curated(
            top_n_per_key(events.filter(in_hours(hours)), dedup_keys, order_by).drop(
                "place"
            ),
            folder,
        )

    _rewrite_partitions(events, location, hours, write, table)


def write_deduplicated_events(events: DataFrame, target: str) -> DataFrame:
    """Write the first-loaded row of each event to a new table and return the written table.

    An extra column, `copies`, holds each event's row count before deduplication.
    """
    spark = events.sparkSession
    if files.exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    write_curated(get_first_loaded_events(events), target)
    columns = {**EVENT_COLUMNS, "copies": "bigint"}
    return read_date_partitioned(spark, target, columns).select(*columns)


def describe_files(events: DataFrame) -> DataFrame:
    """Count the rows, distinct events and data files in each partition of a stored table."""
    return events.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_hash").alias("events"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )


def open_summary(spark: SparkSession, location: str) -> VersionedTable:
    """Open the long-term hourly summary that `apply_retention` maintains, partitioned by date."""
    return VersionedTable(spark, location, SUMMARY_COLUMNS)


def apply_retention(
    location: str,
    summary: VersionedTable,
    today: date,
    days: int = RETENTION_DAYS,
    table: str | None = None,
) -> None:
    """Roll up partitions older than `days` into the summary and remove them from the table.

    Each rewrite is named after the summary version that will include it. If its partitions were
    removed but that version is missing, the job failed in between, and they are rolled up now.
    Files of a catalog `table` are never moved; use `list_superseded_folders` to find expired ones.
    """
    spark = summary.spark

    def next_rewrite_name() -> str:
        return f"expiry-{keys.derive_pass_id(summary.root)}-{summary.version + 1}"

    def add_to_summary(expired_df: DataFrame) -> None:
        dates = {day for day, _ in collect_distinct_hours(expired_df)}
        merged_df = _merge_summaries(
            summary.read(dates).unionByName(_aggregate_hourly(expired_df))
        )
        summary.replace_parts(dates, merged_df, F.col("date"))

    rewrites.finish_rewrite(spark, location)
    if (
        unsummarized_df := rewrites.read_replaced_events(
            spark, location, next_rewrite_name()
        )
    ) is not None:
        add_to_summary(unsummarized_df)
    expired_df = read_curated(spark, location).filter(
        F.col("date") < today - timedelta(days)
    )
    if hours := collect_distinct_hours(expired_df):
        begin_removal = rewrites.begin_withdrawal if table else rewrites.begin_rewrite
        begin_removal(spark, location, hours, name=next_rewrite_name())
        add_to_summary(expired_df)
        rewrites.finish_rewrite(spark, location)
    if table:
        catalog.register_table(spark, table, location)


def describe_retention(summary: VersionedTable, events: DataFrame) -> DataFrame:
    """Return hourly traffic across the summary and the table, with a `rows_retained` count."""
    retained_df = _aggregate_hourly(events).withColumn(
        "rows_retained", F.col("requests")
    )
    combined_df = (
        summary.read().withColumn("rows_retained", F.lit(0)).unionByName(retained_df)
    )
    return _merge_summaries(combined_df, "rows_retained")


def roll_back_loads(
    location: str,
    period: tuple[datetime, datetime],
    ledger: VersionedTable,
    objects: DataFrame,
    report_folder: str,
    table: str | None = None,
) -> DataFrame:
    """Delete rows loaded in `period` (end exclusive) and release claims on files with no rows left.

    Returns a per-file report. The report is written before any change is made, so pass the same
    `report_folder` when retrying. Its `reload` subfolder lists the files that are still in
    `objects` and can be reloaded.
    """
    spark = ledger.spark
    events = _read_stored_events(spark, location)
    loaded_at = F.col("ingestion_time_utc")
    is_in_period = (
        (loaded_at >= as_utc(period[0])) & (loaded_at < as_utc(period[1]))
    ).eqNullSafe(True)
    object_key = keys.object_key_from_uri(F.col("source_file"))

    def flag_fully_removed_files(
        lookup_df: DataFrame, flag_col: str
    ) -> Callable[[DataFrame], DataFrame]:
        flagged_keys = lookup_df.select(
            "object_key", F.lit(True).alias(flag_col)
        ).distinct()
        flag = (F.col(flag_col) & (F.col("rows_left") == 0)).eqNullSafe(True)
        return lambda df: df.join(flagged_keys, "object_key", "left").withColumn(
            flag_col, flag
        )

    affected_partition = F.when(is_in_period, F.struct(*PARTITION_COLUMNS))
    rollback_plan = (
        events.groupBy("source_file")
        .agg(
            F.count_if(is_in_period).alias("rows_removed"),
            F.count_distinct(affected_partition).alias("partitions_touched"),
            F.count_if(~is_in_period).alias("rows_left"),
        )
        .filter(F.col("rows_removed") > 0)
        .withColumn("object_key", object_key)
        .transform(flag_fully_removed_files(ledger.read(), "claim_released"))
        .transform(flag_fully_removed_files(objects, "can_reload"))
    )
    report = write_once(rollback_plan, report_folder, "files")
    write_once(
        report.filter("can_reload").select("object_key", "source_file"),
        report_folder,
        "reload",
    )

    hours = collect_distinct_hours(events.filter(is_in_period))
    remaining_df = events.filter(in_hours(hours) & ~is_in_period)
    _rewrite_partitions(
        events,
        location,
        hours,
        lambda folder: write_curated(remaining_df, folder),
        table,
    )
    if ledger.note.get("rolled_back") != report_folder:
        remaining_claims = intake.release_claims(
            ledger.read(), report.filter("claim_released")
        )
        ledger.replace(remaining_claims, {"rolled_back": report_folder})
    return report.drop("object_key")


def _read_stored_events(
    spark: SparkSession,
    location: str,
    dates: Collection[str] | None = None,
    metadata_cols: Sequence[Column] = (),
) -> DataFrame:
    rewrites.finish_rewrite(spark, location)
    columns = catalog.infer_stored_columns(spark, location, dates)
    return read_events(spark, location, columns, dates, metadata_cols)


def _rewrite_partitions(
    source: DataFrame,
    location: str,
    hours: Collection[Hour],
    write: Callable[[str], object],
    table: str | None,
) -> None:
    spark = source.sparkSession
    write = rewrites.with_conflict_check(source, location, hours, write)
    if hours and table:
        switch_partitions(spark, table, location, hours, write)
    elif hours:
        rewrites.begin_rewrite(spark, location, hours, write)
        rewrites.finish_rewrite(spark, location)
    elif table:
        catalog.register_table(spark, table, location)


def _aggregate_hourly(events: DataFrame) -> DataFrame:
    return events.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def _merge_summaries(summaries: DataFrame, *extra_count_cols: str) -> DataFrame:
    return summaries.groupBy(*SUMMARY_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("requests", "server_errors")),
        F.max("max_latency_ms").alias("max_latency_ms"),
        *(F.sum(name).alias(name) for name in extra_count_cols),
    )
