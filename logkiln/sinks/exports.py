"""Export log records as newline-delimited JSON, for replays and load tests."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from logkiln.functions.keys import LOG_PREFIX, LOG_SUFFIXES
from logkiln.functions.times import TimestampLike, floor_div
from logkiln.operators import curation
from logkiln.operators.skew import lookup
from logkiln.schemas import LOG_FIELDS
from logkiln.sources.log_files import read_lines
from logkiln.storage import files, trees
from logkiln.storage.scratch import store

RECORDS_PER_FILE = 2000
UNKNOWN_SERVICE = "unknown"

# A large partition's rows are counted in 2**12 hash ranges and split into tasks of this many files.
FILES_PER_TASK = 100
_RANGE_BITS = 12
_SERVICE_FOLDER = "service_folder"
_UNSAFE_FOLDER_CHARS = r"[\x00-\x1F\x7F%+/:\\]"
_LAYOUT_PATTERN = (
    r"/([^/]+)/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/(?:hour=[0-9]+/)?[^/]+$"
)


def _json_writer(rows: DataFrame, compress: bool) -> DataFrameWriter:
    codec = "gzip" if compress else "none"
    return rows.write.format("json").options(compression=codec, ignoreNullFields=False)


def export_ndjson(records: DataFrame, folder: str, compress: bool = True) -> None:
    """Write the log fields, unchanged and with explicit nulls, to a new folder."""
    _json_writer(records.select(*LOG_FIELDS), compress).save(folder)


def roll_files(
    rows: DataFrame,
    partition_keys: Sequence[str],
    records_per_file: int = RECORDS_PER_FILE,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Repartition rows so that tasks write full files, apart from one remainder per partition.

    A writer that rolls over every `records_per_file` rows then leaves at most one partial file per
    output partition, even when many tasks write it. Cumulative counts assign each hash range to a
    task. Only a range that crosses a task boundary is shuffled twice, to number its rows.

    `identity` lists the columns that identify a row, all by default. Rows with equal values are
    numbered by one task, so include a line number to avoid skew if rows can be heavily duplicated.
    """
    rows_per_task = records_per_file * FILES_PER_TASK
    range_keys = [*partition_keys, "_stretch"]
    row_hash = F.xxhash64(*(identity or rows.columns))
    hashed = rows.withColumns(
        {"_rank": row_hash, "_stretch": F.shiftright(row_hash, 64 - _RANGE_BITS)}
    )
    counts = hashed.groupBy(*range_keys).agg(F.count("*").alias("_rows"))
    running_total = F.sum("_rows").over(
        Window.partitionBy(*partition_keys).orderBy("_stretch")
    )
    overflow_ranges = counts.withColumn("_end", running_total).filter(
        F.col("_end") > rows_per_task
    )
    range_offsets = store(overflow_ranges, "stretches")
    if not range_offsets.row_count:
        return rows.repartition(*partition_keys)

    joined = lookup(hashed, range_offsets, range_keys)
    start = F.col("_end") - F.col("_rows")
    first_task = floor_div(start, rows_per_task)
    last_task = floor_div(F.col("_end") - 1, rows_per_task)
    row_index = (
        start
        + F.row_number().over(Window.partitionBy(*range_keys).orderBy("_rank"))
        - 1
    )
    single_task_rows = joined.filter(first_task.eqNullSafe(last_task))
    boundary_rows = joined.filter(first_task != last_task).withColumn(
        "_place", row_index
    )
    indexed = single_task_rows.withColumn("_place", F.coalesce(start, F.lit(0))).union(
        boundary_rows
    )
    return indexed.repartition(
        *partition_keys, floor_div(F.col("_place"), rows_per_task)
    ).select(*rows.columns)


def add_raw_partition_columns(
    records: DataFrame, as_of: TimestampLike, by_hour: bool = False
) -> DataFrame:
    """Add the raw layout's partition columns, derived from each record's service and event time."""
    year, month, day = (F.split(F.col("date").cast("string"), "-")[n] for n in range(3))
    partition_columns = {
        _SERVICE_FOLDER: _escape_service_name(),
        "year": year,
        "month": month,
        "day": day,
    }
    enriched = curation.timed(records, as_of).withColumns(partition_columns)
    return enriched.select(
        *records.columns, *partition_columns, *(["hour"] if by_hour else [])
    )


def _escape_service_name() -> Column:
    """Percent-encode only the unsafe characters in the service name, to keep folder names short.

    A leading dot or underscore is escaped too, since it would hide the folder from most readers.
    """

    def escape_char(character: Column) -> Column:
        encoded = F.concat(F.lit("%"), F.hex(character))
        return F.when(character.rlike(_UNSAFE_FOLDER_CHARS), encoded).otherwise(
            character
        )

    service = F.when(F.col("service") != "", F.col("service")).otherwise(
        UNKNOWN_SERVICE
    )
    escaped = F.array_join(F.transform(F.split(service, ""), escape_char), "")
    safe_name = F.when(service.rlike(_UNSAFE_FOLDER_CHARS), escaped).otherwise(service)
    return F.regexp_replace(F.regexp_replace(safe_name, r"^\.", "%2E"), "^_", "%5F")


def write_raw_layout(
    records: DataFrame,
    bucket_root: str,
    as_of: TimestampLike,
    by_hour: bool = False,
    compress: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
    identity: Sequence[str] | None = None,
    prefix: str = LOG_PREFIX,
) -> None:
    """Append records to a bucket as `raw/<service>/year=/month=/day=[/hour=]` files.

    Files are staged and then moved into place, so that a watcher never sees a partial file.
    Records without a parseable timestamp go to the date of `as_of`.
    """
    spark = records.sparkSession
    enriched = add_raw_partition_columns(
        curation.cast_or_add_columns(records, LOG_FIELDS), as_of, by_hour
    )
    partition_keys = [
        _SERVICE_FOLDER,
        "year",
        "month",
        "day",
        *(["hour"] if by_hour else []),
    ]
    repartitioned = roll_files(enriched, partition_keys, records_per_file, identity)
    with files.draft_folder(spark, bucket_root) as staging_dir:
        _json_writer(repartitioned.select(*LOG_FIELDS, *partition_keys), compress).save(
            staging_dir,
            mode="append",
            partitionBy=partition_keys,
            maxRecordsPerFile=records_per_file,
        )
        # Spark can only write `key=value` folders, and the landing layout has bare service names.
        for name in files.list_child_names(spark, staging_dir):
            if name.startswith(f"{_SERVICE_FOLDER}="):
                service = unquote(name.partition("=")[2])
                target = files.join(bucket_root, prefix.strip("/"), service)
                _move_folder(spark, files.join(staging_dir, name), target)


def _move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, or move its files in Spark tasks if `target` already exists."""
    if files.exists(spark, target):
        trees.move_files(
            spark, files.qualify_path(spark, source), files.qualify_path(spark, target)
        )
    else:
        files.rename(spark, source, target)


def describe_raw_files(spark: SparkSession, bucket_root: str) -> DataFrame:
    """Scan the raw files and return the service, day and number of `lines` of each."""
    service, year, month, day = (
        F.regexp_extract("source_file", _LAYOUT_PATTERN, n) for n in (1, 2, 3, 4)
    )
    per_file = read_lines(spark, bucket_root, LOG_SUFFIXES).groupBy("source_file")
    return per_file.agg(F.count("*").alias("lines")).select(
        F.url_decode(service).alias("service"),
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        "lines",
    )


def describe_raw_layout(spark: SparkSession, bucket_root: str) -> DataFrame:
    """Scan the raw files and return record and file counts per service and day."""
    return (
        describe_raw_files(spark, bucket_root)
        .groupBy("service", "year", "month", "day")
        .agg(
            F.sum("lines").alias("records"),
            F.count("*").alias("file_count"),
            F.max("lines").alias("largest_file"),
        )
    )
