"""Named queries that write a snapshot's rows to a sink and read back the output.

Snapshots are never modified. Each query writes to a new folder in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.keys import object_key_from_uri
from logkiln.operators import curation, quality
from logkiln.operators.queries import RECORD_KEY
from logkiln.schemas import LOG_FIELDS, PARTITION_COLUMNS
from logkiln.sinks import curated, exports
from logkiln.sources import log_files
from logkiln.sources.curated import read_curated
from logkiln.sources.snapshot import SNAPSHOT_TIME, read_table, read_lines_with_source
from logkiln.storage.scratch import create_scratch_folder

_RUN_ID = f"{SNAPSHOT_TIME:%Y%m%d}"


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw records, write them to hourly Parquet partitions and read them back."""
    location = create_scratch_folder(spark, "curated")
    events = curation.curate_logs(
        read_table(spark, data_dir, "raw_logs"), SNAPSHOT_TIME
    )
    curated.write_curated(events, location)
    return read_curated(spark, location)


def size_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid raw records in sized files and return row and file counts per hour."""
    location = create_scratch_folder(spark, "curated")
    events = curation.build_valid_events(
        read_table(spark, data_dir, "raw_logs"), SNAPSHOT_TIME
    )
    repartitioned = curated.size_partitions(events, spread=F.xxhash64(*RECORD_KEY))
    curated.partitioned_writer(curation.conform_columns(repartitioned)).save(location)
    return (
        read_curated(spark, location)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_metadata.file_name").alias("files"),
        )
    )


def skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rejected raw records, if any, for their producers and read them back."""
    folder = create_scratch_folder(spark, "rejected")
    rejected = quality.find_rejected_records(read_table(spark, data_dir, "raw_logs"))
    if curated.write_if_not_empty(
        rejected, lambda rows: exports.export_ndjson(rows, folder)
    ):
        return log_files.read_logs(spark, folder)
    return rejected.select(*LOG_FIELDS)


def export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw records as gzipped NDJSON and read them back."""
    folder = create_scratch_folder(spark, "export")
    exports.export_ndjson(read_table(spark, data_dir, "raw_logs"), folder)
    return log_files.read_logs(spark, folder)


def export_raw_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layout and return record and file counts per service and day."""
    bucket = create_scratch_folder(spark, "bucket")
    records = read_table(spark, data_dir, "raw_logs")
    exports.write_raw_layout(records, bucket, SNAPSHOT_TIME, identity=RECORD_KEY)
    return exports.describe_raw_layout(spark, bucket)


def write_raw_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uncompressed raw records partitioned by service, day and hour, and read them back."""
    bucket = create_scratch_folder(spark, "bucket")
    records = read_table(spark, data_dir, "raw_logs")
    exports.write_raw_layout(
        records,
        bucket,
        SNAPSHOT_TIME,
        by_hour=True,
        compress=False,
        identity=RECORD_KEY,
    )
    return log_files.read_logs(spark, bucket)


def roll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layout with at most 100 records per file and return each file's line count."""
    bucket = create_scratch_folder(spark, "bucket")
    records = read_table(spark, data_dir, "raw_logs")
    exports.write_raw_layout(
        records, bucket, SNAPSHOT_TIME, records_per_file=100, identity=RECORD_KEY
    )
    return exports.describe_raw_files(spark, bucket)
