"""Read a snapshot: a directory with one Parquet file or directory per pipeline table.

The named queries in every package read a snapshot and treat its creation time as "now".
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln import schemas
from logkiln.functions.keys import object_uri
from logkiln.storage import files

SNAPSHOT_TIME = datetime(2025, 3, 17, tzinfo=UTC)

_LINE_POSITION = {"object_key": "string", "line_no": "bigint"}

TABLES: dict[str, schemas.Columns] = {
    "raw_lines": {**_LINE_POSITION, "line": "string"},
    "raw_logs": {**_LINE_POSITION, **schemas.LOG_FIELDS},
    "log_history": schemas.EVENT_COLUMNS,
    "raw_objects": {
        "object_key": "string",
        "etag": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
    },
    "notifications": schemas.NOTIFICATION_COLUMNS,
    "ledger": schemas.LEDGER_COLUMNS,
    "run_starts": schemas.RUN_START_COLUMNS,
    "job_events": schemas.JOB_EVENT_COLUMNS,
    "metric_samples": schemas.METRIC_COLUMNS,
    "catalog_partitions": {
        "date": "date",
        "hour": "string",
        "registered_at": "timestamp",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with an explicit schema, avoiding a schema inference job."""
    columns = TABLES[name]
    path = files.join(data_dir, f"{name}.parquet")
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path).select(*columns)


def read_lines_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's raw lines in the file reader's schema: `source_file` and `line`."""
    lines_df = read_table(spark, data_dir, "raw_lines")
    return lines_df.select(object_uri("object_key").alias("source_file"), "line")
