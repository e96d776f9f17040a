"""Idempotent Parquet writes: each directory is written once, even if the job is restarted."""

from pyspark.sql import DataFrame, SparkSession

from logkiln.schemas import Columns, to_ddl
from logkiln.storage import files


def write_once(df: DataFrame, parent: str, name: str) -> DataFrame:
    """Atomically write `df` to `parent/name` unless it already exists, then read the directory."""
    spark = df.sparkSession
    output_dir = files.join(parent, name)
    if not files.exists(spark, output_dir):
        with files.draft_folder(spark, parent) as staging_dir:
            df.write.parquet(files.join(staging_dir, name))
            files.rename(spark, files.join(staging_dir, name), output_dir)
    return spark.read.schema(df.schema).parquet(files.literal_glob(output_dir))


def read_folders(spark: SparkSession, parent: str, columns: Columns) -> DataFrame:
    """Read `parent` recursively, skipping staging directories. Return no rows if it is missing."""
    paths = [files.literal_glob(parent)] if files.exists(spark, parent) else []
    return spark.read.schema(to_ddl(columns)).parquet(*paths, recursiveFileLookup=True)
