"""Read the curated folder directly, without a catalog."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.schemas import EVENT_COLUMNS, Columns, to_ddl
from logkiln.storage import files
from logkiln.storage.placement import Hour, Placement


def list_date_folders(
    spark: SparkSession, location: str, dates: Collection[str] | None = None
) -> list[str]:
    """List a table's `date=` folders, optionally for `dates`. Skips quarantine and other paths."""
    return [
        files.literal_glob(files.join(location, name))
        for name in files.list_child_names(spark, location)
        if name.startswith("date=")
        and (dates is None or name.removeprefix("date=") in dates)
    ]


def collect_distinct_dates(rows: DataFrame, date_column: str = "date") -> set[str]:
    """Collect a column's distinct dates as strings. The result is small, with one value per day."""
    return {
        row[0]
        for row in rows.select(F.col(date_column).cast("string")).distinct().collect()
    }


def read_date_partitioned(
    spark: SparkSession,
    location: str,
    columns: Columns,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Read a date-partitioned folder. With `dates`, files of other dates are not even listed.

    The explicit schema prevents an hour such as `07` from being inferred as the integer 7.
    """
    folders = list_date_folders(spark, location, dates)
    reader = spark.read.schema(to_ddl(columns))
    return (
        reader.option("basePath", location).parquet(*folders)
        if folders
        else reader.parquet()
    )


def read_events(
    spark: SparkSession,
    location: str,
    columns: Columns,
    dates: Collection[str] | None = None,
    metadata_columns: Sequence[Column] = (),
) -> DataFrame:
    """Read `columns` from a curated folder, resolving each partition to its current location.

    `metadata_columns` are extra columns derived from `_metadata`, which is lost after a union.
    """
    placement = Placement(spark, location)
    if not placement.editions():
        return read_date_partitioned(spark, location, columns, dates).select(
            *columns, *metadata_columns
        )
    return read_hour_folders(
        placement, placement.folders(dates).values(), columns, metadata_columns
    )


def read_hour_folders(
    placement: Placement,
    folders: Collection[str],
    columns: Columns,
    metadata_columns: Sequence[Column] = (),
) -> DataFrame:
    """Like `read_events`, but read the given partition folders, whether current or superseded."""

    def scan(base_path: str, paths: Collection[str]) -> DataFrame:
        reader = placement.spark.read.schema(to_ddl(columns))
        reader = reader.option("basePath", base_path) if paths else reader
        return reader.parquet(*map(files.literal_glob, paths)).select(
            *columns, *metadata_columns
        )

    editions_root = placement.editions_folder
    switched = {
        folder for folder in folders if folder.startswith(files.join(editions_root, ""))
    }
    return scan(placement.location, set(folders) - switched).union(
        scan(editions_root, switched)
    )


def read_curated(
    spark: SparkSession, location: str, dates: Collection[str] | None = None
) -> DataFrame:
    """Read the events in a curated folder. The result is empty if the folder does not exist yet."""
    return read_events(spark, location, EVENT_COLUMNS, dates)


def collect_distinct_hours(events: DataFrame) -> set[Hour]:
    """Collect the events' distinct partitions. The result is small, with one value per hour."""
    partitions = events.select(F.col("date").cast("string"), "hour").distinct()
    return {(date, hour) for date, hour in partitions.collect()}


def in_hours(hours: Collection[Hour]) -> Column:
    """Build a predicate matching rows in `hours`. As a filter, it prunes all other partitions."""
    return F.concat_ws(" ", "date", "hour").isin([" ".join(hour) for hour in hours])


def read_hours(
    spark: SparkSession, location: str, hours: Collection[Hour]
) -> DataFrame:
    """Read the events in the given partitions of a curated folder."""
    return read_curated(spark, location, {date for date, _ in hours}).filter(
        in_hours(hours)
    )
