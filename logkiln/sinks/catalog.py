"""Register a curated folder as a catalog table, and keep its metadata in sync with its files.

The table is external and its partitions are tracked in the catalog. Queries read only those
folders, so quarantine and temporary files beside them are never visible, and no catalog change
modifies a data file.
"""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from logkiln.functions.times import as_utc
from logkiln.schemas import EVENT_COLUMNS, PARTITION_COLUMNS, Columns, to_ddl
from logkiln.sinks.rewrites import finish_rewrite
from logkiln.sources.footers import infer_columns
from logkiln.storage import files
from logkiln.storage.placement import Hour, Placement
from logkiln.widening import merge_columns

DATABASE = "logs_db"
DEFAULT_TABLE = f"{DATABASE}.events"

STATEMENTS_AT_ONCE = 8
_PARTITIONS_PER_STATEMENT = 500

# Table property that records the last `Placement` version synced to the catalog.
_PLACEMENT_PROPERTY = "logkiln.placement"


def infer_stored_columns(
    spark: SparkSession, location: str, dates: Collection[str] | None = None
) -> Columns:
    """Infer the merged, widened schema of the stored files, optionally limited to `dates`."""
    file_columns = infer_columns(
        spark, Placement(spark, location).folders(dates).values()
    )
    partition_columns = {name: EVENT_COLUMNS[name] for name in PARTITION_COLUMNS}
    return file_columns | partition_columns if file_columns else EVENT_COLUMNS


def create_table(
    spark: SparkSession, name: str, location: str, columns: Columns | None = None
) -> bool:
    """Create the database and table if missing, and return whether the table was created.

    No partitions are registered. Without `columns`, the schema is inferred from the stored files.
    """
    location = files.qualify_path(spark, location)
    if spark.catalog.tableExists(name):
        if (current := get_table_location(spark, name)) != location:
            raise ValueError(
                f"{name} is registered over {current}, not over {location}"
            )
        return False
    if database := name.rpartition(".")[0]:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(columns or infer_stored_columns(spark, location))}) "
        f"USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION :location",
        {"name": name, "location": location},
    )
    return True


def register_table(
    spark: SparkSession, name: str, location: str, columns: Columns | None = None
) -> None:
    """Register a curated folder as a table with all its partitions. This is idempotent."""
    create_table(spark, name, location, columns)
    if files.exists(spark, location):
        _rescan_partitions(spark, name, location)


def get_table_location(spark: SparkSession, name: str) -> str:
    """The folder that a table is registered over."""
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name})
    location = details.filter(F.col("col_name") == "Location").tail(1)[0].data_type
    return files.qualify_path(spark, location)


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the `date` and `hour` of each partition currently registered in the catalog."""
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name})
    values = F.str_to_map("partition", F.lit("/"), F.lit("="))
    return partitions.select(
        values["date"].cast("date").alias("date"), values["hour"].alias("hour")
    )


def add_partitions(
    spark: SparkSession,
    name: str,
    hours: Collection[Hour],
    placement: Placement | None = None,
) -> None:
    """Add partitions without a rescan, taking the locations of switched ones from `placement`."""
    switched = placement.editions() if placement else {}

    def build_clause(hour: Hour) -> str:
        location_sql = (
            f" LOCATION {_quote_literal(placement.folder_of(hour))}"
            if hour in switched
            else ""
        )
        return _partition_spec(hour) + location_sql

    for batch in batched(sorted(hours), _PARTITIONS_PER_STATEMENT):
        _alter(spark, name, "ADD IF NOT EXISTS " + " ".join(map(build_clause, batch)))
    spark.catalog.refreshTable(name)


def _partition_spec(hour: Hour) -> str:
    return f"PARTITION (date = {_quote_literal(hour[0])}, hour = {_quote_literal(hour[1])})"


def _alter(spark: SparkSession, name: str, change: str) -> None:
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) {change}", {"name": name})


def _quote_literal(text: str) -> str:
    """Quote a SQL string literal. Spark does not accept parameters for partition values."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_load(
    spark: SparkSession,
    name: str,
    location: str,
    hours: Collection[Hour],
    columns: Columns = EVENT_COLUMNS,
) -> None:
    """Publish a successful load with schema `columns` to the catalog, creating the table if needed.

    New partitions are added and missing ones dropped. The table schema is extended and widened to
    fit the files of the loaded `hours` and of the new partitions; no other footers are read.
    """
    create_table(spark, name, location, columns)
    placement = Placement(spark, location)
    folders = placement.folders()
    catalog_hours = _get_catalog_hours(spark, name)
    changed_folders = [
        folder
        for hour, folder in folders.items()
        if hour in hours or hour not in catalog_hours
    ]
    add_or_widen_columns(
        spark, name, merge_columns(columns, infer_columns(spark, changed_folders))
    )
    _reconcile_partitions(spark, name, placement, set(folders), catalog_hours)


def sync_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Rescan the table location and report each partition as `added`, `dropped` or `kept`."""
    before = list_partitions(spark, name)
    _rescan_partitions(spark, name, get_table_location(spark, name))
    return diff_partitions(before, list_partitions(spark, name))


def diff_partitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two partition lists and return each partition's `action`: added, dropped or kept."""
    before = before.withColumn("was_listed", F.lit(True))
    after = after.withColumn("is_listed", F.lit(True))
    action = (
        F.when(F.col("was_listed").isNull(), "added")
        .when(F.col("is_listed").isNull(), "dropped")
        .otherwise("kept")
    )
    joined = before.join(after, list(PARTITION_COLUMNS), "full")
    return joined.select(*PARTITION_COLUMNS, action.alias("action"))


def with_row_counts(partitions: DataFrame, name: str) -> DataFrame:
    """Add each partition's `row_count`, queried from the table."""
    grouped = partitions.sparkSession.table(name).groupBy(*PARTITION_COLUMNS)
    counts = grouped.agg(F.count("*").alias("row_count"))
    return partitions.join(counts, list(PARTITION_COLUMNS), "left").fillna(
        0, ["row_count"]
    )


def _rescan_partitions(spark: SparkSession, name: str, location: str) -> None:
    """Sync partitions with storage. After a switch, MSCK would re-register superseded folders."""
    placement = Placement(spark, location)
    if placement.version:
        stored_hours = set(placement.folders())
        _reconcile_partitions(
            spark, name, placement, stored_hours, _get_catalog_hours(spark, name)
        )
    else:
        spark.sql("MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})


def _get_catalog_hours(spark: SparkSession, name: str) -> set[Hour]:
    return {(str(date), hour) for date, hour in list_partitions(spark, name).collect()}


def _reconcile_partitions(
    spark: SparkSession,
    name: str,
    placement: Placement,
    stored_hours: set[Hour],
    catalog_hours: set[Hour],
) -> None:
    """Match the catalog's partitions and their locations to storage. Every step is idempotent."""

    def update_location(hour: Hour) -> None:
        quoted_location = _quote_literal(placement.folder_of(hour))
        _alter(spark, name, f"{_partition_spec(hour)} SET LOCATION {quoted_location}")

    if placement.version:
        properties = spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}
        ).collect()
        if unsynced := placement.editions(
            since=int(dict(properties).get(_PLACEMENT_PROPERTY, 0))
        ):
            with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
                list(pool.map(update_location, sorted(catalog_hours & unsynced.keys())))
            _alter(
                spark,
                name,
                f"SET TBLPROPERTIES ('{_PLACEMENT_PROPERTY}' = '{placement.version}')",
            )
    if catalog_hours - stored_hours:
        spark.sql("MSCK REPAIR TABLE IDENTIFIER(:name) DROP PARTITIONS", {"name": name})
    add_partitions(spark, name, stored_hours - catalog_hours, placement)


def evolve_schema(
    spark: SparkSession, name: str, dates: Collection[str] | None = None
) -> list[str]:
    """Add or widen columns so that the table can read all its files, and return their names.

    Pass the `dates` that have new files to avoid reading the footers of all other dates.
    """
    folders = Placement(spark, get_table_location(spark, name)).folders(dates)
    return add_or_widen_columns(spark, name, infer_columns(spark, folders.values()))


def check_types(spark: SparkSession, name: str, columns: Columns) -> None:
    """Raise `LossyTypeChange` if the table exists and its schema is incompatible with `columns`."""
    if spark.catalog.tableExists(name):
        merge_columns(dict(spark.table(name).dtypes), columns)


def add_or_widen_columns(
    spark: SparkSession, name: str, incoming: Columns
) -> list[str]:
    """Add or widen table columns to fit the `incoming` schema, and return the changed names.

    No files are rewritten. Older files return null for a new column and are upcast for a widened
    one. A lossy change raises `LossyTypeChange` and leaves the table unchanged.
    """
    existing = dict(spark.table(name).dtypes)
    merged = merge_columns(
        existing, {c: incoming[c] for c in incoming if c not in PARTITION_COLUMNS}
    )
    changed = {
        column: dtype
        for column, dtype in merged.items()
        if existing.get(column) != dtype
    }
    if changed.keys() & existing.keys():
        _alter_column_types(
            spark, name, {c: dtype for c, dtype in changed.items() if c in existing}
        )
    if added := {
        column: dtype for column, dtype in changed.items() if column not in existing
    }:
        _alter(spark, name, f"ADD COLUMNS ({to_ddl(added)})")
    return list(changed)


def _alter_column_types(spark: SparkSession, name: str, widened: Columns) -> None:
    """Change column types directly in the metastore, since SQL cannot do so for a Parquet table.

    Recreating the table would make it briefly unavailable and lose its comments and grants.
    """
    fields = [
        (
            StructField(
                f.name, DataType.fromDDL(widened[f.name]), f.nullable, f.metadata
            )
            if f.name in widened
            else f
        )
        for f in spark.table(name).schema
        if f.name not in PARTITION_COLUMNS
    ]
    table = spark.catalog.getTable(name)
    session = spark._jsparkSession
    schema = session.parseDataType(StructType(fields).json())
    session.sharedState().externalCatalog().alterTableDataSchema(
        table.database, table.name, schema
    )
    spark.catalog.refreshTable(name)


def refresh_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Sync a table's schema and partitions with storage, creating the table if needed."""
    finish_rewrite(spark, location)
    if not create_table(spark, name, location):
        evolve_schema(spark, name)
    return sync_partitions(spark, name)


def read_time_range(
    spark: SparkSession, name: str, start: datetime, end: datetime
) -> DataFrame:
    """Read events from `start` (inclusive) to `end` (exclusive), with partition pruning."""
    start, end = as_utc(start), as_utc(end)
    inclusive_end = end - timedelta(microseconds=1)
    day, hour = F.col("date"), F.col("hour")
    return spark.table(name).filter(
        day.between(start.date(), inclusive_end.date())
        & ((day > start.date()) | (hour >= f"{start.hour:02d}"))
        & ((day < inclusive_end.date()) | (hour <= f"{inclusive_end.hour:02d}"))
        & (F.col("event_time") >= start)
        & (F.col("event_time") < end)
    )
