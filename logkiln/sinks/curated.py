"""Write events as Snappy Parquet, partitioned into `date=.../hour=...` folders."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, Window
from pyspark.sql import functions as F

from logkiln.operators.curation import (
    SINGLE_RUN_RULES,
    Rules,
    add_event_hash,
    dedup_events,
    event_partition_hash,
)
from logkiln.operators.skew import lookup
from logkiln.schemas import PARTITION_COLUMNS
from logkiln.session import get_task_count
from logkiln.sinks.rewrites import finish_rewrite
from logkiln.storage.placement import EDITION, Hour, Placement
from logkiln.storage.scratch import Stored, store, stored

ROWS_PER_FILE = 250_000

# Maximum ratio of shuffled rows to file capacity. Buckets above it are deduplicated first.
_ROWS_PER_PLACE = 2

# An hour can be split at any hash bucket (slot) boundary. A bucket with more than ROWS_PER_SLOT
# rows may be skewed by duplicates.
SLOTS_PER_HOUR = 16_384
ROWS_PER_SLOT = 10_000


@dataclass(frozen=True)
class FileLayout:
    """Sort order within each file, and extra writer options.

    With `rebalance` disabled, the input's existing partitioning is used.
    """

    order: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)
    rebalance: bool = True


DEFAULT_LAYOUT = FileLayout()
PREPARTITIONED_LAYOUT = FileLayout(rebalance=False)


def partitioned_writer(events: DataFrame, rows_per_file: int = 0) -> DataFrameWriter:
    """Return a writer for the curated layout, capping files at `rows_per_file` rows if given."""
    return (
        events.write.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .options(compression="snappy", maxRecordsPerFile=rows_per_file)
    )


def write_curated(
    events: DataFrame,
    location: str,
    rows_per_file: int = ROWS_PER_FILE,
    layout: FileLayout = DEFAULT_LAYOUT,
    hours: Collection[Hour] | None = None,
) -> int:
    """Append events to their event-time partitions and return the number of rows written.

    Passing all the `hours` they cover avoids an extra pass when only other hours were switched.
    """
    return _write_in_place(events, location, "append", rows_per_file, layout, hours)


def overwrite_partitions(
    events: DataFrame,
    location: str,
    rows_per_file: int = ROWS_PER_FILE,
    layout: FileLayout = DEFAULT_LAYOUT,
) -> int:
    """Overwrite only the partitions present in `events` (dynamic partition overwrite).

    Concurrent readers may miss a partition. For a catalog table, `switch_partitions` avoids that.
    """
    layout = replace(
        layout, options={**layout.options, "partitionOverwriteMode": "dynamic"}
    )
    return _write_in_place(events, location, "overwrite", rows_per_file, layout)


def _write_in_place(
    events: DataFrame,
    location: str,
    mode: str,
    rows_per_file: int,
    layout: FileLayout,
    hours: Collection[Hour] | None = None,
) -> int:
    """Write each partition to its current location.

    The lookup of switched partitions is small enough to broadcast, with at most one row per hour.
    """
    spark = events.sparkSession

    def write(
        rows: DataFrame, root: str, partition_by: Sequence[str], rebalance: bool = True
    ) -> int:
        # Rebalancing writes a small partition as one file and splits a large one, without a count.
        rows = rows.hint("rebalance", *partition_by) if rebalance else rows
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if layout.order:
            rows = rows.sortWithinPartitions(*partition_by, *layout.order)
        writer = partitioned_writer(rows, rows_per_file).partitionBy(*partition_by)
        writer.options(**layout.options).save(root, mode=mode)
        return observation.get["rows"]

    finish_rewrite(spark, location)
    placement = Placement(spark, location)
    switched = {
        h: name
        for h, name in placement.editions().items()
        if hours is None or h in hours
    }
    if not switched:
        return write(events, location, PARTITION_COLUMNS, layout.rebalance)
    edition_lookup = pa.table(
        {"_hour": list(map(" ".join, switched)), EDITION: list(switched.values())}
    )
    same_hour = F.concat_ws(" ", *PARTITION_COLUMNS) == F.col("_hour")
    joined = events.join(
        F.broadcast(spark.createDataFrame(edition_lookup)), same_hour, "left"
    ).drop("_hour")
    with stored(joined, "placed", F.count(EDITION).alias("switched")) as staged:
        is_switched = F.col(EDITION).isNotNull()
        if staged.metrics["switched"]:
            partition_by = (EDITION, *PARTITION_COLUMNS)
            write(
                staged.rows.filter(is_switched), placement.editions_folder, partition_by
            )
        if staged.metrics["switched"] < staged.row_count:
            write(
                staged.rows.filter(~is_switched).drop(EDITION),
                location,
                PARTITION_COLUMNS,
            )
        return staged.row_count


def size_partitions(
    events: DataFrame, spread: Column, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition events so that an hour of n rows spans at most n // rows_per_file + 1 tasks.

    `spread` is a deterministic hash that distributes an hour's rows. Unlike rebalancing, this
    guarantees an upper bound on the file count, at the cost of counting the rows first.
    """
    bucketed = _assign_slots(events, spread, F.count("*"), rows_per_file)
    return bucketed.repartition(*PARTITION_COLUMNS, "_slot").select(*events.columns)


def dedup_into_files(
    events: DataFrame,
    keys: Sequence[str],
    spread: Column,
    row_count: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Apply `dedup_events`, partitioning the result for writing with `PREPARTITIONED_LAYOUT`.

    Duplicates of an event share an hour and a `spread`, which is a hash of the `keys`. The shuffle
    that sizes the files therefore also co-locates duplicates, so no second shuffle is needed. Only
    buckets that are heavily skewed by duplicates are deduplicated beforehand.

    The events should be materialized, since two column-pruned scans count them when `row_count`
    exceeds `rows_per_file`.
    """
    file_keys, rows = list(PARTITION_COLUMNS), events
    if row_count > rows_per_file:
        file_keys.append("_slot")
        rows = _assign_slots(
            events, spread, F.approx_count_distinct(spread), rows_per_file
        )
        is_skewed = F.col("count") > _ROWS_PER_PLACE * rows_per_file
        skewed_buckets = store(
            rows.groupBy(*file_keys).count().filter(is_skewed).select(*file_keys),
            "flooded",
        )
        if skewed_buckets.row_count:
            deduped = dedup_events(
                lookup(rows, skewed_buckets, file_keys, "left_semi"), keys
            )
            rows = lookup(rows, skewed_buckets, file_keys, "left_anti").unionByName(
                deduped
            )
    return dedup_events(rows.repartition(*file_keys), [*file_keys, *keys]).select(
        *events.columns
    )


def _assign_slots(
    events: DataFrame, spread: Column, size: Column, rows_per_file: int
) -> DataFrame:
    """Hash rows into `_slot` buckets, deriving each hour's bucket count from aggregate `size`."""
    large_hours = (
        events.groupBy(*PARTITION_COLUMNS)
        .agg(F.floor(size / rows_per_file + 1).alias("_files"))
        .filter(F.col("_files") > 1)
    )
    joined = lookup(events.withColumn("_slot", spread), large_hours, PARTITION_COLUMNS)
    return joined.withColumn(
        "_slot", F.pmod("_slot", F.coalesce("_files", F.lit(1)))
    ).drop("_files")


def compute_partition_sizes(
    events: DataFrame, rules: Rules = SINGLE_RUN_RULES
) -> Stored:
    """Compute size statistics per partition. The result is small, with one row per hour.

    `_size` is the partition's row count, `_earlier` is the total of all preceding partitions, and
    `_is_flooded` flags a skewed hash bucket.
    """
    bucket_counts = events.groupBy(*PARTITION_COLUMNS, _slot_in_hour(rules)).count()
    hours = bucket_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("_size"),
        (F.max("count") > ROWS_PER_SLOT).alias("_is_flooded"),
    )
    row_offset = F.sum("_size").over(Window.orderBy(*PARTITION_COLUMNS)) - F.col(
        "_size"
    )
    metrics = (F.sum("_size").alias("events"), F.max("_is_flooded").alias("has_flood"))
    return store(hours.withColumn("_earlier", row_offset), "hours", *metrics)


def dedup_in_hour_order(events: DataFrame, rules: Rules, hours: Stored) -> DataFrame:
    """Apply `dedup_events`, in evenly sized tasks ready for writing with `PREPARTITIONED_LAYOUT`.

    The `hours` from `compute_partition_sizes` are used to range-partition the rows without the
    usual sampling scan. A single shuffle thus co-locates duplicates, combines small hours and
    splits large ones. Only skewed hours are deduplicated beforehand.
    """
    total_rows = hours.metrics["events"] or 0
    avg_rows_per_task = total_rows // get_task_count(events.sparkSession) + 1
    rows_per_task = min(max(avg_rows_per_task, ROWS_PER_SLOT), ROWS_PER_FILE)

    rows = lookup(events, hours, PARTITION_COLUMNS)
    if hours.metrics["has_flood"]:
        deduped = dedup_events(rows.filter("_is_flooded"), rules.keys)
        rows = rows.filter("_is_flooded IS NOT TRUE").unionByName(deduped)
    position = (
        F.col("_earlier") + F.col("_size") * _slot_in_hour(rules) / SLOTS_PER_HOUR
    )
    rows = rows.select(
        *events.columns, (position / rows_per_task).cast("int").alias("_task")
    )
    # Make `hour` non-nullable, or Spark's writer would sort the rows a second time.
    rows = rows.fillna({"hour": ""})
    # The hash is long and does not compress, so it is computed after the shuffle.
    repartitioned = rows.drop("event_hash").repartitionById(
        total_rows // rows_per_task + 1, "_task"
    )
    hashed = add_event_hash(repartitioned, rules.fingerprint)
    return dedup_events(hashed, [*PARTITION_COLUMNS, "_task", *rules.keys]).select(
        *events.columns
    )


def _slot_in_hour(rules: Rules) -> Column:
    return F.pmod(event_partition_hash(rules.fingerprint), F.lit(SLOTS_PER_HOUR))


def write_if_not_empty(rows: DataFrame, sink: Callable[[DataFrame], object]) -> bool:
    """Pass `rows` to the sink unless empty, and return whether the sink was called.

    Writing an empty result would still create the output folder.
    """
    if rows.isEmpty():
        return False
    sink(rows)
    return True
