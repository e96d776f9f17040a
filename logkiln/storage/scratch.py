"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logkiln.session import get_task_count
from logkiln.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_folders: ContextVar[list[files.OwnedFolder] | None] = ContextVar(
    "to_clear", default=None
)


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with a known row count and truncated lineage."""

    rows: DataFrame
    row_count: int
    folder: str
    metrics: dict

    def select(self, *columns: Column | str) -> "Stored":
        """Return the same materialized result projected to `columns`."""
        return replace(self, rows=self.rows.select(*columns))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logkiln-"))
        root = sc.getCheckpointDir()
    return files.qualify_path(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory URI under the cluster's shared checkpoint directory."""
    return files.join(_shared_root(spark), f"{label}-{uuid.uuid4().hex}")


def store(rows: DataFrame, label: str, *metrics: Column) -> Stored:
    """Materialize `rows` in a scratch directory, observing the row count and any `metrics`."""
    return _write(rows, _new_folder(rows.sparkSession, label), metrics)


def store_partitioned(
    rows: DataFrame, label: str, partition_key: Column
) -> list[DataFrame]:
    """Materialize `rows` by `partition_key` and return a separate DataFrame for each partition."""
    spark = rows.sparkSession
    path = _new_folder(spark, label)
    partitioned_df = rows.withColumn("part", partition_key).repartition(
        get_task_count(spark), "part"
    )
    partitioned_df.write.parquet(path, mode="append", partitionBy="part")
    names = (
        name for name in files.list_child_names(spark, path) if name.startswith("part=")
    )
    return [
        spark.read.schema(rows.schema).parquet(files.join(path, name)) for name in names
    ]


def read_combined(results: Sequence[Stored]) -> DataFrame:
    """Read several unmodified `store` results with the same schema in a single scan.

    With a union, every task would carry the scans of all results and report metrics for each.
    """
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.folder for result in results)
    )


def _new_folder(spark: SparkSession, label: str) -> str:
    scratch_dir = files.OwnedFolder(spark, _shared_root(spark), label)
    if (cleanup_dirs := _cleanup_folders.get()) is not None:
        cleanup_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def stored(rows: DataFrame, label: str, *metrics: Column) -> Iterator[Stored]:
    """Materialize `rows` like `store`, and delete the scratch directory on exit."""
    scratch_dir = files.OwnedFolder(
        rows.sparkSession, _shared_root(rows.sparkSession), label
    )
    try:
        yield _write(rows, scratch_dir.path, metrics)
    finally:
        scratch_dir.remove()


@contextmanager
def clearing_scratch() -> Iterator[Callable[[Stored], Stored]]:
    """On exit, delete the scratch directories that `store` created inside the block.

    Yields a function that retains a result, as if it had been stored in the enclosing scope.
    """
    cleanup_dirs: list[files.OwnedFolder] = []
    outer_cleanup_dirs = _cleanup_folders.get()

    def retain(result: Stored) -> Stored:
        scratch_dir = cleanup_dirs.pop(
            [d.path for d in cleanup_dirs].index(result.folder)
        )
        if outer_cleanup_dirs is not None:
            outer_cleanup_dirs.append(scratch_dir)
        return result

    token = _cleanup_folders.set(cleanup_dirs)
    try:
        yield retain
    finally:
        _cleanup_folders.reset(token)
        for scratch_dir in cleanup_dirs:
            scratch_dir.remove()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, running its own plan so its metrics are populated."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_shared_root(rows.sparkSession))
    return rows.checkpoint()


def _write(rows: DataFrame, path: str, metrics: tuple[Column, ...]) -> Stored:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows"), *metrics).write.parquet(
        path, mode="append"
    )
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return Stored(materialized_df, observation.get["rows"], path, observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
