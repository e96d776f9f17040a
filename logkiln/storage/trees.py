"""Move a directory tree using Spark tasks, since each move on an object store is a copy.

Tasks access the files through Arrow, which takes credentials from the executor's environment.
"""

import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from logkiln.session import get_task_count
from logkiln.storage import files
from logkiln.storage.listing import THREADS, list_files
from logkiln.storage.scratch import clearing_scratch

_URI_PATTERN = r"(?s)(?P<store>[^:]+:(?://[^/]*)?)(?P<path>.*)"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSystemResolver:
    """Resolves URIs to an Arrow file system and a path, caching one connection per bucket."""

    def __init__(self) -> None:
        self._connections: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, location: str) -> tuple[FileSystem, str]:
        uri = re.fullmatch(_URI_PATTERN, re.sub(r"^s3[an]://", "s3://", location))
        if ".." in uri["path"].split("/"):
            raise PermissionError("the path points outside its folder")
        if uri["store"] not in self._connections:
            self._connections[uri["store"]] = FileSystem.from_uri(uri["store"] + "/")
        fs, base_path = self._connections[uri["store"]]
        return fs, base_path.rstrip("/") + uri["path"]


def is_arrow_supported(location: str) -> bool:
    """Return whether Arrow has a client for the URI's file system."""
    try:
        FileSystemResolver().locate(location)
    except (OSError, pa.ArrowInvalid):
        return False
    return True


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files from `source` to the same relative paths under `target`, without overwriting."""

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            for location in batch["location"].to_pylist():
                fs, source_path = resolver.locate(location)
                _, target_path = resolver.locate(target + location.removeprefix(source))
                source_exists, target_exists = (
                    info.is_file
                    for info in fs.get_file_info([source_path, target_path])
                )
                if source_exists and target_exists:
                    raise FileExistsError(f"{target_path} exists already")
                # A retried task may have already moved some of its files.
                if source_exists:
                    fs.create_dir(target_path.rpartition("/")[0])
                    fs.move(source_path, target_path)
        return iter(())

    with clearing_scratch():
        if (listing_df := list_files(spark, [source])) is None:
            return
        if is_arrow_supported(source):
            repartitioned_df = listing_df.repartition(get_task_count(spark), "location")
            repartitioned_df.mapInArrow(move_partition, "unused int").write.save(
                format="noop", mode="append"
            )
        else:
            _move_by_connector(listing_df, source, target)


def _move_by_connector(listing_df: DataFrame, source: str, target: str) -> None:
    """Rename files concurrently from the driver, as a fallback when Arrow has no client."""

    def move_file(location: str) -> None:
        files.rename(
            listing_df.sparkSession, location, target + location.removeprefix(source)
        )

    with ThreadPoolExecutor(THREADS) as pool:
        for locations in batched(
            (row.location for row in listing_df.toLocalIterator()), 1000
        ):
            list(pool.map(move_file, locations))
