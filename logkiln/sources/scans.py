"""Scan an explicit list of files with Spark's built-in readers, including files they would skip.

The readers skip names that start with `_` or `.`, and fail on a colon. Such files are mounted under
safe aliases in a Hadoop ViewFs mount table that exists only in the reader's options. Executors
then open them through the underlying storage connector, so nothing is moved or copied.
"""

import math
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.storage import files
from logkiln.storage.listing import THREADS, Entry, load_paths, short_uri

# Decompressing a file in one task is fast, but parsing it there is not. Unsplittable files above
# this size (roughly 100,000 gzipped lines) are rebalanced across tasks before parsing.
LARGE_FILE_BYTES = 8 * 1024 * 1024

# Maximum number of file names broadcast per scan, and of files per ViewFs mount table.
FILES_PER_SCAN = 20_000
_FILES_PER_VIEW = 1000

# Looking up fewer files than this does not justify an extra thread.
_FILES_PER_THREAD = 64

# Schema of Spark's `binaryFile` source. It opens a file only if `content` is selected.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

_SCAN_SETTINGS = {
    # Spark treats every path as a directory and would launch a listing job. For files that job is
    # redundant, and it sends the driver a file status several times the size of each name.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    # Fetching block locations costs an extra request, and cached file statuses are never reused.
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.hive.manageFilesourcePartitions": "false",
    # The default open cost of 4 MB per file would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "16k",
}

_VIEW_OPTIONS = {
    # Each view is used once, so keep it and its inner file systems out of Hadoop's cache.
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    # The default local file system cannot build the checksum path for a name containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileScan:
    """A scan of specific files, indexed by the URI that Spark reads. Empty files are skipped."""

    def __init__(self, spark: SparkSession, entries: Collection[Entry]) -> None:
        self._spark = spark
        self._groups: list[tuple[dict[str, Entry], list[str], Mapping[str, str]]] = []
        non_empty = sorted(
            (entry for entry in entries if entry.size), key=lambda entry: entry.size
        )
        for group in batched(
            (e for e in non_empty if not _needs_alias(e)), FILES_PER_SCAN
        ):
            globs = [files.literal_glob(entry.location) for entry in group]
            self._groups.append(({entry.uri: entry for entry in group}, globs, {}))
        for group in batched(filter(_needs_alias, non_empty), _FILES_PER_VIEW):
            view = f"v{uuid.uuid4().hex}"
            mounts = {
                f"/{index}{_codec_extension(entry)}": entry
                for index, entry in enumerate(group)
            }
            links = {
                f"fs.viewfs.mounttable.{view}.link.{name}": e.uri
                for name, e in mounts.items()
            }
            aliases = {
                f"viewfs://{view}{name}": entry for name, entry in mounts.items()
            }
            self._groups.append((aliases, list(aliases), links | _VIEW_OPTIONS))

    def entry_at(self, uri: str | None) -> Entry | None:
        """Look up the file entry for a URI reported by Spark, e.g. in an error message."""
        uri = short_uri(uri or "")
        return next(
            (by_uri[uri] for by_uri, _, _ in self._groups if uri in by_uri), None
        )

    def read(self, source: str, schema: str, **options) -> DataFrame:
        """Read the files in the `source` format (e.g. "text"), adding each row's `location`."""
        scans = []
        for by_uri, globs, view_options in self._groups or [({}, [], {})]:
            df = _load_files(
                self._spark, globs, source, schema, {**options, **view_options}
            )
            lookup = {
                "_address": list(by_uri),
                "location": [e.location for e in by_uri.values()],
            }
            table = pa.table(
                {name: pa.array(values, pa.string()) for name, values in lookup.items()}
            )
            # A join inherits the session of its left side, which must be the caller's session.
            joined_df = F.broadcast(self._spark.createDataFrame(table)).join(
                df, "_address", "right"
            )
            unmatched_error = F.raise_error(
                F.concat(F.lit("no such file was listed: "), "_address")
            )
            location = F.coalesce("location", unmatched_error).alias("location")
            scans.append(joined_df.select(*df.columns, location))
        return reduce(DataFrame.union, scans).drop("_address")


class LineScan:
    """A line-by-line scan of specific plain and gzip files."""

    def __init__(self, spark: SparkSession, entries: Collection[Entry]) -> None:
        self._small = FileScan(
            spark, [entry for entry in entries if not is_large_gzip(entry)]
        )
        large_entries = list(filter(is_large_gzip, entries))
        self._large = FileScan(spark, large_entries) if large_entries else None

    def entry_at(self, uri: str | None) -> Entry | None:
        """Look up the file entry for a URI reported by Spark, e.g. in an error message."""
        return self._small.entry_at(uri) or self._large and self._large.entry_at(uri)

    def read(self) -> DataFrame:
        """Read each `line` with its file's `location`. A corrupt or missing file fails the job."""
        strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
        lines_df = self._small.read("text", "value string", **strict_options)
        if self._large:
            rebalanced_df = self._large.read(
                "text", "value string", **strict_options
            ).hint("rebalance")
            lines_df = lines_df.union(rebalanced_df)
        return lines_df.withColumnRenamed("value", "line")


def is_large_gzip(entry: Entry) -> bool:
    """Return whether a file is an unsplittable gzip too large to parse in one task."""
    return entry.name.endswith(".gz") and entry.size > LARGE_FILE_BYTES


def _load_files(
    spark: SparkSession, globs: list[str], source: str, schema: str, options: Mapping
) -> DataFrame:
    """Load the files, adding each row's file URI as `_address`.

    A reader looks up its files sequentially, so they are distributed round-robin across several
    readers. Passing them sorted by size keeps the readers balanced.
    """
    num_readers = min(len(globs) // _FILES_PER_THREAD + 1, THREADS)
    tasks_per_reader = math.ceil(spark.sparkContext.defaultParallelism / num_readers)
    overrides = _SCAN_SETTINGS | {
        "spark.sql.files.minPartitionNum": str(tasks_per_reader)
    }
    session = _clone_session(spark, overrides)

    def load_shard(index: int) -> DataFrame:
        # Recursive lookup disables partition discovery, which would otherwise run on every path.
        reader = (
            session.read.format(source)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        df = load_paths(session, reader.options(**options), globs[index::num_readers])
        return df.withColumn("_address", F.col("_metadata.file_path"))

    with ThreadPoolExecutor(num_readers) as pool:
        return reduce(DataFrame.union, pool.map(load_shard, range(num_readers)))


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides. Scans created from the clone retain them."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _needs_alias(entry: Entry) -> bool:
    path = entry.location.partition(":")[2]
    path_without_authority = (
        path[2:].partition("/")[2] if path.startswith("//") else path
    )
    return entry.name.startswith(("_", ".")) or ":" in path_without_authority


def _codec_extension(entry: Entry) -> str:
    """Return the extension that selects the compression codec, even for a bare name like `.gz`."""
    extension = PurePosixPath(f"file{entry.name}").suffix
    return extension if extension[1:].isalnum() and extension.isascii() else ""
