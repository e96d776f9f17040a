"""List files, including hidden ones, using the cluster's own connectors and credentials.

Spark's listing skips names that start with `_` or `.`, and fails on a missing path. Here the driver
queries the file system directly, listing directories in parallel. It fetches only file metadata.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, reduce
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from logkiln.storage import failures, files
from logkiln.storage.scratch import store

# Maximum number of concurrent requests, and of listing rows held in memory.
THREADS = 16
ENTRIES_PER_BATCH = 200_000

_FOLDERS_PER_BATCH = 64 * THREADS
_LISTING_SCHEMA = pa.schema(
    [("location", pa.string()), ("modified_at", pa.timestamp("ms", "UTC"))]
)

# Internal directories of this library and Spark, marker files, checksums and in-progress files.
NON_DATA_PATTERN = re.compile(
    r"_draft-[0-9a-f]{32}|_bad_records|_rewrites|_editions|_temporary|_spark_metadata"
    r"|\.spark-staging-.*|_SUCCESS|\..*\.crc|[._].*\.tmp|.*\._COPYING_"
)
STORE_PATTERN = r"^[^:]+:(?://[^/]*)?"


class Entry(NamedTuple):
    """A file, directory or mount point. `uri` is the URL-encoded `location` that Spark reports."""

    location: str
    uri: str
    size: int
    modified_ms: int
    is_folder: bool
    is_link: bool

    @property
    def name(self) -> str:
        """The last path segment of the location."""
        return self.location.rpartition("/")[2]


class Lister:
    """Lists fully qualified URIs using the session's Hadoop configuration at construction time."""

    def __init__(self, spark: SparkSession) -> None:
        self._settings = files.get_hadoop_conf(spark)
        self._bulk = _bulk_calls(spark._jvm)

    def children(self, paths: Iterable[str]) -> list[Entry]:
        """List the direct children of each path. A file lists itself; missing paths are skipped."""
        paths_by_fs: dict[str, list[str]] = {}
        for path in paths:
            paths_by_fs.setdefault(re.match(STORE_PATTERN, path)[0], []).append(path)
        batches = [
            batch
            for group in paths_by_fs.values()
            for batch in batched(group, len(group) // THREADS + 4)
        ]
        if len(batches) == 1:
            return self._list_existing(batches[0])
        with ThreadPoolExecutor(THREADS) as pool:
            return list(chain.from_iterable(pool.map(self._list_existing, batches)))

    def walk(self, roots: Iterable[str]) -> Iterator[Entry]:
        """Recursively yield the data files and mount points at or under the root paths."""
        pending, visited_links = list(roots), set()
        while pending:
            batch, pending[-_FOLDERS_PER_BATCH:] = pending[-_FOLDERS_PER_BATCH:], []
            for entry in self.children(batch):
                if NON_DATA_PATTERN.fullmatch(entry.name):
                    continue
                if entry.is_link and entry.location in visited_links:
                    raise OSError(f"cannot follow the link {entry.location}")
                if entry.is_link:
                    visited_links.add(entry.location)
                if entry.is_folder or entry.is_link:
                    pending.append(entry.location)
                if not entry.is_folder:
                    yield entry

    def require(self, path: str) -> None:
        """Raise the file system's error if it is unreachable or the path does not exist."""
        hadoop_path = self._bulk.paths([path])[0]
        hadoop_path.getFileSystem(self._settings).getFileStatus(hadoop_path)

    def _list_existing(self, paths: Sequence[str]) -> list[Entry]:
        try:
            return self._list(paths)
        except failures.JVM_ERRORS as error:
            if not failures.is_file_not_found(error):
                raise
        if len(paths) == 1:
            return []
        middle = len(paths) // 2
        return self._list_existing(paths[:middle]) + self._list_existing(paths[middle:])

    def _list(self, paths: Sequence[str]) -> list[Entry]:
        hadoop_paths = self._bulk.paths(paths)
        return self._bulk.entries(
            hadoop_paths[0].getFileSystem(self._settings).listStatus(hadoop_paths)
        )


class _BulkCalls:
    """Passes lists to and from the JVM as delimited strings to avoid a Py4J call per element."""

    def __init__(self, jvm) -> None:
        self._jvm = jvm
        self._to_paths = jvm.org.apache.hadoop.util.StringUtils.stringToPath
        string_utils = jvm.org.apache.commons.lang3.StringUtils
        self._split = string_utils.split
        self._join = string_utils.join
        self._iterate = jvm.org.apache.commons.collections4.IteratorUtils.getIterator
        self._collect = jvm.org.apache.commons.collections4.CollectionUtils.collect
        self._to_uri = self._getter("Path", "toUri")
        self._getters = [
            self._getter("FileStatus", method)
            for method in (
                "getPath",
                "getLen",
                "getModificationTime",
                "isDirectory",
                "isSymlink",
            )
        ]

    def texts(self, strings: Sequence[str]):
        return self._split("\0".join(strings), "\0")

    def paths(self, paths: Sequence[str]):
        return self._to_paths(self.texts(paths))

    def entries(self, statuses) -> list[Entry]:
        if not len(statuses):
            return []
        fields = [
            self._collect(self._iterate(statuses), getter) for getter in self._getters
        ]
        fields.append(self._collect(self._iterate(fields[0]), self._to_uri))
        columns = (self._join(field, "\0").split("\0") for field in fields)
        return [
            Entry(
                path,
                short_uri(uri),
                int(size),
                int(mtime),
                is_dir == "true",
                is_link == "true",
            )
            for path, size, mtime, is_dir, is_link, uri in zip(*columns)
        ]

    def _getter(self, class_name: str, method_name: str):
        lang = self._jvm.java.lang
        method = lang.Class.forName(f"org.apache.hadoop.fs.{class_name}").getMethod(
            method_name, None
        )
        return lang.invoke.MethodHandleProxies.asInterfaceInstance(
            lang.Class.forName("org.apache.commons.collections4.Transformer"),
            lang.invoke.MethodHandles.publicLookup().unreflect(method),
        )


_bulk_calls = lru_cache(maxsize=1)(_BulkCalls)


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load paths like `reader.load(paths)`, but without a Py4J call per path."""
    return DataFrame(reader._jreader.load(_bulk_calls(spark._jvm).texts(paths)), spark)


def short_uri(uri: str) -> str:
    """Normalize a URI without a host from `scheme:///path` to `scheme:/path`."""
    return re.sub(r"^([^:]+):///", r"\1:/", uri)


def list_files(
    spark: SparkSession, roots: Sequence[str], pattern: str = ""
) -> DataFrame | None:
    """List the `location` and `modified_at` of files at or under `roots`, or None if there are none.

    Only locations containing a match for the regex `pattern` are included. The listing is written
    to shared storage in batches, so its size is not limited by driver memory.
    """
    regex = re.compile(pattern, re.DOTALL)
    records = (
        {"location": entry.location, "modified_at": entry.modified_ms}
        for entry in Lister(spark).walk(roots)
        if not entry.is_link and regex.search(entry.location)
    )
    batch_dfs = [
        store(
            spark.createDataFrame(pa.Table.from_pylist(list(batch), _LISTING_SCHEMA)),
            "listing",
        ).rows
        for batch in batched(records, ENTRIES_PER_BATCH)
    ]
    return reduce(DataFrame.union, batch_dfs) if batch_dfs else None
