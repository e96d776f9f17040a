"""Hadoop FileSystem helpers for metadata operations. No row data passes through this module."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import SparkSession

from logkiln.storage.failures import JVM_ERRORS


def join(directory: str, *names: str) -> str:
    """Join path segments onto a directory, with or without a trailing slash."""
    return "/".join([directory.rstrip("/"), *names])


def literal_glob(path: str) -> str:
    """Escape wildcards in a path, since Spark's readers expand every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_hadoop_conf(spark: SparkSession):
    """Return the current Hadoop configuration for the session's readers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_filesystem(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_context(spark)
    hadoop_path = path_class(path)
    try:
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
    except JVM_ERRORS:
        # The file system may have been configured after the Hadoop configuration was cached.
        _get_hadoop_context.cache_clear()
        return hadoop_path.getFileSystem(_get_hadoop_context(spark)[1]), hadoop_path


@lru_cache(maxsize=8)
def _get_hadoop_context(spark: SparkSession):
    """Return the Path class and Hadoop configuration, cached because the latter is slow to build."""
    return spark._jvm.org.apache.hadoop.fs.Path, get_hadoop_conf(spark)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or lack a scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def expand_glob(spark: SparkSession, glob: str) -> list[str]:
    """Return the URIs of the files and directories that match a glob."""
    fs, hadoop_path = _resolve_filesystem(spark, glob)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot rename {source} to {target}")


class OwnedFolder:
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._location = _resolve_filesystem(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory that Spark's readers ignore, and delete it on exit."""
    staging_dir = OwnedFolder(spark, parent, "_draft")
    try:
        yield staging_dir.path
    finally:
        staging_dir.remove()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_filesystem(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)
