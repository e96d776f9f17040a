"""Infer the schema of stored Parquet files from their footers.

Files from one Spark write share a schema and an ID in their names, so one file per write is
sampled. Spark merges those footers in parallel, but fails on conflicting types. The files are then
bisected by modification time, which quickly separates the schema versions, and the schemas of the
halves are merged with type widening.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import SparkSession

from logkiln.schemas import Columns
from logkiln.storage import files
from logkiln.storage.failures import JVM_ERRORS
from logkiln.storage.listing import Entry, Lister
from logkiln.widening import merge_columns

_FOOTERS_PER_JOB = 10_000
_WRITE_ID = re.compile(r"part-[0-9]+-([0-9a-f-]{36})")


def sample_file_per_write(spark: SparkSession, folders: Iterable[str]) -> list[Entry]:
    """Return one data file per write under `folders`, oldest first."""
    by_write_id = {
        get_write_id(entry): entry
        for entry in Lister(spark).walk(folders)
        if entry.size and not entry.name.startswith(("_", "."))
    }
    return sorted(
        by_write_id.values(), key=lambda entry: (entry.modified_ms, entry.location)
    )


def get_write_id(entry: Entry) -> str:
    """Return the Spark write ID in a file's name, or the path for a file from another writer."""
    return match[1] if (match := _WRITE_ID.match(entry.name)) else entry.location


def infer_columns(spark: SparkSession, folders: Iterable[str]) -> Columns:
    """Infer the merged schema of all files under the given URIs, widening types as needed."""
    paths = [
        files.literal_glob(entry.location)
        for entry in sample_file_per_write(spark, folders)
    ]
    schemas = (
        _read_footer_columns(spark, batch) for batch in batched(paths, _FOOTERS_PER_JOB)
    )
    return reduce(merge_columns, schemas, {})


def _read_footer_columns(spark: SparkSession, paths: Sequence[str]) -> Columns:
    try:
        return dict(
            spark.read.parquet(
                *paths, mergeSchema=True, recursiveFileLookup=True
            ).dtypes
        )
    except JVM_ERRORS as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    middle = len(paths) // 2
    return merge_columns(
        _read_footer_columns(spark, paths[:middle]),
        _read_footer_columns(spark, paths[middle:]),
    )
