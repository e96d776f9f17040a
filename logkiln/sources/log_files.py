"""Read plain or gzipped JSON Lines log files and separate valid lines from malformed ones.

Files are read as text and parsed afterwards. Spark's JSON reader would turn a malformed line into
an all-null record, and would miss a type mismatch in any field that a query does not select.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.fields import is_single_json_object
from logkiln.functions.keys import LOG_SUFFIXES, source_name, source_uri
from logkiln.schemas import LOG_FIELDS, to_ddl
from logkiln.sources.scans import FILE_COLUMNS, LARGE_FILE_BYTES, FileScan, LineScan
from logkiln.storage import files
from logkiln.storage.listing import Entry, Lister, list_files

ANY_SUFFIX = ("",)
_MAX_FILE_AGE = f"{10_000 * 365}d"

# Spark's listing skips names that start with `_` or `.`, and its readers fail on a colon. Files
# with such a name anywhere in their path are excluded from the recursive scan and read explicitly.
_SPECIAL_PATH_PATTERN = r"(?s)^[^:]+:(?://[^/]*+)?+(?=/)(?=.*(?:/[._]|:))"

_CORRUPT_RECORD_COLUMN = "_rejected_text"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}
_TEXT_FIELDS = [name for name, data_type in LOG_FIELDS.items() if data_type == "string"]
_DECIMAL_IN_TEXT_FIELD = (
    rf'"(?=\s*+:\s*+-?[0-9]++[.eE])(?<="(?:{"|".join(_TEXT_FIELDS)})")'
    r"\s*+:\s*+(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def resolve_input_glob(spark: SparkSession, path: str) -> str:
    """Resolve a file, directory, glob or path prefix to the glob to read."""
    if files.exists(spark, path):
        return files.literal_glob(path)
    return path if "*" in path or path.endswith("/") else files.literal_glob(path) + "*"


def list_log_files(
    spark: SparkSession, glob: str, special_only: bool = False
) -> DataFrame | None:
    """List the `location` and `modified_at` of log files under a glob, or None if there are none.

    With `special_only`, list only the special paths that `stream_log_files` cannot discover.
    """
    pattern = (f"{_SPECIAL_PATH_PATTERN}.*" if special_only else "") + _suffix_pattern(
        LOG_SUFFIXES
    )
    return list_files(spark, files.expand_glob(spark, glob), pattern)


def stream_log_files(
    spark: SparkSession, glob: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `location` and `modified_at` of each newly discovered log file, of any age.

    Spark's file source discovers and tracks the files without opening them.
    """
    options = {"maxFileAge": _MAX_FILE_AGE, "maxFilesPerTrigger": files_per_batch}
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(FILE_COLUMNS)
        .options(**{name: value for name, value in options.items() if value})
        .load(glob, ignoreMissingFiles=True, **_reader_options(LOG_SUFFIXES))
        .select(
            F.col("path").alias("location"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return files_df.filter(~F.col("location").rlike(_SPECIAL_PATH_PATTERN))


def read_lines(
    spark: SparkSession,
    path: str,
    suffixes: Sequence[str] = ANY_SUFFIX,
    mirror_root: str | None = None,
) -> DataFrame:
    """Recursively read a file, directory or prefix into `source_file` and `line` columns.

    Directory names reflect when a file was closed rather than event time, so no partition columns
    are inferred from them. See `source_name` for `mirror_root`.
    """
    glob = resolve_input_glob(spark, path)
    root = mirror_root and files.qualify_path(spark, mirror_root)
    roots, special_files = _discover_inputs(spark, glob, suffixes)
    text_df = spark.read.text(roots, **_reader_options(suffixes))
    if special_files:
        text_df = _filter_regular_paths(text_df)
    columns = [
        source_uri(F.col("_metadata.file_path"), root).alias("source_file"),
        F.col("value").alias("line"),
    ]
    # Filters on file metadata prune whole files, so each file is still read only once.
    is_large_gzip = F.col("_metadata.file_name").endswith(".gz") & (
        F.col("_metadata.file_size") > LARGE_FILE_BYTES
    )
    rebalanced_df = text_df.filter(is_large_gzip).select(*columns).hint("rebalance")
    lines_df = (
        text_df.filter(~is_large_gzip).select(*columns).unionByName(rebalanced_df)
    )
    if not special_files:
        return lines_df
    special_df = LineScan(spark, special_files).read()
    return lines_df.union(
        special_df.select(source_name(F.col("location"), root), "line")
    )


def _reader_options(suffixes: Sequence[str]) -> dict:
    glob = "*" if "" in suffixes else "*{" + ",".join(suffixes) + "}"
    return {"recursiveFileLookup": True, "pathGlobFilter": glob}


def _suffix_pattern(suffixes: Sequence[str]) -> str:
    return rf"(?:{'|'.join(map(re.escape, suffixes))})\Z"


def _filter_regular_paths(rows: DataFrame) -> DataFrame:
    """Exclude special paths. This runs per row as well as per file, so it mostly avoids regex."""
    uri = F.col("_metadata.file_path")
    after_scheme = F.substr(uri, F.instr(uri, ":") + 1)
    has_colon = F.when(
        after_scheme.contains(":"), uri.rlike(_SPECIAL_PATH_PATTERN)
    ).otherwise(False)
    return rows.filter(~(uri.contains("/_") | uri.contains("/.") | has_colon))


def _discover_inputs(
    spark: SparkSession, glob: str, suffixes: Sequence[str]
) -> tuple[list[str], list[Entry]]:
    """Return the root paths for Spark's scan and the special files that it cannot read.

    Spark does not descend into mount points, so each one is added as a separate root.
    """
    is_special = re.compile(
        f"{_SPECIAL_PATH_PATTERN}.*{_suffix_pattern(suffixes)}"
    ).match
    roots, special_files = [glob], []
    for entry in Lister(spark).walk(files.expand_glob(spark, glob)):
        if entry.is_link:
            roots.append(files.literal_glob(entry.location))
        elif is_special(entry.location):
            special_files.append(entry)
    return roots, special_files


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into the log fields, setting `reason` if it is malformed.

    A well-formed line is one JSON object whose `status` and `latency_ms`, if present, are unquoted
    integers within range. Its `reason` and `line` are null. Other columns pass through.
    """
    line = F.col("line")
    is_blank = F.ltrim(line, F.lit(" \t")) == ""
    first_pass_df = lines_df.filter(~is_blank).withColumn("_record", _from_json(line))
    # The parser reformats a decimal in a string field as a float, which can change its digits. The
    # rare lines that may be affected are reparsed with those numbers quoted.
    has_float = reduce(
        or_, (_looks_like_float(F.col("_record")[name]) for name in _TEXT_FIELDS)
    )
    reparsed_record = _from_json(
        F.regexp_replace(line, _DECIMAL_IN_TEXT_FIELD, '":"$1"')
    )
    record = F.when(has_float, reparsed_record).otherwise(F.col("_record"))
    # The generator blocks predicate pushdown, which would parse the line again for later filters.
    parsed_df = first_pass_df.select(*lines_df.columns, F.inline(F.array(record)))
    # A line containing only other whitespace characters yields neither a record nor a parse error.
    is_malformed = F.col(_CORRUPT_RECORD_COLUMN).isNotNull() | ~line.contains("{")
    # The parser ignores trailing content, which is only possible if the first `}` is not at the end.
    has_trailing = (F.instr(line, "}") < F.length(line)) & ~is_single_json_object(line)
    validated_df = parsed_df.withColumn(
        "reason", F.when(is_malformed | has_trailing, _malformed_reason(line))
    )
    return validated_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), line)
    ).drop(_CORRUPT_RECORD_COLUMN)


def _from_json(line: Column) -> Column:
    return F.from_json(
        line, to_ddl({**LOG_FIELDS, _CORRUPT_RECORD_COLUMN: "string"}), _JSON_OPTIONS
    )


def _looks_like_float(text: Column) -> Column:
    """Detect float-like strings. This runs on every string field, so cheap checks come first."""
    is_candidate = text.between("-", ":") & text.contains(".") & ~text.contains(":")
    return is_candidate & (F.btrim(text, F.lit("0123456789-E")) == ".")


def _malformed_reason(line: Column) -> Column:
    return (
        F.when(line.rlike(r"\A\s*\[\s*[{\]]"), "array")
        .when(~line.rlike(r"\A\s*\{"), "not_an_object")
        .when(~is_single_json_object(line), "broken_json")
        .otherwise("bad_value")
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records from the output of `parse_lines`."""
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop(*LOG_FIELDS)


def read_log_tree(
    spark: SparkSession,
    path: str,
    suffixes: Sequence[str] = LOG_SUFFIXES,
    mirror_root: str | None = None,
) -> DataFrame:
    """Read the well-formed log records under a file, directory or prefix, with `source_file`."""
    return filter_well_formed(
        parse_lines(read_lines(spark, path, suffixes, mirror_root))
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the log fields from files known to be well-formed, such as this library's exports.

    This is faster than `read_log_tree` because only the selected fields are parsed. There is no
    validation: a malformed line yields an all-null record, and an array one record per element.
    """
    roots, special_files = _discover_inputs(
        spark, resolve_input_glob(spark, path), LOG_SUFFIXES
    )
    records_df = spark.read.json(
        roots, schema=to_ddl(LOG_FIELDS), **_reader_options(LOG_SUFFIXES)
    )
    if not special_files:
        return records_df
    special_df = FileScan(spark, special_files).read("json", to_ddl(LOG_FIELDS))
    return _filter_regular_paths(records_df).union(special_df.drop("location"))
