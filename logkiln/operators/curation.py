"""Curate raw log records into events: parse timestamps, validate, add lineage and deduplicate."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import fields, times
from logkiln.functions.keys import object_uri
from logkiln.functions.times import TimestampLike
from logkiln.operators.skew import top_n_per_key
from logkiln.schemas import EVENT_COLUMNS, LOG_FIELDS, Columns

# Allowed levels and status range. Null is also valid for both.
VALID_LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")
MIN_STATUS = 100
MAX_STATUS = 599

# These fields, in this order, are hashed with the event time to identify an event.
FINGERPRINT_FIELDS = ("service", "endpoint", "method", "status", "message")

# Deduplication keys. The hash comes first because Spark sorts fastest on a high-cardinality key.
GLOBAL_DEDUP_KEYS = ("event_hash",)
PER_FILE_DEDUP_KEYS = ("event_hash", "source_file")

# Tie-breakers for deduplication: the record that sorts first is kept. The choice is arbitrary but
# must be deterministic, so a retried task writes the same rows as the failed attempt. The
# fingerprint fields are included because nulls and empty strings produce the same hash.
DEDUP_ORDER = (
    *(
        "request_id",
        "source_file",
        "level",
        "latency_ms",
        "user_id",
        "ip",
        "user_agent",
    ),
    *FINGERPRINT_FIELDS,
)


@dataclass(frozen=True)
class Rules:
    """Configuration for a curation run.

    `keys` holds the deduplication keys. If `iso_times` is false, the only supported date-time
    string format is `yyyy-MM-dd HH:mm:ss`.
    """

    keys: Sequence[str] = GLOBAL_DEDUP_KEYS
    iso_times: bool = True
    fingerprint: Sequence[str] = FINGERPRINT_FIELDS


SINGLE_RUN_RULES = Rules()
PER_FILE_RULES = Rules(keys=PER_FILE_DEDUP_KEYS)


def parse_event_time(records: DataFrame, iso: bool = True) -> DataFrame:
    """Parse `timestamp` into `event_time` at second precision, or null if it is unparseable."""
    return (
        records.withColumn(
            "_second", times.parse_epoch_seconds(F.col("timestamp"), iso)
        )
        .withColumn("event_time", times.epoch_seconds_to_timestamp(F.col("_second")))
        .drop("_second")
    )


def fill_event_time(records: DataFrame, fallback: TimestampLike) -> DataFrame:
    """Fill null `event_time` values with `fallback` and flag those rows in `used_fallback`."""
    truncated_fallback = times.period_start(times.as_timestamp_column(fallback), 1)
    return records.withColumns(
        {
            "event_time": F.coalesce("event_time", truncated_fallback),
            "used_fallback": F.col("event_time").isNull(),
        }
    )


def add_time_partitions(records: DataFrame) -> DataFrame:
    """Add the UTC `date` and two-digit `hour` partition columns, derived from `event_time`."""
    return records.withColumns(
        {
            "date": times.utc_date("event_time"),
            "hour": times.hour_partition_value("event_time"),
        }
    )


def normalize_fields(records: DataFrame) -> DataFrame:
    """Uppercase `level` and `method` without trimming them, and cast `status` to an integer."""
    return records.withColumns(
        {
            "level": F.upper("level"),
            "method": F.upper("method"),
            "status": F.col("status").try_cast("int"),
        }
    )


def level_is_valid(allowed: Sequence[str] = VALID_LEVELS) -> Column:
    """Return a predicate that is true if the normalized level is allowed or null."""
    return F.coalesce(F.col("level").isin(*allowed), F.lit(True))


def status_is_valid(
    min_status: int = MIN_STATUS, max_status: int = MAX_STATUS
) -> Column:
    """Return a predicate that is true if the status is in range or null."""
    return F.col("status").between(min_status, max_status) | F.col("status").isNull()


def filter_level(
    records: DataFrame, allowed: Sequence[str] = VALID_LEVELS
) -> DataFrame:
    """Keep records whose normalized level is allowed or null."""
    return records.filter(level_is_valid(allowed))


def filter_status(
    records: DataFrame, min_status: int = MIN_STATUS, max_status: int = MAX_STATUS
) -> DataFrame:
    """Keep records whose status is in range or null."""
    return records.filter(status_is_valid(min_status, max_status))


def add_lineage(records: DataFrame, ingested_at: TimestampLike) -> DataFrame:
    """Add `ingestion_time_utc`, and derive a missing `source_file` from `object_key` if present."""
    if "source_file" not in records.columns and "object_key" in records.columns:
        records = records.withColumn("source_file", object_uri("object_key"))
    return records.withColumn(
        "ingestion_time_utc", times.as_timestamp_column(ingested_at)
    )


def add_event_hash(
    records: DataFrame, columns: Sequence[str] = FINGERPRINT_FIELDS
) -> DataFrame:
    """Add `event_hash`, the SHA-256 of `columns` and the event time joined by `|`.

    Nulls are treated as empty strings. The default fingerprint is coarse: matching requests from
    different callers in the same second count as one event. Add `request_id` to `columns` to
    distinguish them.
    """
    parts = F.array(
        *(F.col(name).cast("string") for name in columns),
        times.format_utc("event_time")
    )
    return records.withColumn("event_hash", F.sha2(F.array_join(parts, "|", ""), 256))


def event_partition_hash(columns: Sequence[str] = FINGERPRINT_FIELDS) -> Column:
    """Return a cheap hash that co-locates rows with the same `event_hash` without computing it."""
    parts = F.array(*(F.col(name).cast("string") for name in columns))
    return F.xxhash64(F.array_join(parts, "|", ""), "event_time")


def cast_or_add_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Cast `columns` to their types, adding missing ones as nulls. Other columns are unchanged."""
    current_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (F.col(name) if name in current_types else F.lit(None)).try_cast(
                dtype
            )
            for name, dtype in columns.items()
            if current_types.get(name) != dtype
        }
    )


def conform_columns(df: DataFrame) -> DataFrame:
    """Cast and select columns to match the curated schema, filling missing ones with nulls."""
    return cast_or_add_columns(df, EVENT_COLUMNS).select(*EVENT_COLUMNS)


def dedup_events(
    events: DataFrame, keys: Sequence[str] = GLOBAL_DEDUP_KEYS
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `DEDUP_ORDER`."""
    order = [F.asc_nulls_last(name) for name in DEDUP_ORDER if name not in keys]
    return top_n_per_key(events, keys, order).drop("place")


def classify_outcome(records: DataFrame) -> DataFrame:
    """Add each record's `outcome`: server_error, client_error, latency_warning or success."""
    return records.withColumn(
        "outcome", fields.outcome(F.upper("level"), F.col("status"))
    )


def timed(records: DataFrame, as_of: TimestampLike, iso: bool = True) -> DataFrame:
    """Add `event_time`, `used_fallback`, `date` and `hour`, using `as_of` for unparseable times."""
    return add_time_partitions(fill_event_time(parse_event_time(records, iso), as_of))


def build_valid_events(
    records: DataFrame,
    as_of: TimestampLike,
    rules: Rules = SINGLE_RUN_RULES,
    fallback: TimestampLike | None = None,
) -> DataFrame:
    """Return valid records with time, lineage and hash columns added. Duplicates are retained.

    `as_of` is the run timestamp, captured once per run. It is the ingestion time of every row and,
    unless `fallback` is given, the event time of rows with an unparseable timestamp.
    """
    return (
        build_events_with_validity(records, as_of, rules, fallback)
        .filter("is_valid")
        .drop("is_valid")
    )


def build_events_with_validity(
    records: DataFrame,
    as_of: TimestampLike,
    rules: Rules = SINGLE_RUN_RULES,
    fallback: TimestampLike | None = None,
) -> DataFrame:
    """Like `build_valid_events`, but keep all records and add an `is_valid` flag."""
    return (
        cast_or_add_columns(records, LOG_FIELDS)
        .transform(normalize_fields)
        .withColumn("is_valid", status_is_valid() & level_is_valid())
        .transform(timed, as_of if fallback is None else fallback, rules.iso_times)
        .transform(add_lineage, as_of)
        .transform(add_event_hash, rules.fingerprint)
    )


def curate_logs(
    records: DataFrame,
    as_of: TimestampLike,
    rules: Rules = SINGLE_RUN_RULES,
    dedup: Callable[[DataFrame, Rules], DataFrame] | None = None,
) -> DataFrame:
    """Transform raw records into curated table rows with a single shuffle.

    A writer can pass a custom `dedup` that keeps the same rows but partitions them for the write.
    """
    events = conform_columns(build_valid_events(records, as_of, rules))
    return dedup(events, rules) if dedup else dedup_events(events, rules.keys)


def get_first_loaded_events(events: DataFrame) -> DataFrame:
    """Return the earliest ingested row of each curated event, with its row count in `copies`."""
    order_cols = ["ingestion_time_utc", "source_file"]
    other_cols = [
        name for name in EVENT_COLUMNS if name not in (*order_cols, "event_hash")
    ]
    return (
        events.groupBy("event_hash")
        .agg(
            F.min(F.struct(*order_cols, *other_cols)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("event_hash", "first.*", "copies")
        .select(*EVENT_COLUMNS, "copies")
    )
