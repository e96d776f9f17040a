"""Data quality reports on raw input: what curation silently rejects, deduplicates or ignores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.functions.fields import is_client_error, is_server_error, null_if_empty
from logkiln.functions.times import TimestampLike
from logkiln.operators import curation
from logkiln.schemas import LOG_FIELDS

_PARTITION_PATH_PATTERN = (
    r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/(?:hour=([0-9]{2})/)?"
)


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return normalized records that fail validation, with `bad_level` and `bad_status` flags."""
    flagged = curation.normalize_fields(records).withColumns(
        {
            "bad_level": ~curation.level_is_valid(),
            "bad_status": ~curation.status_is_valid(),
        }
    )
    return flagged.filter(F.col("bad_level") | F.col("bad_status"))


def compute_audit_counts(
    records: DataFrame, as_of: TimestampLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute audit row counts for a single run, or per run when grouped by the `by` columns.

    `rows_read` always equals `rows_rejected` + `rows_duplicate` + `rows_kept`.
    """
    hashed = curation.add_event_hash(
        curation.timed(curation.normalize_fields(records), as_of)
    )
    is_valid = curation.level_is_valid() & curation.status_is_valid()
    counts = hashed.groupBy(*by).agg(
        F.count("*").alias("rows_read"),
        F.count_if("used_fallback").alias("rows_fallback"),
        F.count_if(is_valid).alias("rows_valid"),
        F.count_distinct(F.when(is_valid, F.col("event_hash"))).alias("rows_kept"),
    )
    return counts.select(
        *by,
        "rows_read",
        "rows_fallback",
        "rows_valid",
        (F.col("rows_read") - F.col("rows_valid")).alias("rows_rejected"),
        (F.col("rows_valid") - F.col("rows_kept")).alias("rows_duplicate"),
        "rows_kept",
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of each log field, using exact distinct counts."""
    string_fields = records.select(*(F.col(name).cast("string") for name in LOG_FIELDS))
    values = string_fields.unpivot([], list(LOG_FIELDS), "field_name", "value")
    histogram = values.groupBy("field_name", "value").agg(F.count("*").alias("rows"))
    # Add a zero-count row per field so that empty input still produces a profile.
    zero_counts = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(LOG_FIELDS))).alias("field_name"), F.lit(0).alias("rows")
    )
    value, row_count = F.col("value"), F.col("rows")
    return (
        histogram.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def profile_timestamp_formats(records: DataFrame) -> DataFrame:
    """Count total and unparseable (`unreadable`) timestamps per service and format (`shape`).

    `shape` is the timestamp with every digit replaced by 9. Use it to identify which producer to
    fix when records get the fallback event time.
    """
    format_mask = F.translate("timestamp", "012345678", "9" * 9).alias("shape")
    return (
        curation.parse_event_time(records)
        .groupBy("service", format_mask)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("event_time").isNull()).alias("unreadable"),
        )
    )


def find_unknown_fields(lines: DataFrame) -> DataFrame:
    """Detect schema drift: top-level JSON keys that producers send but the fixed schema drops.

    `case_variant` flags keys that match a log field when lowercased.
    """
    unknown_keys = F.array_except(F.json_object_keys("line"), F.lit(list(LOG_FIELDS)))
    return (
        lines.select("object_key", F.explode(unknown_keys).alias("field_name"))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("object_key").alias("file_count"),
        )
        .withColumn("case_variant", F.lower("field_name").isin(*LOG_FIELDS))
    )


def find_merged_requests(records: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Find event hashes shared by multiple request IDs, of which deduplication keeps only one."""
    return (
        curation.build_valid_events(records, as_of)
        .groupBy("event_hash", "event_time")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(null_if_empty("request_id")).alias("requests"),
            F.count_if("used_fallback").alias("fallback_records"),
        )
        .filter(F.col("requests") >= 2)
    )


def count_mispartitioned_records(records: DataFrame) -> DataFrame:
    """Count each file's records whose event day or hour does not match its partition path."""
    hourly_counts = (
        curation.parse_event_time(records)
        .groupBy(
            "object_key",
            times.period_start("event_time", times.HOUR).alias("hour_start"),
        )
        .agg(F.count("*").alias("rows"))
    )
    year, month, day, hour = (
        F.regexp_extract("object_key", _PARTITION_PATH_PATTERN, n) for n in (1, 2, 3, 4)
    )
    day_mismatch = times.utc_date("hour_start").cast("string") != F.concat_ws(
        "-", year, month, day
    )
    hour_mismatch = day_mismatch | (times.hour_partition_value("hour_start") != hour)

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return hourly_counts.groupBy("object_key").agg(
        F.sum("rows").alias("records"),
        count_rows_where(F.col("hour_start").isNotNull()).alias("dated"),
        F.when(day != "", count_rows_where(day_mismatch)).alias("other_day"),
        F.when(hour != "", count_rows_where(hour_mismatch)).alias("other_hour"),
    )


def compute_hourly_health(records: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Count deduplicated requests and errors per hour and service directly from raw records.

    A null service is reported as an empty string because the event hash does not distinguish them.
    """
    events = (
        curation.build_valid_events(records, as_of)
        .select(
            "date",
            "hour",
            F.unhex("event_hash").alias("event"),
            F.struct(F.coalesce("service", F.lit("")).alias("service"), "status").alias(
                "call"
            ),
        )
        .groupBy("event", "date", "hour")
        .agg(F.min("call").alias("call"))
        .select("date", "hour", "call.*")
    )
    return events.groupBy("date", "hour", "service").agg(
        F.count("*").alias("requests"),
        F.count_if(is_client_error()).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
    )
