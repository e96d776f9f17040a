"""Select files to load from S3 notifications, using a ledger of claimed files for idempotency.

Files are identified by bucket and key only. The etag is recorded but ignored during admission, so
a file overwritten while claimed is not reloaded; `find_modified_files` detects those files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import keys, times
from logkiln.functions.times import TimestampLike
from logkiln.operators.bloom import absent_from
from logkiln.operators.skew import lookup, find_missing_rows
from logkiln.schemas import LEDGER_COLUMNS
from logkiln.storage.scratch import store

# How long a claim prevents a file from being admitted again.
CLAIM_TTL_SECONDS = 7 * times.DAY

ARRIVAL_ORDER = ("arrived_at", "delivery_id", "record_index")

# A file with notifications in more distinct seconds than this is a hot key: its history is too
# large to collect into a single row.
FOLDED_SECONDS = 5000


def explode_notifications(notifications: DataFrame) -> DataFrame:
    """Return one row per notification record, with its `bucket`, URL-encoded `key` and `etag`."""
    records = notifications.select(
        "delivery_id",
        "arrived_at",
        F.posexplode("records").alias("record_index", "record"),
    )
    return records.select(
        *ARRIVAL_ORDER,
        F.col("record.s3.bucket.name").alias("bucket"),
        F.col("record.s3.object.key").alias("key"),
        F.coalesce("record.s3.object.etag", F.lit("")).alias("etag"),
    )


def decode_object_keys(records: DataFrame) -> DataFrame:
    """URL-decode `key` and add `object_key`, which is null if the bucket or key is missing."""
    # explode() blocks predicate pushdown, so the key is decoded once rather than in every filter.
    decoded = records.withColumn(
        "key", F.explode(F.array(keys.decode_key(F.col("key"))))
    )
    return decoded.withColumn("object_key", F.concat("bucket", F.lit("/"), "key"))


def filter_object_keys(
    records: DataFrame,
    prefix: str = keys.LOG_PREFIX,
    suffixes: Sequence[str] = keys.LOG_SUFFIXES,
) -> DataFrame:
    """Keep the decoded records that refer to a log file."""
    return records.filter(_is_eligible(prefix, suffixes))


def _is_eligible(
    prefix: str = keys.LOG_PREFIX, suffixes: Sequence[str] = keys.LOG_SUFFIXES
):
    return F.col("bucket").isNotNull() & keys.is_log_key(F.col("key"), prefix, suffixes)


def extract_file_notifications(notifications: DataFrame) -> DataFrame:
    """Return `object_key`, `etag` and the arrival order columns of every log file notification."""
    records = filter_object_keys(
        decode_object_keys(explode_notifications(notifications))
    )
    return records.select("object_key", "etag", *ARRIVAL_ORDER)


def get_first_notifications(file_notifications: DataFrame) -> DataFrame:
    """Return each file's earliest notification, with its notification count in `notices`."""
    return (
        file_notifications.groupBy("object_key")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "etag")).alias("first"),
            F.count("*").alias("notices"),
        )
        .select("object_key", "first.*", "notices")
    )


def expire_claims(ledger: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the claims that are still active at `as_of`."""
    ttl = F.col("ttl")
    return ledger.filter(
        ttl.isNull() | (ttl > F.unix_seconds(times.as_timestamp_column(as_of)))
    )


def skip_processed(
    file_notifications: DataFrame, claims: DataFrame | None
) -> DataFrame:
    """Return the first notification of each unclaimed file, or of every file if `claims` is None.

    The ledger is prefiltered with a Bloom filter of the notified keys to avoid shuffling it.
    """
    earliest = get_first_notifications(file_notifications).drop("notices")
    return earliest if claims is None else absent_from(earliest, claims, "object_key")


def build_run_manifest(
    admitted: DataFrame,
    output_prefix: str,
    admitted_at: TimestampLike,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each admitted file's input path, output prefix and run ID, plus the `keep` columns."""
    admission_time = times.as_timestamp_column(admitted_at)
    return admitted.select(
        "object_key",
        "etag",
        keys.object_uri("object_key").alias("input_path"),
        F.lit(output_prefix.rstrip("/") + "/").alias("output_prefix"),
        keys.run_id("object_key", admission_time).alias("run_id"),
        admission_time.alias("admitted_at"),
        *keep,
    )


def claim_objects(
    claims: DataFrame, admitted: DataFrame, admitted_at: TimestampLike
) -> DataFrame:
    """Return the ledger with a claim appended for each admitted file, flagged by `is_new`.

    The expiry is rounded up to a whole second so that a claim lasts at least its full TTL.
    """
    start_second = times.floor_div(
        F.unix_micros(times.as_timestamp_column(admitted_at)) + (times.MICROS - 1),
        times.MICROS,
    )
    new_claims = admitted.select(
        "object_key", "etag", (start_second + CLAIM_TTL_SECONDS).alias("ttl")
    )
    existing_claims = claims.select(*LEDGER_COLUMNS, F.lit(False).alias("is_new"))
    return existing_claims.unionByName(new_claims.withColumn("is_new", F.lit(True)))


def release_claims(ledger: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Return the ledger without the claims on `failed_files`, so they can be admitted again."""
    return find_missing_rows(ledger, failed_files, ["object_key"])


def classify_notifications(notifications: DataFrame, claims: DataFrame) -> DataFrame:
    """Label each notification record with its admission decision.

    The `decision` is malformed, ineligible, claimed, repeat or admitted.
    """
    records = decode_object_keys(explode_notifications(notifications))
    file_status = (
        get_first_notifications(filter_object_keys(records))
        .select("object_key", F.struct(*ARRIVAL_ORDER).alias("first"))
        .join(
            claims.select("object_key", F.lit(True).alias("is_claimed")),
            "object_key",
            "left",
        )
    )
    decision = (
        F.when(F.col("object_key").isNull(), "malformed")
        .when(~_is_eligible(), "ineligible")
        .when(F.col("is_claimed"), "claimed")
        .when(F.struct(*ARRIVAL_ORDER) == F.col("first"), "admitted")
        .otherwise("repeat")
    )
    return lookup(records, file_status, ["object_key"]).select(
        "delivery_id", "record_index", "object_key", "etag", decision.alias("decision")
    )


def replay_admissions(
    file_notifications: DataFrame, claim_seconds: int = CLAIM_TTL_SECONDS
) -> DataFrame:
    """Replay notifications against an initially empty ledger and return every admission.

    Each admission depends on the previous one. Most files are handled together in a single pass,
    by folding over an array of each file's notifications. The few hot keys are handled
    iteratively instead, with one pass per admission.
    """
    per_second = file_notifications.groupBy(
        "object_key", F.unix_seconds("arrived_at").alias("second")
    ).agg(
        F.min(F.struct(*ARRIVAL_ORDER, "etag")).alias("first"),
        F.count("*").alias("notices"),
    )
    per_second = store(per_second, "notice-seconds").rows
    counts = per_second.groupBy("object_key").count()
    hot_keys = store(
        counts.filter(F.col("count") > FOLDED_SECONDS).select("object_key"),
        "busy-files",
    )
    admissions = _fold_admissions(
        lookup(per_second, hot_keys, ["object_key"], "left_anti"), claim_seconds
    )
    if not hot_keys.row_count:
        return admissions
    hot_key_notifications = lookup(
        file_notifications, hot_keys, ["object_key"], "left_semi"
    )
    return admissions.unionByName(
        _replay_in_passes(hot_key_notifications, claim_seconds)
    )


def _fold_admissions(seconds: DataFrame, claim_seconds: int) -> DataFrame:
    def merge_notification(acc: Column, notification: Column) -> Column:
        latest = F.try_element_at(acc, F.lit(-1))
        updated_latest = latest.withField(
            "notices", latest["notices"] + notification["notices"]
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), updated_latest)
        is_claimed = notification["second"] < latest["second"] + claim_seconds
        return F.when(is_claimed, merged).otherwise(F.array_append(acc, notification))

    timeline = F.sort_array(F.collect_list(F.struct("second", "first", "notices")))
    timelines = seconds.groupBy("object_key").agg(timeline.alias("timeline"))
    admissions = F.aggregate("timeline", F.slice("timeline", 1, 0), merge_notification)
    return timelines.select(
        "object_key", F.posexplode(admissions).alias("place", "claim")
    ).select(
        "object_key",
        (F.col("place") + 1).alias("admission_no"),
        F.col("claim.first.arrived_at").alias("admitted_at"),
        "claim.first.etag",
        (F.col("claim.second") + claim_seconds).alias("ttl"),
        (F.col("claim.notices") - 1).alias("skipped"),
    )


def _replay_in_passes(file_notifications: DataFrame, claim_seconds: int) -> DataFrame:
    """Compute admissions iteratively, one per file in each pass.

    Notifications that arrive once the new claim has expired carry over to the next pass.
    """
    pending = file_notifications
    pass_results = []
    while True:
        next_admissions = get_first_notifications(pending).select(
            "object_key",
            F.lit(len(pass_results) + 1).alias("admission_no"),
            F.col("arrived_at").alias("admitted_at"),
            "etag",
            (F.unix_seconds("arrived_at") + claim_seconds).alias("ttl"),
            "notices",
        )
        admitted = store(next_admissions, "admissions")
        with_ttl = lookup(
            pending, admitted.select("object_key", "ttl"), ["object_key"], "inner"
        )
        after_expiry = with_ttl.filter(
            F.unix_seconds("arrived_at") >= F.col("ttl")
        ).drop("ttl")
        remaining = store(after_expiry, "announcements")
        pending = remaining.rows
        pending_counts = pending.groupBy("object_key").agg(F.count("*").alias("later"))
        pass_results.append(admitted.rows.join(pending_counts, "object_key", "left"))
        if not remaining.row_count:
            break
    skipped_count = F.col("notices") - F.coalesce("later", F.lit(0)) - 1
    admissions = reduce(DataFrame.unionByName, pass_results)
    return admissions.withColumn("skipped", skipped_count).drop("notices", "later")


def find_modified_files(objects: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the listed files whose etag has changed since they were claimed."""
    claims_with_etag = claims.filter(F.col("etag") != "").withColumnRenamed(
        "etag", "claimed_etag"
    )
    return (
        objects.withColumnRenamed("etag", "current_etag")
        .join(claims_with_etag, "object_key")
        .filter(F.col("claimed_etag") != F.col("current_etag"))
        .select("object_key", "claimed_etag", "current_etag", "modified_at", "ttl")
    )


def reconcile_files(
    objects: DataFrame, notifications: DataFrame, claims: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each listed log file's `state`: loaded, empty, blocked, unannounced or waiting."""
    log_files = objects.filter(keys.is_log_key(keys.strip_bucket(F.col("object_key"))))
    records = decode_object_keys(explode_notifications(notifications))
    notification_counts = records.groupBy("object_key").agg(
        F.count("*").alias("notices")
    )
    loaded_counts = (
        events.groupBy("source_file")
        .agg(F.count("*").alias("rows_loaded"))
        .select(
            keys.object_key_from_uri(F.col("source_file")).alias("object_key"),
            "rows_loaded",
        )
    )
    joined = (
        log_files.join(notification_counts, "object_key", "left")
        .join(
            claims.select("object_key", F.lit(True).alias("claimed")),
            "object_key",
            "left",
        )
        .join(loaded_counts, "object_key", "left")
        .fillna({"notices": 0, "claimed": False, "rows_loaded": 0})
    )
    return joined.select(
        "object_key", "notices", "claimed", "rows_loaded", _file_state().alias("state")
    )


def _file_state() -> Column:
    return (
        F.when(F.col("rows_loaded") > 0, "loaded")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("claimed"), "blocked")
        .when(F.col("notices") == 0, "unannounced")
        .otherwise("waiting")
    )
