"""Named queries that apply the curation, intake and monitoring steps to a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.operators import alarms, curation, intake, quality, runs, synthetic
from logkiln.schemas import LEDGER_COLUMNS
from logkiln.sources.snapshot import SNAPSHOT_TIME, read_table

# Composite keys for raw log records and notification records.
RECORD_KEY = ("object_key", "line_no")
NOTIFICATION_KEY = ("delivery_id", "record_index")

OUTPUT_PREFIX = "s3://example-curated/clean"


def _read_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs")


def _read_notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.explode_notifications(read_table(spark, data_dir, "notifications"))


def _read_active_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.expire_claims(read_table(spark, data_dir, "ledger"), SNAPSHOT_TIME)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's event time, partition and whether it used the fallback time."""
    with_event_time = curation.timed(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)
    return with_event_time.select(
        *RECORD_KEY, "event_time", "date", "hour", "used_fallback"
    )


def fill_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event times with ISO parsing disabled, so many more records use the fallback time."""
    parsed = curation.parse_event_time(_read_raw_logs(spark, data_dir), iso=False)
    filled = curation.fill_event_time(parsed, SNAPSHOT_TIME)
    return filled.select(*RECORD_KEY, "timestamp", "event_time", "used_fallback")


def add_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw record's partition from its timestamp, or null if it cannot be parsed."""
    with_partitions = curation.add_time_partitions(
        curation.parse_event_time(_read_raw_logs(spark, data_dir))
    )
    return with_partitions.select(*RECORD_KEY, "date", "hour")


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's normalized level, method and status."""
    normalized = curation.normalize_fields(_read_raw_logs(spark, data_dir))
    return normalized.select(*RECORD_KEY, "level", "method", "status")


def filter_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a valid level."""
    normalized = curation.normalize_fields(_read_raw_logs(spark, data_dir))
    return curation.filter_level(normalized).select(*RECORD_KEY, "level")


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a valid status."""
    return curation.filter_status(_read_raw_logs(spark, data_dir)).select(
        *RECORD_KEY, "status"
    )


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's source file and ingestion time."""
    with_lineage = curation.add_lineage(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)
    return with_lineage.select(*RECORD_KEY, "source_file", "ingestion_time_utc")


def add_event_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event hash of each valid raw record."""
    events = curation.build_valid_events(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)
    return events.select(*RECORD_KEY, "event_hash")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw records to the curated schema, with typed nulls for curation-derived columns."""
    return curation.conform_columns(_read_raw_logs(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within each file, matching the output of one run per file."""
    return curation.curate_logs(
        _read_raw_logs(spark, data_dir), SNAPSHOT_TIME, curation.PER_FILE_RULES
    )


def curate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all raw records in a single run."""
    return curation.curate_logs(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the request outcome of each raw record."""
    return curation.classify_outcome(_read_raw_logs(spark, data_dir)).select(
        *RECORD_KEY, "outcome"
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that fail validation, flagged with the rules they violate."""
    rejected = quality.find_rejected_records(_read_raw_logs(spark, data_dir))
    return rejected.select(
        *RECORD_KEY, "level", "method", "status", "bad_level", "bad_status"
    )


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, rejected, deduplicated and kept by a single run over all raw records."""
    return quality.compute_audit_counts(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)


def audit_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, rejected, deduplicated and kept by each file's run."""
    return quality.compute_audit_counts(
        _read_raw_logs(spark, data_dir), SNAPSHOT_TIME, by=["object_key"]
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw field."""
    return quality.profile_fields(_read_raw_logs(spark, data_dir))


def timestamp_notations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the timestamp formats each service sends, including parse failure counts."""
    return quality.profile_timestamp_formats(_read_raw_logs(spark, data_dir))


def unknown_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys in raw lines that are not in the schema."""
    return quality.find_unknown_fields(read_table(spark, data_dir, "raw_lines"))


def hash_collision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where deduplication merges distinct requests."""
    return quality.find_merged_requests(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)


def misfiled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records whose event day or hour does not match its partition path."""
    return quality.count_mispartitioned_records(_read_raw_logs(spark, data_dir))


def raw_to_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests and errors per service directly from raw records."""
    return quality.compute_hourly_health(_read_raw_logs(spark, data_dir), SNAPSHOT_TIME)


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw file to the canary (10%) or stable (90%) pipeline release."""
    object_keys = read_table(spark, data_dir, "raw_objects").select("object_key")
    release_weights = {"release": {"canary": 1, "stable": 9}}
    return synthetic.add_weighted_columns(object_keys, ["object_key"], release_weights)


def assign_weighted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random level and status to each raw record."""
    weights = {
        "draw_level": synthetic.LEVEL_WEIGHTS,
        "draw_status": synthetic.STATUS_WEIGHTS,
    }
    return synthetic.add_weighted_columns(
        _read_raw_logs(spark, data_dir).select(*RECORD_KEY), RECORD_KEY, weights
    )


def synthesize_load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic traffic that matches the daily volume of the log history."""
    logs_by_date = read_table(spark, data_dir, "log_history").groupBy("date")
    return synthetic.synthesize_days(logs_by_date.agg(F.count("*").alias("entries")))


def explode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode notifications into one row per record."""
    return _read_notification_records(spark, data_dir)


def decode_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the object key of each notification record."""
    return intake.decode_object_keys(
        _read_notification_records(spark, data_dir)
    ).select(*NOTIFICATION_KEY, "key", "object_key")


def filter_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notification records that refer to a log file."""
    decoded = intake.decode_object_keys(_read_notification_records(spark, data_dir))
    return intake.filter_object_keys(decoded).select(*NOTIFICATION_KEY, "object_key")


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first notification for each log file that has no active claim."""
    file_notifications = intake.extract_file_notifications(
        read_table(spark, data_dir, "notifications")
    )
    return intake.skip_processed(
        file_notifications, _read_active_claims(spark, data_dir)
    )


def build_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of one run per log file as of its first notification, ignoring the ledger."""
    file_notifications = intake.extract_file_notifications(
        read_table(spark, data_dir, "notifications")
    )
    admitted = intake.skip_processed(file_notifications, claims=None)
    return intake.build_run_manifest(admitted, OUTPUT_PREFIX, F.col("arrived_at"))


def claim_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a claim for each notified file missing from the ledger, without expiring claims first."""
    ledger = read_table(spark, data_dir, "ledger")
    file_notifications = intake.extract_file_notifications(
        read_table(spark, data_dir, "notifications")
    )
    admitted = intake.skip_processed(file_notifications, ledger)
    return intake.claim_objects(ledger, admitted, SNAPSHOT_TIME)


def release_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ledger claims for files whose latest run started and then failed."""
    ledger, run_starts, job_events = (
        read_table(spark, data_dir, name)
        for name in ("ledger", "run_starts", "job_events")
    )
    blocked_files = runs.find_blocked_files(ledger, run_starts, job_events)
    return intake.release_claims(ledger, blocked_files).select(*LEDGER_COLUMNS)


def notification_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each notification record is admitted or skipped."""
    notifications = read_table(spark, data_dir, "notifications")
    return intake.classify_notifications(
        notifications, _read_active_claims(spark, data_dir)
    )


def replay_claim_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all notifications in order and return each time a file would have been admitted."""
    notifications = read_table(spark, data_dir, "notifications")
    return intake.replay_admissions(intake.extract_file_notifications(notifications))


def rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose content has changed since they were claimed."""
    objects = read_table(spark, data_dir, "raw_objects")
    return intake.find_modified_files(objects, _read_active_claims(spark, data_dir))


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed log files against notifications, claims and loaded data."""
    return intake.reconcile_files(
        read_table(spark, data_dir, "raw_objects"),
        read_table(spark, data_dir, "notifications"),
        _read_active_claims(spark, data_dir),
        read_table(spark, data_dir, "log_history"),
    )


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each function's error and throttle alarms for each five-minute period."""
    return alarms.evaluate_alarms(read_table(spark, data_dir, "metric_samples"))


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state transitions where an alarm fired or returned to OK."""
    return alarms.find_alarm_transitions(threshold_alarms(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm episode and its duration."""
    return alarms.build_alarm_episodes(threshold_alarms(spark, data_dir))


def filter_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure events for the curation job, including duplicate deliveries."""
    return runs.filter_failed_jobs(read_table(spark, data_dir, "job_events"))


def failures_during_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarms active at the time of each curation job failure."""
    failures = runs.get_distinct_job_failures(read_table(spark, data_dir, "job_events"))
    episodes = alarm_episodes(spark, data_dir)
    return alarms.add_active_alarms(
        failures.select("event_id", "ts", "state"), episodes
    )


def job_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start time, end time, outcome and duration of every requested run."""
    run_starts = read_table(spark, data_dir, "run_starts")
    return runs.build_run_report(run_starts, read_table(spark, data_dir, "job_events"))


def job_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per job and day."""
    return runs.compute_daily_concurrency(job_run_report(spark, data_dir))


def intake_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait, startup and run times of each day's files."""
    return runs.compute_intake_delays(
        intake.extract_file_notifications(read_table(spark, data_dir, "notifications")),
        read_table(spark, data_dir, "run_starts"),
        read_table(spark, data_dir, "job_events"),
    )
