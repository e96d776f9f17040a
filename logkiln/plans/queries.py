"""Named queries that run a batch job on a snapshot and return the job's stored output.

Snapshots are read-only. Each query writes to a new folder in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from logkiln.operators.queries import OUTPUT_PREFIX
from logkiln.plans import admission, alerting, maintenance, repair
from logkiln.schemas import LEDGER_COLUMNS
from logkiln.sources.snapshot import SNAPSHOT_TIME, read_table, read_lines_with_source
from logkiln.storage.scratch import create_scratch_folder
from logkiln.storage.versioned import VersionedTable


def _import_ledger(spark: SparkSession, data_dir: str) -> VersionedTable:
    claims = read_table(spark, data_dir, "ledger")
    return admission.open_ledger(spark, create_scratch_folder(spark, "ledger"), claims)


def _run_intake_pass(
    spark: SparkSession, data_dir: str, ledger: VersionedTable
) -> DataFrame:
    notifications = read_table(spark, data_dir, "notifications")
    manifest_root = create_scratch_folder(spark, "manifests")
    return admission.admit_files(
        notifications, ledger, OUTPUT_PREFIX, manifest_root, SNAPSHOT_TIME
    )


def admit_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one intake pass's manifest: a run for each notified log file with no active claim."""
    return _run_intake_pass(spark, data_dir, _import_ledger(spark, data_dir)).drop(
        "admitted_at"
    )


def upsert_ledger_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after one intake pass."""
    ledger = _import_ledger(spark, data_dir)
    _run_intake_pass(spark, data_dir, ledger)
    return ledger.read()


def expire_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after dropping expired claims."""
    ledger = _import_ledger(spark, data_dir)
    admission.expire_ledger(ledger, SNAPSHOT_TIME)
    return ledger.read().select(*LEDGER_COLUMNS)


def release_failed_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after releasing the claims on files whose run failed to start."""
    ledger = _import_ledger(spark, data_dir)
    admission.release_rejected_claims(ledger, read_table(spark, data_dir, "run_starts"))
    return ledger.read().select(*LEDGER_COLUMNS)


def retry_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry manifest of files that have an active claim but whose run failed."""
    return admission.write_retry_manifest(
        read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "run_starts"),
        read_table(spark, data_dir, "job_events"),
        create_scratch_folder(spark, "retries"),
        SNAPSHOT_TIME,
    )


def ops_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published feed of alarm transitions and job failures."""
    samples = read_table(spark, data_dir, "metric_samples")
    job_events = read_table(spark, data_dir, "job_events")
    return alerting.publish_alerts(
        samples, job_events, create_scratch_folder(spark, "alerts")
    )


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table deduplicated to the first-loaded row of each event."""
    events = read_table(spark, data_dir, "log_history")
    return maintenance.write_deduplicated_events(
        events, create_scratch_folder(spark, "deduplicated")
    )
