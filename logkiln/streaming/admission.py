"""Admit files for processing from a stream of file notifications."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.operators import intake
from logkiln.operators.bloom import absent_from
from logkiln.plans import admission
from logkiln.storage.scratch import cached
from logkiln.streaming.batches import Progress, each_batch_once


def stream_admissions(
    notifications: DataFrame,
    ledger: admission.Ledger,
    output_prefix: str,
    manifest_root: str,
    progress: Progress,
) -> StreamingQuery:
    """Add a run to the manifest for each file's first notification and claim it for seven days.

    Each micro-batch runs one intake pass against the ledger shared with the batch jobs. Expiry uses
    event time: a claim expires once a batch's earliest notification is at or after its TTL.
    """

    def admit_batch(batch_df: DataFrame, metadata: Mapping) -> None:
        with cached(intake.get_first_notifications(batch_df)) as first_notifications:
            min_arrival_seconds = first_notifications.agg(
                F.min(F.unix_seconds("arrived_at"))
            ).first()[0]
            if min_arrival_seconds is None:
                ledger.annotate(metadata)
                return
            batch_start = datetime.fromtimestamp(min_arrival_seconds, UTC)
            active_claims = intake.expire_claims(ledger.read(), batch_start)
            admitted_df = absent_from(first_notifications, active_claims, "object_key")
            manifest_df = intake.build_run_manifest(
                admitted_df, output_prefix, F.col("arrived_at")
            )
            manifest_path = admission.next_manifest_path(ledger, manifest_root)
            admission.record_admissions(
                manifest_df, batch_start, ledger, manifest_path, metadata
            )

    return each_batch_once(
        intake.extract_file_notifications(notifications), ledger, admit_batch, progress
    )


def count_admissions_per_file(manifest: DataFrame) -> DataFrame:
    """Return the first admission time and the admission count for each file."""
    return manifest.groupBy("object_key", "input_path").agg(
        F.min("admitted_at").alias("first_admitted_at"),
        F.count("*").alias("admissions"),
    )
