"""Jobs that update the ledger: admit files, expire claims and release failed claims.

The ledger is a `VersionedTable`, so an interrupted job leaves the previous version intact.
"""

import math
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.times import DAY, TimestampLike, as_utc, floor_div
from logkiln.operators import intake, runs
from logkiln.operators.skew import find_missing_rows
from logkiln.schemas import LEDGER_COLUMNS, MANIFEST_COLUMNS
from logkiln.storage import files
from logkiln.storage.once import read_folders
from logkiln.storage.scratch import clearing_scratch
from logkiln.storage.versioned import VersionedTable

# The stored ledger also flags the claims created by the latest intake pass.
STORED_LEDGER_COLUMNS = {**LEDGER_COLUMNS, "is_new": "boolean"}

# Ledger metadata (`note`) keys: the latest pass number and its as-of time in epoch seconds.
_PASS = "pass"
_PASS_SECOND = "pass_second"
_NO_EXPIRY = "never"


class Ledger(VersionedTable):
    """File claims, partitioned by expiry day and by the intake pass that wrote them.

    Each pass adds its own partitions and compacts earlier ones on a binary-counter schedule, so a
    claim is rewritten about log n times over n passes. Expired claims are filtered out on read,
    and their partitions are dropped without a scan once the whole day has expired.
    """

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return the claims active as of the latest pass, optionally limited to `parts`."""
        if _PASS not in self.note:
            return super().read(parts)
        requested_parts = set(self.parts if parts is None else parts)
        latest_parts = requested_parts & self._written_since(self.note[_PASS])
        claims = (
            super()
            .read(requested_parts - latest_parts)
            .withColumn("is_new", F.lit(False))
        )
        as_of = F.timestamp_seconds(F.lit(self.note[_PASS_SECOND]))
        return intake.expire_claims(claims.union(super().read(latest_parts)), as_of)

    def claim(
        self, manifest: DataFrame, as_of: datetime, note: Mapping | None = None
    ) -> None:
        """Claim each file in the manifest and drop the claims that have expired by `as_of`."""
        pass_number = self.note.get(_PASS, 0) + 1
        as_of_epoch = math.floor(as_utc(as_of).timestamp())
        new_claims = intake.claim_objects(
            self.read(()).limit(0), manifest, F.col("admitted_at")
        )
        expiry_days = {
            row[0] for row in new_claims.select(_expiry_day()).distinct().collect()
        }
        candidate_parts = self._written_since(
            pass_number - (pass_number & -pass_number) + 1
        )
        parts_to_merge = self._undivided() | {
            part for part in candidate_parts if _parse_expiry_day(part) in expiry_days
        }
        dated_parts = (
            part for part in self.parts if _parse_expiry_day(part).lstrip("-").isdigit()
        )
        expired_parts = {
            part
            for part in dated_parts
            if int(_parse_expiry_day(part)) < as_of_epoch // DAY
        }
        claims = intake.expire_claims(self.read(parts_to_merge), as_of)
        self.replace_parts(
            parts_to_merge | expired_parts,
            intake.claim_objects(claims, manifest, F.col("admitted_at")),
            _part_name(pass_number),
            {**(note or {}), _PASS: pass_number, _PASS_SECOND: as_of_epoch},
        )

    def withdraw(self, failed_files: DataFrame, note: Mapping) -> None:
        """Release the claims that the latest pass created for `failed_files`."""
        affected_parts = self._undivided() | self._written_since(self.note[_PASS])
        remaining_claims = intake.release_claims(
            self.read(affected_parts), failed_files
        )
        self.replace_parts(
            affected_parts, remaining_claims, _part_name(self.note[_PASS]), note
        )

    def _undivided(self) -> set[str]:
        """Return the parts written by a full ledger rewrite, which have no pass number."""
        return {part for part in self.parts if "_" not in part}

    def _written_since(self, pass_number: int) -> set[str]:
        numbered_parts = set(self.parts) - self._undivided()
        return {
            part
            for part in numbered_parts
            if int(part.partition("_")[2]) >= pass_number
        }


def _expiry_day() -> Column:
    return F.coalesce(floor_div(F.col("ttl"), DAY).cast("string"), F.lit(_NO_EXPIRY))


def _part_name(pass_number: int) -> Column:
    return F.concat(_expiry_day(), F.lit(f"_{pass_number}"))


def _parse_expiry_day(part: str) -> str:
    return part.partition("_")[0]


def open_ledger(
    spark: SparkSession, location: str, initial_claims: DataFrame | None = None
) -> Ledger:
    """Open the ledger at `location`. A new ledger is seeded with `initial_claims`, if given."""
    initial_df = (
        None
        if initial_claims is None
        else initial_claims.withColumn("is_new", F.lit(False))
    )
    return Ledger(spark, location, STORED_LEDGER_COLUMNS, initial_df)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the runs from one pass's manifest, or from all manifests under `folder`."""
    return read_folders(spark, folder, MANIFEST_COLUMNS)


def next_manifest_path(ledger: Ledger, manifest_root: str) -> str:
    """Return the manifest path for the pass that will commit the next ledger version."""
    return files.join(manifest_root, f"pass-{ledger.version + 1:010d}")


def record_admissions(
    runs_to_start: DataFrame,
    as_of: datetime,
    ledger: Ledger,
    folder: str,
    note: Mapping | None = None,
) -> DataFrame:
    """Write a pass's manifest, then claim its files and drop the claims expired by `as_of`.

    If the job fails between the two steps, a retry completes the same manifest and keeps the run
    ids already assigned. No file is therefore claimed without being listed, or listed twice.
    """
    manifest = _complete_manifest(runs_to_start, folder)
    ledger.claim(manifest, as_of, note)
    return manifest


def _complete_manifest(runs_to_start: DataFrame, folder: str) -> DataFrame:
    spark = runs_to_start.sparkSession
    if files.exists(spark, folder):
        runs_to_start = find_missing_rows(
            runs_to_start, read_manifest(spark, folder), ["object_key"]
        )
    runs_to_start.write.parquet(folder, mode="append")
    return read_manifest(spark, folder)


def admit_files(
    notifications: DataFrame,
    ledger: Ledger | None,
    output_prefix: str,
    manifest_root: str,
    as_of: datetime,
    note: Mapping | None = None,
    pending_files: DataFrame | None = None,
) -> DataFrame:
    """Run one intake pass: list a run for each new log file, claim it and drop expired claims.

    Returns the written manifest. Without a ledger, every log file with a notification is admitted.
    Each `object_key` and `etag` in `pending_files` is treated as an earlier notification.
    """
    notified_files = intake.extract_file_notifications(notifications)
    if pending_files is not None:
        notified_files = notified_files.unionByName(
            pending_files, allowMissingColumns=True
        )
    claims = None if ledger is None else intake.expire_claims(ledger.read(), as_of)
    with clearing_scratch():
        admitted_files = intake.skip_processed(notified_files, claims)
        runs_to_start = intake.build_run_manifest(admitted_files, output_prefix, as_of)
        if ledger is None:
            folder = files.join(manifest_root, f"at-{as_utc(as_of):%Y%m%dT%H%M%S%f}")
            return _complete_manifest(runs_to_start, folder)
        folder = next_manifest_path(ledger, manifest_root)
        return record_admissions(runs_to_start, as_of, ledger, folder, note)


def expire_ledger(ledger: Ledger, as_of: TimestampLike) -> None:
    """Drop expired claims so that their files can be admitted again."""
    ledger.replace(intake.expire_claims(ledger.read(), as_of))


def release_rejected_claims(
    ledger: Ledger, run_starts: DataFrame, job_name: str = runs.CURATION_JOB
) -> None:
    """Release the claims on files whose run failed to start."""
    ledger.replace(runs.release_failed_starts(ledger.read(), run_starts, job_name))


def write_retry_manifest(
    ledger: DataFrame,
    run_starts: DataFrame,
    job_events: DataFrame,
    folder: str,
    as_of: TimestampLike,
) -> DataFrame:
    """Write to a new folder a manifest of the still-claimed files whose latest run failed."""
    claims = intake.expire_claims(ledger, as_of)
    blocked_files = runs.find_blocked_files(claims, run_starts, job_events)
    blocked_files.write.parquet(folder)
    return ledger.sparkSession.read.schema(blocked_files.schema).parquet(
        files.literal_glob(folder)
    )
