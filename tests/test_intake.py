"""Tests for file intake. All corrupt lines and files are synthetic."""

import gzip
import json

import pytest

from logkiln.operators import intake
from logkiln.operators.intake import CLAIM_TTL_SECONDS
from logkiln.plans import admission
from logkiln.sinks import catalog
from logkiln.storage.versioned import VersionedTable
from tests.builders import (
    DAY,
    HOUR,
    T0,
    Crash,
    at,
    crash_once,
    make_df,
    make_notification,
    make_run_start,
    values,
)

START_EPOCH_SECONDS = int(T0.timestamp())


def notifications(spark, *rows):
    return make_df(spark, "notifications", rows)


def make_claims_df(spark, **ttls):
    rows = (
        {"object_key": f"bucket/raw/{name}.json", "ttl": ttl}
        for name, ttl in ttls.items()
    )
    return make_df(spark, "ledger", rows)


def test_classifies_every_notification_record(spark, shuffled_lookups):
    notifications_df = notifications(
        spark,
        make_notification(9, "raw/a+b.json", "raw/held.json", "tmp/a.json", None),
        make_notification(1, "raw%2Fa%20b.json", "raw/a b.json", etag="other"),
        make_notification(9, "raw/a+b.json", bucket="second"),
    )
    classified_df = intake.classify_notifications(
        notifications_df, make_claims_df(spark, held=None)
    )
    assert [
        row[2]
        for row in values(classified_df, "delivery_id", "record_index", "decision")
    ] == [
        *("repeat", "claimed", "ineligible", "malformed"),
        *("admitted", "repeat", "admitted"),
    ]


@pytest.mark.parametrize(
    "folded_seconds", [2, 5000], ids=["busy file", "ordinary file"]
)
def test_replay_readmits_file_as_soon_as_claim_expires(
    spark, shuffled_lookups, monkeypatch, folded_seconds
):
    monkeypatch.setattr(intake, "FOLDED_SECONDS", folded_seconds)
    arrival_offsets = [
        0.9,
        1,
        CLAIM_TTL_SECONDS - 0.1,
        CLAIM_TTL_SECONDS,
        2 * CLAIM_TTL_SECONDS - 1,
        5 * CLAIM_TTL_SECONDS,
    ]
    notifications_df = notifications(
        spark,
        *(make_notification(seconds, "raw/a.json") for seconds in arrival_offsets),
    )
    admissions_df = intake.replay_admissions(
        intake.extract_file_notifications(notifications_df)
    )
    assert values(admissions_df, "admission_no", "admitted_at", "skipped") == [
        (1, at(0.9), 2),
        (2, at(CLAIM_TTL_SECONDS), 1),
        (3, at(5 * CLAIM_TTL_SECONDS), 0),
    ]


def test_replays_year_of_weekly_notifications_in_single_pass(spark, monkeypatch):
    monkeypatch.delattr(intake, "_replay_in_passes")
    notifications_df = notifications(
        spark,
        *(make_notification(n * CLAIM_TTL_SECONDS, "raw/a.json") for n in range(52)),
    )
    admissions_df = intake.replay_admissions(
        intake.extract_file_notifications(notifications_df)
    )
    assert values(admissions_df, "admission_no") == list(range(1, 53))


def test_admission_claims_new_files_and_is_idempotent(spark, tmp_path):
    initial_claims_df = make_claims_df(
        spark,
        held=START_EPOCH_SECONDS + 1,
        lapsed=START_EPOCH_SECONDS,
        forgotten=START_EPOCH_SECONDS - 1,
    )
    notifications_df = notifications(
        spark, make_notification(0, "raw/held.json", "raw/lapsed.json", "raw/new.json")
    )

    def admit(seconds):
        ledger = admission.open_ledger(
            spark, str(tmp_path / "ledger"), initial_claims_df
        )
        manifest_df = admission.admit_files(
            notifications_df, ledger, "out//", str(tmp_path / "runs"), at(seconds)
        )
        return values(manifest_df, "input_path", "output_prefix"), values(
            ledger.read(), "ttl"
        )

    expected_manifest = [
        (f"s3://bucket/raw/{name}.json", "out/") for name in ("lapsed", "new")
    ]
    expected_ttls = [
        START_EPOCH_SECONDS + 1,
        START_EPOCH_SECONDS + CLAIM_TTL_SECONDS,
        START_EPOCH_SECONDS + CLAIM_TTL_SECONDS,
    ]
    assert admit(0) == (expected_manifest, expected_ttls)
    assert admit(0) == ([], expected_ttls)


def test_admits_every_log_file_without_ledger(spark, tmp_path):
    notifications_df = notifications(
        spark, make_notification(0, "raw/a.json", "raw/a.json", "raw/a.csv")
    )
    for seconds in (0, 1):
        manifest_df = admission.admit_files(
            notifications_df, None, "out", str(tmp_path), at(seconds)
        )
        assert values(manifest_df, "object_key") == ["bucket/raw/a.json"]


def test_crash_before_claim_commit_does_not_duplicate_manifest_entries(
    spark, tmp_path, monkeypatch
):
    ledger = admission.open_ledger(spark, str(tmp_path / "ledger"))
    manifest_dir = str(tmp_path / "runs")
    crash_once(monkeypatch, VersionedTable, "replace_parts")
    with pytest.raises(Crash):
        admission.admit_files(
            notifications(spark, make_notification(0, "raw/a.json")),
            ledger,
            "o",
            manifest_dir,
            at(0),
        )
    notifications_df = notifications(
        spark, make_notification(0, "raw/a.json", "raw/b.json")
    )
    admission.admit_files(notifications_df, ledger, "o", manifest_dir, at(60))

    assert values(admission.read_manifest(spark, manifest_dir), "admitted_at") == [
        at(0),
        at(60),
    ]
    assert ledger.read().count() == 2


def test_releases_claim_only_when_latest_run_start_was_rejected(spark, tmp_path):
    ledger = admission.open_ledger(
        spark, str(tmp_path), make_claims_df(spark, a=1, b=1, c=1)
    )
    error_fields = {"start_error": "NoCapacity"}
    run_starts = [
        make_run_start(0, 1, "bucket/raw/a.json"),
        make_run_start(0, 2, "bucket/raw/a.json", **error_fields),
        make_run_start(0, 9, "bucket/raw/b.json", **error_fields),
        make_run_start(1, 3, "bucket/raw/b.json"),
        make_run_start(0, 4, "bucket/raw/c.json", job_name="other", **error_fields),
    ]
    admission.release_rejected_claims(ledger, make_df(spark, "run_starts", run_starts))
    assert values(ledger.read(), "object_key") == [
        "bucket/raw/b.json",
        "bucket/raw/c.json",
    ]


FILES = ("a+1.json", "b.json.gz", "empty.json")
EXPECTED_LOAD_COUNTS = {
    "a 1.json": [2, 2, 2],
    "b.json.gz": [0, 1, 1],
    "empty.json": [0, 0, 0],
}
