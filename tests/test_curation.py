import hashlib
from datetime import date

from logkiln.operators import curation, quality
from logkiln.operators.curation import FINGERPRINT_FIELDS, PER_FILE_RULES, Rules
from logkiln.schemas import EVENT_COLUMNS
from tests.builders import (
    NOW,
    T0,
    at,
    event,
    events,
    make_df,
    raw_logs,
    make_record,
    values,
)


def test_curation_adds_lineage_columns_and_event_hash(spark):
    record = make_record(
        7 * 3600 + 0.9, level="warn", method="post", message=None, endpoint="/größe"
    )
    curated_df = curation.curate_logs(raw_logs(spark, [record]), NOW)

    assert dict(curated_df.dtypes) == EVENT_COLUMNS and curated_df.columns == list(
        EVENT_COLUMNS
    )
    expected_hash = hashlib.sha256(
        "shop|/größe|POST|200||2025-03-08 07:00:00".encode()
    ).hexdigest()
    assert values(curated_df, "event_time", "date", "hour", "level", "event_hash") == [
        (at(7 * 3600), date(2025, 3, 8), "07", "WARN", expected_hash)
    ]
    assert values(curated_df, "source_file", "ingestion_time_utc") == [
        ("s3://bucket/raw/a.json", NOW)
    ]


def test_validation_rejects_only_invalid_level_or_status(spark):
    valid_cases = [
        {"level": "info"},
        {"level": None},
        {"status": 100},
        {"status": 599},
        {"status": None},
    ]
    valid_cases += [{"method": "BREW", "latency_ms": -1}]
    invalid_cases = [{"level": level} for level in ("WARNING", " INFO", "")] + [
        {"status": 99},
        {"status": 600},
    ]
    raw_df = raw_logs(
        spark,
        [
            make_record(n, **overrides)
            for n, overrides in enumerate(valid_cases + invalid_cases)
        ],
    )

    assert values(curation.build_valid_events(raw_df, NOW), "line_no") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert values(
        quality.find_rejected_records(raw_df), "line_no", "bad_level", "bad_status"
    ) == [
        *((line_no, True, False) for line_no in (7, 8, 9)),
        *((line_no, False, True) for line_no in (10, 11)),
    ]


def test_unparseable_timestamp_falls_back_to_run_time_truncated_to_seconds(spark):
    raw_df = raw_logs(spark, [make_record(timestamp="soon"), make_record(5)])
    timestamped_df = curation.timed(raw_df, at(60.75))
    assert values(timestamped_df, "event_time", "used_fallback") == [
        (at(5), False),
        (at(60), True),
    ]


def test_fingerprint_excludes_client_fields_unless_configured(spark):
    raw_df = raw_logs(
        spark,
        [
            make_record(0.1, user_id="ann"),
            make_record(0.9, user_id="bob", level="DEBUG"),
        ],
    )
    assert values(curation.curate_logs(raw_df, NOW), "user_id") == ["ann"]
    extended_rules = Rules(fingerprint=(*FINGERPRINT_FIELDS, "request_id"))
    assert values(curation.curate_logs(raw_df, NOW, extended_rules), "user_id") == [
        "ann",
        "bob",
    ]


def test_deduplicates_across_files_or_per_file(spark):
    duplicates = [make_record(object_key=key) for key in ("b/one", "b/one", "b/two")]
    raw_df = raw_logs(spark, duplicates)
    assert curation.curate_logs(raw_df, NOW).count() == 1
    per_file_df = curation.curate_logs(raw_df, NOW, PER_FILE_RULES)
    assert values(per_file_df, "source_file") == ["s3://b/one", "s3://b/two"]


def test_deduplication_is_independent_of_row_order(spark):
    duplicates = [
        make_record(request_id="same", message=None),
        make_record(request_id="same", message=""),
    ]
    for records in (duplicates, duplicates[::-1]):
        assert values(
            curation.curate_logs(raw_logs(spark, records), NOW), "message"
        ) == [""]


def test_conforms_missing_and_mistyped_fields_to_schema(spark):
    schema = {"timestamp": "bigint", "status": "string", "extra": "string"}
    raw_df = make_df(
        spark, schema, [{"timestamp": int(T0.timestamp()), "status": "204"}]
    )
    curated_df = curation.curate_logs(raw_df, NOW)
    assert dict(curated_df.dtypes) == EVENT_COLUMNS
    columns = ("event_time", "status", "user_id", "source_file")
    assert values(curated_df, *columns) == [(T0, 204, None, None)]


def test_classifies_outcome_by_level_and_status(spark):
    cases = {
        ("error", 500): "server_error",
        ("ERROR", 200): "client_error",
        ("ERROR", None): "client_error",
        ("INFO", 500): "client_error",
        ("WARN", 404): "client_error",
        ("WARN", None): "latency_warning",
        ("ERROR ", 200): "success",
        (None, None): "success",
    }
    raw_df = raw_logs(
        spark, [make_record(level=level, status=status) for level, status in cases]
    )
    classified = values(curation.classify_outcome(raw_df), "level", "status", "outcome")
    assert {(level, status): outcome for level, status, outcome in classified} == cases


def test_audit_counts_reconcile_with_input(spark):
    records = [
        make_record(),
        make_record(),
        make_record(1),
        make_record(level="LOUD", timestamp=None),
    ]
    audit_df = quality.compute_audit_counts(raw_logs(spark, records), NOW)
    assert audit_df.first().asDict() == {
        "rows_read": 4,
        "rows_fallback": 1,
        "rows_valid": 3,
        "rows_rejected": 1,
        "rows_duplicate": 1,
        "rows_kept": 2,
    }


def test_deduplication_keeps_earliest_ingested_event(spark):
    loads = [("s3://z", 1), ("s3://b", 1), ("s3://b", 1), ("s3://a", 2)]
    rows = [
        event(event_hash="h", source_file=file, ingestion_time_utc=at(s))
        for file, s in loads
    ]
    deduped_df = curation.get_first_loaded_events(events(spark, rows))
    assert values(deduped_df, "source_file", "copies") == [("s3://b", 4)]
