import json

import pyarrow.parquet as pq
import pytest

from logkiln import cli
from logkiln.sources.curated import read_curated
from tests.awkward_snapshot import write_snapshot
from tests.builders import (
    make_arrow_table,
    at,
    list_data_files,
    make_job_event,
    make_record,
    make_run_start,
    sample,
    unique_table_name,
    write_log,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a CLI command with keyword options and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command, **options):
        argv = [command]
        for name, value in options.items():
            argv += [f"--{name.replace('_', '-')}"] + (
                [] if value is True else [str(value)]
            )
        cli.main(argv)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_curation_reporting_and_maintenance(spark, run, tmp_path):
    bucket = tmp_path / "bucket"
    curated_dir = tmp_path / "clean"
    table_name = unique_table_name()
    run(
        "generate",
        target=bucket,
        start_date="2025-03-08",
        entries_per_day=25,
        records_per_file=2,
    )
    assert len(list_data_files(bucket, "*.json.gz")) == 15

    run_options = {"run_id": "first", "manifests": tmp_path / "runs"}
    report = json.loads(
        run("curate", input_path=bucket, output_prefix=curated_dir, **run_options)
    )
    assert "run-first" in run("run-log", manifests=tmp_path / "runs")
    assert (report["rows_read"], report["rows_fallback"], report["rows_written"]) == (
        25,
        0,
        25,
    )
    merge_output = run(
        "backfill", input_path=bucket, output_prefix=curated_dir, mode="merge"
    )
    assert json.loads(merge_output) == {"rows_written": 0}
    assert "added" in run(
        "refresh-catalog", table=table_name, output_prefix=curated_dir
    )
    assert "svc-1" in run(
        "report", table=table_name, start="2025-03-08", end="2025-03-09"
    )

    run(
        "stream-ingest",
        raw_folder=bucket / "raw",
        output_prefix=tmp_path / "live",
        checkpoint=tmp_path / "progress",
    )
    run("backfill", input_path=bucket, output_prefix=curated_dir, mode="append")
    run("compact", output_prefix=curated_dir, table=table_name)
    assert spark.table(table_name).count() == 50
    run("deduplicate", output_prefix=curated_dir, table=table_name)
    assert (
        spark.table(table_name).count()
        == read_curated(spark, str(tmp_path / "live")).count()
        == 25
    )
    run(
        "expire",
        output_prefix=curated_dir,
        target=tmp_path / "summary",
        table=table_name,
    )
    assert spark.table(table_name).count() == 0


def test_end_to_end_ingestion_retries_and_alerts(spark, run, tmp_path):
    write_log(
        tmp_path / "mirror/bucket/raw/a.json",
        make_record(0),
        make_record(1, status="200"),
    )
    s3_event = {"s3": {"bucket": {"name": "bucket"}, "object": {"key": "raw/a.json"}}}
    delivery = {
        "delivery_id": 1,
        "arrived_at": at(0),
        "body": json.dumps({"Records": [s3_event]}),
    }
    schema = {"delivery_id": "bigint", "arrived_at": "timestamp", "body": "string"}
    pq.write_table(
        make_arrow_table(schema, [delivery]), tmp_path / "deliveries.parquet"
    )
    tables = {
        "run_starts": [make_run_start(0, 1)],
        "job_events": [make_job_event(5, 1, "TIMEOUT")],
        "metric_samples": [sample(0, 1)],
    }
    write_snapshot(tmp_path, tables)
    run_starts_path, job_events_path, samples_path = (
        tmp_path / f"{name}.parquet" for name in tables
    )
    ledger_dir = tmp_path / "ledger"
    curated_dir = tmp_path / "clean"
    table_name = unique_table_name()
    intake_options = {
        "notifications": tmp_path / "deliveries.parquet",
        "ledger": ledger_dir,
        "manifests": tmp_path / "runs",
        "output_prefix": curated_dir,
    }

    run("ingest", **intake_options, table=table_name, mirror_root=tmp_path / "mirror")
    assert "retyped" in run("repair", output_prefix=curated_dir, table=table_name)
    assert spark.table(table_name).count() == 2
    assert "a.json" not in run("admit", **intake_options)
    retries_output = run(
        "list-retries",
        ledger=ledger_dir,
        run_starts=run_starts_path,
        job_events=job_events_path,
        target=tmp_path / "retry",
    )
    assert "TIMEOUT" in retries_output
    run(
        "tidy-ledger", ledger=ledger_dir, run_starts=run_starts_path, as_of="2999-01-01"
    )
    assert "a.json" in run("admit", **intake_options)
    alerts_output = run(
        "alerts",
        samples=samples_path,
        job_events=job_events_path,
        target=tmp_path / "feed",
    )
    assert "JobFailure" in alerts_output and "ALARM" in alerts_output


def test_lists_shows_and_writes_named_queries(spark, run, tmp_path, data_root):
    assert "user_sessions" in run("list-queries")
    assert "daily_users" in run(
        "query", name="active_users", data_dir=data_root / "sf0.001"
    )
    run(
        "query",
        name="field_quality_profile",
        data_dir=data_root / "sf0.001",
        target=tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 12
    with pytest.raises(SystemExit):
        run("query", name="no_such_query", data_dir=tmp_path)
