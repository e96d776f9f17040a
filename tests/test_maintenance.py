"""Crash recovery tests that interrupt maintenance jobs midway and rerun them."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from logkiln.plans import lookups, maintenance
from logkiln.plans.admission import open_ledger
from logkiln.sinks import catalog, rewrites
from logkiln.sinks.curated import write_curated
from logkiln.sinks.switching import list_superseded_folders
from logkiln.sources.curated import read_curated
from logkiln.storage import files
from logkiln.storage.placement import Placement
from logkiln.storage.versioned import VersionedTable
from tests.builders import (
    DAY,
    HOUR,
    Crash,
    at,
    crash_once,
    list_data_files,
    event,
    events,
    make_df,
    unique_table_name,
    values,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "clean")


def create_registered_table(spark, location, *batches) -> str:
    for batch_df in batches:
        write_curated(batch_df, location)
    catalog.register_table(spark, table_name := unique_table_name(), location)
    return table_name


def inject_rename_failure(monkeypatch, fail_on_call: int) -> None:
    call_counter = iter(range(1, fail_on_call + 1))
    original_rename = files.rename

    def failing_rename(*args):
        if next(call_counter, None) == fail_on_call:
            raise Crash("rename")
        original_rename(*args)

    monkeypatch.setattr(files, "rename", failing_rename)


@pytest.mark.parametrize(
    ("by_name", "stop"), [(False, 1), (False, 3), (False, 4), (True, 1)]
)
def test_compaction_preserves_all_rows_and_columns(
    spark, tmp_path, out, monkeypatch, by_name, stop
):
    events_df = events(spark, [event(0)] * 9 + [event(HOUR), event(DAY)])
    table_name = create_registered_table(
        spark, out, events_df, events_df, events_df.withColumn("zone", F.lit("north"))
    )
    rows_before = values(spark.table(table_name))
    other_day_files = list_data_files(tmp_path / "clean/date=2025-03-09")
    options = {
        "rows_per_file": 20,
        "dates": ["2025-03-08"],
        "table": table_name if by_name else None,
    }

    inject_rename_failure(monkeypatch, stop)
    with pytest.raises(Crash):
        maintenance.compact_table(spark, out, **options)
    maintenance.compact_table(spark, out, **options)
    spark.catalog.refreshTable(table_name)

    assert values(spark.table(table_name)) == rows_before
    file_counts = values(
        maintenance.describe_files(spark.table(table_name)),
        "date",
        "hour",
        "file_count",
    )
    assert file_counts[0][2] <= 2 and file_counts[1][2] == 1
    assert list_data_files(tmp_path / "clean/date=2025-03-09") == other_day_files


def test_append_after_interrupted_rewrite_is_preserved(spark, out, monkeypatch):
    table_name = create_registered_table(
        spark, out, events(spark, [event(0), event(HOUR)] * 2)
    )
    inject_rename_failure(monkeypatch, 3)
    with pytest.raises(Crash):
        maintenance.deduplicate_table(spark, out)
    write_curated(events(spark, [event(HOUR + 1)]), out)
    catalog.refresh_table(spark, table_name, out)
    assert values(spark.table(table_name), "event_time") == [
        at(0),
        at(HOUR),
        at(HOUR + 1),
    ]


@pytest.mark.parametrize(
    ("module", "job", "by_name"),
    [
        (maintenance, maintenance.deduplicate_table, False),
        (maintenance, maintenance.deduplicate_table, True),
        (lookups, lookups.arrange_table, True),
    ],
)
def test_concurrent_append_during_rewrite_is_preserved(
    spark, out, monkeypatch, module, job, by_name
):
    table_name = create_registered_table(spark, out, events(spark, [event(0)] * 2))
    concurrent_batches = [events(spark, [event(HOUR)]), events(spark, [event(1)])]
    job_kwargs = {"location": out, "table": table_name if by_name else None}

    def write_with_concurrent_append(*args, **kwargs):
        write_curated(*args, **kwargs)
        write_curated(concurrent_batches.pop(), out)

    monkeypatch.setattr(module, "write_curated", write_with_concurrent_append)
    with pytest.raises(rewrites.ConcurrentWriteError, match="hour=00"):
        job(spark, **job_kwargs)
    spark.catalog.refreshTable(table_name)
    assert values(spark.table(table_name), "event_time") == [at(0), at(0), at(1)]

    job(spark, **job_kwargs)
    catalog.refresh_table(spark, table_name, out)
    expected_copies = 2 if module is lookups else 1
    assert values(spark.table(table_name), "event_time") == [
        *[at(0)] * expected_copies,
        at(1),
        at(HOUR),
    ]


@pytest.mark.parametrize(
    ("by_name", "step"),
    [
        (False, (VersionedTable, "replace_parts")),
        (False, (rewrites, "begin_rewrite")),
        (True, (VersionedTable, "replace_parts")),
        (True, (rewrites, "begin_withdrawal")),
        (True, (Placement, "switch")),
    ],
)
@pytest.mark.parametrize("after", [False, True])
def test_retention_aggregates_expired_rows_exactly_once(
    spark, tmp_path, out, monkeypatch, by_name, step, after
):
    table_name = create_registered_table(
        spark, out, events(spark, [event(0, status=500), event(1), event(2 * DAY)])
    )
    options = {"table": table_name} if by_name else {}

    def run_retention():
        summary = maintenance.open_summary(spark, str(tmp_path / "summary"))
        maintenance.apply_retention(out, summary, date(2025, 3, 17), **options)
        if not by_name:
            catalog.register_table(spark, table_name, out)
        report_df = maintenance.describe_retention(summary, spark.table(table_name))
        return values(report_df, "requests", "server_errors", "rows_retained")

    crash_once(monkeypatch, *step, after=after)
    with pytest.raises(Crash):
        run_retention()
    write_curated(events(spark, [event(2)]), out)
    assert run_retention() == run_retention() == [(1, 0, 1), (3, 1, 0)]
    assert catalog.list_partitions(spark, table_name).count() == 1


def test_retention_expires_catalog_partitions_without_moving_files(
    spark, tmp_path, out
):
    table_name = create_registered_table(
        spark, out, events(spark, [event(0), event(HOUR), event(2 * DAY)])
    )
    files_before = list_data_files(tmp_path / "clean")
    in_flight_df = read_curated(spark, out)
    summary = maintenance.open_summary(spark, str(tmp_path / "summary"))
    maintenance.apply_retention(out, summary, date(2025, 3, 17), table=table_name)

    assert (
        list_data_files(tmp_path / "clean") == files_before
        and in_flight_df.count() == 3
    )
    assert values(spark.table(table_name), "event_time") == [at(2 * DAY)]
    assert read_curated(spark, out).count() == 1
    assert [folder[-23:] for folder in list_superseded_folders(spark, out)] == [
        "date=2025-03-08/hour=00",
        "date=2025-03-08/hour=01",
    ]


def test_rollback_releases_claims_only_for_files_with_no_remaining_rows(
    spark, tmp_path, out, monkeypatch
):
    loads = [(0, "kept", 0), (1, "both", 0), (2, "both", DAY), (HOUR, "gone", DAY)]
    rows = [
        event(t, source_file=f"s3://{key}", ingestion_time_utc=at(load_offset))
        for t, key, load_offset in loads
    ]
    table_name = create_registered_table(spark, out, events(spark, rows))
    object_rows = [{"object_key": k} for _, k, _ in loads[1::2]]
    ledger = open_ledger(
        spark, str(tmp_path / "ledger"), make_df(spark, "ledger", object_rows)
    )
    rollback_args = (
        out,
        (at(DAY), at(2 * DAY)),
        ledger,
        make_df(spark, "raw_objects", object_rows),
    )

    crash_once(monkeypatch, catalog, "_alter", after=True)
    with pytest.raises(Crash):
        maintenance.roll_back_loads(
            *rollback_args, str(tmp_path / "report"), table_name
        )
    report_df = maintenance.roll_back_loads(
        *rollback_args, str(tmp_path / "report"), table_name
    )

    assert values(report_df) == [
        ("s3://both", 1, 1, 1, False, False),
        ("s3://gone", 1, 1, 0, True, True),
    ]
    assert values(spark.table(table_name), "event_time") == [at(0), at(1)]
    assert catalog.list_partitions(spark, table_name).count() == 1
    assert values(ledger.read(), "object_key") == ["both"]
    assert (
        maintenance.roll_back_loads(
            *rollback_args, str(tmp_path / "again"), table_name
        ).count()
        == 0
    )


@pytest.mark.parametrize("by_name", [False, True])
def test_maintenance_jobs_handle_empty_table(spark, tmp_path, out, by_name):
    table_name = create_registered_table(spark, out, events(spark, [event(0)]))
    table_arg = table_name if by_name else None
    ledger = open_ledger(spark, str(tmp_path / "ledger"))
    rollback_args = (out, (at(0), at(DAY)), ledger, make_df(spark, "raw_objects", []))
    for attempt in ("first", "second"):
        maintenance.roll_back_loads(*rollback_args, str(tmp_path / attempt), table_arg)
    maintenance.compact_table(spark, out, table=table_arg)
    maintenance.deduplicate_table(spark, out, ["2025-03-08"], table_arg)
    catalog.refresh_table(spark, table_name, out)
    assert (
        spark.table(table_name).count()
        == catalog.list_partitions(spark, table_name).count()
        == 0
    )


def test_retention_expires_switched_partition(spark, tmp_path, out):
    table_name = create_registered_table(spark, out, events(spark, [event(0)] * 2))
    maintenance.deduplicate_table(spark, out, table=table_name)
    summary = maintenance.open_summary(spark, str(tmp_path / "summary"))
    for _ in range(2):
        maintenance.apply_retention(out, summary, date(2025, 3, 17), table=table_name)
    assert (
        values(summary.read(), "requests") == [1]
        and spark.table(table_name).count() == 0
    )


def test_deduplication_and_retention_on_viewfs_mount(spark, tmp_path, mounts):
    location = mounts.link("lake", tmp_path) + "/lake/clean 100% [né]"
    # The catalog uses the shared Hadoop configuration rather than session-level settings.
    mount_conf_key = (
        f"fs.viewfs.mounttable.{mounts.root.removeprefix('viewfs://')}.link./lake"
    )
    spark._jsparkSession.sharedState().hadoopConf().set(
        mount_conf_key, tmp_path.as_uri()
    )
    table_name = create_registered_table(
        spark, location, events(spark, [event(0)] * 2 + [event(2 * DAY)] * 2)
    )
    maintenance.deduplicate_table(spark, location, table=table_name)
    summary = maintenance.open_summary(spark, str(tmp_path / "summary"))
    maintenance.apply_retention(location, summary, date(2025, 3, 17), table=table_name)
    assert (
        values(summary.read(), "requests") == [1]
        and spark.table(table_name).count() == 1
    )
