import gzip
import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logkiln.operators.curation import (
    GLOBAL_DEDUP_KEYS,
    PER_FILE_DEDUP_KEYS,
    dedup_events,
)
from logkiln.schemas import LOG_FIELDS
from logkiln.sinks import curated, exports
from logkiln.sinks.alerts import AlertLog
from logkiln.sources.curated import read_curated
from logkiln.sources.log_files import read_log_tree, read_logs
from tests.builders import (
    DAY,
    HOUR,
    NOW,
    at,
    list_data_files,
    event,
    events,
    make_df,
    physical_plan,
    raw_logs,
    make_record,
    values,
)


def line_counts(directory, pattern="*.json.gz") -> list[int]:
    opener = gzip.open if pattern.endswith("gz") else open
    counts = []
    for path in list_data_files(directory, pattern):
        with opener(path, "rb") as file:
            counts.append(len(file.readlines()))
    return sorted(counts)


def test_appends_snappy_parquet_partitioned_by_date_and_hour(spark, tmp_path):
    df = events(spark, [event(7 * HOUR), event(7 * HOUR + 1), event(DAY)]).repartition(
        3
    )
    assert curated.write_curated(df, f"{tmp_path}//") == 3

    data_files = list_data_files(tmp_path)
    partition_dirs = sorted(
        str(path.parent.relative_to(tmp_path)) for path in data_files
    )
    assert partition_dirs == ["date=2025-03-08/hour=07", "date=2025-03-09/hour=00"]
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression for path in data_files
    }
    assert codecs == {"SNAPPY"}
    assert values(read_curated(spark, str(tmp_path))) == values(df)


def test_overwrite_replaces_only_partitions_present_in_input(spark, tmp_path):
    curated.write_curated(
        events(spark, [event(0), event(1), event(HOUR)]), str(tmp_path)
    )
    untouched_files = list_data_files(tmp_path / "date=2025-03-08/hour=01")
    curated.overwrite_partitions(events(spark, [event(2)]), str(tmp_path))

    assert values(read_curated(spark, str(tmp_path)), "event_time") == [at(2), at(HOUR)]
    assert list_data_files(tmp_path / "date=2025-03-08/hour=01") == untouched_files


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small partitions get their own tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_skewed_hour_is_split_across_bounded_number_of_tasks(spark, uncoalesced):
    df = events(spark, [event(0) for _ in range(95)] + [event(HOUR) for _ in range(9)])
    repartitioned_df = curated.size_partitions(
        df, F.xxhash64("event_hash"), rows_per_file=10
    )
    assignments = values(repartitioned_df.select("hour", F.spark_partition_id()))
    tasks_per_hour = Counter(hour for hour, _ in set(assignments))
    assert (
        len(assignments) == 104
        and 1 < tasks_per_hour["00"] <= 10
        and tasks_per_hour["01"] == 1
    )


@pytest.mark.parametrize("rows_per_file", [100, 1000])
def test_deduplicates_and_sizes_files_in_one_shuffle(
    spark, tmp_path, uncoalesced, rows_per_file
):
    distinct_rows = [event(0) for _ in range(350)] + [event(HOUR) for _ in range(9)]
    df = events(
        spark, distinct_rows + [{**row, "ip": None} for row in distinct_rows[::9]]
    )
    deduped_df = curated.dedup_into_files(
        df, GLOBAL_DEDUP_KEYS, F.xxhash64("event_hash"), df.count(), rows_per_file
    )
    assert physical_plan(deduped_df).count("Exchange hashpartitioning") == 1

    assert (
        curated.write_curated(
            deduped_df, str(tmp_path), layout=curated.PREPARTITIONED_LAYOUT
        )
        == 359
    )
    assert values(read_curated(spark, str(tmp_path))) == values(
        events(spark, distinct_rows)
    )
    files_per_hour = Counter(path.parent.name for path in list_data_files(tmp_path))
    assert files_per_hour["hour=01"] == 1 and (files_per_hour["hour=00"] > 1) == (
        rows_per_file < 350
    )


@pytest.mark.parametrize("keys", [GLOBAL_DEDUP_KEYS, PER_FILE_DEDUP_KEYS])
def test_heavily_duplicated_rows_are_partially_deduplicated_before_shuffle(spark, keys):
    base_event = event(0)
    duplicates = [
        {**base_event, "source_file": f"s3://b/{n % 3}", "latency_ms": -n}
        for n in range(300)
    ]
    df = events(spark, duplicates + [event(n * 60) for n in range(100)])
    deduped_df = curated.dedup_into_files(
        df, keys, F.xxhash64(*keys), 400, rows_per_file=25
    )

    assert (
        "Partial"
        in physical_plan(deduped_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert values(deduped_df) == values(dedup_events(df, keys))


def test_skips_write_for_empty_dataframe(spark):
    writes = []
    assert not curated.write_if_not_empty(spark.range(0), writes.append) and not writes
    assert (
        curated.write_if_not_empty(spark.range(1), writes.append) and len(writes) == 1
    )


@pytest.mark.parametrize(
    ("compress", "pattern"), [(True, "*.json.gz"), (False, "*.json")]
)
def test_export_round_trip_preserves_values(spark, tmp_path, compress, pattern):
    edge_case = make_record(
        message='a "quote",\r\na \ttab, \u2028 and 😀', level="", latency_ms=2**62
    )
    records = raw_logs(spark, [edge_case, edge_case, {}])
    exports.export_ndjson(records, str(tmp_path / "out"), compress)

    assert values(read_logs(spark, str(tmp_path / "out"))) == values(
        records, *LOG_FIELDS
    )
    assert sum(line_counts(tmp_path, pattern)) == 3


def test_export_writes_compact_json_with_explicit_nulls(spark, tmp_path):
    exports.export_ndjson(
        raw_logs(spark, [{"status": 200}]), str(tmp_path / "out"), compress=False
    )
    text = "".join(path.read_text() for path in list_data_files(tmp_path, "*.json"))
    expected_record = dict.fromkeys(LOG_FIELDS) | {"status": 200}
    assert text == json.dumps(expected_record, separators=(",", ":")) + "\n"


@pytest.mark.parametrize("files_per_task", [1, 3, 100])
def test_files_roll_over_with_at_most_one_partial_file_per_partition(
    spark, tmp_path, monkeypatch, uncoalesced, files_per_task
):
    monkeypatch.setattr(exports, "FILES_PER_TASK", files_per_task)
    duplicates = [make_record(request_id="same")] * 40
    records = raw_logs(
        spark,
        [make_record(n) for n in range(63)] + duplicates + [make_record(DAY)] * 10,
    )
    records = records.select(*LOG_FIELDS).repartition(7)
    exports.write_raw_layout(records, str(tmp_path), NOW, records_per_file=10)

    assert (
        line_counts(tmp_path / "raw/shop/year=2025/month=03/day=08") == [3] + [10] * 10
    )
    assert line_counts(tmp_path / "raw/shop/year=2025/month=03/day=09") == [10]
    assert values(read_log_tree(spark, str(tmp_path)), *LOG_FIELDS) == values(records)
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_service_names_map_to_distinct_non_hidden_directories(spark, tmp_path):
    names = ["..", "_hidden", "a/b=c", "a+b", "a b", "100%", "süd", "Shop", "shop", "*"]
    records = raw_logs(
        spark, [make_record(service=name) for name in [*names, "", None]]
    )
    exports.write_raw_layout(records, str(tmp_path), NOW)

    record_counts = values(
        exports.describe_raw_layout(spark, str(tmp_path)), "service", "records"
    )
    assert dict(record_counts) == dict.fromkeys(names, 1) | {"unknown": 2}
    assert values(read_log_tree(spark, str(tmp_path)), "service") == values(
        records, "service"
    )


def test_export_appends_uncompressed_files_to_hourly_partitions(spark, tmp_path):
    records = raw_logs(
        spark, [make_record(7 * HOUR), make_record(timestamp="unreadable")]
    )
    for _ in range(2):
        exports.write_raw_layout(
            records, str(tmp_path), NOW, by_hour=True, compress=False
        )
    for partition_dir in ("day=08/hour=07", "day=17/hour=00"):
        assert line_counts(
            tmp_path / "raw/shop/year=2025/month=03" / partition_dir, "*.json"
        ) == [1, 1]


def test_alert_log_deduplicates_alerts_with_null_fields(spark, tmp_path):
    schema = {"time": "timestamp", "detail": "string"}
    alert_log = AlertLog(spark, str(tmp_path / "alerts"), schema, "time")
    assert values(alert_log.read()) == []
    alert_log.add(make_df(spark, schema, [{"time": at(DAY)}]))
    alert_log.add(
        make_df(spark, schema, [{"time": at(DAY)}, {"time": at(0), "detail": "late"}])
    )
    assert values(alert_log.read()) == [(at(0), "late"), (at(DAY), None)]
    assert values(alert_log.read({date(2025, 3, 8).isoformat()})) == [(at(0), "late")]


def test_special_service_names_round_trip_when_appending_to_bucket(spark, tmp_path):
    services = ["東" * 40, "a/b:c+d%20 \n", "_hidden", ".."]
    records = raw_logs(spark, [make_record(service=service) for service in services])
    for _ in range(2):
        exports.write_raw_layout(records, str(tmp_path), NOW)
    summary_df = exports.describe_raw_layout(spark, str(tmp_path))
    assert values(summary_df, "service", "file_count") == [
        (name, 2) for name in sorted(services)
    ]
