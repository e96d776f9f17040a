"""Tests for batch jobs. All corrupt lines and files are synthetic."""

import json
from datetime import date

import pytest

from logkiln.operators.salvage import salvage_records
from logkiln.plans import backfill, maintenance, repair
from logkiln.schemas import EVENT_COLUMNS, LOG_FIELDS
from logkiln.sinks.curated import write_curated
from logkiln.sources.curated import read_curated
from tests.builders import (
    DAY,
    HOUR,
    NOW,
    at,
    list_data_files,
    event,
    events,
    make_df,
    raw_logs,
    make_record,
    unique_table_name,
    values,
    write_log,
)


@pytest.fixture
def raw(tmp_path) -> str:
    write_log(
        tmp_path / "raw/a.json",
        make_record(0),
        make_record(0),
        "cut {",
        "",
        make_record(level="LOUD"),
    )
    write_log(
        tmp_path / "raw/x/b.json.gz",
        make_record(0),
        make_record(HOUR),
        make_record(timestamp="?"),
        "cut {",
    )
    return str(tmp_path / "raw")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "clean")


def read_event_times(spark, location) -> list:
    return values(read_curated(spark, location), "event_time")


def test_append_backlog_keeps_cross_file_duplicates_and_partitions_by_event_time(
    spark, tmp_path, out
):
    write_curated(events(spark, [event(0)]), out)
    files_before = list_data_files(tmp_path)
    records = [make_record(-DAY, object_key=key) for key in ("b/one", "b/one", "b/two")]

    assert backfill.append_backlog(raw_logs(spark, records), out, NOW) == 2
    assert values(read_curated(spark, out), "date") == [date(2025, 3, 7)] * 2 + [
        date(2025, 3, 8)
    ]
    assert files_before < list_data_files(tmp_path)


@pytest.mark.parametrize("search_whole_table", [False, True])
def test_merge_inserts_each_event_once(spark, out, search_whole_table):
    def merge(*offsets):
        raw_df = raw_logs(
            spark, [make_record(s, object_key=f"b/{n}") for n, s in enumerate(offsets)]
        )
        return backfill.merge_events(
            raw_df, out, NOW, search_whole_table=search_whole_table
        )

    assert [merge(0, 0, HOUR), merge(HOUR, 1), merge(0, 1, HOUR), merge()] == [
        2,
        1,
        0,
        0,
    ]
    assert read_event_times(spark, out) == [at(0), at(1), at(HOUR)]


def test_replace_hours_reports_changes_per_partition(spark, out):
    write_curated(events(spark, [event(0), event(1), event(HOUR)]), out)
    changes_df = backfill.replace_hours(
        raw_logs(spark, [make_record(5), make_record(2 * HOUR)]), out, NOW
    )
    assert values(changes_df.drop("date")) == [
        ("00", 2, 1, True),
        ("01", 1, 1, False),
        ("02", 0, 1, True),
    ]

    unchanged_df = backfill.replace_hours(
        raw_logs(spark, [make_record(level="LOUD")]), out, NOW
    )
    assert values(unchanged_df, "rows_after", "replaced") == [(1, False)] * 3


def test_deduplication_is_idempotent(spark, tmp_path):
    events_df = events(spark, [event(0)] * 3 + [event(HOUR)])
    deduped_df = maintenance.write_deduplicated_events(
        events_df, str(tmp_path / "once")
    )
    rerun_df = maintenance.write_deduplicated_events(
        deduped_df, str(tmp_path / "twice")
    )
    assert values(deduped_df, "copies") == [1, 3] and values(rerun_df, "copies") == [
        1,
        1,
    ]
    assert values(rerun_df, *EVENT_COLUMNS) == values(deduped_df, *EVENT_COLUMNS)
    with pytest.raises(FileExistsError):
        maintenance.write_deduplicated_events(events_df, str(tmp_path / "once"))


def salvage_lines(spark, lines):
    rows = ({"n": n, "line": line} for n, line in enumerate(lines))
    return salvage_records(make_df(spark, {"n": "int", "line": "string"}, rows))


def test_truncated_lines_yield_only_original_values_or_nulls(spark):
    record = make_record(message='a "b", {c} \\ ü', latency_ms=12345)
    line = json.dumps(
        {"extra": {"service": "decoy", "list": [1, {"a": "}"}]}, **record}
    )
    salvaged = values(
        salvage_lines(spark, [line[:n] for n in range(len(line))]), "n", *LOG_FIELDS
    )

    min_salvageable_length = line.index('"shop"') + len('"shop"')
    assert [row[0] for row in salvaged] == list(
        range(min_salvageable_length, len(line))
    )
    for _, *field_values in salvaged:
        assert all(
            value in (None, record[name])
            for name, value in zip(LOG_FIELDS, field_values)
        )
    assert salvaged[-1][1:] == tuple(record[name] for name in LOG_FIELDS)


def test_salvages_wrapped_and_mistyped_records(spark):
    lines = [
        json.dumps([make_record(status=201), 7, make_record(status=202)]),
        "12:00:01 app[3]: " + json.dumps(make_record(status=203)),
        json.dumps(make_record(status="204", latency_ms=2.6)),
        json.dumps(
            make_record(status=10**12, latency_ms="slow", message="x" * 100_000)
        ),
        *("plain text", "42", json.dumps(make_record(timestamp="?", status="1"))),
    ]
    assert values(salvage_lines(spark, lines), "repair", "status", "latency_ms") == [
        ("retyped", 204, 3),
        ("retyped", None, None),
        *(("unwrapped", status, 10) for status in (201, 202, 203)),
    ]


def test_salvages_deeply_nested_and_concatenated_records(spark):
    nested_array = json.loads("[" * 20 + "]" * 20)
    full_line = json.dumps(
        {**make_record(), "extra": nested_array, "ip": "last"} | {"status": "204"}
    )
    nested_first_line = json.dumps(
        {"timestamp": "1741392000", "service": "shop", "extra": nested_array, "ip": "x"}
    )
    lines = [
        full_line,
        nested_first_line,
        f"[{nested_first_line}]",
        nested_first_line[:-1],
        json.dumps(make_record()) * 2,
    ]
    assert values(salvage_lines(spark, lines), "n", "repair", "ip") == [
        (0, "retyped", "last"),
        (1, "retyped", "x"),
        (2, "unwrapped", "x"),
        (3, "cut_off", "x"),
        *[(4, "unwrapped", make_record()["ip"])] * 2,
    ]


def test_backfill_publishes_partitions_to_catalog(spark, out):
    table_name = unique_table_name()
    for hour, load_fn in enumerate(
        [backfill.append_backlog, backfill.merge_events, backfill.replace_hours]
    ):
        load_fn(raw_logs(spark, [make_record(hour * HOUR)]), out, NOW, table=table_name)
        assert spark.table(table_name).count() == hour + 1
