"""Tests for partition switching and file reloads during reads. Corrupt files are synthetic."""

import pytest

from logkiln.plans import backfill
from logkiln.plans.admission import open_ledger
from logkiln.sinks import catalog
from logkiln.sinks.curated import overwrite_partitions, write_curated
from logkiln.sinks.switching import list_superseded_folders, switch_partitions
from logkiln.sources.curated import read_curated
from tests.builders import (
    HOUR,
    T0,
    Crash,
    list_data_files,
    event,
    events,
    unique_table_name,
    values,
)

DATE = "2025-03-08"


def event_time_offsets(rows) -> list[int]:
    return [(event_time - T0).seconds for event_time in values(rows, "event_time")]


class Table:
    def __init__(self, spark, base_dir, rows):
        self.spark = spark
        self.folder = base_dir / "it's [clean]"
        self.name = unique_table_name()
        self.location = str(self.folder)
        backfill.append_events(rows, self.location, self.name)

    def switch(self, hours: list[str], *offsets: int) -> None:
        events_df, hours = events(self.spark, map(event, offsets)), [
            (DATE, hour) for hour in hours
        ]
        args = (self.spark, self.name, self.location, hours)
        switch_partitions(*args, lambda folder: write_curated(events_df, folder))

    def seconds(self) -> list[int]:
        return event_time_offsets(self.spark.newSession().table(self.name))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, tmp_path, events(spark, map(event, [0, 1, HOUR, 2 * HOUR, 4 * HOUR]))
    )


def test_switch_is_atomic_per_partition_and_keeps_existing_files(
    spark, table, monkeypatch
):
    old_files = list_data_files(table.folder)
    snapshots = []
    original_alter = catalog._alter
    pre_switch_df = read_curated(spark, table.location)

    def snapshot_and_alter(*args):
        snapshots.append(table.seconds())
        original_alter(*args)

    monkeypatch.setattr(catalog, "_alter", snapshot_and_alter)
    monkeypatch.setattr(catalog, "STATEMENTS_AT_ONCE", 1)
    table.switch(["00", "01", "02", "03"], 5, 6, HOUR + 5, 3 * HOUR)

    assert snapshots[:4] == [
        [0, 1, HOUR, 2 * HOUR, 4 * HOUR],
        [5, 6, HOUR, 2 * HOUR, 4 * HOUR],
        [5, 6, HOUR + 5, 2 * HOUR, 4 * HOUR],
        [5, 6, HOUR + 5, 4 * HOUR],
    ]
    assert table.seconds() == [5, 6, HOUR + 5, 3 * HOUR, 4 * HOUR]
    assert values(catalog.list_partitions(spark, table.name), "hour") == [
        "00",
        "01",
        "03",
        "04",
    ]
    assert (
        old_files < list_data_files(table.folder)
        and event_time_offsets(pre_switch_df) == snapshots[0]
    )
    assert list_superseded_folders(spark, table.location) == [
        f"file:{table.folder}/date={DATE}/hour=0{hour}" for hour in range(3)
    ]


def test_later_writes_and_reregistration_resolve_switched_and_emptied_partitions(
    spark, table
):
    table.switch(["00", "01", "02"], 5, 2 * HOUR + 5)
    table.switch(["00"], 6)
    catalog.refresh_table(spark, table.name, table.location)
    assert table.seconds() == [6, 2 * HOUR + 5, 4 * HOUR]

    overwrite_partitions(events(spark, [event(2 * HOUR + 7)]), table.location)
    late_df = events(spark, map(event, [7, HOUR + 7, 4 * HOUR + 7, 5 * HOUR]))
    backfill.append_events(late_df, table.location, table.name)
    catalog.register_table(spark, new_table_name := unique_table_name(), table.location)

    expected = [6, 7, HOUR + 7, 2 * HOUR + 7, 4 * HOUR, 4 * HOUR + 7, 5 * HOUR]
    assert (
        table.seconds() == event_time_offsets(spark.table(new_table_name)) == expected
    )
    assert event_time_offsets(read_curated(spark, table.location)) == expected


def test_failed_write_leaves_table_unchanged_with_no_orphan_files(spark, table):
    def write_then_crash(folder: str) -> None:
        write_curated(events(spark, [event(5)]), folder)
        raise Crash("write")

    state_before = table.seconds(), list_data_files(table.folder)
    with pytest.raises(Crash):
        switch_partitions(
            spark, table.name, table.location, [(DATE, "00")], write_then_crash
        )
    assert (table.seconds(), list_data_files(table.folder)) == state_before
