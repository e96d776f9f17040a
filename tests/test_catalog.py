from datetime import date

import pytest
from pyspark.sql import functions as F

from logkiln.schemas import EVENT_COLUMNS
from logkiln.sinks import catalog
from logkiln.sinks.curated import overwrite_partitions, write_curated
from tests.builders import (
    DAY,
    HOUR,
    at,
    list_data_files,
    event,
    events,
    unique_table_name,
    values,
)

FIRST_DAY = date(2025, 3, 8)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "it's clean")


def test_register_table_ignores_non_partition_directories(spark, location):
    events_df = events(spark, [event(7 * HOUR), event(DAY)])
    table_name = unique_table_name()
    write_curated(events_df, location)
    for non_partition_dir in ("_bad_records/run", "tmp"):
        write_curated(
            events_df.withColumn("stray", F.lit(1)), f"{location}/{non_partition_dir}"
        )
    for _ in range(2):
        catalog.register_table(spark, table_name, location)

    assert dict(spark.table(table_name).dtypes) == EVENT_COLUMNS
    assert values(spark.table(table_name), *EVENT_COLUMNS) == values(events_df)
    with pytest.raises(ValueError, match="is registered over"):
        catalog.register_table(spark, table_name, f"{location}-other")


def test_sync_adds_new_partitions_and_drops_missing_ones(spark, tmp_path):
    table_dir = tmp_path / "table"
    table_name = unique_table_name()
    write_curated(events(spark, [event(0), event(HOUR)]), str(table_dir))
    catalog.register_table(spark, table_name, str(table_dir))
    (table_dir / "date=2025-03-08/hour=00").rename(tmp_path / "archived")
    write_curated(events(spark, [event(2 * HOUR)]), str(table_dir))
    files_before = list_data_files(table_dir)

    changes_df = catalog.with_row_counts(
        catalog.sync_partitions(spark, table_name), table_name
    )

    assert values(changes_df) == [
        (FIRST_DAY, "00", "dropped", 0),
        (FIRST_DAY, "01", "kept", 1),
        (FIRST_DAY, "02", "added", 1),
    ]
    assert values(catalog.sync_partitions(spark, table_name), "action") == [
        "kept",
        "kept",
    ]
    assert list_data_files(table_dir) == files_before


def test_publish_load_refreshes_previously_read_table(spark, location):
    table_name = unique_table_name()
    for expected_count, seconds in enumerate([0, 1, HOUR], 1):
        write_curated(events(spark, [event(seconds)]), location)
        catalog.publish_load(
            spark, table_name, location, {("2025-03-08", f"{seconds // HOUR:02d}")}
        )
        assert spark.table(table_name).count() == expected_count


def test_schema_evolution_adds_columns_without_rewriting_files(spark, tmp_path):
    table_name = unique_table_name()
    write_curated(events(spark, [event(0)]).drop("user_id", "ip"), str(tmp_path))
    catalog.register_table(spark, table_name, str(tmp_path))
    files_before = list_data_files(tmp_path)
    assert "ip" not in spark.table(table_name).columns

    write_curated(events(spark, [event(DAY)]), str(tmp_path))
    assert catalog.evolve_schema(spark, table_name, dates=["2025-03-08"]) == []
    assert catalog.evolve_schema(spark, table_name, dates=["1999-01-01"]) == []
    catalog.refresh_table(spark, table_name, str(tmp_path))

    assert values(spark.table(table_name), "event_time", "user_id") == [
        (at(0), None),
        (at(DAY), "ann"),
    ]
    assert files_before < list_data_files(tmp_path)
    assert catalog.evolve_schema(spark, table_name) == []


def test_schema_evolution_rejects_column_type_change(spark, location):
    events_df = events(spark, [event(0)])
    table_name = unique_table_name()
    write_curated(events_df, location)
    catalog.register_table(spark, table_name, location)
    overwrite_partitions(events_df.withColumn("status", F.lit("fine")), location)
    with pytest.raises(ValueError, match="type of status"):
        catalog.evolve_schema(spark, table_name)


def test_read_time_range_prunes_partitions(spark, tmp_path):
    in_range = [6 * HOUR + 1800, 23 * HOUR, DAY, DAY + 2 * HOUR - 1]
    out_of_range = [-1, 6 * HOUR - 1, 6 * HOUR + 1799, DAY + 2 * HOUR, 2 * DAY]
    table_name = unique_table_name()
    write_curated(events(spark, map(event, in_range + out_of_range)), str(tmp_path))
    catalog.register_table(spark, table_name, str(tmp_path))
    # Corrupt the out-of-range partitions so the read fails unless they are pruned.
    for partition_suffix in ("07/hour=23", "08/hour=05", "09/hour=02", "10/hour=00"):
        for path in list_data_files(tmp_path / f"date=2025-03-{partition_suffix}"):
            path.write_text("damaged on purpose")

    result_df = catalog.read_time_range(
        spark, table_name, at(6 * HOUR + 1800), at(DAY + 2 * HOUR)
    )
    assert values(result_df, "event_time") == [at(seconds) for seconds in in_range]
