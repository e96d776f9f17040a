from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logkiln.plans import backfill, maintenance
from logkiln.sinks import catalog
from logkiln.sinks.curated import write_curated
from logkiln.widening import LossyTypeChange, merge_columns
from tests.builders import (
    DAY,
    HOUR,
    list_data_files,
    event,
    events,
    unique_table_name,
    values,
)


def make_generation_df(spark, seconds: int, **columns: str):
    events_df = events(spark, [event(seconds)])
    return events_df.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in columns.items()}
    )


@pytest.mark.parametrize(
    ("one", "other", "wider"),
    [
        ("smallint", "bigint", "bigint"),
        ("int", "float", "double"),
        ("decimal(5,2)", "decimal(4,3)", "decimal(6,3)"),
        ("bigint", "decimal(3,1)", "decimal(21,1)"),
        (
            "map<string,array<int>>",
            "map<string,array<bigint>>",
            "map<string,array<bigint>>",
        ),
        ("bigint", "double", None),
        ("int", "string", None),
        ("date", "timestamp", None),
        ("decimal(38,0)", "decimal(2,1)", None),
        ("array<int>", "int", None),
    ],
)
def test_merge_columns_allows_only_lossless_widening(spark, one, other, wider):
    for existing_type, incoming_type in ((one, other), (other, one)):
        if wider:
            assert merge_columns({"size": existing_type}, {"SIZE": incoming_type}) == {
                "size": wider
            }
        else:
            with pytest.raises(LossyTypeChange, match="type of size"):
                merge_columns({"size": existing_type}, {"SIZE": incoming_type})


def test_all_schema_versions_are_read_with_widened_types_without_rewrite(
    spark, tmp_path
):
    table_name = unique_table_name()
    location = str(tmp_path)
    narrow_exprs = {"status": "1", "load": "0.5F", "price": "1.5"}
    narrow_exprs["detail"] = "named_struct('a', array(1))"
    wide_exprs = {"status": "5000000000", "load": "0.1D", "price": "100.25"}
    wide_exprs["detail"] = "named_struct('a', array(5000000000), 'b', true)"
    backfill.append_events(
        make_generation_df(spark, 0, **narrow_exprs), location, table_name
    )
    spark.sql(f"ALTER TABLE {table_name} ALTER COLUMN status COMMENT 'as sent'")
    old_files = list_data_files(tmp_path)

    backfill.append_events(
        make_generation_df(spark, 1, **wide_exprs), location, table_name
    )
    backfill.append_events(
        make_generation_df(spark, HOUR, **narrow_exprs), location, table_name
    )

    narrow_row = (1, 0.5, Decimal("1.5"), ([1], None))
    expected = [
        narrow_row,
        (5000000000, 0.1, Decimal("100.25"), ([5000000000], True)),
        narrow_row,
    ]
    assert (
        spark.table(table_name).orderBy("event_time").select(*wide_exprs).collect()
        == expected
    )
    assert (
        old_files < list_data_files(tmp_path)
        and catalog.evolve_schema(spark, table_name) == []
    )
    assert spark.table(table_name).schema["status"].metadata["comment"] == "as sent"
    maintenance.compact_table(spark, location, table=table_name)
    assert (
        spark.table(table_name).orderBy("event_time").select(*wide_exprs).collect()
        == expected
    )


def test_lossy_type_change_leaves_files_and_catalog_unchanged(spark, tmp_path):
    table_name = unique_table_name()
    location = str(tmp_path)
    backfill.append_events(make_generation_df(spark, 0), location, table_name)
    state_before = spark.table(table_name).schema, list_data_files(tmp_path)
    lossy_df = make_generation_df(
        spark, DAY, status="5000000000", zone="'north'", latency_ms="0.5D"
    )

    with pytest.raises(LossyTypeChange, match="latency_ms"):
        backfill.append_events(lossy_df, location, table_name)
    assert (spark.table(table_name).schema, list_data_files(tmp_path)) == state_before
    write_curated(lossy_df, location)
    with pytest.raises(LossyTypeChange, match="latency_ms"):
        catalog.refresh_table(spark, table_name, location)
    assert (
        spark.table(table_name).schema == state_before[0]
        and spark.table(table_name).count() == 1
    )
