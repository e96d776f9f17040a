import hashlib

import pytest
from pyspark.sql import functions as F

from logkiln.plans import backfill
from logkiln.plans.lookups import arrange_table, look_up, lookup_layout
from tests.builders import HOUR, event, events, unique_table_name, values

ROWS_PER_HOUR = 30_000


def request_id(number: int) -> str:
    return hashlib.md5(b"%d" % number).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> tuple[str, str]:
    """Return unclustered and clustered tables holding the same two hours of synthetic traffic."""
    sequence_col = F.explode(F.sequence(F.lit(1), F.lit(ROWS_PER_HOUR)))
    events_df = events(spark, [event(0), event(HOUR)]).withColumn(
        "number", sequence_col
    )
    request_number = F.col("number") + F.col("hour").cast("int") * (ROWS_PER_HOUR - 1)
    service = F.format_string("service-%d", request_number % 20)
    events_df = events_df.withColumns(
        {"request_id": F.md5(request_number.cast("string")), "service": service}
    )
    table_names = unique_table_name(), unique_table_name()
    for table_name in table_names:
        backfill.append_events(
            events_df, location := str(tmp_path_factory.mktemp("clean")), table_name
        )
    arrange_table(spark, table_names[1], location, layout=lookup_layout(2000, 2000))
    return table_names


@pytest.mark.parametrize(
    ("wanted", "rows", "share"),
    [
        (
            {"request_ids": [request_id(ROWS_PER_HOUR)] * 2 + [request_id(7).upper()]},
            2,
            0.07,
        ),
        ({"request_ids": [request_id(7), *map(request_id, range(-30, 0))]}, 1, 0.07),
        ({"service": "service-3"}, 3000, 0.14),
        (
            {"request_ids": [request_id(7), request_id(8)], "service": "service-7"},
            1,
            0.04,
        ),
    ],
)
def test_clustered_table_returns_same_rows_and_skips_row_groups(
    spark, tables, wanted, rows, share
):
    unclustered, clustered = (
        look_up(spark, table_name, **wanted) for table_name in tables
    )
    assert (
        values(clustered.rows) == values(unclustered.rows)
        and clustered.rows.count() == rows
    )
    assert 0 < clustered.share_scanned() <= share and unclustered.share_scanned() > 0.9


def test_lookup_requires_request_ids_or_service(spark, tables):
    assert look_up(spark, tables[1], []).rows.isEmpty()
    with pytest.raises(ValueError, match="request ids or a service"):
        look_up(spark, tables[1])


def test_reclusters_only_partitions_with_new_rows(spark, tmp_path):
    table_name = unique_table_name()
    location = str(tmp_path)
    rows = [event(0, request_id="twice")] * 2 + [
        event(HOUR, service=None, request_id=None)
    ]
    backfill.append_events(events(spark, rows), location, table_name)
    rows_before = values(spark.table(table_name))
    assert len(arrange_table(spark, table_name, location)) == 2 and not arrange_table(
        spark, table_name, location
    )
    assert values(spark.table(table_name)) == rows_before

    backfill.append_events(
        events(spark, [event(HOUR + 1, request_id="twice")]), location, table_name
    )
    assert look_up(spark, table_name, ["twice"]).rows.count() == 3
    assert arrange_table(spark, table_name, location) == {("2025-03-08", "01")}
