"""Test query plan properties that affect performance at scale but are not visible in results."""

import pytest

from logkiln.analytics import queries as analytics
from logkiln.operators import queries as operators
from tests.builders import physical_plan


@pytest.fixture
def snapshot(spark, data_root):
    """Yield the sample snapshot path, raising the metadata limit so plans are not truncated."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield str(data_root / "sf0.001")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_curation_partially_deduplicates_before_its_single_shuffle(spark, snapshot):
    plan = physical_plan(operators.curate_logs(spark, snapshot))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle
    assert "sha2" not in after_shuffle and plan.count("sha2") == 1
    assert "LessThanOrEqual(status,599)" in plan


def test_object_key_is_decoded_once_across_filters(spark, snapshot):
    plan = physical_plan(operators.filter_object_keys(spark, snapshot))
    assert plan.count("UrlCodec.decode") == 1


def test_alarms_push_down_metric_filter(spark, snapshot):
    plan = physical_plan(operators.alarm_episodes(spark, snapshot))
    assert "In(metric, [Errors,Throttles])" in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (analytics.status_rollup, "service:string,method:string,status:int"),
        (analytics.active_users, "date:date,user_id:string"),
        (
            analytics.user_sessions,
            "event_time:timestamp,service:string,status:int,user_id:string",
        ),
        (
            analytics.endpoint_transitions,
            "event_time:timestamp,endpoint:string,user_id:string",
        ),
        (
            analytics.rolling_error_rate,
            "event_time:timestamp,service:string,status:int",
        ),
    ],
)
def test_report_scans_once_prunes_columns_and_aggregates_before_shuffle(
    spark, snapshot, query, columns
):
    plan = physical_plan(query(spark, snapshot))
    assert plan.count("FileScan") == 1 and f"ReadSchema: struct<{columns}>" in plan
    assert "HashAggregate" in plan.rpartition("Exchange")[2]
    assert "SinglePartition" not in plan
