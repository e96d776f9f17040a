import time
from dataclasses import replace

import pytest
from logkiln.streaming.keyed import aggregate_within_partitions
from logkiln.streaming.timed_alarms import AlarmRecords
from tests.builders import (
    DAY,
    HOUR,
    at,
    physical_plan,
    sample,
    values,
)


@pytest.fixture
def records(spark, tmp_path) -> AlarmRecords:
    return AlarmRecords(spark, str(tmp_path / "alarms"))


def test_hot_key_aggregates_to_one_row_per_partition_without_shuffle(spark):
    skewed_df = spark.range(0, 6000, numPartitions=2).selectExpr(
        "'hot' AS key", "id AS total"
    )
    partial_sums_df = aggregate_within_partitions(skewed_df, {"total": "sum"})
    assert values(partial_sums_df, "total") == [
        sum(range(3000)),
        sum(range(3000, 6000)),
    ]
    assert "Exchange" not in physical_plan(partial_sums_df)
