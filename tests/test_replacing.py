"""Test shuffle behavior of backfills that overwrite partitions. Edge-case records are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logkiln.operators import curation
from logkiln.operators.curation import (
    FINGERPRINT_FIELDS,
    SINGLE_RUN_RULES,
    PER_FILE_RULES,
    Rules,
)
from logkiln.plans import backfill
from logkiln.sinks import curated
from logkiln.sources.curated import read_curated
from tests.builders import (
    HOUR,
    NOW,
    list_data_files,
    physical_plan,
    raw_logs,
    make_record,
    unique_table_name,
    values,
)


@pytest.fixture
def odd_records(spark):
    """Return raw logs with duplicates, repeated IDs, nulls and fingerprint collisions."""
    rows = [make_record(n * 600, request_id="same") for n in range(20)] * 2
    rows += [make_record(1, message=text, request_id=None) for text in (None, "", None)]
    rows += [
        make_record(2, service="a|b", endpoint="c"),
        make_record(2, service="a", endpoint="b|c"),
    ]
    rows += [make_record(3, method=method) for method in ("get", "GET")]
    rows += [make_record(4, object_key=key) for key in (None, "bucket/raw/b.json")]
    rows += [make_record(timestamp=text) for text in (None, "", "never")]
    return raw_logs(
        spark, [*rows, make_record(level="LOUD"), dict.fromkeys(make_record()), {}]
    )


def curate_in_hour_order(records, rules=SINGLE_RUN_RULES):
    partition_sizes = curated.compute_partition_sizes(
        curation.build_valid_events(records, NOW, rules), rules
    )
    return curation.curate_logs(
        records,
        NOW,
        rules,
        lambda events, rules: curated.dedup_in_hour_order(
            events, rules, partition_sizes
        ),
    )


def get_last_write_plan(spark, location: str) -> str:
    """Return the executed operator tree, without details, of the latest write under `location`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    plan = next(
        plan for plan in plans if "WriteFiles" in plan and f"file:{location}" in plan
    )
    return plan.partition("== Initial Plan ==")[0]


def test_replace_hours_shuffles_and_sorts_once(spark, tmp_path, odd_records):
    output_path = str(tmp_path / "curated")
    backfill.replace_hours(odd_records, output_path, NOW)

    operator_counts = Counter(
        re.findall(r"(\w+) \(\d+\)", get_last_write_plan(spark, output_path))
    )
    assert (operator_counts["Exchange"], operator_counts["Sort"]) == (1, 1)
    assert values(read_curated(spark, output_path)) == values(
        curation.curate_logs(odd_records, NOW)
    )
    assert set(Counter(path.parent for path in list_data_files(tmp_path)).values()) == {
        1
    }


def test_replace_hours_in_catalog_table_shuffles_and_sorts_once(
    spark, tmp_path, odd_records
):
    output_path = str(tmp_path / "curated")
    table_name = unique_table_name()
    backfill.replace_hours(odd_records, output_path, NOW, table_name)

    operator_counts = Counter(
        re.findall(r"(\w+) \(\d+\)", get_last_write_plan(spark, output_path))
    )
    assert (operator_counts["Exchange"], operator_counts["Sort"]) == (1, 1)
    expected = curation.curate_logs(odd_records, NOW)
    assert values(spark.table(table_name).select(*expected.columns)) == values(expected)


@pytest.mark.parametrize(
    "rules",
    [
        SINGLE_RUN_RULES,
        PER_FILE_RULES,
        Rules(fingerprint=(*FINGERPRINT_FIELDS, "request_id")),
    ],
)
def test_hash_is_computed_after_shuffle_without_changing_results(odd_records, rules):
    events = curate_in_hour_order(odd_records, rules)
    after_shuffle, _, before_shuffle = physical_plan(events).partition("- Exchange")
    assert (
        "sha2" in after_shuffle
        and "sha2" not in before_shuffle
        and "- Exchange" not in before_shuffle
    )
    assert values(events) == values(curation.curate_logs(odd_records, NOW, rules))


def test_skewed_timestamp_is_split_across_tasks_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(curated, "ROWS_PER_FILE", 100)
    skewed_rows = [make_record(0, message=f"order {n}") for n in range(500)]
    events = curate_in_hour_order(
        raw_logs(spark, skewed_rows + [make_record(n * HOUR) for n in range(1, 51)])
    )

    rows_per_task = Counter(values(events.select(F.spark_partition_id())))
    assert (
        len(rows_per_task) == 6
        and max(rows_per_task.values()) < 1.5 * 100
        and rows_per_task.total() == 550
    )


def test_heavily_duplicated_rows_are_partially_deduplicated_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(curated, "ROWS_PER_SLOT", 50)
    duplicates = [
        make_record(0, request_id="same", latency_ms=n % 7) for n in range(300)
    ]
    records = raw_logs(
        spark, duplicates + [make_record(n * 300) for n in range(50)] * 2
    )
    events = curate_in_hour_order(records)

    assert "Partial" in physical_plan(events).rpartition("Exchange hashpartitioning")[2]
    assert values(events) == values(curation.curate_logs(records, NOW))
