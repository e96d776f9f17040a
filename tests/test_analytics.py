"""Edge cases and approximations. Exact reports are also compared to SQL in test_named_queries."""

import math
from collections import defaultdict
from random import Random

import pytest

from logkiln.analytics import (
    abuse,
    correlation,
    errors,
    latency,
    messages,
    traces,
    users,
)
from tests.builders import DAY, HOUR, at, event, events, values


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    rows = [
        event(-900),
        event(900, service="till", status=500),
        event(2700),
        event(4501),
    ]
    sessions_df = users.user_sessions(events(spark, rows)).drop("user_id")
    assert values(sessions_df) == [
        (at(-900), at(2700), 3, 1, 2),
        (at(4501), at(4501), 1, 0, 1),
    ]


def test_transitions_across_time_buckets_are_counted_once(spark):
    requests = [(-1, "/a"), (-1, "/b"), (-1, "/b?again"), (1799, "/c/7"), (3600, "/d")]
    events_df = events(
        spark, [event(seconds, endpoint=endpoint) for seconds, endpoint in requests]
    )
    assert values(users.endpoint_transitions(events_df)) == [
        ("/a", "/b", 1, 1, 1.0),
        ("/b", "/c/{id}", 1, 1, 1.0),
    ]


def test_burst_window_spans_time_buckets_and_excludes_lower_bound(spark):
    def make_denials(ip, *offsets):
        return [event(seconds, ip=ip, status=401) for seconds in offsets]

    rows = make_denials("in", *[-299, 0] * 5) + make_denials("out", *[-300, 0] * 5)
    assert values(abuse.detect_denial_bursts(events(spark, rows))) == [
        ("in", 10, at(0), 10, 1)
    ]


def test_recovery_is_strictly_after_failure_and_can_be_days_later(spark):
    rows = [
        event(0, status=500),
        event(0),
        event(5),
        event(9, status=500),
        event(3 * DAY),
    ]
    rows += [event(4 * DAY, status=500), event(5 * DAY, endpoint="/other")]
    assert values(
        errors.recovery_times(events(spark, rows)), "failed_at", "wait_s"
    ) == [
        (at(0), 5),
        (at(9), 3 * DAY - 9),
        (at(4 * DAY), None),
    ]


def test_user_id_equal_to_an_ip_does_not_create_link(spark):
    user_ips = [
        ("b", "1"),
        ("c", "1"),
        ("c", "2"),
        ("a", "2"),
        ("1", "9"),
        ("d", ""),
        ("", "9"),
    ]
    events_df = events(spark, [event(user_id=user, ip=ip) for user, ip in user_ips])
    assert values(abuse.group_linked_users(events_df)) == [
        ("1", "1", 1, 1),
        *((user, "a", 3, 2) for user in "abc"),
    ]


def test_slowest_requests_include_ties_at_cutoff_rank(spark, shuffled_lookups):
    events_df = events(
        spark, [event(service=None, latency_ms=ms) for ms in (9, 7, 7, 7, 5, None)]
    )
    assert values(latency.slowest_requests(events_df, places=2), "slow_rank") == [
        1,
        2,
        2,
        2,
    ]


def test_search_is_literal_and_case_insensitive_only_for_ascii(spark):
    texts = ["😀İ\nsaw A.\\E(É twice a.\\e(É", "aX\\E(É", "a.\\e(é", None]
    matches_df = messages.search_messages(
        events(spark, [event(message=text) for text in texts]), "a.\\E(É"
    )
    assert values(matches_df, "match_at") == [8]


@pytest.mark.parametrize("per_block", [1, 2, 256])
def test_correlation_includes_zero_error_hours_and_is_null_for_constant_series(
    spark, monkeypatch, per_block
):
    monkeypatch.setattr(correlation, "SERVICES_PER_BLOCK", per_block)
    hourly_errors = {"a": [1, 2, 0], "b": [2, 4, 0], "flat": [1, 1, 1]}
    rows = [
        event(hour * HOUR, service=service, status=500)
        for service, counts in hourly_errors.items()
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    assert values(correlation.error_correlation(events(spark, rows))) == [
        ("a", "b", 2, pytest.approx(1.0)),
        ("a", "flat", 2, None),
        ("b", "flat", 2, None),
    ]


@pytest.fixture(scope="module")
def crowd() -> list[dict]:
    """Generate skewed events for many users over nine days; one user makes about a third."""
    rng = Random(11)
    rows = []
    for _ in range(60_000):
        user = rng.choice(
            ["busy", f"u{rng.randrange(40_000)}", f"u{rng.randrange(40_000)}"]
        )
        rows.append(
            event(
                rng.choice([0, 0, 0, 0, 1, 2, 6, 7, 8]) * DAY,
                service=rng.choice(["shop"] * 30 + ["till", None]),
                user_id=rng.choice([user] * 9 + ["", None]),
                ip=(
                    user
                    if user == "busy"
                    else rng.choice([f"ip-{user}"] * 40 + ["shared", ""])
                ),
                endpoint=rng.choice(['/"a"', '/"a"', "/b"]),
                latency_ms=rng.choice([int(rng.lognormvariate(5, 2))] * 9 + [-1, None]),
                status=rng.choice([200] * 49 + [500]),
                request_id=rng.choice([f"r{rng.randrange(30_000)}"] * 9 + [""]),
            )
        )
    return rows + [event(3 * DAY, service="anonymous", user_id=None, ip="")]


def group_rows(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def is_close_count(estimate: int, rows, column: str) -> bool:
    exact_count = len({row[column] for row in rows} - {"", None})
    return abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_sample_keeps_complete_requests_and_all_failures(spark, tmp_path, crowd):
    rows_by_request = {
        key: rows for (key,), rows in group_rows(crowd, "request_id").items() if key
    }
    failed_ids = {
        key
        for key, rows in rows_by_request.items()
        if any(row["status"] == 500 for row in rows)
    }
    sample = values(traces.write_sample(events(spark, crowd), str(tmp_path / "sample")))

    assert all(row_count == len(rows_by_request[key]) for key, _, row_count in sample)
    assert {key for key, weight, _ in sample if weight == 1} == failed_ids
    sampled_ids = {key for key, weight, _ in sample if weight == 10}
    n_successful = len(rows_by_request) - len(failed_ids)
    assert (
        abs(len(sampled_ids) - n_successful / 10) <= 1.5 * math.sqrt(n_successful) + 1
    )
    subset_sample_df = traces.sample_requests(
        events(spark, crowd[:5000]), seed=42
    ).filter("weight = 10")
    assert set(values(subset_sample_df, "request_id")) <= sampled_ids | failed_ids
