from random import Random

from logkiln.operators import alarms, runs
from logkiln.operators.alarms import AlarmRule
from logkiln.plans.alerting import publish_alerts
from tests.builders import (
    DAY,
    at,
    make_df,
    make_job_event,
    make_run_start,
    sample,
    values,
)

SAMPLES = [
    sample(0, 0),
    sample(300, 2),
    sample(599.9, None),
    sample(3000, 1),
    sample(3300, 1),
    sample(3301, -1),
    sample(3600, 5),
    sample(0, 9, metric="errors"),
    sample(0, 9, function_name=None),
]


def test_alarm_keeps_state_through_periods_without_samples(spark):
    windows = alarms.evaluate_alarms(make_df(spark, "metric_samples", SAMPLES))
    assert values(
        alarms.find_alarm_transitions(windows), "changed_at", "state", "total"
    ) == [
        (at(600), "ALARM", 2),
        (at(3600), "OK", 0),
        (at(3900), "ALARM", 5),
    ]
    episodes = alarms.build_alarm_episodes(windows)
    assert values(episodes, "raised_at", "cleared_at", "alarm_windows", "total") == [
        (at(600), at(3600), 2, 3),
        (at(3900), None, 1, 5),
    ]


def test_alarm_rule_sets_period_and_threshold(spark):
    rule = AlarmRule(period_seconds=3600, threshold=3)
    windows = alarms.evaluate_alarms(make_df(spark, "metric_samples", SAMPLES), rule)
    assert values(windows, "window_start", "total", "state") == [
        (at(0), 3, "OK"),
        (at(3600), 5, "ALARM"),
    ]


def test_alert_feed_states_alternate_with_new_and_late_samples(spark, tmp_path):
    def publish(*sample_args):
        samples = make_df(
            spark, "metric_samples", [sample(*args) for args in sample_args]
        )
        feed = publish_alerts(samples, make_df(spark, "job_events", []), str(tmp_path))
        return values(feed, "alert_time", "state")

    initial = [(0, 1), (310, 0)]
    assert publish(*initial) == [(at(300), "ALARM"), (at(600), "OK")]
    assert publish(*initial, (400, 1), (610, 0)) == [
        (at(300), "ALARM"),
        (at(900), "OK"),
    ]
    assert publish(*initial, (400, 1), (610, 0), (620, 1)) == [(at(300), "ALARM")]
    assert publish((DAY, 1), (DAY + 300, 0)) == [
        (at(300), "ALARM"),
        (at(DAY + 600), "OK"),
    ]


def test_alert_feed_deduplicates_alerts(spark, tmp_path):
    failure = make_job_event(10, 1, "FAILED")
    ignored_events = [
        make_job_event(10, 2, "failed"),
        make_job_event(10, 3, "FAILED", job_name="other"),
    ]
    job_events = make_df(spark, "job_events", [failure, failure, *ignored_events])
    for num_samples in (2, len(SAMPLES)):
        feed = publish_alerts(
            make_df(spark, "metric_samples", SAMPLES[:num_samples]),
            job_events,
            str(tmp_path),
        )
    assert values(feed, "alert_time", "kind", "state") == [
        (at(10), "JobFailure", "FAILED"),
        (at(600), "Errors", "ALARM"),
        (at(3600), "Errors", "OK"),
        (at(3900), "Errors", "ALARM"),
    ]


def test_active_alarms_match_brute_force_search(spark):
    random = Random(5)
    epoch_offset = -int(at(0).timestamp())
    episodes = []
    for _ in range(150):
        start = random.choice([0, epoch_offset]) + 300 * random.randrange(-40, 40)
        num_periods = random.choice([None, 1, 2, random.randrange(1, 70), 10**6])
        episodes.append(
            {
                "metric": random.choice(["Errors", "Throttles"]),
                "raised_at": at(start),
                "cleared_at": num_periods and at(start + 300 * num_periods),
            }
        )
    timestamps = [
        at(base + 150 * n) for base in (0, epoch_offset) for n in range(-90, 130)
    ]
    schema = {"metric": "string", "raised_at": "timestamp", "cleared_at": "timestamp"}
    timestamps_df = make_df(
        spark, {"ts": "timestamp"}, ({"ts": ts} for ts in timestamps)
    )

    result = alarms.add_active_alarms(timestamps_df, make_df(spark, schema, episodes))

    expected = []
    for ts in sorted(timestamps):
        active = [
            episode
            for episode in episodes
            if episode["raised_at"] <= ts
            and (not episode["cleared_at"] or ts < episode["cleared_at"])
        ]
        error_count = sum(episode["metric"] == "Errors" for episode in active)
        last_raised_at = max((episode["raised_at"] for episode in active), default=None)
        expected.append((ts, error_count, len(active) - error_count, last_raised_at))
    assert values(result) == expected


def test_run_outcome_uses_first_terminal_event(spark):
    run_starts = [
        make_run_start(0, 1),
        make_run_start(0, 2, start_error="NoCapacity"),
        make_run_start(0, 3),
    ]
    job_events = [
        *(make_job_event(5.5, 1, "RUNNING"), make_job_event(9, 1, "RUNNING")),
        *(make_job_event(5, 1, "TIMEOUT"), make_job_event(5, 1, "SUCCEEDED")),
        *(
            make_job_event(1, 3, "SUCCEEDED", source="other"),
            make_job_event(1, 4, "FAILED"),
        ),
    ]
    report = runs.build_run_report(
        make_df(spark, "run_starts", run_starts),
        make_df(spark, "job_events", job_events),
    )
    assert values(report, "job_run_id", "outcome", "duration_s") == [
        (1, "TIMEOUT", -1),
        (2, "REFUSED", None),
        (3, "UNFINISHED", None),
    ]


def test_concurrency_includes_runs_from_earlier_days_and_excludes_just_ended_runs(
    spark,
):
    intervals = [
        (0, DAY + 50),
        (10, 20),
        (20, 30),
        (DAY, DAY + 1),
        (DAY, DAY + 9),
        (5, 5),
        (7, None),
    ]
    schema = {"job_name": "string", "started_at": "timestamp", "ended_at": "timestamp"}
    rows = (
        {"job_name": "j", "started_at": at(s), "ended_at": e and at(e)}
        for s, e in intervals
    )
    daily = runs.compute_daily_concurrency(make_df(spark, schema, rows))
    assert values(daily, "peak_at", "runs_started", "peak_running") == [
        (at(10), 3, 2),
        (at(DAY), 2, 3),
    ]
