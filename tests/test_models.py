"""Evaluate each model on held-out synthetic data with known ground truth."""

import math
from datetime import date
from random import Random
from statistics import fmean

import pytest

from logkiln.models import forecast, incidents, requests, segments, templates
from logkiln.operators import synthetic
from tests.builders import DAY, HOUR, T0, at, event, events, values

EDGE_CASE_ROWS = [
    event(
        service=None,
        endpoint=None,
        method=None,
        user_agent=None,
        message=None,
        status=404,
    ),
    event(
        service="unseen",
        endpoint="",
        method="",
        user_agent="",
        message="",
        latency_ms=0,
    ),
]


def generate_traffic(seed: int, count: int = 4000) -> list[dict]:
    """Generate events with one slow route, one error-prone release and level-specific messages."""
    random = Random(seed)
    rows = []
    for _ in range(count):
        is_upload = random.random() < 0.3
        is_faulty = random.random() < 0.2
        level = random.choices(["INFO", "WARN", "DEBUG"], [8, 1, 1])[0]
        words = {
            "INFO": "served",
            "WARN": "served\nbut slowly",
            "DEBUG": "entering handler",
        }[level]
        rows.append(
            event(
                random.randrange(DAY),
                endpoint=f"/upload/{random.randrange(999)}" if is_upload else "/home",
                user_agent="app/2.0 (x)" if is_faulty else "app/1.0 (x)",
                status=500 if random.random() < (0.4 if is_faulty else 0.02) else 200,
                latency_ms=int(
                    random.lognormvariate(math.log(900 if is_upload else 30), 0.3)
                ),
                level=level,
                message=f"{random.randrange(999)} {words}",
            )
        )
    return rows


def test_error_risk_model_learns_faulty_release(spark):
    predictor = requests.learn_error_risk(
        events(spark, generate_traffic(1) + EDGE_CASE_ROWS[:1])
    )
    scored = values(
        predictor.apply(events(spark, generate_traffic(2) + EDGE_CASE_ROWS)),
        "user_agent",
        "risk",
    )
    faulty_risk = fmean(risk for agent, risk in scored if agent == "app/2.0 (x)")
    healthy_risk = fmean(risk for agent, risk in scored if agent == "app/1.0 (x)")
    assert faulty_risk == pytest.approx(
        0.4, abs=0.06
    ) and healthy_risk == pytest.approx(0.02, abs=0.015)
    assert all(0 <= risk <= 1 for _, risk in scored)


def test_latency_model_is_robust_to_outliers(spark):
    outliers = [event(endpoint="/home", latency_ms=ms) for ms in (2**40, -5, None)]
    predictor = requests.learn_latency(events(spark, generate_traffic(1) + outliers))
    scored = values(
        predictor.apply(events(spark, generate_traffic(2))), "latency_ms", "expected_ms"
    )
    abs_log_errors = [
        abs(math.log1p(actual) - math.log1p(expected)) for actual, expected in scored
    ]
    assert fmean(abs_log_errors) < 0.3
    assert all(
        0 <= ms < 2**41
        for ms in values(predictor.apply(events(spark, EDGE_CASE_ROWS)), "expected_ms")
    )


def test_level_classifier_learns_from_multiline_messages(spark):
    predictor = requests.learn_levels(events(spark, generate_traffic(1)))
    scored = values(
        predictor.apply(events(spark, generate_traffic(2))), "level", "predicted_level"
    )
    assert fmean(level == predicted for level, predicted in scored) > 0.99
    assert None not in values(
        predictor.apply(events(spark, EDGE_CASE_ROWS)), "predicted_level"
    )


@pytest.mark.parametrize(
    ("learn", "with_nothing", "with_one_example"),
    [
        (requests.learn_error_risk, 0.0, 1.0),
        (requests.learn_latency, 0.0, pytest.approx(10)),
        (requests.learn_levels, "INFO", "WARN"),
    ],
)
def test_insufficient_training_data_falls_back_to_constant(
    spark, learn, with_nothing, with_one_example
):
    for training_rows, expected in (
        ([], with_nothing),
        ([event(status=500, level="WARN")], with_one_example),
    ):
        predictor = learn(events(spark, training_rows))
        assert (
            values(predictor.apply(events(spark, EDGE_CASE_ROWS)), predictor.name)
            == [expected] * 2
        )


def generate_seasonal_traffic(days: int, seed: int) -> list[dict]:
    """Generate events for one service with high daytime and low nighttime volume."""
    random = Random(seed)
    return [
        event(
            hour * HOUR + random.randrange(HOUR),
            endpoint=random.choice(["/a", "/b", "/c"]),
            ip=f"ip-{random.randrange(50)}",
            status=random.choices([200, 401, 500], [96, 2, 2])[0],
            latency_ms=int(random.lognormvariate(4, 0.5)),
        )
        for hour in range(days * 24)
        for _ in range(round(random.gauss(60 if 8 <= hour % 24 < 20 else 15, 3)))
    ]


def test_forecast_captures_daily_seasonality_without_data_leakage(spark):
    baseline_rows = generate_seasonal_traffic(9, seed=1) + [
        event(HOUR, service="rare"),
        event(HOUR, service=None),
    ]
    future_anomalies = [event(8 * DAY) for _ in range(300)] + [
        event(8 * DAY, service="newcomer")
    ]

    def predict(rows):
        forecast_df = forecast.forecast_hourly_traffic(
            events(spark, rows), T0, at(7 * DAY)
        )
        return values(forecast_df, "service", "hour_start", "forecast", "actual")

    predictions = predict(baseline_rows)
    assert [row[0] for row in predictions] == ["rare"] * 48 + ["shop"] * 48
    assert (
        fmean(abs(predicted - actual) for _, _, predicted, actual in predictions[48:])
        < 4
    )
    assert [
        row[2] for row in predict(baseline_rows + future_anomalies)
    ] == pytest.approx([r[2] for r in predictions])


def test_forecast_ignores_past_traffic_spike(spark):
    rows = generate_seasonal_traffic(8, seed=1) + [event(3 * DAY + 2 * HOUR)] * 20_000
    forecast_df = forecast.forecast_hourly_traffic(
        events(spark, rows), T0, at(7 * DAY), 24
    )
    assert all(abs(a - b) < 15 for a, b in values(forecast_df, "forecast", "actual"))


def test_similar_clients_share_a_segment(spark):
    calls_by_profile = {
        "probe": [{}] * 200,
        "guesser": [{"status": 401, "method": "POST"}] * 20,
        "unlucky": [{"status": 500}] * 3,
        "writer": [{"method": None, "status": None}] * 3,
        "reader": [{}] * 3,
    }
    rows = [
        event(ip=f"{profile}-{n}", **fields)
        for profile, calls in calls_by_profile.items()
        for n in range(10)
        for fields in calls + calls[: n % 2]
    ]
    client_segments = values(
        segments.segment_clients(events(spark, rows + [event(ip="")])), "ip", "segment"
    )
    assignments = {(ip.split("-")[0], segment) for ip, segment in client_segments}
    assert len(client_segments) == 50
    assert len(assignments) == len({segment for _, segment in assignments}) == 5


def test_single_client_is_assigned_a_segment(spark):
    assert values(segments.segment_clients(events(spark, [event()])), "segment") == [0]


def test_mines_templates_from_messages(spark):
    random = Random(4)
    expected_templates = [
        "user <*> logged in from <*>",
        "user <*> logged out from <*>",
        "copied <*> of <*> blocks to disk",
        "Prüfung für <*> bestanden",
        "ready",
    ]

    def render(template):
        words = [
            f"w{random.randrange(10**9):x}" if word == "<*>" else word
            for word in template.split()
        ]
        return " ".join(words)

    messages = [render(template) for template in expected_templates for _ in range(40)]
    messages += [f"ready\n\n\t{render(expected_templates[2])}", "", None]
    templates_df = templates.mine_templates(
        events(spark, [event(message=text) for text in messages])
    )
    assert dict(values(templates_df, "template", "lines")) == dict(
        zip(expected_templates, [40, 40, 41, 40, 41])
    )


def test_long_outage_and_stopped_service_are_one_incident_each(spark):
    outage = (at(3 * DAY + 5 * HOUR), at(6 * DAY + 5 * HOUR))
    stopped_at = at(6 * DAY)
    traffic = generate_seasonal_traffic(10, seed=2)
    rows = [row for row in traffic if not outage[0] <= row["event_time"] < outage[1]]
    rows += [
        row | {"service": "dead"} for row in traffic if row["event_time"] < stopped_at
    ]

    incidents_df = incidents.detect_incidents(events(spark, rows)).where(
        "direction = 'low'"
    )

    assert values(incidents_df, "service", "started_at", "ended_at") == [
        ("dead", stopped_at, at(10 * DAY)),
        ("shop", *outage),
    ]


def test_detects_injected_incidents_and_top_contributors_without_false_positives(spark):
    outage = (at(4 * DAY + 10 * HOUR), at(4 * DAY + 13 * HOUR))
    rows = [
        row
        for row in generate_seasonal_traffic(7, seed=2)
        if not outage[0] <= row["event_time"] < outage[1]
    ]
    for row in rows:
        day, hour = divmod((row["event_time"] - T0).total_seconds() // HOUR, 24)
        if (day, row["endpoint"]) == (2, "/b") and hour in (9, 10):
            row["status"] = 503
        if (day, hour, row["endpoint"]) == (5, 15, "/c"):
            row["latency_ms"] = 5000
    rows += [
        event(DAY + 3 * HOUR + n, endpoint="/a", ip="guesser", status=401)
        for n in range(60)
    ]
    rows += [
        event(0, service=None),
        event(0, service="lonely", endpoint=None, ip=None, latency_ms=None),
    ]

    incidents_df = incidents.detect_incidents(events(spark, rows))

    assert values(
        incidents_df, "signal", "direction", "started_at", "ended_at", "top_endpoint"
    ) == [
        ("denials", "high", at(DAY + 3 * HOUR), at(DAY + 4 * HOUR), "/a"),
        ("requests", "high", at(DAY + 3 * HOUR), at(DAY + 4 * HOUR), "/a"),
        ("requests", "low", *outage, None),
        (
            "server_errors",
            "high",
            at(2 * DAY + 9 * HOUR),
            at(2 * DAY + 11 * HOUR),
            "/b",
        ),
        (
            "slow_requests",
            "high",
            at(5 * DAY + 15 * HOUR),
            at(5 * DAY + 16 * HOUR),
            "/c",
        ),
    ]
    assert values(incidents_df.where("signal = 'denials'"), "top_client") == ["guesser"]


def test_weighted_columns_are_independent_of_row_count_and_partitioning(spark):
    weights = {"level": synthetic.LEVEL_WEIGHTS, "only": {"this": 1}}

    def assign_categories(count, num_partitions):
        df = spark.range(count, numPartitions=num_partitions)
        return values(synthetic.add_weighted_columns(df, ["id"], weights))

    assigned = assign_categories(10_000, 3)
    assert assigned[:100] == assign_categories(100, 1) and {
        row[2] for row in assigned
    } == {"this"}
    assert fmean(row[1] == "INFO" for row in assigned) == pytest.approx(0.7, abs=0.02)


def test_synthetic_logs_have_expected_size_and_distribution(spark):
    logs_df = synthetic.synthesize_logs(
        spark, date(2025, 3, 9), days=2, entries_per_day=110_004
    )
    pdf = logs_df.toArrow().to_pandas()

    seq_stats = pdf.groupby(["date", "service"]).seq.agg(["min", "max", "nunique"])
    assert seq_stats.values.tolist() == [[0, 21_999, 22_000]] * 10
    assert pdf.request_id.is_unique and (
        pdf.latency_ms.min(),
        pdf.latency_ms.max(),
    ) == (5, 2000)
    assert pdf.timestamp.str.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}").all()
    assert (pdf.timestamp.str[:10] == pdf.date.astype(str)).all()
    distributions = {
        "level": synthetic.LEVEL_WEIGHTS,
        "status": synthetic.STATUS_WEIGHTS,
        "method": dict.fromkeys(synthetic.METHODS, 1 / 4),
        "endpoint": {f"/r{n}": 1 / 9 for n in range(1, 10)},
        "hour": {f"{n:02d}": 1 / 24 for n in range(24)},
    }
    pdf["hour"] = pdf.timestamp.str[11:13]
    for column, expected in distributions.items():
        counts = pdf[column].value_counts()
        for value, probability in expected.items():
            stddev = math.sqrt(len(pdf) * probability * (1 - probability))
            assert abs(counts[value] - len(pdf) * probability) <= 5 * stddev


def test_synthetic_logs_are_deterministic_and_cover_every_service(spark):
    def generate(entries_per_day, seed):
        return values(
            synthetic.synthesize_logs(spark, date(2025, 3, 9), 1, entries_per_day, seed)
        )

    assert len(generate(3, seed=1)) == 5 and len(generate(12, seed=1)) == 10
    assert generate(12, seed=1) == generate(12, seed=1) != generate(12, seed=2)
