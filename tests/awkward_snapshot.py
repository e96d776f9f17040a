"""Synthetic snapshot data covering edge cases: ties, exact threshold gaps, nulls and duplicates."""

import json
from pathlib import Path
from random import Random
from urllib.parse import quote_plus

import pyarrow.parquet as pq

from logkiln.sources.snapshot import TABLES
from tests.builders import (
    DAY,
    HOUR,
    NOW,
    make_arrow_table,
    at,
    event,
    make_job_event,
    make_notification,
    make_record,
    make_run_start,
    sample,
)

WEEK = 7 * DAY
FOLDER = "raw/shop/year=2025/month=03/day=08"
KEYS = [
    f"{FOLDER}/hour=00/a.json",
    f"{FOLDER}/b c+1.json.gz",
    f"{FOLDER}/süd%20.gz",
    "raw/plain.json",
    "raw/other.JSON",
    "old/raw/d.json",
    *("raw/_x.json", "raw/.x.json.gz", "raw/_dir/x.json", "raw/log-10:00:00.json"),
    *(f"raw/file-{n}.json" for n in range(8)),
]
OBJECT_KEYS = [f"{bucket}/{key}" for bucket in ("one", "two") for key in KEYS]
TIMESTAMPS = [
    *(
        "1741392000",
        "1741392000999",
        "2025-03-08 00:00:00",
        "2025-03-08T01:00:00.999999999",
    ),
    *("2025-03-09T02:30:00", "2025-03-08T00:30:00+01:00", "2025-03-08T00:00:00.5Z"),
    *("2025-02-30 00:00:00", "1741392000\n", "999999999999", "2025", "", None),
]
SERVICES = ["shop", "shop", "Shop", "till ", "_a/b=c%", "unknown", "", None]
ENDPOINTS = [
    "/cart",
    "/cart?x=/1",
    "/item/12/34",
    "/item/7/",
    "12",
    "/é",
    "/😀",
    "",
    None,
]
MESSAGES = [
    "done",
    "a|b",
    "😀 TimeOut 12",
    " took \t 3 ms \nline 2 timeout",
    "\nx",
    "",
    None,
]
AGENTS = ["a/1 (x)", "a/2", "a/", "a/ b/3", "bare agent", "", None]
MALFORMED = [
    '{"status":"200"}',
    '{"latency_ms":2.5}',
    '{"level":"IN',
    "[{}]",
    "42",
    "plain",
    " \t",
]


def write_snapshot(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every snapshot table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def random_fields() -> dict:
        return {
            "service": choice(SERVICES),
            "endpoint": choice(ENDPOINTS[:2] * 3 + ENDPOINTS),
            "method": choice(["GET", "get", "", None]),
            "status": choice(
                [200, 299, 399, 400, 401, 401, 403, 403, 499, 500, 599, None]
            ),
            "message": choice(MESSAGES),
            "latency_ms": choice(
                [0, -1, 5, 5, 4095, 4096, 2**40, rng.randrange(9000), None]
            ),
            "request_id": choice([f"r{rng.randrange(40)}", "", None]),
            "user_id": choice(
                ["busy", "busy", "busy", f"u{rng.randrange(25)}", "ip-3", "", None]
            ),
            "ip": choice(["busy", "busy", f"ip-{rng.randrange(60)}", "", None]),
            "user_agent": choice(AGENTS),
        }

    def random_raw_record() -> dict:
        dirty_fields = {
            "level": choice(["INFO", "error", "Warn", " INFO", "", None]),
            "timestamp": choice(TIMESTAMPS),
        }
        status = {"status": choice([99, 100, 600])} if rng.random() < 0.1 else {}
        return make_record(**random_fields() | dirty_fields | status)

    def random_offset() -> int:
        start = choice(
            [0, 0, 0, 0, HOUR, 23 * HOUR, DAY, 4 * DAY, 6 * DAY, WEEK, -3 * DAY, -DAY]
        )
        return start + choice(
            [0, 0, 1, 299, 300, 301, 1799, 1800, 1801, 3300, 3599, 3600, 5400]
        )

    history = [
        event(
            seconds,
            **random_fields(),
            level=choice(["INFO", "ERROR", None]),
            source_file=f"s3://{choice(OBJECT_KEYS[:9])}",
            ingestion_time_utc=at(
                seconds + choice([-0.5, 0, 60.5, 2 * HOUR, 2 * HOUR + 0.5, DAY])
            ),
        )
        for seconds in (random_offset() for _ in range(700))
    ]
    history += [
        event(5 * DAY, level="ERROR", message=f"new {n}", user_id=f"n{n}")
        for n in range(3)
    ]
    history += [
        event(0, user_id=f"chain-{n // 2}", ip=f"link-{(n + 1) // 2}")
        for n in range(40)
    ]
    history += [
        row | {"source_file": "s3://one/raw/again.json"} for row in history[:30]
    ]
    history += history[10:50]

    records = [random_raw_record() for _ in range(150)]
    raw_logs = [
        choice(records)
        | {
            "object_key": choice(OBJECT_KEYS),
            "line_no": n,
            "request_id": random_fields()["request_id"],
        }
        for n in range(400)
    ]
    lines = (
        [json.dumps(row) for row in records[:60]]
        + MALFORMED * 2
        + ["{}", ' {"Level":1,"x":null} ']
    )
    raw_lines = [
        {"object_key": choice(OBJECT_KEYS), "line_no": n, "line": choice(lines)}
        for n in range(300)
    ]

    encoded_keys = (
        [quote_plus(key) for key in KEYS] + KEYS[:3] + ["raw/%FF%zz.json", "", None]
    )
    notifications = [
        make_notification(
            choice([0, WEEK, 2 * WEEK, 3 * WEEK]) + choice([-1, -0.5, 0, 0, 0.5, DAY]),
            *rng.choices(encoded_keys, k=choice([0, 1, 1, 3])),
            bucket=choice(["one", "one", "two", None]),
            etag=choice(["a", "b", None]),
        )
        for _ in range(200)
    ]
    notifications += [
        make_notification(0) | {"records": None},
        make_notification(0) | {"records": [None, {"s3": None}]},
    ]

    now = int(NOW.timestamp())
    states = ["RUNNING"] * 5 + [
        "SUCCEEDED",
        "FAILED",
        "TIMEOUT",
        "STOPPED",
        "failed",
        None,
    ]
    job_events = [
        make_job_event(
            random_offset() % (3 * HOUR) + choice([0, 0.5]),
            choice([*range(45), None]),
            choice(states),
        )
        | choice([{}] * 8 + [{"source": "other"}, {"job_name": None}])
        for _ in range(250)
    ]
    return {
        "raw_lines": raw_lines,
        "raw_logs": raw_logs,
        "log_history": history,
        "raw_objects": [
            {
                "object_key": key,
                "etag": "a",
                "size_bytes": choice([0, 9, 9]),
                "modified_at": at(0),
            }
            for key in [*OBJECT_KEYS[2:], "one/raw/quiet.json", "no-slash.json"]
        ],
        "notifications": notifications,
        "ledger": [
            {
                "object_key": key,
                "etag": choice(["a", "b", "", None]),
                "ttl": choice([now, now + 1, None]),
            }
            for key in OBJECT_KEYS[::2]
        ],
        "run_starts": [
            make_run_start(
                choice([0, 300, 1800]),
                run_id,
                choice(OBJECT_KEYS[::2]),
                start_error=choice([None] * 3 + [""]),
            )
            | choice([{}] * 5 + [{"job_name": "other", "input_path": None}])
            for run_id in range(40)
        ],
        "job_events": job_events + job_events[:40],
        "metric_samples": [
            sample(
                rng.randrange(-6, 40) * 300 + choice([0, 299.999999]),
                choice([0, 0, 1, 3, -1, None]),
                choice(["Errors", "Throttles", "errors", "Invocations"]),
                choice(["a", "b", "c", "", None]),
            )
            for _ in range(600)
        ],
        "catalog_partitions": [
            {"date": at(day * DAY).date(), "hour": hour, "registered_at": at(0)}
            for day in (-20, 0)
            for hour in ("00", "07")
        ],
    }
