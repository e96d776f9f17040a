"""Schemas (column names and Spark types) of the records that the library reads and writes."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Fields that a service may include in a log line. All are optional.
LOG_FIELDS: Columns = {
    "timestamp": "string",
    "level": "string",
    "service": "string",
    "endpoint": "string",
    "method": "string",
    "status": "int",
    "message": "string",
    "latency_ms": "bigint",
    "request_id": "string",
    "user_id": "string",
    "ip": "string",
    "user_agent": "string",
}

# Curated table schema: event time, log fields and lineage metadata.
EVENT_COLUMNS: Columns = {
    "event_time": "timestamp",
    "date": "date",
    "hour": "string",
    "level": "string",
    "service": "string",
    "endpoint": "string",
    "method": "string",
    "status": "int",
    "message": "string",
    "latency_ms": "bigint",
    "request_id": "string",
    "user_id": "string",
    "ip": "string",
    "user_agent": "string",
    "source_file": "string",
    "ingestion_time_utc": "timestamp",
    "event_hash": "string",
}

PARTITION_COLUMNS = ("date", "hour")

QUARANTINE_COLUMNS: Columns = {
    "source_file": "string",
    "line": "string",
    "reason": "string",
}

# A claim on a file. `ttl` is its expiry time in epoch seconds; null means it never expires.
LEDGER_COLUMNS: Columns = {"object_key": "string", "etag": "string", "ttl": "bigint"}

MANIFEST_COLUMNS: Columns = {
    "object_key": "string",
    "etag": "string",
    "input_path": "string",
    "output_prefix": "string",
    "run_id": "string",
    "admitted_at": "timestamp",
}

NOTIFICATION_COLUMNS: Columns = {
    "delivery_id": "bigint",
    "arrived_at": "timestamp",
    "records": (
        "array<struct<s3: struct<"
        "bucket: struct<name: string>, object: struct<key: string, etag: string>>>>"
    ),
}

# A raw notification or event message, with its JSON payload in `body`.
DELIVERY_COLUMNS: Columns = {
    "delivery_id": "bigint",
    "arrived_at": "timestamp",
    "body": "string",
}

METRIC_COLUMNS: Columns = {
    "ts": "timestamp",
    "function_name": "string",
    "metric": "string",
    "value": "bigint",
}

RUN_START_COLUMNS: Columns = {
    "job_run_id": "bigint",
    "job_name": "string",
    "input_path": "string",
    "requested_at": "timestamp",
    "start_error": "string",
}

JOB_EVENT_COLUMNS: Columns = {
    "event_id": "bigint",
    "ts": "timestamp",
    "source": "string",
    "detail_type": "string",
    "job_name": "string",
    "state": "string",
    "job_run_id": "bigint",
}


def to_ddl(columns: Columns) -> str:
    """Convert the columns to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
