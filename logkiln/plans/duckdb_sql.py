"""DuckDB SQL equivalents of this package's named queries."""

from logkiln.operators.duckdb_sql import (
    ALARM_TRANSITIONS,
    EVENT_COLUMN_LIST,
    FAILED_LATEST_RUNS,
    JOB_FAILURES,
    LATEST_RUN_REQUESTS,
    ACTIVE_CLAIMS,
    NOW_SECOND,
    UNCLAIMED_FILES,
)

RUN_MANIFEST = f"""
    SELECT object_key, etag, 's3://' || object_key AS input_path,
           's3://example-curated/clean/' AS output_prefix,
           left(md5(object_key || '/{NOW_SECOND}'), 12) AS run_id
    FROM ({UNCLAIMED_FILES})"""

LEDGER_AFTER_INTAKE = f"""
    SELECT *, false AS is_new FROM {ACTIVE_CLAIMS}
    UNION ALL
    SELECT object_key, etag, {NOW_SECOND} + 604800, true FROM ({UNCLAIMED_FILES})"""

LEDGER_AFTER_EXPIRY = f"SELECT * FROM {ACTIVE_CLAIMS}"

LEDGER_WITHOUT_REJECTED_STARTS = f"""
    SELECT object_key, etag, ttl FROM ledger
    ANTI JOIN {LATEST_RUN_REQUESTS} ON input_path = 's3://' || object_key AND start_error IS NOT NULL"""

RETRY_MANIFEST = f"""
    SELECT object_key, input_path, job_run_id, end_state AS outcome, attempts
    FROM {ACTIVE_CLAIMS} JOIN {FAILED_LATEST_RUNS} ON input_path = 's3://' || object_key"""

ALERT_FEED = f"""
    SELECT metric AS kind, function_name AS subject, changed_at AS alert_time,
           CAST(NULL AS BIGINT) AS event_id, state
    FROM ({ALARM_TRANSITIONS})
    UNION ALL
    SELECT 'JobFailure', job_name, ts, event_id, state FROM ({JOB_FAILURES})"""

FIRST_LOADS = f"""
    SELECT {EVENT_COLUMN_LIST}, count(*) OVER (PARTITION BY event_hash) AS copies FROM log_history
    QUALIFY row_number() OVER (
        PARTITION BY event_hash ORDER BY ingestion_time_utc, source_file) = 1"""
