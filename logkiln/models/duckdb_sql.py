"""DuckDB reference SQL for the model-independent parts of this package's named queries.

SQL cannot reproduce the predictions, but it can verify which rows are scored and their
ground-truth values.
"""

_LOAD_KEY = "source_file, ingestion_time_utc, event_hash"
_IS_HOLDOUT = "date >= DATE '2025-03-11'"

HOLDOUT_OUTCOMES = f"""
    SELECT DISTINCT {_LOAD_KEY}, status BETWEEN 500 AND 599 AS is_error
    FROM log_history WHERE {_IS_HOLDOUT} AND status IS NOT NULL"""

HOLDOUT_LATENCIES = f"""
    SELECT DISTINCT {_LOAD_KEY}, latency_ms FROM log_history WHERE {_IS_HOLDOUT} AND latency_ms >= 0"""

HOLDOUT_LEVELS = f"""
    SELECT DISTINCT {_LOAD_KEY}, level FROM log_history
    WHERE {_IS_HOLDOUT} OR level IS NULL OR level NOT IN ('INFO', 'WARN', 'ERROR', 'DEBUG')"""

ACTUAL_HOURLY_TRAFFIC = """
    SELECT service, hour_start, (
        SELECT count(*) FROM log_history
        WHERE service = known.service AND date_trunc('hour', event_time) = hour_start) AS actual
    FROM (SELECT DISTINCT service FROM log_history
          WHERE service IS NOT NULL AND event_time >= TIMESTAMPTZ '2025-03-01'
            AND event_time < TIMESTAMPTZ '2025-03-13') known,
         range(TIMESTAMPTZ '2025-03-13', TIMESTAMPTZ '2025-03-15', INTERVAL 1 HOUR) t(hour_start)"""

CLIENT_PROFILES = """
    SELECT ip, count(*) AS requests,
           count(*) FILTER (status BETWEEN 400 AND 499) / count(*) AS client_error_share,
           count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS server_error_share,
           count(*) FILTER (method = 'GET') / count(*) AS get_share
    FROM log_history WHERE ip <> '' GROUP BY ip"""
