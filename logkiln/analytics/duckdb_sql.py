"""DuckDB SQL reference implementations of this package's named queries."""

from logkiln.operators.duckdb_sql import percentile, seconds_between

_ERROR_COUNT_SQL = "count(*) FILTER (status BETWEEN 500 AND 599)"
_MESSAGE_PATTERN_SQL = r"""trim(regexp_replace(regexp_replace(
    split_part(message, chr(10), 1), '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ')"""


def sessionize_sql(client_col: str) -> str:
    """Build a subquery that assigns each event a `session` number per `client_col` value."""
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY {client_col} ORDER BY event_time) AS session
        FROM (
            SELECT *, if(event_time <= lag(event_time) OVER (
                PARTITION BY {client_col} ORDER BY event_time) + INTERVAL 1800 SECOND, 0, 1) AS opens
            FROM log_history WHERE {client_col} <> ''))"""


STATUS_ROLLUP = """
    SELECT CAST(3 - bit_count(grouping(service, method, status_class)) AS INT) AS depth,
           service, method, status_class, count(*) AS requests,
           count(*) / (SELECT count(*) FROM log_history) AS share
    FROM (SELECT *, CAST(floor(status / 100) AS INT) AS status_class FROM log_history)
    GROUP BY ROLLUP (service, method, status_class) HAVING count(*) > 0"""

WEEK_OVER_WEEK = f"""
    WITH daily AS (
        SELECT service, date, count(*) AS requests, {_ERROR_COUNT_SQL} AS errors
        FROM log_history GROUP BY 1, 2)
    SELECT today.*, coalesce(earlier.requests, 0) AS requests_before,
           coalesce(earlier.errors, 0) AS errors_before,
           today.requests / earlier.requests AS traffic_ratio
    FROM daily today LEFT JOIN daily earlier
        ON earlier.service IS NOT DISTINCT FROM today.service AND earlier.date = today.date - 7"""

TOP_CLIENTS = """
    SELECT date,
           CAST(row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, ip) AS INT) AS place,
           ip, count(*) AS requests, count(*) FILTER (status >= 400) AS failed,
           count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
    FROM log_history WHERE ip <> '' GROUP BY date, ip QUALIFY place <= 20"""

SILENT_HOURS = """
    SELECT service, active + INTERVAL 1 HOUR AS gap_start,
           lead(active) OVER (PARTITION BY service ORDER BY active) AS gap_end,
           date_diff('hour', gap_start, gap_end) AS hours_missing
    FROM (SELECT DISTINCT service, date_trunc('hour', event_time) AS active
          FROM log_history WHERE service IS NOT NULL)
    QUALIFY hours_missing > 0"""

LATENCY_PERCENTILES = f"""
    SELECT service, split_part(endpoint, '?', 1) AS path, count(*) AS requests,
           {percentile("latency_ms", 50)} AS p50_ms, {percentile("latency_ms", 95)} AS p95_ms,
           {percentile("latency_ms", 99)} AS p99_ms,
           max(latency_ms) AS max_ms, avg(latency_ms) AS mean_ms
    FROM log_history WHERE latency_ms >= 0 GROUP BY 1, 2"""

SLOWEST_REQUESTS = """
    SELECT service, date,
           CAST(rank() OVER (PARTITION BY service, date ORDER BY latency_ms DESC) AS INT)
               AS slow_rank,
           latency_ms, event_time, endpoint, status, request_id
    FROM log_history WHERE latency_ms IS NOT NULL QUALIFY slow_rank <= 10"""

ROLLING_ERROR_RATE = f"""
    SELECT *, CAST(sum(requests) OVER trailing_hour AS BIGINT) AS requests_1h,
           CAST(sum(errors) OVER trailing_hour AS BIGINT) AS errors_1h,
           errors_1h / requests_1h AS error_rate_1h
    FROM (SELECT service, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
                 count(*) AS requests, {_ERROR_COUNT_SQL} AS errors
          FROM log_history WHERE status IS NOT NULL GROUP BY 1, 2)
    WINDOW trailing_hour AS (
        PARTITION BY service ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING)"""

ERROR_BUDGET = f"""
    SELECT *, 1 - errors / requests AS availability,
           sum(errors) OVER week / (0.02 * sum(requests) OVER week) AS budget_spent
    FROM (SELECT service, date, count(*) AS requests, {_ERROR_COUNT_SQL} AS errors
          FROM log_history WHERE status IS NOT NULL GROUP BY 1, 2)
    WINDOW week AS (PARTITION BY service ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)"""

_HOURLY_ERRORS = f"""
    SELECT service, date_trunc('hour', event_time) AS hour_start, {_ERROR_COUNT_SQL} AS errors
    FROM log_history GROUP BY 1, 2"""

ERROR_SPIKE_SCORES = f"""
    WITH hourly AS ({_HOURLY_ERRORS})
    SELECT this.service, this.hour_start, this.errors, count(past.errors) AS baseline_hours,
           avg(past.errors) AS baseline_mean,
           CASE WHEN count(past.errors) >= 6 AND count(DISTINCT past.errors) > 1
                THEN (this.errors - avg(past.errors)) / stddev_pop(past.errors) END AS z_score
    FROM hourly this LEFT JOIN hourly past ON past.service = this.service
        AND past.hour_start < this.hour_start
        AND past.hour_start >= this.hour_start - INTERVAL 24 HOUR
    WHERE this.service IS NOT NULL GROUP BY 1, 2, 3"""

ERROR_CORRELATION = f"""
    WITH hourly AS ({_HOURLY_ERRORS}),
    series AS (
        SELECT service, hour_start, coalesce(errors, 0) AS errors
        FROM (SELECT DISTINCT service FROM hourly WHERE errors > 0 AND service IS NOT NULL)
        CROSS JOIN (SELECT DISTINCT hour_start FROM hourly)
        LEFT JOIN hourly USING (service, hour_start))
    SELECT a.service AS service_a, b.service AS service_b,
           count(*) FILTER (a.errors > 0 AND b.errors > 0) AS shared_hours,
           CASE WHEN count(DISTINCT a.errors) > 1 AND count(DISTINCT b.errors) > 1
                THEN corr(a.errors, b.errors) END AS correlation
    FROM series a JOIN series b ON a.hour_start = b.hour_start AND a.service < b.service
    GROUP BY 1, 2"""

RECOVERY_TIMES = """
    SELECT failure.user_id, failure.endpoint, failure.event_time AS failed_at,
           min(success.event_time) AS recovered_at,
           (epoch_us(min(success.event_time)) - epoch_us(failure.event_time)) // 1000000 AS wait_s
    FROM log_history failure
    LEFT JOIN (SELECT * FROM log_history WHERE status BETWEEN 200 AND 299) success
        ON success.user_id = failure.user_id AND success.endpoint = failure.endpoint
        AND success.event_time > failure.event_time
    WHERE failure.status BETWEEN 500 AND 599 AND failure.user_id <> '' AND failure.endpoint <> ''
    GROUP BY 1, 2, 3"""

AGENT_ERROR_RATES = f"""
    SELECT split_part(user_agent, '/', 1) AS product,
           CASE WHEN contains(user_agent, '/') THEN regexp_extract(user_agent, '/([^ ]*)', 1) END
               AS version,
           count(*) AS requests, {_ERROR_COUNT_SQL} AS errors, {_ERROR_COUNT_SQL} / count(*) AS error_rate,
           count(DISTINCT nullif(ip, '')) AS addresses
    FROM log_history WHERE status IS NOT NULL GROUP BY 1, 2"""

ACTIVE_USERS = """
    WITH visits AS (
        SELECT DISTINCT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
        FROM log_history WHERE user_id <> '')
    SELECT days.date, count(*) FILTER (visits.date = days.date) AS daily_users,
           count(DISTINCT user_id) AS weekly_users,
           count(*) FILTER (first_date = days.date) AS new_users
    FROM (SELECT DISTINCT date FROM visits) days
    JOIN visits ON visits.date BETWEEN days.date - 6 AND days.date GROUP BY 1"""

USER_SESSIONS = f"""
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS requests, {_ERROR_COUNT_SQL} AS errors, count(DISTINCT service) AS services
    FROM {sessionize_sql("user_id")} GROUP BY user_id, session"""

ENDPOINT_TRANSITIONS = """
    WITH steps AS (
        SELECT DISTINCT user_id, event_time, array_to_string(list_transform(
            string_split(split_part(endpoint, '?', 1), '/'),
            lambda part: if(regexp_full_match(part, '[0-9]+'), '{id}', part)), '/') AS path
        FROM log_history WHERE user_id <> '' AND endpoint <> ''),
    moves AS (
        SELECT user_id, lag(path) OVER in_order AS from_path, path AS to_path FROM steps
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, path)
        QUALIFY event_time <= lag(event_time) OVER in_order + INTERVAL 1800 SECOND)
    SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT user_id) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
    FROM moves GROUP BY 1, 2"""

DENIAL_BURSTS = """
    SELECT ip, max(burst) AS peak_denials,
           first(event_time ORDER BY burst DESC, event_time) AS peak_at,
           count(*) AS denials, count(DISTINCT nullif(user_id, '')) AS users
    FROM (SELECT *, count(*) OVER (
              PARTITION BY ip ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING) AS burst
          FROM log_history WHERE status IN (401, 403) AND ip <> '')
    GROUP BY ip HAVING max(burst) >= 10"""

LINKED_USERS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_id, ip FROM log_history WHERE user_id <> '' AND ip <> ''),
    spokes AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY ip) AS b FROM uses),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reach AS (
        SELECT a AS user_id, a AS origin FROM links GROUP BY a HAVING a <= min(b)
        UNION
        SELECT b, origin FROM reach JOIN links ON a = user_id AND b > origin),
    members AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY 1)
    SELECT user_id, group_id, group_users, group_addresses
    FROM members JOIN (
        SELECT group_id, count(DISTINCT user_id) AS group_users,
               count(DISTINCT ip) AS group_addresses
        FROM members JOIN uses USING (user_id) GROUP BY 1) USING (group_id)"""

REQUEST_TRACES = """
    SELECT request_id, count(DISTINCT event_hash) AS events, min(event_time) AS first_seen,
           max(event_time) AS last_seen, list_sort(list_distinct(list(service))) AS services,
           max(status) AS worst_status, max(latency_ms) AS max_latency_ms
    FROM log_history WHERE request_id <> '' GROUP BY request_id"""

MESSAGES_WITH_TIMEOUT = """
    SELECT event_time, service, level, request_id, source_file, message,
           CAST(instr(translate(message, 'TIMEOU', 'timeou'), 'timeout') AS INT) AS match_at
    FROM log_history WHERE match_at > 0"""

MESSAGE_PATTERNS = f"""
    SELECT level, {_MESSAGE_PATTERN_SQL} AS pattern, count(*) AS row_count, count(DISTINCT service) AS services,
           min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM log_history WHERE message IS NOT NULL GROUP BY 1, 2"""

NEW_ERROR_PATTERNS = f"""
    SELECT service, {_MESSAGE_PATTERN_SQL} AS pattern, min(event_time) AS first_seen, count(*) AS row_count,
           count(DISTINCT nullif(user_id, '')) AS users
    FROM log_history WHERE level = 'ERROR' AND message IS NOT NULL
    GROUP BY 1, 2 HAVING min(event_time) >= TIMESTAMPTZ '2025-03-12 00:00:00+00'"""

SOURCE_FILE_LINEAGE = """
    SELECT source_file, count(*) AS row_count, count(DISTINCT event_hash) AS events,
           count(DISTINCT ingestion_time_utc) AS loads,
           count(DISTINCT (date, hour)) AS partitions_touched,
           min(event_time) AS first_event, max(event_time) AS last_event,
           count(DISTINCT event_hash) FILTER (files > 1) AS shared_events,
           source_file IN (SELECT 's3://' || object_key FROM raw_objects) AS still_listed
    FROM (SELECT *, count(DISTINCT source_file) OVER (PARTITION BY event_hash) AS files
          FROM log_history)
    GROUP BY source_file"""

DUPLICATE_CAUSES = """
    SELECT date, row_count, events, row_count - loads AS replayed, loads - files AS reloaded,
           files - events AS resent
    FROM (SELECT date, count(*) AS row_count, count(DISTINCT event_hash) AS events,
                 count(DISTINCT (event_hash, source_file)) AS files,
                 count(DISTINCT (event_hash, source_file, ingestion_time_utc)) AS loads
          FROM log_history GROUP BY date)"""

INGESTION_LAG = f"""
    SELECT service, date, count(*) AS row_count, {percentile("lag_s", 50)} AS p50_lag_s,
           {percentile("lag_s", 95)} AS p95_lag_s, max(lag_s) AS max_lag_s
    FROM (SELECT *, {seconds_between("event_time", "ingestion_time_utc")} AS lag_s FROM log_history)
    GROUP BY 1, 2"""

LATE_APPENDS = """
    SELECT date, hour, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
           count(DISTINCT source_file) FILTER (is_late) AS late_files,
           count(*) FILTER (is_late) / count(*) AS late_share,
           max(ingestion_time_utc) AS last_append
    FROM (SELECT *, ingestion_time_utc > date_trunc('hour', event_time) + INTERVAL 2 HOUR AS is_late
          FROM log_history)
    GROUP BY 1, 2"""
