"""What the named queries of this package return, restated in plain SQL for DuckDB.

The statements read a snapshot's tables as views, in a session whose time zone is UTC. They favour
the obvious over the fast, because the tests use them as a second opinion.
"""

NOW_EPOCH_SECONDS = "TIMESTAMPTZ '2025-03-17 00:00:00+00'"
NOW_SECOND = 1742169600

LOG_FIELD_LIST = (
    "timestamp, level, service, endpoint, method, status, message, latency_ms, "
    "request_id, user_id, ip, user_agent"
)
EVENT_COLUMN_LIST = (
    "event_time, date, hour, level, service, endpoint, method, status, message, latency_ms, "
    "request_id, user_id, ip, user_agent, source_file, ingestion_time_utc, event_hash"
)

_LEVEL_IS_VALID = (
    "(level IS NULL OR upper(level) IN ('INFO', 'WARN', 'ERROR', 'DEBUG'))"
)
_STATUS_IS_VALID = "(status IS NULL OR status BETWEEN 100 AND 599)"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIME_PATTERN = rf"\d{{4}}-\d\d-\d\d[T ]{_TIME_OF_DAY_PATTERN}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
_PLAIN_TIME_PATTERN = rf"\d{{4}}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}"


def percentile(value: str, percent: int) -> str:
    """The smallest value with at least `percent` percent of its group at or below it."""
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


def seconds_between(start: str, end: str) -> str:
    """Whole seconds from one time to another, cut downward."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1e6) AS BIGINT)"


def with_event_time(records: str, text_pattern: str = _ISO_TIME_PATTERN) -> str:
    """The records with `own_time`, which is null if unreadable, and the time columns."""
    return rf"""(
        SELECT *, own_time IS NULL AS used_fallback, coalesce(own_time, {NOW_EPOCH_SECONDS}) AS event_time,
               CAST(coalesce(own_time, {NOW_EPOCH_SECONDS}) AS DATE) AS date,
               strftime(coalesce(own_time, {NOW_EPOCH_SECONDS}), '%H') AS hour
        FROM (
            SELECT *, CASE WHEN second BETWEEN -62135596800 AND 253402300799
                           THEN to_timestamp(second) END AS own_time
            FROM (
                SELECT *, CASE
                    WHEN regexp_full_match(timestamp, '\d{{10,12}}')
                        THEN try_cast(timestamp AS BIGINT)
                    WHEN regexp_full_match(timestamp, '\d{{13,}}')
                        THEN try_cast(timestamp AS BIGINT) // 1000
                    WHEN regexp_full_match(timestamp, '{text_pattern}')
                        THEN CAST(epoch(try_cast(
                            regexp_replace(timestamp, '\.\d+', '') AS TIMESTAMPTZ)) AS BIGINT)
                    END AS second
                FROM {records})))"""


def with_event_hash(records: str) -> str:
    """The records normalized, timed, traced and fingerprinted, with `is_valid`."""
    return f"""(
        SELECT * REPLACE (upper(level) AS level, upper(method) AS method),
               {_LEVEL_IS_VALID} AND {_STATUS_IS_VALID} AS is_valid,
               's3://' || object_key AS source_file, {NOW_EPOCH_SECONDS} AS ingestion_time_utc,
               sha256(concat(service, '|', endpoint, '|', upper(method), '|', status, '|',
                             message, '|', strftime(event_time, '%Y-%m-%d %H:%M:%S'))) AS event_hash
        FROM {with_event_time(records)})"""


def build_curation_sql(records: str, keys: str = "event_hash") -> str:
    """One curated row for each value of `keys` among the valid records."""
    return f"""
        SELECT {EVENT_COLUMN_LIST} FROM {with_event_hash(records)} WHERE is_valid
        QUALIFY row_number() OVER (
            PARTITION BY {keys}
            ORDER BY request_id, source_file, level, latency_ms, user_id, ip, user_agent,
                     service, endpoint, method, status, message) = 1"""


EVENT_TIMES = f"""
    SELECT object_key, line_no, event_time, date, hour, used_fallback FROM {with_event_time("raw_logs")}"""

EVENT_TIMES_WITHOUT_ISO = f"""
    SELECT object_key, line_no, timestamp, event_time, used_fallback
    FROM {with_event_time("raw_logs", _PLAIN_TIME_PATTERN)}"""

PARSED_TIME_PARTITIONS = f"""
    SELECT object_key, line_no, CAST(own_time AS DATE) AS date, strftime(own_time, '%H') AS hour
    FROM {with_event_time("raw_logs")}"""

NORMALIZED_FIELDS = """
    SELECT object_key, line_no, upper(level) AS level, upper(method) AS method, status
    FROM raw_logs"""

VALID_LEVELS = f"""
    SELECT object_key, line_no, upper(level) AS level FROM raw_logs WHERE {_LEVEL_IS_VALID}"""

VALID_STATUSES = (
    f"SELECT object_key, line_no, status FROM raw_logs WHERE {_STATUS_IS_VALID}"
)

LINEAGE = f"SELECT object_key, line_no, source_file, ingestion_time_utc FROM {with_event_hash('raw_logs')}"

EVENT_HASHES = f"SELECT object_key, line_no, event_hash FROM {with_event_hash('raw_logs')} WHERE is_valid"

CONFORMED_RECORDS = f"""
    SELECT {EVENT_COLUMN_LIST}
    FROM (SELECT * FROM raw_logs UNION ALL BY NAME SELECT * FROM log_history WHERE false)"""

CURATED_PER_FILE = build_curation_sql("raw_logs", "source_file, event_hash")

CURATED_SINGLE_RUN = build_curation_sql("raw_logs")

OUTCOMES = """
    SELECT object_key, line_no, CASE
        WHEN upper(level) = 'ERROR' AND status >= 500 THEN 'server_error'
        WHEN upper(level) = 'ERROR' OR status >= 400 THEN 'client_error'
        WHEN upper(level) = 'WARN' THEN 'latency_warning'
        ELSE 'success' END AS outcome
    FROM raw_logs"""

REJECTED_ROWS = f"""(
    SELECT * REPLACE (upper(level) AS level, upper(method) AS method),
           NOT {_LEVEL_IS_VALID} AS bad_level, NOT {_STATUS_IS_VALID} AS bad_status
    FROM raw_logs WHERE NOT ({_LEVEL_IS_VALID} AND {_STATUS_IS_VALID}))"""

REJECTED_RECORDS = f"""
    SELECT object_key, line_no, level, method, status, bad_level, bad_status FROM {REJECTED_ROWS}"""

_AUDIT_AGGREGATES = """
    count(*) AS rows_read,
    count(*) FILTER (used_fallback) AS rows_fallback,
    count(*) FILTER (is_valid) AS rows_valid,
    count(*) FILTER (NOT is_valid) AS rows_rejected,
    count(*) FILTER (is_valid) - count(DISTINCT event_hash) FILTER (is_valid) AS rows_duplicate,
    count(DISTINCT event_hash) FILTER (is_valid) AS rows_kept"""

AUDIT_SINGLE_RUN = f"SELECT {_AUDIT_AGGREGATES} FROM {with_event_hash('raw_logs')}"

AUDIT_PER_FILE = f"SELECT object_key, {_AUDIT_AGGREGATES} FROM {with_event_hash('raw_logs')} GROUP BY object_key"

FIELD_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
               count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
               CAST(max(length(value)) AS INT) AS max_length
        FROM (SELECT CAST({name} AS VARCHAR) AS value FROM raw_logs)"""
    for name in LOG_FIELD_LIST.split(", ")
)

TIMESTAMP_FORMATS = f"""
    SELECT service, regexp_replace(timestamp, '[0-9]', '9', 'g') AS shape, count(*) AS records,
           count(*) FILTER (used_fallback) AS unreadable
    FROM {with_event_time("raw_logs")} GROUP BY 1, 2"""

UNKNOWN_FIELDS = f"""
    WITH known AS (SELECT string_split('{LOG_FIELD_LIST}', ', ') AS names),
    keys AS (
        SELECT object_key, unnest(list_distinct(json_keys(try_cast(line AS JSON)))) AS field_name
        FROM raw_lines)
    SELECT field_name, count(*) AS line_count, count(DISTINCT object_key) AS file_count,
           bool_or(list_contains(names, lower(field_name))) AS case_variant
    FROM keys, known WHERE NOT list_contains(names, field_name) GROUP BY field_name"""

MERGED_REQUESTS = f"""
    SELECT event_hash, min(event_time) AS event_time, count(*) AS records,
           count(DISTINCT nullif(request_id, '')) AS requests,
           count(*) FILTER (used_fallback) AS fallback_records
    FROM {with_event_hash("raw_logs")} WHERE is_valid GROUP BY event_hash HAVING requests >= 2"""

MISPARTITIONED_RECORDS = rf"""
    WITH placed AS (
        SELECT object_key, own_time, regexp_extract(
            object_key, '(/year=\d{{4}}/month=\d\d/day=\d\d/)(hour=\d\d/)?',
            ['day', 'hour']) AS folder
        FROM {with_event_time("raw_logs")})
    SELECT object_key, count(*) AS records, count(own_time) AS dated,
           CASE WHEN min(folder.day) <> '' THEN count(*) FILTER (
               strftime(own_time, '/year=%Y/month=%m/day=%d/') <> folder.day) END AS other_day,
           CASE WHEN min(folder.hour) <> '' THEN count(*) FILTER (
               strftime(own_time, '/year=%Y/month=%m/day=%d/hour=%H/') <> folder.day || folder.hour)
           END AS other_hour
    FROM placed GROUP BY object_key"""

HOURLY_HEALTH = f"""
    SELECT date, hour, coalesce(service, '') AS service, count(*) AS requests,
           count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
           count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
    FROM ({CURATED_SINGLE_RUN}) GROUP BY 1, 2, 3"""

_NOTIFICATIONS = """(
    SELECT arrived_at, delivery_id, record_index, record.s3.bucket.name AS bucket,
           record.s3.object.key AS key, coalesce(record.s3.object.etag, '') AS etag
    FROM (SELECT *, unnest(records) AS record,
                 CAST(generate_subscripts(records, 1) - 1 AS INT) AS record_index
          FROM notifications))"""

# A key is decoded piece by piece: an escaped sequence of the length that its first byte calls
# for, any other escape, or a plain character. A piece that is not UTF-8 gives U+FFFD.
_UTF8_CONTINUATION_PATTERN = "(?:%[89ab][0-9a-f])"
_KEY_TOKEN_PATTERN = f"(?is)%[cd][0-9a-f]{_UTF8_CONTINUATION_PATTERN}|%e[0-9a-f]{_UTF8_CONTINUATION_PATTERN}{{1,2}}|%f[0-4]{_UTF8_CONTINUATION_PATTERN}{{1,3}}|%[0-9a-f]{{2}}|."
DECODED_NOTIFICATIONS = f"""(
    SELECT *, bucket || '/' || key AS object_key,
           bucket IS NOT NULL AND key LIKE 'raw/%' AND (key LIKE '%.json' OR key LIKE '%.gz')
               AS is_eligible
    FROM (
        SELECT * REPLACE (array_to_string(list_transform(
            regexp_extract_all(replace(key, '+', ' '), '{_KEY_TOKEN_PATTERN}'),
            lambda piece: CASE WHEN length(piece) = 1 THEN piece
                               ELSE coalesce(try(url_decode(piece)), chr(65533)) END), '') AS key)
        FROM {_NOTIFICATIONS}))"""

_ARRIVAL_ORDER = (
    "PARTITION BY object_key ORDER BY arrived_at, delivery_id, record_index"
)

FIRST_NOTIFICATIONS = f"""(
    SELECT object_key, arrived_at, delivery_id, record_index, etag FROM {DECODED_NOTIFICATIONS}
    WHERE is_eligible QUALIFY row_number() OVER ({_ARRIVAL_ORDER}) = 1)"""

ACTIVE_CLAIMS = f"(SELECT object_key, etag, ttl FROM ledger WHERE ttl IS NULL OR ttl > {NOW_SECOND})"

NOTIFICATION_RECORDS = f"SELECT * FROM {_NOTIFICATIONS}"

DECODED_KEYS = (
    f"SELECT delivery_id, record_index, key, object_key FROM {DECODED_NOTIFICATIONS}"
)

ELIGIBLE_RECORDS = f"""
    SELECT delivery_id, record_index, object_key FROM {DECODED_NOTIFICATIONS} WHERE is_eligible"""

UNCLAIMED_FILES = (
    f"SELECT * FROM {FIRST_NOTIFICATIONS} ANTI JOIN {ACTIVE_CLAIMS} USING (object_key)"
)

RUNS_AT_FIRST_NOTIFICATION = f"""
    SELECT object_key, etag, 's3://' || object_key AS input_path,
           's3://example-curated/clean/' AS output_prefix,
           left(md5(object_key || '/' || epoch_us(arrived_at) // 1000000), 12) AS run_id,
           arrived_at AS admitted_at
    FROM {FIRST_NOTIFICATIONS}"""

LEDGER_WITH_NEW_CLAIMS = f"""
    SELECT object_key, etag, ttl, false AS is_new FROM ledger
    UNION ALL
    SELECT object_key, etag, {NOW_SECOND} + 604800, true
    FROM {FIRST_NOTIFICATIONS} ANTI JOIN ledger USING (object_key)"""

NOTIFICATION_DECISIONS = f"""
    SELECT delivery_id, record_index, object_key, etag, CASE
        WHEN object_key IS NULL THEN 'malformed'
        WHEN NOT is_eligible THEN 'ineligible'
        WHEN object_key IN (SELECT object_key FROM {ACTIVE_CLAIMS}) THEN 'claimed'
        WHEN row_number() OVER (
            PARTITION BY object_key, is_eligible ORDER BY arrived_at, delivery_id, record_index) > 1
            THEN 'repeat'
        ELSE 'admitted' END AS decision
    FROM {DECODED_NOTIFICATIONS}"""

REPLAYED_ADMISSIONS = f"""
    WITH RECURSIVE notices AS (
        SELECT object_key, arrived_at, etag, epoch_us(arrived_at) // 1000000 AS second,
               row_number() OVER ({_ARRIVAL_ORDER}) AS n
        FROM {DECODED_NOTIFICATIONS} WHERE is_eligible),
    walk AS (
        SELECT object_key, n, 1 AS admission_no, arrived_at, etag, second + 604800 AS ttl
        FROM notices WHERE n = 1
        UNION ALL
        SELECT next.object_key, next.n, admission_no + CAST(next.second >= ttl AS INT),
               next.arrived_at, next.etag, if(next.second >= ttl, next.second + 604800, ttl)
        FROM walk JOIN notices AS next ON next.object_key = walk.object_key AND next.n = walk.n + 1)
    SELECT object_key, admission_no, min(arrived_at) AS admitted_at, arg_min(etag, n) AS etag,
           min(ttl) AS ttl, count(*) - 1 AS skipped
    FROM walk GROUP BY object_key, admission_no"""

MODIFIED_FILES = f"""
    SELECT object_key, claim.etag AS claimed_etag, raw_objects.etag AS current_etag,
           modified_at, ttl
    FROM raw_objects JOIN {ACTIVE_CLAIMS} AS claim USING (object_key)
    WHERE claim.etag NOT IN ('', raw_objects.etag)"""

RECONCILED_FILES = rf"""
    SELECT object_key, notices, claimed, rows_loaded, CASE
        WHEN rows_loaded > 0 THEN 'loaded' WHEN size_bytes = 0 THEN 'empty'
        WHEN claimed THEN 'blocked' WHEN notices = 0 THEN 'unannounced' ELSE 'waiting' END AS state
    FROM (
        SELECT object_key, size_bytes,
               (SELECT count(*) FROM {DECODED_NOTIFICATIONS} n WHERE n.object_key = o.object_key)
                   AS notices,
               object_key IN (SELECT object_key FROM {ACTIVE_CLAIMS}) AS claimed,
               (SELECT count(*) FROM log_history WHERE source_file = 's3://' || o.object_key)
                   AS rows_loaded
        FROM raw_objects o WHERE regexp_full_match(object_key, '(?s)[^/]*/raw/.*\.(json|gz)'))"""

ALARM_WINDOWS = """
    SELECT function_name, metric, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
           CAST(sum(coalesce(value, 0)) AS BIGINT) AS total, if(total > 0, 'ALARM', 'OK') AS state
    FROM metric_samples WHERE function_name IS NOT NULL AND metric IN ('Errors', 'Throttles')
    GROUP BY 1, 2, 3"""

ALARM_TRANSITIONS = f"""
    SELECT function_name, metric, window_start + INTERVAL 5 MINUTE AS changed_at, state, total
    FROM ({ALARM_WINDOWS})
    QUALIFY state <> lag(state, 1, 'OK') OVER (
        PARTITION BY function_name, metric ORDER BY window_start)"""

ALARM_EPISODES = f"""
    WITH spans AS (
        SELECT function_name, metric, changed_at AS raised_at, lead(changed_at) OVER (
            PARTITION BY function_name, metric ORDER BY changed_at) AS cleared_at
        FROM ({ALARM_TRANSITIONS}) QUALIFY state = 'ALARM')
    SELECT function_name, metric, raised_at, cleared_at, count(*) AS alarm_windows,
           CAST(sum(total) AS BIGINT) AS total
    FROM spans JOIN ({ALARM_WINDOWS}) USING (function_name, metric)
    WHERE window_start + INTERVAL 5 MINUTE >= raised_at
      AND (cleared_at IS NULL OR window_start + INTERVAL 5 MINUTE < cleared_at)
    GROUP BY 1, 2, 3, 4"""

STATE_CHANGES = """(
    SELECT * FROM job_events WHERE source = 'aws.glue' AND detail_type = 'Glue Job State Change')"""

END_EVENTS = f"""(
    SELECT * FROM {STATE_CHANGES}
    WHERE state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'ERROR', 'STOPPED'))"""

_FIRST_END_EVENTS = f"""(
    SELECT job_run_id, ts AS ended_at, state AS end_state FROM {END_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY ts, event_id) = 1)"""

FAILURE_DELIVERIES = f"""
    SELECT event_id, ts, job_name, state, job_run_id FROM {END_EVENTS}
    WHERE job_name = 'log-etl-job' AND state <> 'SUCCEEDED'"""

JOB_FAILURES = f"SELECT DISTINCT * FROM ({FAILURE_DELIVERIES})"

FAILURES_DURING_ALARMS = f"""
    SELECT event_id, ts, state, count(*) FILTER (metric = 'Errors') AS error_alarms,
           count(*) FILTER (metric = 'Throttles') AS throttle_alarms,
           max(raised_at) AS latest_raised_at
    FROM ({JOB_FAILURES}) LEFT JOIN ({ALARM_EPISODES})
        ON raised_at <= ts AND (cleared_at IS NULL OR cleared_at > ts)
    GROUP BY 1, 2, 3"""

RUN_REPORT = f"""
    SELECT job_run_id, job_name, started_at, ended_at,
           if(start_error IS NULL, coalesce(end_state, 'UNFINISHED'), 'REFUSED') AS outcome,
           {seconds_between("started_at", "ended_at")} AS duration_s
    FROM run_starts
    LEFT JOIN (SELECT job_run_id, min(ts) AS started_at FROM {STATE_CHANGES}
               WHERE state = 'RUNNING' GROUP BY 1) USING (job_run_id)
    LEFT JOIN {_FIRST_END_EVENTS} USING (job_run_id)"""

DAILY_CONCURRENCY = f"""
    WITH runs AS (SELECT * FROM ({RUN_REPORT}) WHERE ended_at > started_at),
    levels AS (
        SELECT job_name, started_at, (
            SELECT count(*) FROM runs other
            WHERE other.job_name = runs.job_name AND other.started_at <= runs.started_at
              AND other.ended_at > runs.started_at) AS running
        FROM runs)
    SELECT job_name, CAST(started_at AS DATE) AS date, count(*) AS runs_started,
           max(running) AS peak_running,
           first(started_at ORDER BY running DESC, started_at) AS peak_at
    FROM levels GROUP BY 1, 2"""

LATEST_RUN_REQUESTS = """(
    SELECT input_path, job_run_id, start_error, count(*) OVER (PARTITION BY input_path) AS attempts
    FROM run_starts WHERE job_name = 'log-etl-job'
    QUALIFY row_number() OVER (
        PARTITION BY input_path ORDER BY requested_at DESC, job_run_id DESC) = 1)"""

FAILED_LATEST_RUNS = f"""(
    SELECT * FROM {LATEST_RUN_REQUESTS} JOIN {_FIRST_END_EVENTS} USING (job_run_id)
    WHERE start_error IS NULL AND end_state <> 'SUCCEEDED')"""

LEDGER_WITHOUT_FAILED_RUNS = f"""
    SELECT object_key, etag, ttl
    FROM ledger ANTI JOIN {FAILED_LATEST_RUNS} ON input_path = 's3://' || object_key"""

INTAKE_DELAYS = f"""
    WITH loads AS (
        SELECT CAST(arrived_at AS DATE) AS date,
               {seconds_between("arrived_at", "requested_at")} AS waiting,
               {seconds_between("requested_at", "started_at")} AS starting,
               {seconds_between("started_at", "ended_at")} AS running,
               {seconds_between("arrived_at", "ended_at")} AS total
        FROM {FIRST_NOTIFICATIONS} JOIN run_starts ON input_path = 's3://' || object_key
        JOIN ({RUN_REPORT}) USING (job_run_id, job_name)
        WHERE job_name = 'log-etl-job' AND outcome = 'SUCCEEDED'
        QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY ended_at, job_run_id) = 1)
    SELECT date, stage, count(*) AS files, {percentile("seconds", 50)} AS p50_s,
           {percentile("seconds", 95)} AS p95_s, max(seconds) AS max_s
    FROM (UNPIVOT loads ON waiting, starting, running, total INTO NAME stage VALUE seconds)
    GROUP BY 1, 2"""
