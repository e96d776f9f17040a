"""DuckDB SQL equivalents of this package's named queries."""

from logkiln.operators.duckdb_sql import (
    LOG_FIELD_LIST,
    REJECTED_ROWS,
    build_curation_sql,
    with_event_hash,
    with_event_time,
)


def _is_integer(field: str, sql_type: str) -> str:
    return f"""(coalesce(json_type(body, '$.{field}'), 'NULL') = 'NULL' OR (
        json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')
        AND try_cast(body ->> '{field}' AS {sql_type}) IS NOT NULL))"""


VALIDATED_LINES = f"""(
    SELECT *, coalesce(json_type(body) = 'OBJECT' AND {_is_integer("status", "INT")}
                       AND {_is_integer("latency_ms", "BIGINT")}, false) AS is_well_formed
    FROM (SELECT *, try_cast(line AS JSON) AS body FROM raw_lines
          WHERE trim(line, ' ' || chr(9)) <> ''))"""

_FIELDS = ", ".join(
    f"CAST(body ->> '{name}' AS {sql_type}) AS {name}"
    for name in LOG_FIELD_LIST.split(", ")
    for sql_type in [{"status": "INT", "latency_ms": "BIGINT"}.get(name, "VARCHAR")]
)

PARSED_RECORDS = (
    f"(SELECT object_key, {_FIELDS} FROM {VALIDATED_LINES} WHERE is_well_formed)"
)

WELL_FORMED_RECORDS = f"""
    SELECT 's3://' || object_key AS source_file, {LOG_FIELD_LIST} FROM {PARSED_RECORDS}"""

MALFORMED_LINES = rf"""
    SELECT object_key, line, CASE
        WHEN regexp_matches(line, '^\s*\[\s*[{{\]]') THEN 'array'
        WHEN NOT regexp_matches(line, '^\s*\{{') THEN 'not_an_object'
        WHEN body IS NULL THEN 'broken_json'
        ELSE 'bad_value' END AS reason
    FROM {VALIDATED_LINES} WHERE NOT is_well_formed"""

WRITTEN_EVENTS = build_curation_sql("raw_logs")

EXPORTED_RECORDS = f"SELECT {LOG_FIELD_LIST} FROM raw_logs"

EXPORTED_REJECTS = f"SELECT {LOG_FIELD_LIST} FROM {REJECTED_ROWS}"

SIZED_PARTITIONS = f"""
    SELECT date, hour, count(*) AS row_count, count(*) // 250000 + 1 AS files
    FROM {with_event_hash("raw_logs")} WHERE is_valid GROUP BY date, hour"""

RAW_LAYOUT = f"""
    SELECT coalesce(nullif(service, ''), 'unknown') AS service, strftime(date, '%Y') AS year,
           strftime(date, '%m') AS month, strftime(date, '%d') AS day, count(*) AS records,
           (count(*) + 1999) // 2000 AS file_count, least(count(*), 2000) AS largest_file
    FROM {with_event_time("raw_logs")} GROUP BY 1, 2, 3, 4"""

ROLLED_FILES = f"""
    SELECT service, year, month, day, least(records - first, 100) AS lines
    FROM (SELECT *, unnest(range(0, records, 100)) AS first FROM ({RAW_LAYOUT}))"""
