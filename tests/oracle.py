"""Compare a Spark result with what DuckDB computes from the same snapshot."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from logkiln.sources.snapshot import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def diff_against_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> str:
    """Describe the first mismatch with the result of `sql`, ignoring row order; empty if none."""
    expected = connection.sql(sql).to_arrow_table()
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} are not {expected.column_names}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows are not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if not all(map(_same, actual_row, expected_row)):
            return f"row {actual_row} is not {expected_row}"
    return ""


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list[str]:
        return [
            str(value.timestamp() if isinstance(value, datetime) else value)
            for value in row
            if not isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=non_float_sort_key
    )


def _same(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
