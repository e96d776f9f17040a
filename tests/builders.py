"""Builders for small test rows and files. All data is synthetic."""

import gzip
import itertools
import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logkiln import schemas
from logkiln.operators import runs
from logkiln.sources.snapshot import TABLES

T0 = datetime(2025, 3, 8, tzinfo=UTC)
NOW = datetime(2025, 3, 17, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR

_id_counter = itertools.count(1)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def make_arrow_table(columns: schemas.Columns, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schemas.to_ddl(columns)))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, columns: schemas.Columns | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given columns, or with the schema of the named table."""
    columns = TABLES[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples (plain values for a single column), with nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_record(seconds: float = 0, **fields) -> dict:
    """Build a valid raw log record."""
    return {
        "timestamp": at(seconds).isoformat(),
        "level": "INFO",
        "service": "shop",
        "endpoint": "/cart",
        "method": "GET",
        "status": 200,
        "message": "done",
        "latency_ms": 10,
        "request_id": f"request-{next(_id_counter):06d}",
        "user_id": "ann",
        "ip": "192.0.2.1",
        "user_agent": "tester/1.0 (test)",
        **fields,
    }


def raw_logs(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    numbered_rows = (
        {"object_key": "bucket/raw/a.json", "line_no": line_no, **row}
        for line_no, row in enumerate(records, 1)
    )
    return make_df(spark, "raw_logs", numbered_rows)


def event(seconds: float = 0, **fields) -> dict:
    """Build a curated event row with a unique `event_hash`."""
    event_time = at(seconds)
    return {
        **make_record(seconds),
        "event_time": event_time,
        "date": event_time.date(),
        "hour": f"{event_time.hour:02d}",
        "source_file": "s3://bucket/raw/old.json",
        "ingestion_time_utc": event_time + timedelta(minutes=5),
        "event_hash": f"{next(_id_counter):064x}",
        **fields,
    }


def events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.EVENT_COLUMNS, rows)


def make_notification(
    seconds: float, *keys: str | None, bucket: str | None = "bucket", etag="tag"
) -> dict:
    """Build an S3 event notification for the given URL-encoded object keys."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "etag": etag}}}
        for key in keys
    ]
    return {
        "delivery_id": next(_id_counter),
        "arrived_at": at(seconds),
        "records": records,
    }


def sample(
    seconds: float, value: int | None, metric="Errors", function_name="intake"
) -> dict:
    return {
        "ts": at(seconds),
        "function_name": function_name,
        "metric": metric,
        "value": value,
    }


def make_job_event(
    seconds: float, run: int | None, state: str | None, **fields
) -> dict:
    return {
        "event_id": next(_id_counter),
        "ts": at(seconds),
        "source": runs.EVENT_SOURCE,
        "detail_type": runs.STATE_CHANGE_DETAIL_TYPE,
        "job_name": runs.CURATION_JOB,
        "state": state,
        "job_run_id": run,
        **fields,
    }


def make_run_start(
    seconds: float, run: int, key: str = "bucket/raw/a.json", **fields
) -> dict:
    return {
        "job_run_id": run,
        "job_name": runs.CURATION_JOB,
        "input_path": f"s3://{key}",
        "requested_at": at(seconds),
        **fields,
    }


def write_log(path: Path, *lines: str | Mapping) -> None:
    """Write a log file with no trailing newline, gzipped if the path ends in `.gz`."""
    data = "\n".join(
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def list_data_files(folder: Path, pattern: str = "*.parquet") -> set[Path]:
    return {path for path in folder.rglob(pattern) if not path.name.startswith(".")}


def unique_table_name() -> str:
    return f"logs_db.test_{uuid.uuid4().hex}"


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash_once(monkeypatch, target, name: str, after: bool = False) -> None:
    """Make the next call to a function raise `Crash`, running the original first if `after`."""
    original = getattr(target, name)

    def raise_crash(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise Crash(name)

    monkeypatch.setattr(target, name, raise_crash)


class Mounts:
    """A ViewFS mount table in the session config, for paths only Hadoop connectors can open."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._name = f"site{uuid.uuid4().hex}"
        self._keys = set()
        self.root = f"viewfs://{self._name}"
        self._set("fs.viewfs.impl.disable.cache", "true")

    def link(self, name: str, folder: Path | None) -> str:
        """Mount `folder` (an unreachable filesystem if None) at `root/name` and return the root."""
        target = folder.as_uri() if folder else "offline://nowhere/"
        self._set(f"fs.viewfs.mounttable.{self._name}.link./{name}", target)
        return self.root

    def close(self) -> None:
        for key in self._keys:
            self._spark.conf.unset(key)

    def _set(self, key: str, value: str) -> None:
        self._keys.add(key)
        self._spark.conf.set(key, value)


def expect_crash(query: StreamingQuery) -> None:
    with pytest.raises(StreamingQueryException, match="Crash"):
        query.awaitTermination()
