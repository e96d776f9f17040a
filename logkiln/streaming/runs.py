"""Monitor job runs from streams of start requests and state changes."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions import times
from logkiln.operators import runs
from logkiln.sinks.alerts import AlertLog
from logkiln.sources.curated import collect_distinct_dates, read_date_partitioned
from logkiln.storage import files
from logkiln.storage.scratch import cached
from logkiln.storage.versioned import VersionedTable
from logkiln.streaming.batches import Progress, each_batch, each_batch_once

FAILURE_COLUMNS = {
    "event_id": "bigint",
    "ts": "timestamp",
    "job_name": "string",
    "state": "string",
    "job_run_id": "bigint",
}
OPEN_RUN_COLUMNS = {
    "job_run_id": "bigint",
    "job_name": "string",
    "requested_at": "timestamp",
    "deadline": "timestamp",
}
_END_COLUMNS = {"ended_run_id": "bigint", "ended_at": "timestamp", "date": "date"}


def open_failure_log(spark: SparkSession, location: str) -> AlertLog:
    """Open the alert log that `stream_failure_alerts` appends to."""
    return AlertLog(spark, location, FAILURE_COLUMNS, "ts")


def stream_failure_alerts(
    job_events: DataFrame,
    alerts: AlertLog,
    progress: Progress,
    job_names: Sequence[str] = (runs.CURATION_JOB,),
) -> StreamingQuery:
    """Append one alert per failure of the given jobs, even if its event is late or duplicated."""
    failures = runs.filter_failed_jobs(job_events, job_names)
    return each_batch(
        failures, lambda batch_df, _: alerts.add(batch_df.distinct()), progress
    )


def open_run_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table maintained by `stream_overdue_runs`, partitioned by deadline date."""
    return VersionedTable(spark, location, OPEN_RUN_COLUMNS)


def find_overdue_runs(
    table: VersionedTable, as_of: datetime | None = None
) -> DataFrame:
    """Return open runs past their deadline. A run can become overdue without any new input."""
    return table.read().filter(
        F.col("deadline") < times.as_timestamp_column(as_of or datetime.now(UTC))
    )


def stream_overdue_runs(
    run_starts: DataFrame,
    job_events: DataFrame,
    table: VersionedTable,
    progress: Progress,
    timeout_seconds: int = times.HOUR,
) -> StreamingQuery:
    """Maintain a table of accepted runs that are not known to have ended by their deadline.

    Query it with `find_overdue_runs`. Each batch rewrites only the affected deadline partitions.
    Either stream may lag: a late-arriving end event removes its run from the table, and end events
    are stored alongside the table, partitioned by date, to match requests that arrive later.
    """
    spark = table.spark
    end_events_path = files.join(table.root, "end_events")
    requests = run_starts.filter(F.col("start_error").isNull()).select(
        "job_run_id",
        "job_name",
        "requested_at",
        times.add_seconds("requested_at", timeout_seconds).alias("deadline"),
    )
    end_events = runs.filter_state_changes(job_events, runs.END_STATES).select(
        "job_run_id", F.col("ts").alias("ended_at")
    )

    def update_open_runs(batch_df: DataFrame, metadata: Mapping) -> None:
        with cached(batch_df):
            new_requests = batch_df.filter(F.col("ended_at").isNull()).drop("ended_at")
            new_end_events = _select_boundary_end_events(
                batch_df.filter(F.col("ended_at").isNotNull()), timeout_seconds
            )
            # A replayed batch appends duplicate end events, which does not affect the result.
            new_end_events.hint("rebalance", "date").write.parquet(
                end_events_path, "append", "date"
            )
            date_range = F.sequence(
                times.utc_date("requested_at"), times.utc_date("deadline")
            )
            dates = collect_distinct_dates(
                new_requests.select(F.explode(date_range).alias("date"))
            )
            known_end_events = new_end_events.unionByName(
                read_date_partitioned(spark, end_events_path, _END_COLUMNS, dates)
            )
            deadline_dates = collect_distinct_dates(
                _affected_deadline_dates(new_requests, new_end_events, timeout_seconds)
            )
            open_runs = _exclude_ended_in_time(
                table.read(deadline_dates).unionByName(new_requests), known_end_events
            )
            table.replace_parts(
                deadline_dates, open_runs, times.utc_date("deadline"), metadata
            )

    run_events = requests.unionByName(end_events, allowMissingColumns=True)
    return each_batch_once(run_events, table, update_open_runs, progress)


def _affected_deadline_dates(
    requests: DataFrame, end_events: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return the `date` of each new deadline and of any deadline the end events could satisfy."""
    max_deadline_date = times.utc_date(times.add_seconds("ended_at", timeout_seconds))
    candidate_dates = end_events.select(
        F.explode(F.sequence("date", max_deadline_date)).alias("date")
    )
    return candidate_dates.union(requests.select(times.utc_date("deadline")))


def _exclude_ended_in_time(open_runs: DataFrame, end_events: DataFrame) -> DataFrame:
    is_same_run = F.col("job_run_id") == F.col("ended_run_id")
    is_within_deadline = F.col("ended_at").between(
        F.col("requested_at"), F.col("deadline")
    )
    return open_runs.join(end_events, is_same_run & is_within_deadline, "left_anti")


def _select_boundary_end_events(
    end_events: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Keep each run's first and last end event per tumbling window of `timeout_seconds`.

    The interval from request to deadline starts in one window and ends in the next. If it contains
    any end event, it contains the last one of the first window or the first one of the second.
    """
    return (
        end_events.groupBy(
            "job_run_id", times.period_index("ended_at", timeout_seconds)
        )
        .agg(
            F.array_distinct(F.array(F.min("ended_at"), F.max("ended_at"))).alias(
                "extremes"
            )
        )
        .select(
            F.col("job_run_id").alias("ended_run_id"),
            F.explode("extremes").alias("ended_at"),
        )
        .withColumn("date", times.utc_date("ended_at"))
    )
