"""Track the job run lifecycle from start request through state changes to a terminal state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import keys, times
from logkiln.operators.intake import get_first_notifications, release_claims
from logkiln.operators.percentiles import exact_percentiles
from logkiln.operators.skew import running

# Scheduler state-change event identifiers, the curation job name, and run states.
EVENT_SOURCE = "aws.glue"
STATE_CHANGE_DETAIL_TYPE = "Glue Job State Change"
CURATION_JOB = "log-etl-job"
STARTED_STATE = "RUNNING"
SUCCESS_STATE = "SUCCEEDED"
FAILURE_STATES = ("FAILED", "TIMEOUT", "ERROR", "STOPPED")
END_STATES = (SUCCESS_STATE, *FAILURE_STATES)


def is_state_change(
    states: Sequence[str],
    source: str = EVENT_SOURCE,
    detail_type: str = STATE_CHANGE_DETAIL_TYPE,
) -> Column:
    """Return a predicate matching scheduler events for a run entering one of `states`."""
    return (
        (F.col("source") == source)
        & (F.col("detail_type") == detail_type)
        & F.col("state").isin(*states)
    )


def filter_state_changes(
    job_events: DataFrame,
    states: Sequence[str],
    source: str = EVENT_SOURCE,
    detail_type: str = STATE_CHANGE_DETAIL_TYPE,
) -> DataFrame:
    """Filter batch or streaming input to scheduler events for a run entering one of `states`."""
    return job_events.filter(is_state_change(states, source, detail_type))


def filter_failed_jobs(
    job_events: DataFrame,
    job_names: Sequence[str] = (CURATION_JOB,),
    source: str = EVENT_SOURCE,
    detail_type: str = STATE_CHANGE_DETAIL_TYPE,
) -> DataFrame:
    """Return failure events for the given jobs, including duplicate deliveries."""
    failures = filter_state_changes(job_events, FAILURE_STATES, source, detail_type)
    return failures.filter(F.col("job_name").isin(*job_names)).select(
        "event_id", "ts", "job_name", "state", "job_run_id"
    )


def get_distinct_job_failures(
    job_events: DataFrame, job_names: Sequence[str] = (CURATION_JOB,)
) -> DataFrame:
    """Return failure events for the given jobs, deduplicated across redeliveries."""
    return filter_failed_jobs(job_events, job_names).distinct()


def build_run_timelines(job_events: DataFrame) -> DataFrame:
    """Return each run's earliest start time and the time and state of its first terminal event."""
    is_start_event = F.col("state") == STARTED_STATE
    return (
        filter_state_changes(job_events, (STARTED_STATE, *END_STATES))
        .groupBy("job_run_id")
        .agg(
            F.min(F.when(is_start_event, F.col("ts"))).alias("started_at"),
            F.min(F.when(~is_start_event, F.struct("ts", "event_id", "state"))).alias(
                "end"
            ),
        )
        .select(
            "job_run_id",
            "started_at",
            F.col("end.ts").alias("ended_at"),
            F.col("end.state").alias("end_state"),
        )
    )


def build_run_report(run_starts: DataFrame, job_events: DataFrame) -> DataFrame:
    """Report the start time, end time, `outcome` and duration of every requested run.

    The outcome is REFUSED if the start request failed, otherwise the terminal state or UNFINISHED.
    """
    outcome = F.when(F.col("start_error").isNotNull(), "REFUSED").otherwise(
        F.coalesce("end_state", F.lit("UNFINISHED"))
    )
    return run_starts.join(
        build_run_timelines(job_events), "job_run_id", "left"
    ).select(
        "job_run_id",
        "job_name",
        "started_at",
        "ended_at",
        outcome.alias("outcome"),
        times.seconds_between("started_at", "ended_at").alias("duration_s"),
    )


def compute_daily_concurrency(run_report: DataFrame) -> DataFrame:
    """Compute runs started and peak concurrency per job and day, measured at run start times."""
    boundary_events = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        run_report.filter(F.col("ended_at") > F.col("started_at"))
        .select("job_name", F.inline(boundary_events))
        .groupBy("job_name", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    concurrency = running(
        deltas,
        ["job_name"],
        order=[F.col("at")],
        chunk=times.period_index("at", 10 * times.MINUTE),
        results={"in_progress": (F.sum, "change")},
    )
    peak_sort_key = F.struct(-F.col("in_progress"), "at")
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy("job_name", times.utc_date("at").alias("date"))
        .agg(
            F.sum("starts").alias("runs_started"),
            F.max("in_progress").alias("peak_running"),
            F.min_by("at", peak_sort_key).alias("peak_at"),
        )
    )


def get_latest_requests(
    run_starts: DataFrame, job_name: str = CURATION_JOB
) -> DataFrame:
    """Return the latest start request for each input file, with its total number of `attempts`."""
    return (
        run_starts.filter(
            (F.col("job_name") == job_name) & F.col("input_path").isNotNull()
        )
        .groupBy("input_path")
        .agg(
            F.max(F.struct("requested_at", "job_run_id", "start_error")).alias(
                "latest"
            ),
            F.count("*").alias("attempts"),
        )
        .select(
            keys.object_key_from_uri(F.col("input_path")).alias("object_key"),
            "input_path",
            "latest.*",
            "attempts",
        )
    )


def release_failed_starts(
    ledger: DataFrame, run_starts: DataFrame, job_name: str = CURATION_JOB
) -> DataFrame:
    """Remove ledger claims for files whose latest start request failed."""
    failed_starts = get_latest_requests(run_starts, job_name).filter(
        F.col("start_error").isNotNull()
    )
    return release_claims(ledger, failed_starts)


def find_blocked_files(
    claims: DataFrame,
    run_starts: DataFrame,
    job_events: DataFrame,
    job_name: str = CURATION_JOB,
) -> DataFrame:
    """Find claimed files whose latest run started and then failed. Their claims block retries."""
    accepted_requests = get_latest_requests(run_starts, job_name).filter(
        F.col("start_error").isNull()
    )
    failed_runs = build_run_timelines(job_events).filter(
        F.col("end_state") != SUCCESS_STATE
    )
    return (
        accepted_requests.join(failed_runs, "job_run_id")
        .join(claims, "object_key", "left_semi")
        .withColumnRenamed("end_state", "outcome")
        .select("object_key", "input_path", "job_run_id", "outcome", "attempts")
    )


def compute_intake_delays(
    file_notifications: DataFrame,
    run_starts: DataFrame,
    job_events: DataFrame,
    job_name: str = CURATION_JOB,
) -> DataFrame:
    """Break down latency from a file's first notification to the end of its first successful run.

    Returns exact percentiles per notification date and `stage`: `waiting` (for the start request),
    `starting`, `running` and `total`. Time spent on earlier failed runs counts as waiting.
    """
    accepted_requests = run_starts.filter(
        (F.col("job_name") == job_name) & F.col("start_error").isNull()
    )
    successful_runs = build_run_timelines(job_events).filter(
        F.col("end_state") == SUCCESS_STATE
    )
    first_successful_runs = (
        accepted_requests.join(successful_runs, "job_run_id")
        .groupBy(keys.object_key_from_uri(F.col("input_path")).alias("object_key"))
        .agg(
            F.min(
                F.struct("ended_at", "job_run_id", "requested_at", "started_at")
            ).alias("run")
        )
        .select("object_key", "run.*")
    )
    stages = {
        "waiting": ("arrived_at", "requested_at"),
        "starting": ("requested_at", "started_at"),
        "running": ("started_at", "ended_at"),
        "total": ("arrived_at", "ended_at"),
    }
    durations = (
        get_first_notifications(file_notifications)
        .join(first_successful_runs, "object_key")
        .withColumn("date", times.utc_date("arrived_at"))
        .withColumns(
            {stage: times.seconds_between(*bounds) for stage, bounds in stages.items()}
        )
        .unpivot("date", list(stages), "stage", "seconds")
        .filter(F.col("seconds").isNotNull())
    )
    percentiles = {"p50_s": 50, "p95_s": 95}
    summary = exact_percentiles(
        durations, ["date", "stage"], F.col("seconds"), percentiles
    )
    return summary.withColumnsRenamed({"row_count": "files", "maximum": "max_s"}).drop(
        "mean"
    )
