"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import queries as analytics_queries
from logkiln.analytics.traffic import hourly_traffic
from logkiln.functions.keys import LOG_PREFIX
from logkiln.models import queries as model_queries
from logkiln.operators import queries as operator_queries
from logkiln.operators import synthetic
from logkiln.operators.curation import GLOBAL_DEDUP_KEYS, PER_FILE_DEDUP_KEYS, Rules
from logkiln.plans import (
    admission,
    alerting,
    backfill,
    curate,
    ingest,
    lookups,
    maintenance,
    reload,
    repair,
)
from logkiln.plans import queries as plan_queries
from logkiln.plans.deliveries import read_job_events, read_notifications
from logkiln.plans.landing import Landing
from logkiln.schemas import (
    DELIVERY_COLUMNS,
    METRIC_COLUMNS,
    NOTIFICATION_COLUMNS,
    RUN_START_COLUMNS,
)
from logkiln.session import build_session
from logkiln.sinks import catalog, exports
from logkiln.sinks import queries as sink_queries
from logkiln.sinks.switching import list_superseded_folders
from logkiln.sources.log_files import read_log_tree
from logkiln.storage import files
from logkiln.streaming.batches import Progress, stream_folder
from logkiln.streaming.claims import ClaimRecords, stream_claims
from logkiln.streaming.ingest import landing_state, stream_announced, stream_ingest
from logkiln.streaming.runs import open_failure_log
from logkiln.streaming.timed_alarms import (
    WAIT_SECONDS,
    AlarmRecords,
    stream_timed_alarms,
)

Args = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    operator_queries,
    sink_queries,
    plan_queries,
    analytics_queries,
    model_queries,
)

# Shared option definitions. Each command lists its required and optional options by name.
_OPTIONS = {
    "input-path": {"help": "a log file, a folder of them or the start of their paths"},
    "output-prefix": {"help": "the folder of the curated table"},
    "run-id": {"help": "the name of a run, and of its quarantine folder"},
    "table": {
        "help": f"the table's name in the catalog, such as {catalog.DEFAULT_TABLE}"
    },
    "as-of": {"type": datetime.fromisoformat, "help": "the time to take as now"},
    "mirror-root": {
        "help": "a folder with one subfolder per bucket, read in place of s3://"
    },
    "resume": {
        "action": "store_true",
        "help": "finish an interrupted run, given its --as-of",
    },
    "per-file": {
        "action": "store_true",
        "help": "remove duplicates only within each file",
    },
    "no-iso-times": {
        "action": "store_true",
        "help": "treat ISO 8601 timestamps as unreadable",
    },
    "notifications": {
        "help": "Parquet deliveries, with typed `records` or a JSON `body`"
    },
    "json-bodies": {
        "action": "store_true",
        "help": "the deliveries have a JSON `body`",
    },
    "objects": {"help": "the Parquet listing of the landing buckets"},
    "dates": {"nargs": "+", "help": "only these days, as YYYY-MM-DD"},
    "keep-days": {"type": int, "default": maintenance.RETENTION_DAYS},
    "ledger": {"help": "the folder of the ledger"},
    "manifests": {
        "help": "the folder that gets one manifest per intake pass, and the run log"
    },
    "run-starts": {"help": "Parquet requests to start a job"},
    "job-events": {"help": "Parquet state changes of job runs"},
    "samples": {"help": "Parquet metric samples"},
    "raw-folder": {
        "help": "the folder in which log files land; may be a glob over buckets"
    },
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "ride-out-outages": {
        "action": "store_true",
        "help": "go on while a store does not answer",
    },
    "give-up": {
        "action": "store_true",
        "help": "stop trying the files that an outage put off",
    },
    "wait-seconds": {
        "type": float,
        "default": WAIT_SECONDS,
        "help": "how long to await samples",
    },
    "request-ids": {"nargs": "+", "help": "the requests to find"},
    "service": {"help": "the service to find"},
    "mode": {
        "choices": ("append", "merge", "replace"),
        "help": "how to treat stored rows",
    },
    "target": {"help": "the folder to write"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "the start of the range, included",
    },
    "end": {"type": datetime.fromisoformat, "help": "the end of the range, excluded"},
    "start-date": {
        "type": date.fromisoformat,
        "help": "the first day to make; today by default",
    },
    "days": {"type": int, "default": 1},
    "entries-per-day": {"type": int, "default": 10_000},
    "records-per-file": {"type": int, "default": exports.RECORDS_PER_FILE},
    "seed": {"type": int, "default": synthetic.DEFAULT_SEED},
    "prefix": {"default": LOG_PREFIX, "help": "the folder within the bucket"},
    "by-hour": {"action": "store_true", "help": "add an hour= level to the folders"},
    "no-compress": {"action": "store_true", "help": "write .json instead of .json.gz"},
    "name": {"help": "a name that `list-queries` shows"},
    "data-dir": {"help": "the folder of a snapshot"},
}


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_notifications(spark: SparkSession, args: Args) -> DataFrame:
    deliveries = spark.read.parquet(args.notifications)
    if "records" in deliveries.columns:
        return deliveries
    return read_notifications(
        deliveries, files.join(args.manifests, "_unreadable", "batch")
    )


def _build_ingest_paths(args: Args) -> ingest.IngestPaths:
    table = args.table or catalog.DEFAULT_TABLE
    return ingest.IngestPaths(
        args.manifests, args.output_prefix, table, args.mirror_root
    )


def _curate(spark: SparkSession, args: Args) -> None:
    """Curate raw log files once and append them to the table."""
    rules = Rules(
        PER_FILE_DEDUP_KEYS if args.per_file else GLOBAL_DEDUP_KEYS,
        not args.no_iso_times,
    )
    report = curate.curate_files(
        spark,
        args.input_path,
        args.output_prefix,
        args.run_id,
        args.as_of,
        rules,
        args.table,
        args.mirror_root,
        args.resume,
        ingest.open_run_log(spark, args.manifests) if args.manifests else None,
    )
    print(json.dumps(asdict(report)))


def _admit(spark: SparkSession, args: Args) -> DataFrame:
    """Claim each new log file in the notifications and add a run for it to the manifest."""
    ledger = admission.open_ledger(spark, args.ledger) if args.ledger else None
    notifications = _load_notifications(spark, args)
    return admission.admit_files(
        notifications, ledger, args.output_prefix, args.manifests, args.now
    )


def _ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Admit and load the log files in the notifications, then refresh the catalog."""
    ledger = admission.open_ledger(spark, args.ledger)
    notifications = _load_notifications(spark, args)
    return ingest.ingest_announced(
        notifications, ledger, _build_ingest_paths(args), args.now
    )


def _stream_announced(spark: SparkSession, args: Args) -> None:
    """Load log files as their notifications are added to a folder."""
    columns = DELIVERY_COLUMNS if args.json_bodies else NOTIFICATION_COLUMNS
    deliveries = stream_folder(spark, args.notifications, columns)
    ledger = admission.open_ledger(spark, args.ledger)
    progress = Progress(args.checkpoint, args.interval)
    options = (args.as_of, args.ride_out_outages)
    stream_announced(
        deliveries, ledger, _build_ingest_paths(args), progress, *options
    ).awaitTermination()


def _run_log(spark: SparkSession, args: Args) -> DataFrame:
    """Show the read, quarantined, rejected, merged and written counts for each run."""
    return (
        ingest.open_run_log(spark, args.manifests)
        .runs()
        .orderBy("pass_name", ascending=False)
    )


def _stream_claims(spark: SparkSession, args: Args) -> DataFrame:
    """Claim files as notifications arrive, and release them after a rejected run or seven days."""
    notifications = stream_folder(spark, args.notifications, NOTIFICATION_COLUMNS)
    run_starts = (
        stream_folder(spark, args.run_starts, RUN_START_COLUMNS)
        if args.run_starts
        else None
    )
    store = ClaimRecords(spark, args.target)
    progress = Progress(args.checkpoint, args.interval)
    stream_claims(
        notifications, run_starts, store, args.output_prefix, progress
    ).awaitTermination()
    return store.describe_claims().orderBy("admitted_at", ascending=False)


def _stream_alarms(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate alarm periods on a timer as samples arrive, and alert on each state change."""
    samples = stream_folder(spark, args.samples, METRIC_COLUMNS)
    store = AlarmRecords(spark, args.target)
    progress = Progress(args.checkpoint, args.interval)
    query = stream_timed_alarms(
        samples, store, progress, wait_seconds=args.wait_seconds
    )
    query.awaitTermination()
    return store.alerts.read().orderBy("changed_at", ascending=False)


def _reload(spark: SparkSession, args: Args) -> DataFrame:
    """Replace the rows of the files whose content has changed since they were claimed."""
    ledger = admission.open_ledger(spark, args.ledger)
    objects = spark.read.parquet(args.objects)
    return reload.reload_changed_files(
        objects, ledger, args.table, args.output_prefix, args.now, args.mirror_root
    )


def _stream_ingest(spark: SparkSession, args: Args) -> None:
    """Curate log files as they land, each exactly once."""
    progress = Progress(args.checkpoint, args.interval)
    stream_ingest(
        spark,
        args.raw_folder,
        args.output_prefix,
        progress,
        args.table,
        args.as_of,
        args.mirror_root,
    ).awaitTermination()


def _retry_damaged(spark: SparkSession, args: Args) -> DataFrame:
    """Try again the files that a stopped stream-ingest could not read, and show those left."""
    state = landing_state(Progress(args.checkpoint))
    options = (args.table, args.as_of, args.mirror_root)
    landing = Landing(spark, args.raw_folder, args.output_prefix, state, *options)
    landing.retry_failures()
    return landing.failures().read()


def _backfill(spark: SparkSession, args: Args) -> DataFrame | None:
    """Backfill historical logs by appending, merging new events or overwriting their hours."""
    records = read_log_tree(spark, args.input_path, mirror_root=args.mirror_root)
    if args.mode == "replace":
        return backfill.replace_hours(records, args.output_prefix, args.now, args.table)
    load_fn = (
        backfill.append_backlog if args.mode == "append" else backfill.merge_events
    )
    rows_written = load_fn(records, args.output_prefix, args.now, table=args.table)
    print(json.dumps({"rows_written": rows_written}))
    return None


def _repair(spark: SparkSession, args: Args) -> DataFrame:
    """Repair quarantined lines and load the recovered events."""
    recovered = repair.repair_quarantine(
        spark, args.output_prefix, args.now, args.run_id, args.table
    )
    return recovered.groupBy("repair").count()


def _tidy_ledger(spark: SparkSession, args: Args) -> None:
    """Drop expired claims and, given run requests, release the claims of rejected runs."""
    ledger = admission.open_ledger(spark, args.ledger)
    admission.expire_ledger(ledger, args.now)
    if args.run_starts:
        admission.release_rejected_claims(ledger, spark.read.parquet(args.run_starts))
    if args.give_up:
        ingest.give_up_waiting(ledger)


def _list_retries(spark: SparkSession, args: Args) -> DataFrame:
    """Write a manifest of the claimed files whose latest run failed."""
    claims = admission.open_ledger(spark, args.ledger).read()
    run_starts, job_events = map(spark.read.parquet, (args.run_starts, args.job_events))
    return admission.write_retry_manifest(
        claims, run_starts, job_events, args.target, args.now
    )


def _refresh_catalog(spark: SparkSession, args: Args) -> DataFrame:
    """Register the table, or sync its schema and partitions with storage."""
    return (
        catalog.refresh_table(spark, args.table, args.output_prefix)
        .groupBy("action")
        .count()
    )


def _report(spark: SparkSession, args: Args) -> DataFrame:
    """Show each service's hourly traffic in a time range."""
    if args.output_prefix:
        catalog.register_table(spark, args.table, args.output_prefix)
    events = catalog.read_time_range(spark, args.table, args.start, args.end)
    return hourly_traffic(events).orderBy("date", "hour", "service")


def _arrange(spark: SparkSession, args: Args) -> None:
    """Sort and index hourly partitions for lookups by request ID and service."""
    partitions = lookups.arrange_table(
        spark, args.table, args.output_prefix, args.dates
    )
    print(json.dumps({"hours_arranged": len(partitions)}))


def _look_up(spark: SparkSession, args: Args) -> DataFrame:
    """Look up records by request ID or service, and report how much of the table was scanned."""
    if args.output_prefix:
        catalog.register_table(spark, args.table, args.output_prefix)
    result = lookups.look_up(spark, args.table, args.request_ids, args.service)
    print(
        json.dumps(
            {"rows_scanned": result.rows_scanned, "share": result.share_scanned()}
        )
    )
    return result.rows.orderBy("event_time")


def _list_superseded(spark: SparkSession, args: Args) -> None:
    """Print the folders superseded by rewrites that the table no longer references."""
    catalog.register_table(spark, args.table, args.output_prefix)
    print(*list_superseded_folders(spark, args.output_prefix), sep="\n")


def _compact(spark: SparkSession, args: Args) -> None:
    """Compact hourly partitions with many small files into fewer, larger files."""
    maintenance.compact_table(
        spark, args.output_prefix, dates=args.dates, table=args.table
    )


def _deduplicate(spark: SparkSession, args: Args) -> None:
    """Deduplicate the table, keeping the earliest load of each event."""
    maintenance.deduplicate_table(spark, args.output_prefix, args.dates, args.table)


def _expire(spark: SparkSession, args: Args) -> None:
    """Roll up expired hourly partitions into a permanent summary and drop them from the table."""
    summary = maintenance.open_summary(spark, args.target)
    today = args.now.date()
    maintenance.apply_retention(
        args.output_prefix, summary, today, args.keep_days, args.table
    )


def _roll_back(spark: SparkSession, args: Args) -> DataFrame:
    """Delete the rows loaded in a time range and release their files for reloading."""
    ledger = admission.open_ledger(spark, args.ledger)
    objects = spark.read.parquet(args.objects)
    return maintenance.roll_back_loads(
        args.output_prefix,
        (args.start, args.end),
        ledger,
        objects,
        args.target,
        args.table,
    )


def _job_failures(spark: SparkSession, args: Args) -> DataFrame:
    """Parse job events from their JSON `body` and add an alert for each failure."""
    alerts = open_failure_log(spark, args.target)
    quarantine_path = files.join(args.target, "_unreadable")
    read_job_events(spark.read.parquet(args.job_events), quarantine_path, alerts)
    return alerts.read().orderBy("ts", ascending=False)


def _alerts(spark: SparkSession, args: Args) -> DataFrame:
    """Add new alarm changes and job failures to the alert feed, and show the latest."""
    samples, job_events = map(spark.read.parquet, (args.samples, args.job_events))
    feed = alerting.publish_alerts(samples, job_events, args.target)
    return feed.orderBy("alert_time", ascending=False)


def _generate(spark: SparkSession, args: Args) -> None:
    """Write seeded synthetic logs to a bucket in the landing layout."""
    start_date = args.start_date or args.now.date()
    records = synthetic.synthesize_logs(
        spark, start_date, args.days, args.entries_per_day, args.seed
    )
    exports.write_raw_layout(
        records,
        args.target,
        args.now,
        by_hour=args.by_hour,
        compress=not args.no_compress,
        records_per_file=args.records_per_file,
        identity=["date", "service", "seq"],
        prefix=args.prefix,
    )


def _query(spark: SparkSession, args: Args) -> DataFrame | None:
    """Run a named query on a snapshot, and show its result or write it as Parquet."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.target) if args.target else result


# Command name -> (handler, required options, optional options).
_COMMANDS = {
    "curate": (
        _curate,
        "input-path output-prefix run-id",
        "table as-of mirror-root resume per-file no-iso-times manifests",
    ),
    "admit": (_admit, "notifications manifests output-prefix", "ledger as-of"),
    "ingest": (
        _ingest,
        "notifications ledger manifests output-prefix",
        "table as-of mirror-root",
    ),
    "stream-ingest": (
        _stream_ingest,
        "raw-folder output-prefix checkpoint",
        "interval table as-of mirror-root",
    ),
    "stream-announced": (
        _stream_announced,
        "notifications ledger manifests output-prefix checkpoint",
        "interval table as-of mirror-root json-bodies ride-out-outages",
    ),
    "run-log": (_run_log, "manifests", ""),
    "stream-claims": (
        _stream_claims,
        "notifications output-prefix target checkpoint",
        "run-starts interval",
    ),
    "stream-alarms": (
        _stream_alarms,
        "samples target checkpoint",
        "interval wait-seconds",
    ),
    "reload": (_reload, "objects ledger table output-prefix", "as-of mirror-root"),
    "retry-damaged": (
        _retry_damaged,
        "raw-folder output-prefix checkpoint",
        "table as-of mirror-root",
    ),
    "backfill": (_backfill, "input-path output-prefix mode", "table as-of mirror-root"),
    "repair": (_repair, "output-prefix", "run-id table as-of"),
    "tidy-ledger": (_tidy_ledger, "ledger", "run-starts as-of give-up"),
    "list-retries": (_list_retries, "ledger run-starts job-events target", "as-of"),
    "refresh-catalog": (_refresh_catalog, "table output-prefix", ""),
    "report": (_report, "table start end", "output-prefix"),
    "arrange": (_arrange, "table output-prefix", "dates"),
    "look-up": (_look_up, "table", "request-ids service output-prefix"),
    "list-superseded": (_list_superseded, "table output-prefix", ""),
    "compact": (_compact, "output-prefix", "dates table"),
    "deduplicate": (_deduplicate, "output-prefix", "dates table"),
    "expire": (_expire, "output-prefix target", "keep-days table as-of"),
    "roll-back": (_roll_back, "output-prefix start end ledger objects target", "table"),
    "job-failures": (_job_failures, "job-events target", ""),
    "alerts": (_alerts, "samples job-events target", ""),
    "generate": (
        _generate,
        "target",
        "start-date days entries-per-day records-per-file seed prefix by-hour no-compress",
    ),
    "query": (_query, "name data-dir", "target"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="logkiln", description="Curate and watch JSON logs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list-queries", help="List the named queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list-queries":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query" and args.name not in get_named_queries():
        parser.error(f"there is no query named {args.name}; see list-queries")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logkiln").setLevel(logging.INFO)
    args.now = getattr(args, "as_of", None) or datetime.now(UTC)
    result = args.run(build_session(args.master), args)
    if result is not None:
        result.show(args.show, truncate=100)
