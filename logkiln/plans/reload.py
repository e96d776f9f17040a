"""Reload modified source files, replacing the rows previously loaded from them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions import keys
from logkiln.operators import intake
from logkiln.operators.curation import PER_FILE_RULES
from logkiln.operators.skew import lookup
from logkiln.plans.curate import Reading, Run, phase, read_files
from logkiln.sinks import catalog
from logkiln.sinks.curated import write_curated
from logkiln.sinks.quarantine import write_quarantine
from logkiln.sinks.rewrites import finish_rewrite, with_conflict_check
from logkiln.sinks.run_log import COUNTS
from logkiln.sinks.switching import switch_partitions
from logkiln.sources.curated import (
    collect_distinct_hours,
    in_hours,
    read_curated,
    read_events,
)
from logkiln.sources.listed_files import with_object_locations
from logkiln.sources.log_files import malformed
from logkiln.storage.scratch import Stored, clearing_scratch, store
from logkiln.storage.versioned import VersionedTable


def reload_changed_files(
    objects: DataFrame,
    ledger: VersionedTable,
    table: str,
    location: str,
    as_of: datetime,
    mirror_root: str | None = None,
) -> DataFrame:
    """Replace the rows of each file whose etag in `objects` differs from its etag in the ledger.

    Only those files are read, and only partitions holding their old or new rows are rewritten; see
    `switch_partitions`. The ledger etag is updated last, so after a failure the file still counts
    as modified and is reloaded again. An unreadable file keeps its rows and its old etag.

    Returns each changed file's `outcome`, counts and any `error`.
    """
    run_id = "reload-" + keys.derive_pass_id(f"{ledger.root}/{ledger.version}")
    run = Run(location, run_id, as_of, PER_FILE_RULES, table)
    changed_files = intake.find_modified_files(objects, ledger.read()).select(
        "object_key", "current_etag", keys.object_uri("object_key").alias("source_file")
    )
    with clearing_scratch() as exclude_from_cleanup:
        read_result, outcomes = read_files(
            with_object_locations(changed_files, mirror_root), run, False
        )
        report = exclude_from_cleanup(store(outcomes, "reloads")).rows
        readable_files = store(report.filter(F.col("error").isNull()), "reloaded")
        if readable_files.row_count:
            with phase("write"):
                _replace_rows(readable_files.select("source_file"), read_result, run)
            claims = lookup(
                ledger.read(),
                readable_files.select("object_key", "current_etag"),
                ["object_key"],
            )
            ledger.replace(
                claims.withColumn("etag", F.coalesce("current_etag", "etag"))
            )
    return report.select("object_key", "outcome", *COUNTS, "error")


def _replace_rows(source_files: Stored, read_result: Reading, run: Run) -> None:
    spark = source_files.rows.sparkSession
    location = run.output_prefix
    finish_rewrite(spark, location)
    stale_df = lookup(
        read_curated(spark, location), source_files, ["source_file"], "left_semi"
    )
    hours = collect_distinct_hours(stale_df) | read_result.hours
    if read_result.report.rows_quarantined:
        write_quarantine(
            malformed(read_result.lines), location, run.run_id, resume=True
        )
    if not hours:
        catalog.register_table(spark, run.table, location)
        return
    dates = {date for date, _ in hours}
    existing_df = read_events(
        spark, location, catalog.infer_stored_columns(spark, location, dates), dates
    )
    unchanged_df = lookup(
        existing_df.filter(in_hours(hours)), source_files, ["source_file"], "left_anti"
    )
    merged_df = unchanged_df.unionByName(
        read_result.events(run.rules), allowMissingColumns=True
    )
    write = with_conflict_check(
        existing_df, location, hours, lambda folder: write_curated(merged_df, folder)
    )
    switch_partitions(spark, run.table, location, hours, write)
