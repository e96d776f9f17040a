"""Load recoverable records from the quarantine into the curated table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.operators import curation
from logkiln.operators.curation import PER_FILE_RULES
from logkiln.operators.salvage import salvage_records
from logkiln.operators.skew import find_missing_rows
from logkiln.schemas import EVENT_COLUMNS
from logkiln.sinks import catalog
from logkiln.sinks.curated import write_curated
from logkiln.sinks.quarantine import read_quarantine
from logkiln.sources.curated import collect_distinct_hours, read_hours
from logkiln.storage.scratch import cached, store


def repair_quarantine(
    spark: SparkSession,
    output_prefix: str,
    as_of: datetime,
    run_id: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Recover the quarantined lines of one run, or of all runs, and append their events.

    Recovered records go through normal validation. Events already loaded from the same file are
    skipped, so the job is idempotent. Returns the inserted rows with their `repair` column.
    """
    records = salvage_records(read_quarantine(spark, output_prefix, run_id))
    valid_df = curation.build_valid_events(records, as_of).select(
        *EVENT_COLUMNS, "repair"
    )
    with cached(curation.dedup_events(valid_df, PER_FILE_RULES.keys)) as events:
        hours = collect_distinct_hours(events)
        existing_df = read_hours(spark, output_prefix, hours)
        new_events = store(
            find_missing_rows(events, existing_df, PER_FILE_RULES.keys), "repaired"
        )
    if new_events.row_count:
        write_curated(new_events.rows.drop("repair"), output_prefix)
    if table:
        catalog.publish_load(spark, table, output_prefix, hours)
    return new_events.rows
