"""Cluster the curated table and look up rows by request id or service without a full scan.

Each hourly partition is sorted by service and request id, with small row groups and pages, so
min/max statistics skip most of them for a service filter. Request ids are random, so each row
group also has a Bloom filter on them, and page statistics locate the page within a row group.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.sinks import catalog
from logkiln.sinks.curated import FileLayout, write_curated
from logkiln.sinks.rewrites import finish_rewrite, with_conflict_check
from logkiln.sinks.switching import switch_partitions
from logkiln.sources.curated import in_hours, read_events
from logkiln.sources.footers import get_write_id
from logkiln.storage.listing import Lister
from logkiln.storage.placement import Hour, Placement
from logkiln.storage.scratch import checkpoint_rows

ROWS_PER_GROUP = 50_000
ROWS_PER_PAGE = 1000

# At this rate, a lookup of 100 ids reads about 1% of row groups as false positives.
FALSE_POSITIVE_RATE = 0.0001

_CLUSTERED = "arranged"


@dataclass(frozen=True)
class LookupResult:
    """The matching `rows` from a `table` and the number of rows the scan decoded to find them."""

    table: str
    rows: DataFrame
    rows_scanned: int

    def share_scanned(self) -> float:
        """Return the fraction of the table's rows scanned. The total comes from Parquet footers."""
        return self.rows_scanned / max(
            self.rows.sparkSession.table(self.table).count(), 1
        )


def lookup_layout(
    rows_per_group: int = ROWS_PER_GROUP, rows_per_page: int = ROWS_PER_PAGE
) -> FileLayout:
    """Return a sort order and Parquet options for `write_curated` that are tuned for lookups."""
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.page.row.count.limit": rows_per_page,
        "parquet.bloom.filter.enabled#request_id": True,
        "parquet.bloom.filter.fpp#request_id": FALSE_POSITIVE_RATE,
        # Each row group keeps the smallest candidate filter that meets the false positive rate.
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": max(8 * rows_per_group, 8192),
        "parquet.bloom.filter.candidates.number#request_id": 8,
        # A dictionary would be as large as the ids and would be read instead of the Bloom filter.
        "parquet.enable.dictionary#request_id": False,
    }
    return FileLayout(("service", "request_id"), options)


def arrange_table(
    spark: SparkSession,
    table: str,
    location: str,
    dates: Collection[str] | None = None,
    layout: FileLayout | None = None,
) -> set[Hour]:
    """Cluster the unclustered hourly partitions, optionally limited to `dates`, and return them.

    The table stays queryable and keeps every row. Partitions that get late data are reclustered.
    """
    finish_rewrite(spark, location)
    if hours := _find_unclustered_hours(Placement(spark, location), dates):
        affected_dates = {date for date, _ in hours}
        events = read_events(
            spark,
            location,
            catalog.infer_stored_columns(spark, location, affected_dates),
            affected_dates,
        )

        def write(folder: str) -> None:
            write_curated(
                events.filter(in_hours(hours)), folder, layout=layout or lookup_layout()
            )

        checked_write = with_conflict_check(events, location, hours, write)
        switch_partitions(spark, table, location, hours, checked_write, _CLUSTERED)
    else:
        catalog.register_table(spark, table, location)
    return hours


def look_up(
    spark: SparkSession,
    table: str,
    request_ids: Collection[str] | None = None,
    service: str | None = None,
) -> LookupResult:
    """Return all rows, including duplicates, that exactly match `request_ids` and/or `service`.

    The result is the same whether or not the table is clustered; only `rows_scanned` differs.
    """
    if request_ids is None and service is None:
        raise ValueError("a look-up needs request ids or a service")
    matched_df = spark.table(table)
    if request_ids is not None:
        matched_df = matched_df.filter(
            F.col("request_id").isin(sorted(set(request_ids)))
        )
    if service is not None:
        matched_df = matched_df.filter(F.col("service") == service)
    return LookupResult(
        table, checkpoint_rows(matched_df), _get_rows_scanned(matched_df)
    )


def _get_rows_scanned(executed_df: DataFrame) -> int:
    """Return the scan's `numOutputRows` metric. Using `observe` would block predicate pushdown."""
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _find_unclustered_hours(
    placement: Placement, dates: Collection[str] | None
) -> set[Hour]:
    folders = placement.folders(dates)
    versions = placement.editions()
    write_ids = defaultdict(set)
    for entry in Lister(placement.spark).walk(folders.values()):
        write_ids[entry.location.rpartition("/")[0]].add(get_write_id(entry))
    return {
        hour
        for hour, folder in folders.items()
        if len(write_ids[folder]) > (1 if _CLUSTERED in versions.get(hour, "") else 0)
    }
