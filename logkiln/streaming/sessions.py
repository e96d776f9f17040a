"""Incrementally sessionize events by client IP address."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions import times
from logkiln.functions.fields import is_non_empty, is_denied
from logkiln.operators.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_activity_spans,
    merge_spans,
)
from logkiln.storage.scratch import cached
from logkiln.storage.versioned import VersionedTable
from logkiln.streaming.batches import Progress, each_batch_once

SESSION_COLUMNS = {
    "ip": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "requests": "bigint",
    "denied": "bigint",
}

# Number of IP hash buckets per date. Must not change once a table has been written.
IP_BUCKETS = 8

# Batches are appended as pending partitions, then compacted together at this interval.
BATCHES_PER_MERGE = 60

# Name prefix for pending partitions. It sorts before every date.
_PENDING = "+"


class SessionTable(VersionedTable):
    """A merge-on-read table of compacted sessions, by date and IP bucket, plus pending activity."""

    @property
    def pending(self) -> list[str]:
        """The partitions that have been appended but not yet compacted."""
        return [partition for partition in self.parts if partition.startswith(_PENDING)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current sessions, or the unmerged rows of the given partitions."""
        if partitions is not None or not self.pending:
            return super().read(partitions)
        compacted_df = super().read(set(self.parts) - set(self.pending))
        return _merge_sessions(
            compacted_df, super().read(self.pending), self.note["gap_seconds"]
        )


def open_session_table(spark: SparkSession, location: str) -> SessionTable:
    """Open the table maintained by `stream_client_sessions`."""
    return SessionTable(spark, location, SESSION_COLUMNS)


def stream_client_sessions(
    events: DataFrame,
    table: SessionTable,
    progress: Progress,
    gap_seconds: int = SESSION_GAP_SECONDS,
    batches_per_merge: int = BATCHES_PER_MERGE,
) -> StreamingQuery:
    """Maintain one row per open or closed session. A late event may extend a session or merge two.

    Most batches only append their activity spans, which are merged on read. Every
    `batches_per_merge` batches, pending spans are compacted by rewriting the affected partitions
    and merging the sessions of the affected IPs.
    """

    def process_batch(batch_df: DataFrame, metadata: Mapping) -> None:
        spans = aggregate_activity_spans(
            batch_df, ["ip"], gap_seconds, F.count_if(is_denied()).alias("denied")
        )
        spans = spans.select(*SESSION_COLUMNS)
        metadata = {**metadata, "gap_seconds": gap_seconds}
        if metadata["batch_id"] % batches_per_merge:
            table.replace_parts(
                [], spans, F.lit(f"{_PENDING}{metadata['batch_id']}"), metadata
            )
            return
        with cached(spans.union(table.read(table.pending))) as new_spans:
            partitions = _find_affected_partitions(table, new_spans, gap_seconds)
            sessions = _merge_sessions(table.read(partitions), new_spans, gap_seconds)
            partition_col = _partition_key(times.utc_date("session_end"))
            table.replace_parts(
                [*partitions, *table.pending], sessions, partition_col, metadata
            )

    input_df = events.filter(is_non_empty("ip")).select("ip", "event_time", "status")
    return each_batch_once(input_df, table, process_batch, progress)


def _merge_sessions(
    compacted_df: DataFrame, new_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    affected_ips = new_spans.select("ip").distinct()
    spans = compacted_df.join(affected_ips, "ip", "left_semi").unionByName(new_spans)
    merged_df = merge_spans(spans, "ip", gap_seconds, F.sum("denied").alias("denied"))
    return compacted_df.join(affected_ips, "ip", "left_anti").unionByName(merged_df)


def _partition_key(day: Column) -> Column:
    return F.concat_ws("_", day, F.pmod(F.xxhash64("ip"), F.lit(IP_BUCKETS)))


def _find_affected_partitions(
    table: VersionedTable, new_spans: DataFrame, gap_seconds: int
) -> set[str]:
    """Return partitions within the gap of new spans, plus later ones whose sessions overlap those."""

    def covered_partitions(margin_seconds: int) -> Column:
        start_date = times.utc_date(times.add_seconds("session_start", -margin_seconds))
        end_date = times.utc_date(times.add_seconds("session_end", margin_seconds))
        return F.transform(F.sequence(start_date, end_date), _partition_key)

    def collect_partitions(df: DataFrame, partition_col: Column) -> set[str]:
        return {row[0] for row in df.select(partition_col).distinct().collect()}

    affected = collect_partitions(new_spans, F.explode(covered_partitions(gap_seconds)))
    later_partitions = [
        name
        for name in table.parts
        if affected and name > min(affected) and name not in affected
    ]
    if not later_partitions:
        return affected
    overlapping_df = table.read(later_partitions).filter(
        F.arrays_overlap(covered_partitions(0), F.lit(sorted(affected)))
    )
    return affected | collect_partitions(
        overlapping_df, _partition_key(times.utc_date("session_end"))
    )
