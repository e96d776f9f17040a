"""Incrementally aggregate metric samples into alarm windows. For alerts, see `timed_alarms`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.times import utc_date
from logkiln.operators import alarms
from logkiln.operators.alarms import ALARM_KEYS, DEFAULT_RULE, AlarmRule
from logkiln.storage.versioned import VersionedTable
from logkiln.streaming.batches import Progress
from logkiln.streaming.summaries import maintain_summary

_ALARM_KEY_COLUMNS = dict.fromkeys(ALARM_KEYS, "string")
WINDOW_COLUMNS = _ALARM_KEY_COLUMNS | {
    "window_start": "timestamp",
    "total": "bigint",
    "state": "string",
}


def open_window_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table maintained by `stream_alarm_windows`."""
    return VersionedTable(spark, location, WINDOW_COLUMNS)


def stream_alarm_windows(
    samples: DataFrame,
    table: VersionedTable,
    progress: Progress,
    rule: AlarmRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Upsert the total and alarm state of each window. Late samples update their own window."""

    def merge_windows(windows: DataFrame) -> DataFrame:
        grouped = windows.groupBy(*ALARM_KEYS, "window_start")
        return rule.judge(grouped.agg(F.sum("total").alias("total")))

    return maintain_summary(
        samples.filter(rule.watches()),
        table,
        lambda batch_df: alarms.evaluate_alarms(batch_df, rule),
        merge_windows,
        utc_date("window_start"),
        progress,
    )
