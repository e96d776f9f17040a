"""An append-only, deduplicated alert log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logkiln.functions.times import utc_date
from logkiln.operators.skew import null_safe_join
from logkiln.schemas import Columns
from logkiln.sources.curated import collect_distinct_dates, read_date_partitioned
from logkiln.storage.scratch import cached


@dataclass(frozen=True)
class AlertLog:
    """A Parquet dataset of alerts, partitioned by the date of `time_column`."""

    spark: SparkSession
    location: str
    columns: Columns
    time_column: str

    def read(self, dates: set[str] | None = None) -> DataFrame:
        """Read the stored alerts, optionally limited to `dates`."""
        stored_df = read_date_partitioned(
            self.spark, self.location, {**self.columns, "date": "date"}, dates
        )
        return stored_df.select(*self.columns)

    def add(self, alerts: DataFrame) -> None:
        """Append the `alerts` that are not stored yet. The input must already be distinct.

        Only the date partitions of the incoming alerts are scanned, so alerts may arrive
        arbitrarily late, and retrying after a failure is idempotent.
        """
        date = utc_date(self.time_column).alias("date")
        with cached(alerts.select(*self.columns, date)) as dated_alerts:
            if dates := collect_distinct_dates(dated_alerts):
                new_alerts = null_safe_join(
                    dated_alerts, self.read(dates), list(self.columns), "left_anti"
                )
                writer = new_alerts.hint("rebalance", "date").write
                writer.parquet(self.location, mode="append", partitionBy="date")
