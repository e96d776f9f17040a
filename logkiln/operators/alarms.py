"""Threshold alarms on the counter metrics of the ingestion functions.

Each function has one alarm per monitored metric. An alarm starts in OK, is evaluated at the end of
every period that has samples, and keeps its state through periods that have none. Samples are
aggregated per period before sorting, so window partitions grow with time rather than traffic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.operators.skew import lookup

ALARM = "ALARM"
OK = "OK"
ALARM_KEYS = ("function_name", "metric")


@dataclass(frozen=True)
class AlarmRule:
    """Raise an alarm when a metric's sum over one period exceeds the threshold."""

    metrics: Sequence[str] = ("Errors", "Throttles")
    period_seconds: int = 300
    threshold: int = 0

    def watches(self) -> Column:
        """Return a filter condition matching the rows that this rule monitors."""
        return F.col("function_name").isNotNull() & F.col("metric").isin(*self.metrics)

    def judge(self, totals: DataFrame) -> DataFrame:
        """Add the alarm `state` by comparing each period's `total` with the threshold."""
        return totals.withColumn(
            "state", F.when(F.col("total") > self.threshold, ALARM).otherwise(OK)
        )

    def window_end(self) -> Column:
        """Return the end of the period that begins at `window_start`."""
        return times.add_seconds("window_start", self.period_seconds)


DEFAULT_RULE = AlarmRule()


def sum_samples() -> Column:
    """Sum a group's sample values, treating nulls as zero."""
    return F.sum(F.coalesce("value", F.lit(0))).alias("total")


def evaluate_alarms(samples: DataFrame, rule: AlarmRule = DEFAULT_RULE) -> DataFrame:
    """Return the `total` and `state` of each alarm for each period that has samples."""
    window_start = times.period_start("ts", rule.period_seconds).alias("window_start")
    totals = (
        samples.filter(rule.watches())
        .groupBy(*ALARM_KEYS, window_start)
        .agg(sum_samples())
    )
    return rule.judge(totals)


def find_alarm_transitions(
    windows: DataFrame,
    rule: AlarmRule = DEFAULT_RULE,
    active_alarms: DataFrame | None = None,
) -> DataFrame:
    """Return each alarm state change, timestamped at the end of the period that caused it.

    `active_alarms` lists the alarms that were already in ALARM before the first period.
    """
    if active_alarms is not None:
        initial_states = active_alarms.select(*ALARM_KEYS, F.lit(ALARM).alias("state"))
        windows = windows.unionByName(initial_states, allowMissingColumns=True)
    alarm_window = Window.partitionBy(*ALARM_KEYS).orderBy(
        F.asc_nulls_first("window_start")
    )
    return (
        windows.withColumn("previous", F.lag("state", default=OK).over(alarm_window))
        .filter(
            (F.col("state") != F.col("previous")) & F.col("window_start").isNotNull()
        )
        .select(*ALARM_KEYS, rule.window_end().alias("changed_at"), "state", "total")
    )


def build_alarm_episodes(
    windows: DataFrame, rule: AlarmRule = DEFAULT_RULE
) -> DataFrame:
    """Return each continuous ALARM interval, with `raised_at` and `cleared_at` (null if ongoing)."""
    in_alarm = F.col("state") == ALARM
    preceding_window = (
        Window.partitionBy(*ALARM_KEYS)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: an episode's periods and the one that clears it share a count of prior OKs.
    return (
        windows.withColumn("episode", F.count_if(~in_alarm).over(preceding_window))
        .groupBy(*ALARM_KEYS, "episode")
        .agg(
            F.min(F.when(in_alarm, rule.window_end())).alias("raised_at"),
            F.min(F.when(~in_alarm, rule.window_end())).alias("cleared_at"),
            F.count_if(in_alarm).alias("alarm_windows"),
            F.sum(F.when(in_alarm, F.col("total"))).alias("total"),
        )
        .filter(F.col("alarm_windows") > 0)
        .drop("episode")
    )


def build_alert_feed(transitions: DataFrame, failures: DataFrame) -> DataFrame:
    """Union alarm transitions and job failures into a single alert feed."""
    alarm_alerts = transitions.select(
        F.col("metric").alias("kind"),
        F.col("function_name").alias("subject"),
        F.col("changed_at").alias("alert_time"),
        F.lit(None).cast("bigint").alias("event_id"),
        "state",
    )
    return alarm_alerts.unionByName(
        failures.select(
            F.lit("JobFailure").alias("kind"),
            F.col("job_name").alias("subject"),
            F.col("ts").alias("alert_time"),
            "event_id",
            "state",
        )
    )


def add_active_alarms(
    events: DataFrame, episodes: DataFrame, rule: AlarmRule = DEFAULT_RULE
) -> DataFrame:
    """Add the `error_alarms` and `throttle_alarms` active at each `ts`, and `latest_raised_at`.

    A range join would compare every event with every episode. Instead, each episode is decomposed
    into a few aligned blocks of 1, 2, 4, ... periods, as in a segment tree. An event falls in one
    block of each size, so an equi-join on blocks matches each active episode exactly once.
    """
    open_end_period = times.MAX_EPOCH_SECOND // rule.period_seconds + 2
    max_level = (2 * open_end_period).bit_length()
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level")

    def block_index(period: Column) -> Column:
        return F.call_function("shiftright", period, F.col("level"))

    start = times.period_index("raised_at", rule.period_seconds)
    end = F.coalesce(
        times.period_index("cleared_at", rule.period_seconds), F.lit(open_end_period)
    )
    start_block = -block_index(-start)
    end_block = block_index(end)
    # At each level, only the two boundary blocks can lack the sibling needed to merge into a parent.
    boundary_blocks = F.array(
        F.when(start_block % 2 != 0, start_block),
        F.when(end_block % 2 != 0, end_block - 1),
    )
    blocks = (
        episodes.select("metric", "raised_at", "cleared_at", levels)
        .filter(start_block < end_block)
        .select(
            "metric", "raised_at", "level", F.explode(boundary_blocks).alias("block")
        )
        .filter(F.col("block").isNotNull())
        .groupBy("level", "block")
        .agg(
            F.count_if(F.col("metric") == "Errors").alias("error_alarms"),
            F.count_if(F.col("metric") == "Throttles").alias("throttle_alarms"),
            F.max("raised_at").alias("latest_raised_at"),
        )
    )
    events = events.withColumn("period", times.period_index("ts", rule.period_seconds))
    active_by_period = (
        events.select("period")
        .distinct()
        .select("period", levels)
        .withColumn("block", block_index(F.col("period")))
        .join(blocks, ["level", "block"])
        .groupBy("period")
        .agg(
            F.sum("error_alarms").alias("error_alarms"),
            F.sum("throttle_alarms").alias("throttle_alarms"),
            F.max("latest_raised_at").alias("latest_raised_at"),
        )
    )
    joined = lookup(events, active_by_period, ["period"]).drop("period")
    return joined.fillna(0, ["error_alarms", "throttle_alarms"])
