"""Raise and clear alarms using processing-time timers, even if no further samples arrive.

Each alarm keeps its open periods, their deadlines and its current state in Spark's state store, and
sets a timer for the next deadline. There is no watermark, so samples are never dropped as late, and
a sample with a bad timestamp cannot affect other alarms.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logkiln.functions import times
from logkiln.operators.alarms import ALARM_KEYS, DEFAULT_RULE, AlarmRule
from logkiln.operators.skew import lookup
from logkiln.schemas import METRIC_COLUMNS, to_ddl
from logkiln.sinks.alerts import AlertLog
from logkiln.storage import files
from logkiln.storage.once import read_folders, write_once
from logkiln.storage.scratch import store
from logkiln.streaming.batches import Progress
from logkiln.streaming.keyed import foreach_decision_batch, aggregate_within_partitions

WAIT_SECONDS = 600

_ALARM_KEY_COLUMNS = dict.fromkeys(ALARM_KEYS, "string")
EVALUATION_COLUMNS = _ALARM_KEY_COLUMNS | {
    "window_start": "timestamp",
    "total": "bigint",
    "state": "string",
    "alerted": "boolean",
}
ALERT_COLUMNS = _ALARM_KEY_COLUMNS | {
    "changed_at": "timestamp",
    "state": "string",
    "total": "bigint",
}

_DECISION_COLUMNS = _ALARM_KEY_COLUMNS | {
    "period": "long",
    "total": "long",
    "alerted": "boolean",
    "is_late": "boolean",
}
_STATE_SCHEMA = "judged long, raised boolean, periods array<long>, totals array<long>, due array<long>"
_NO_PERIOD = -(2**62)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class AlarmRecords:
    """The outputs of `stream_timed_alarms`, stored under one folder."""

    spark: SparkSession
    location: str

    @property
    def judged(self) -> AlertLog:
        """The log of evaluated periods: final total, state and whether the alarm changed state."""
        folder = files.join(self.location, "judged")
        return AlertLog(self.spark, folder, EVALUATION_COLUMNS, "window_start")

    @property
    def alerts(self) -> AlertLog:
        """The log of state transitions, with one row each time an alarm fires or returns to OK."""
        folder = files.join(self.location, "alerts")
        return AlertLog(self.spark, folder, ALERT_COLUMNS, "changed_at")

    def late_samples(self) -> DataFrame:
        """Return samples that arrived after their alarm evaluated their period or a later one."""
        return read_folders(
            self.spark, files.join(self.location, "late"), METRIC_COLUMNS
        )

    def describe_windows(self, rule: AlarmRule = DEFAULT_RULE) -> DataFrame:
        """Return periods that were evaluated or have `late_samples`. State is null if unevaluated."""
        window_start = times.period_start("ts", rule.period_seconds).alias(
            "window_start"
        )
        late_counts = self.late_samples().groupBy(*ALARM_KEYS, window_start)
        late_counts = late_counts.agg(F.count("*").alias("late_samples"))
        joined_df = self.judged.read().join(
            late_counts, [*ALARM_KEYS, "window_start"], "full"
        )
        columns = [
            *ALARM_KEYS,
            "window_start",
            "total",
            "state",
            "late_samples",
            "alerted",
        ]
        return joined_df.fillna({"late_samples": 0, "alerted": False}).select(*columns)


def stream_timed_alarms(
    samples: DataFrame,
    alarm_store: AlarmRecords,
    progress: Progress,
    rule: AlarmRule = DEFAULT_RULE,
    wait_seconds: float = WAIT_SECONDS,
    await_period_end: bool = True,
) -> StreamingQuery:
    """Evaluate each period once, `wait_seconds` after its first sample, and alert on state changes.

    With `await_period_end`, the wait does not start until the period has ended in processing time,
    so a future-dated sample cannot make current samples late. Each alarm evaluates its periods in
    order. Late samples and samples with a null timestamp are stored as is and do not affect alarms.

    Timers keep elapsing while the stream is stopped. Without a trigger interval, the query processes
    all available data, evaluates the periods that are due, and stops.
    """
    monitored_df = samples.where(rule.watches())
    values_df = monitored_df.select(
        *ALARM_KEYS,
        _period_index(rule),
        F.coalesce("value", F.lit(0)).cast("long").alias("total")
    )
    processor = _AlarmProcessor(
        rule.period_seconds, rule.threshold, wait_seconds, await_period_end
    )
    decisions = (
        aggregate_within_partitions(values_df, {"total": "sum"})
        .unionByName(_heartbeat_stream(samples.sparkSession), allowMissingColumns=True)
        .groupBy(*ALARM_KEYS)
        .applyInPandasWithState(
            processor.advance,
            to_ddl(_DECISION_COLUMNS),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )

    def write_batch(
        batch_df: DataFrame, decisions_df: DataFrame, batch_name: str
    ) -> None:
        evaluated_df = rule.judge(decisions_df.where(~F.col("is_late"))).withColumn(
            "window_start", F.timestamp_seconds(F.col("period") * rule.period_seconds)
        )
        alarm_store.alerts.add(
            evaluated_df.where("alerted").withColumn("changed_at", rule.window_end())
        )
        alarm_store.judged.add(evaluated_df)
        closed_periods = store(
            decisions_df.where("is_late").select(*ALARM_KEYS, "period"), "closed"
        )
        if closed_periods.row_count:
            samples_with_period = batch_df.select("*", _period_index(rule))
            late_df = lookup(
                samples_with_period,
                closed_periods,
                closed_periods.rows.columns,
                "left_semi",
            )
            write_once(
                late_df.drop("period"),
                files.join(alarm_store.location, "late"),
                batch_name,
            )

    return foreach_decision_batch(
        monitored_df, decisions, write_batch, progress, has_timers=True
    )


def _period_index(rule: AlarmRule) -> Column:
    index = times.period_index("ts", rule.period_seconds)
    return F.coalesce(index, F.lit(_NO_PERIOD)).alias("period")


def _heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return an empty stream that always reports new offsets, forcing a batch on every trigger.

    Without it, Spark would run no batches after a restart, and so fire no timers, until the next
    sample arrived.
    """
    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return ticks.where(F.col("value") < 0).select()


@dataclass(frozen=True)
class _AlarmProcessor:
    period_seconds: int
    threshold: int
    wait_seconds: float
    await_period_end: bool

    def advance(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Add a batch's partial sums to the open periods, then evaluate the periods that are due."""
        now_ms = state.getCurrentProcessingTimeMs()
        last_evaluated_period, in_alarm, periods, *state_arrays = state.getOption or (
            _NO_PERIOD,
            False,
            [],
            [],
            [],
        )
        totals, deadlines = (dict(zip(periods, values)) for values in state_arrays)
        late_periods = set()
        for pdf in () if state.hasTimedOut else pdf_iter:
            for period, total in zip(pdf["period"].tolist(), pdf["total"].tolist()):
                if period <= last_evaluated_period:
                    late_periods.add(period)
                else:
                    totals[period] = totals.get(period, 0) + total
                    deadlines.setdefault(period, self._deadline(period, now_ms))

        decisions = [(*key, period, 0, False, True) for period in late_periods]
        for period in sorted(deadlines):
            if deadlines[period] > now_ms:
                break
            total = totals.pop(period)
            decisions.append(
                (*key, period, total, (total > self.threshold) != in_alarm, False)
            )
            last_evaluated_period = period
            in_alarm = total > self.threshold

        periods = sorted(totals)
        state_arrays = (
            [by_period[period] for period in periods]
            for by_period in (totals, deadlines)
        )
        state.update((last_evaluated_period, in_alarm, periods, *state_arrays))
        if periods:
            state.setTimeoutDuration(deadlines[periods[0]] - now_ms)
        if decisions:
            yield pd.DataFrame(decisions, columns=list(_DECISION_COLUMNS))

    def _deadline(self, period: int, now_ms: int) -> int:
        end_ms = (
            1000 * (period + 1) * self.period_seconds
            if self.await_period_end
            else now_ms
        )
        return max(now_ms, end_ms) + round(1000 * self.wait_seconds)
