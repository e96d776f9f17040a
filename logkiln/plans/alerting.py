"""Publish the operational alert feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.times import utc_date
from logkiln.operators import alarms, runs
from logkiln.operators.alarms import ALARM, ALARM_KEYS, DEFAULT_RULE, AlarmRule
from logkiln.sources.curated import collect_distinct_dates
from logkiln.storage.scratch import stored
from logkiln.storage.versioned import VersionedTable

FEED_COLUMNS = {
    "kind": "string",
    "subject": "string",
    "alert_time": "timestamp",
    "event_id": "bigint",
    "state": "string",
}


def publish_alerts(
    samples: DataFrame,
    job_events: DataFrame,
    location: str,
    rule: AlarmRule = DEFAULT_RULE,
) -> DataFrame:
    """Update the feed from the metric samples, add new job failures and return the full feed.

    Additional samples can change how a window evaluates, so each alarm's transitions are recomputed
    from its earliest input window, starting from the state the feed had at that time. Changed date
    partitions are replaced in one commit, so an alarm's rows always alternate in state.
    """
    feed = VersionedTable(samples.sparkSession, location, FEED_COLUMNS)
    windows = alarms.evaluate_alarms(samples, rule)
    failures = runs.get_distinct_job_failures(job_events)
    alert_date = utc_date("alert_time")
    if not feed.parts:
        feed.replace_parts(
            [],
            alarms.build_alert_feed(
                alarms.find_alarm_transitions(windows, rule), failures
            ),
            alert_date,
        )
        return feed.read()

    first_windows = windows.groupBy(*ALARM_KEYS).agg(
        F.min("window_start").alias("since")
    )
    is_same_alarm = (F.col("kind") == F.col("metric")) & (
        F.col("subject") == F.col("function_name")
    )
    retained_df = feed.read().join(first_windows, is_same_alarm, "left")
    retained_df = retained_df.filter(
        F.col("since").isNull() | (F.col("alert_time") <= F.col("since"))
    )
    prior_states = retained_df.groupBy(*ALARM_KEYS).agg(
        F.max_by("state", "alert_time").alias("state")
    )
    transitions = alarms.find_alarm_transitions(
        windows, rule, prior_states.filter(F.col("state") == ALARM)
    )
    updated_df = retained_df.select(*FEED_COLUMNS).unionByName(
        alarms.build_alert_feed(transitions, failures)
    )
    with stored(updated_df.distinct(), "feed") as new_feed:
        diff_df = new_feed.rows.subtract(feed.read()).union(
            feed.read().subtract(new_feed.rows)
        )
        if changed_dates := collect_distinct_dates(
            diff_df.select(alert_date.alias("date"))
        ):
            feed.replace_parts(
                changed_dates,
                new_feed.rows.filter(alert_date.cast("string").isin(changed_dates)),
                alert_date,
            )
    return feed.read()
