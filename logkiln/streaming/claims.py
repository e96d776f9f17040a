"""Claim files on notification, and release them when the run is refused or the claim expires.

Each file's claim is a row in Spark's state store. Whether a file is claimed at the end of a given
second depends only on whether that second's last event was a notification or a refusal. The state
function therefore receives only the last event of each type per second, regardless of notification
volume, and emits the seconds in which the claim can change. Only events in those seconds are sorted.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logkiln.functions import keys, times
from logkiln.operators import intake, runs
from logkiln.operators.skew import lookup
from logkiln.schemas import MANIFEST_COLUMNS, to_ddl
from logkiln.storage import files
from logkiln.storage.once import read_folders, write_once
from logkiln.storage.scratch import store
from logkiln.streaming.batches import Progress
from logkiln.streaming.keyed import foreach_decision_batch, aggregate_within_partitions

# How long to retain a claim's state after it expires, to handle out-of-order notifications.
WATERMARK_DELAY = "1 day"

ADMISSION_COLUMNS = MANIFEST_COLUMNS | {"delivery_id": "bigint", "record_index": "int"}
ADMISSION_COLUMNS |= {"ttl": "bigint"}
RELEASE_COLUMNS = {"object_key": "string", "ttl": "bigint", "released_at": "timestamp"}

_DECISION_COLUMNS = {"object_key": "string", "second": "long", "earlier_ttl": "long"}
_DECISION_NAMES = pd.Index(list(_DECISION_COLUMNS))
_UNCLAIMED = -(2**62)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ClaimRecords:
    """The outputs of `stream_claims`, stored under one folder."""

    spark: SparkSession
    location: str

    def manifest(self) -> DataFrame:
        """Return one run per admission, with its triggering notification and claim `ttl`."""
        return read_folders(
            self.spark, files.join(self.location, "manifest"), ADMISSION_COLUMNS
        )

    def releases(self) -> DataFrame:
        """Return the claims that were released because a run was refused."""
        return read_folders(
            self.spark, files.join(self.location, "releases"), RELEASE_COLUMNS
        )

    def describe_claims(self) -> DataFrame:
        """Return each admission with its claim's `released_at` time, or null if not released."""
        transitions = self.manifest().unionByName(
            self.releases(), allowMissingColumns=True
        )
        claim_window = Window.partitionBy("object_key", "ttl").orderBy(
            F.coalesce("admitted_at", "released_at"), F.asc_nulls_first("released_at")
        )
        admission_cols = (
            "delivery_id",
            "record_index",
            "object_key",
            "admitted_at",
            "etag",
            "ttl",
        )
        claims_df = transitions.select(
            *admission_cols,
            F.lead("released_at").over(claim_window).alias("released_at")
        )
        return claims_df.dropna(subset="admitted_at")


def stream_claims(
    notifications: DataFrame,
    run_starts: DataFrame | None,
    claim_store: ClaimRecords,
    output_prefix: str,
    progress: Progress,
    claim_ttl_seconds: int = intake.CLAIM_TTL_SECONDS,
    job_name: str = runs.CURATION_JOB,
) -> StreamingQuery:
    """Record a run for each notification of an unclaimed file, and each release, exactly once.

    The earliest notification acquires the claim; on ties, notifications sort before refusals. A
    refused request to start `job_name` releases the file's claim, unless it predates that claim.
    Late data is never dropped: a file's first notification is always admitted. A claim's state is
    removed on release, or once the watermark has passed its expiry and advanced a full TTL since
    the claim was created. Within a batch, a file's notifications in the same second are sorted
    together.
    """
    events = _build_claim_events(notifications, run_starts, job_name)
    decisions = (
        _with_timeout_watermark(_last_sequence_numbers(events))
        .groupBy("object_key")
        .applyInPandasWithState(
            _ClaimProcessor(claim_ttl_seconds).advance,
            to_ddl(_DECISION_COLUMNS),
            "ttl long, kept_until long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def write_batch(
        batch_df: DataFrame, decisions_df: DataFrame, batch_name: str
    ) -> None:
        transitions = store(
            _find_claim_transitions(
                lookup(batch_df, decisions_df, ["object_key", "second"], "inner"),
                claim_ttl_seconds,
            ),
            "claims",
            F.count_if("is_refusal").alias("releases"),
        )
        if transitions.row_count > (transitions.metrics["releases"] or 0):
            admitted_df = transitions.rows.where(~F.col("is_refusal"))
            extra_cols = [
                column for column in ADMISSION_COLUMNS if column not in MANIFEST_COLUMNS
            ]
            manifest_df = intake.build_run_manifest(
                admitted_df, output_prefix, F.col("at"), extra_cols
            )
            write_once(
                manifest_df, files.join(claim_store.location, "manifest"), batch_name
            )
        if transitions.metrics["releases"]:
            released_df = transitions.rows.where("is_refusal").withColumnRenamed(
                "at", "released_at"
            )
            releases_path = files.join(claim_store.location, "releases")
            write_once(released_df.select(*RELEASE_COLUMNS), releases_path, batch_name)

    return foreach_decision_batch(events, decisions, write_batch, progress)


def _build_claim_events(
    notifications: DataFrame, run_starts: DataFrame | None, job_name: str
) -> DataFrame:
    file_notifications = intake.extract_file_notifications(
        notifications
    ).withColumnRenamed("arrived_at", "at")
    events = file_notifications.withColumn("is_refusal", F.lit(False))
    if run_starts is not None:
        is_refused = (F.col("job_name") == job_name) & F.col("start_error").isNotNull()
        refusals = run_starts.where(is_refused).select(
            keys.object_key_from_uri(F.col("input_path")).alias("object_key"),
            F.col("requested_at").alias("at"),
            F.lit(True).alias("is_refusal"),
        )
        events = events.unionByName(
            refusals.dropna(subset="object_key"), allowMissingColumns=True
        )
    timestamped_df = events.withColumn("at", F.coalesce("at", F.current_timestamp()))
    return timestamped_df.withColumn("second", F.unix_seconds("at"))


def _last_sequence_numbers(events: DataFrame) -> DataFrame:
    """Return the highest sequence number (`turn`) per file, `second` and event type in each task.

    Sequence numbers increase within a second and are odd for refusals. Spark converts every column
    to pandas separately for each file, which costs more than the state update itself. The output
    therefore has few columns and uses doubles, which represent these values exactly and convert
    much faster than integers.
    """
    sequence_number = 2 * F.pmod(F.unix_micros("at"), F.lit(times.MICROS)) + F.col(
        "is_refusal"
    ).cast("int")
    sequenced_df = events.select(
        "object_key", "second", "is_refusal", sequence_number.alias("turn")
    )
    latest_df = aggregate_within_partitions(sequenced_df, {"turn": "max"})
    return latest_df.select(
        "object_key", F.col("second").cast("double"), F.col("turn").cast("double")
    )


def _with_timeout_watermark(df: DataFrame) -> DataFrame:
    """Add a watermark that is used only for state timeouts.

    Future timestamps do not advance it. The watermark column is then set to null so that no row is
    dropped as late. The null is untyped because a timestamp would be converted to the session time
    zone for each file.
    """
    is_past = F.col("second") <= F.unix_seconds(F.current_timestamp())
    event_time = F.timestamp_seconds(F.when(is_past, F.col("second")).otherwise(0))
    watermarked_df = df.withColumn("clock", event_time).withWatermark(
        "clock", WATERMARK_DELAY
    )
    null_event_time = F.lit(None).alias(
        "clock", metadata=watermarked_df.schema["clock"].metadata
    )
    return watermarked_df.select(*df.columns, null_event_time)


def _find_claim_transitions(events: DataFrame, claim_ttl_seconds: int) -> DataFrame:
    """Return the notifications that acquire a claim and the refusals that release one."""
    event_window = Window.partitionBy("object_key", "second").orderBy(
        "at", "is_refusal", "delivery_id", "record_index"
    )
    preceding_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    was_claimed = F.col("earlier_ttl") > F.col("second")
    is_claimed = F.coalesce(~F.lag("is_refusal").over(event_window), was_claimed)
    is_earlier_claim = was_claimed & (
        F.count_if("is_refusal").over(preceding_window) == 0
    )
    ttl = F.when(is_earlier_claim, F.col("earlier_ttl")).otherwise(
        F.col("second") + claim_ttl_seconds
    )
    flagged_df = events.withColumns({"is_claimed": is_claimed, "ttl": ttl})
    return flagged_df.where(F.col("is_claimed") == F.col("is_refusal"))


@dataclass(frozen=True)
class _ClaimProcessor:
    term: int

    def advance(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a file's claim state, emitting the prior `ttl` for each second that can change it."""
        if state.hasTimedOut:
            state.remove()
            return
        watermark_seconds = state.getCurrentWatermarkMs() // 1000
        ttl, retain_until = state.getOption or (_UNCLAIMED, 0)
        last_sequence_by_second = {}
        refusal_seconds = set()
        for pdf in pdf_iter:
            for second, sequence_number in zip(
                map(int, pdf["second"]), map(int, pdf["turn"])
            ):
                last_sequence_by_second[second] = max(
                    sequence_number, last_sequence_by_second.get(second, 0)
                )
                if sequence_number % 2:
                    refusal_seconds.add(second)

        decisions = []
        for second, sequence_number in sorted(last_sequence_by_second.items()):
            if second >= ttl or second in refusal_seconds and second >= ttl - self.term:
                decisions.append((*key, second, ttl))
                ttl = _UNCLAIMED if sequence_number % 2 else second + self.term
                retain_until = max(second, watermark_seconds) + self.term

        if ttl == _UNCLAIMED:
            state.remove()
        else:
            state.update((ttl, retain_until))
            state.setTimeoutTimestamp(1000 * max(retain_until, watermark_seconds + 1))
        if decisions:
            # Pass the column index and dtype explicitly so pandas skips inference for each file.
            yield pd.DataFrame(decisions, columns=_DECISION_NAMES, dtype=object)
