"""Log message search and pattern analysis."""

import string
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.fields import message_pattern, null_if_empty
from logkiln.functions.times import as_timestamp_column

_ASCII_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def search_messages(events: DataFrame, term: str) -> DataFrame:
    """Return events whose message contains the literal `term`, ignoring ASCII case.

    `match_at` is the 1-based character position of the match, computed only for matching rows.
    """
    escaped_term = "".join(rf"\x{{{ord(char):X}}}" for char in term)
    lowercase_message = F.translate(
        "message", string.ascii_uppercase, string.ascii_lowercase
    )
    match_at = F.instr(lowercase_message, term.translate(_ASCII_TO_LOWER))
    return events.filter(F.col("message").rlike(f"(?i){escaped_term}")).select(
        "event_time",
        "service",
        "level",
        "request_id",
        "source_file",
        "message",
        match_at.alias("match_at"),
    )


def message_patterns(events: DataFrame) -> DataFrame:
    """Return the row count, service count and time range per log level and message pattern."""
    return (
        events.filter(F.col("message").isNotNull())
        .groupBy("level", message_pattern().alias("pattern"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("service").alias("services"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def new_error_patterns(events: DataFrame, since: datetime) -> DataFrame:
    """Find the error message patterns that each service first logged at or after `since`."""
    is_recent = F.col("event_time") >= as_timestamp_column(since)
    return (
        events.filter((F.col("level") == "ERROR") & F.col("message").isNotNull())
        .groupBy("service", message_pattern().alias("pattern"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.count("*").alias("row_count"),
            # New patterns have no events before `since`, so avoid shuffling older events' user IDs.
            F.count_distinct(F.when(is_recent, null_if_empty("user_id"))).alias(
                "users"
            ),
        )
        .filter(F.col("first_seen") >= as_timestamp_column(since))
    )
