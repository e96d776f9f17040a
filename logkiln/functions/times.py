"""Timestamp parsing and calendar arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

_EPOCH_PATTERN = r"\A[0-9]{10,}\z"
_MAX_EPOCH_SECONDS_DIGITS = 12
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE_PATTERN = r"Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_PLAIN_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} {_TIME_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.[0-9]+)?(?:{_ZONE_PATTERN})?\z"
)
_DATETIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")

TimestampLike = datetime | Column


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def as_timestamp_column(ts: TimestampLike) -> Column:
    """Convert a datetime to a timestamp literal, or return a column unchanged."""
    return ts if isinstance(ts, Column) else F.lit(as_utc(ts))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains `ts`."""
    return floor_div(F.unix_seconds(ts), period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate `ts` to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `ts`, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def hour_partition_value(ts: Column | str) -> Column:
    """Return the UTC hour of `ts` as a zero-padded, two-digit partition value."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def format_utc(ts: Column | str) -> Column:
    """Format `ts` as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch_ntz()).cast("string")


def parse_epoch_seconds(text: Column, allow_iso: bool = True) -> Column:
    """Parse a log timestamp into epoch seconds, or return null if the format is unsupported.

    Numbers with 10 to 12 digits are epoch seconds and longer ones are milliseconds. Other values
    must match `yyyy-MM-dd HH:mm:ss`; `allow_iso` also permits a `T`, fractional seconds and a zone
    offset. The regex checks are needed because Spark's cast also accepts a bare year or time.
    """
    epoch_value = text.try_cast("bigint")
    is_seconds = F.length(text) <= _MAX_EPOCH_SECONDS_DIGITS
    from_epoch = F.when(is_seconds, epoch_value).otherwise(
        F.call_function("div", epoch_value, F.lit(1000))
    )
    local_ts = F.substring(text, 1, _DATETIME_LENGTH).try_cast("timestamp_ntz")
    from_datetime = (local_ts - _epoch_ntz()).cast("bigint") - _zone_offset_seconds(
        text
    )
    is_datetime = text.rlike(
        _ISO_TIMESTAMP_PATTERN if allow_iso else _PLAIN_TIMESTAMP_PATTERN
    )
    return F.when(is_datetime, from_datetime).when(
        text.rlike(_EPOCH_PATTERN), from_epoch
    )


def _zone_offset_seconds(text: Column) -> Column:
    """Return a well-formed timestamp's `+HH:mm` or `-HH:mm` offset in seconds, or 0 if absent."""
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    abs_offset = hours * HOUR + minutes * MINUTE
    return F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or return null outside the years 1 to 9999."""
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
        F.timestamp_seconds(seconds),
    )
