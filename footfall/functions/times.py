"""UTC timestamp helpers, independent of the session and system time zones."""

import re
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
TimeArgument = datetime | str | int | None

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Accepted ISO 8601 formats: a calendar date, "T" or a space, a time of day and an optional zone,
# with or without separators. Nearly all timestamps match `_STANDARD_TIME`.
_ISO_MINUTE_PREFIX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
_STANDARD_TIME = _ISO_MINUTE_PREFIX + r":[0-9]{2}(?:\.[0-9]+)?"
_SECONDS = r"[0-9]{2}(?:[.,][0-9]+)?"
_BASIC_TIME = rf"(?!0000)[0-9]{{8}}[T ][0-9]{{4}}(?:{_SECONDS})?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_ISO_TIME = f"(?:{_ISO_MINUTE_PREFIX}(?::{_SECONDS})?|{_BASIC_TIME}){_ZONE}?"

# Regex replacements that normalize separators, seconds, decimal point and time zone.
_ISO_NORMALIZATION_RULES = (
    (r"\A(....)-?(..)-?(.....):?(..):?", "$1-$2-$3:$4:"),
    (r":(?![0-9])", ":00"),
    (",", "."),
    (r"\A.{19}[.0-9]*\z", "$0Z"),
)
_EPOCH_DIGITS = "[0-9]{1,11}"

# Inclusive bounds for years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned bucket of size `width`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the bucket containing `timestamp`. `width` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return F.trunc(utc_date(timestamp), "week")


def hours_after(timestamp: ColumnOrName, reference_time: datetime) -> Column:
    """Return signed hours from `reference_time` to `timestamp`, both truncated to seconds."""
    return (
        F.unix_seconds(timestamp) - F.unix_seconds(F.lit(reference_time))
    ) / HOUR.total_seconds()


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone. Return null if invalid."""
    normalized = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), _ISO_NORMALIZATION_RULES, text
    )
    fast_path = F.when(matches_fully(text, _STANDARD_TIME), F.concat(text, F.lit("Z")))
    return fast_path.when(matches_fully(text, _ISO_TIME), normalized).try_cast(
        "timestamp"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def parse_time_argument(text: Column) -> Column:
    """Parse a string column like `resolve_time`, but return null for invalid input."""
    epoch_timestamp = from_epoch_seconds(text.try_cast("long"))
    return F.when(matches_fully(text, _EPOCH_DIGITS), epoch_timestamp).otherwise(
        parse_iso_time(text)
    )


def resolve_time(value: TimeArgument) -> datetime:
    """Parse a job's time argument: a datetime, ISO 8601 string, epoch seconds, or None for now.

    Naive times are treated as UTC. Invalid input raises ValueError, so a mistyped argument
    can't cause a job to publish empty counts.
    """
    if value is None:
        return datetime.now(UTC)
    if not isinstance(value, datetime):
        text = str(value)
        if re.fullmatch(_EPOCH_DIGITS, text):
            return EPOCH + timedelta(seconds=int(text))
        if not re.fullmatch(_ISO_TIME, text):
            raise ValueError(
                f"{value!r} is neither an ISO 8601 date and time nor epoch seconds"
            )
        value = datetime.fromisoformat(text)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
