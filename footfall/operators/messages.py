"""Encode and decode the wire format, one UTF-8 JSON object per event, in batch or streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from footfall.functions import payloads
from footfall.functions.frames import drop_null_rows, with_column_no_pushdown
from footfall.functions.payloads import raw_value
from footfall.schemas import EVENT, EVENT_COLUMNS, POSITION_COLUMNS, REQUIRED_COLUMNS

# Consumers expect all six keys, and UTC timestamps with microsecond precision and no zone suffix.
_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_PARSERS = {
    TimestampType(): payloads.as_time,
    IntegerType(): payloads.as_int,
    StringType(): payloads.as_text,
}


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as a keyless message in the binary column `value`."""
    return events.select(
        F.to_json(F.struct(*EVENT_COLUMNS), _WIRE_FORMAT).cast("binary").alias("value")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    return payloads.with_payload(messages, F.col("value").cast("string"), EVENT_COLUMNS)


def _decode_field(name: str) -> Column:
    return _PARSERS[EVENT[name].dataType](raw_value(name))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into event columns, preceded by the passthrough columns in `keep`.

    No message is dropped: a field that doesn't parse as its type becomes null, and a value that
    isn't a complete JSON object becomes a row of nulls.
    """
    return _parse_messages(messages).select(
        *keep, *(_decode_field(name).alias(name) for name in EVENT_COLUMNS)
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that fail to decode fully, unchanged except for an added `reason`.

    The reason is 'empty', 'malformed' or 'lost:FIELD', where FIELD is the first field that decodes
    to null despite being required or present in the message.
    """
    reason = F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "empty")
    reason = reason.when(F.col("payload").isNull(), "malformed")
    for name in ("event_time", *REQUIRED_COLUMNS):
        reason = reason.when(_decode_field(name).isNull(), f"lost:{name}")
    has_invalid_value = (
        raw_value("event_value").isNotNull() & _decode_field("event_value").isNull()
    )
    reason = reason.when(has_invalid_value, "lost:event_value")
    with_reason = with_column_no_pushdown(_parse_messages(messages), "reason", reason)
    return with_reason.filter(F.col("reason").isNotNull()).drop("payload")


def repair_messages(failed_messages: DataFrame) -> DataFrame:
    """Reparse dead letters leniently and return the recovered events with their positions.

    Quoted integers are accepted, and an unparseable event time falls back to the broker timestamp.
    Messages that still fail to decode fully are dropped.
    """
    lenient_parsers = _PARSERS | {IntegerType(): payloads.as_digits}
    fields = {
        field.name: lenient_parsers[field.dataType](raw_value(field.name))
        for field in EVENT
    }
    fields["event_time"] = F.coalesce(fields["event_time"], "logged_at")
    is_valid = fields["event_value"].isNotNull() | raw_value("event_value").isNull()
    for name in REQUIRED_COLUMNS:
        is_valid &= fields[name].isNotNull()
    event = F.when(
        is_valid, F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    repaired = drop_null_rows(
        with_column_no_pushdown(_parse_messages(failed_messages), "event", event),
        "event",
    )
    return repaired.select(*POSITION_COLUMNS, "reason", "event.*")
