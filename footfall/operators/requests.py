"""Validation and timestamping of tracking requests, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from footfall.functions import payloads
from footfall.functions.frames import with_column_no_pushdown
from footfall.functions.payloads import raw_value
from footfall.operators.added_fields import AddedField
from footfall.schemas import EVENT, EVENT_COLUMNS, QUARANTINE, REQUIRED_COLUMNS

_PARSERS = {
    TimestampType(): payloads.as_time,
    IntegerType(): payloads.as_digits,
    StringType(): payloads.as_scalar_text,
}


def _rejection_reason(token: str) -> Column:
    reason = F.when(F.col("payload").isNull(), "malformed")
    for name in EVENT_COLUMNS:
        raw = raw_value(name)
        is_invalid = raw.isNotNull() & F.col("event")[name].isNull()
        if name == "event_time":
            # The client timestamp is discarded, so any integer is accepted.
            is_invalid &= ~payloads.is_integer(raw)
        if name in REQUIRED_COLUMNS:
            reason = reason.when(raw.isNull(), f"missing:{name}")
        reason = reason.when(is_invalid, f"invalid:{name}")
    return reason.when(~F.col("x_token").eqNullSafe(token), "bad_token")


def check_requests(
    requests: DataFrame, token: str, added_fields: Sequence[AddedField] = ()
) -> DataFrame:
    """Add each request's typed `event` and its rejection `reason`, which is null if it is valid.

    Reasons in order of precedence: 'malformed' if the body is not a strict JSON object,
    'missing:FIELD' or 'invalid:FIELD' for the first failing field in schema order, and 'bad_token'.
    The event also includes `added_fields`, which never cause a rejection.
    """
    keys = dict.fromkeys([*EVENT_COLUMNS, *(field.path[0] for field in added_fields)])
    parsed = payloads.with_payload(requests, F.col("body"), list(keys))
    fields = [
        _PARSERS[field.dataType](raw_value(field.name)).alias(field.name)
        for field in EVENT
    ]
    fields += [field.value() for field in added_fields]
    typed = with_column_no_pushdown(parsed, "event", F.struct(*fields))
    return typed.withColumn("reason", _rejection_reason(token)).drop("payload")


def get_accepted_events(checked_requests: DataFrame) -> DataFrame:
    """Return the events of accepted requests, with `event_time` set to the server receive time."""
    timestamped_event = F.col("event").withField("event_time", F.col("received_at"))
    return (
        checked_requests.filter(F.col("reason").isNull())
        .select(timestamped_event.alias("event"))
        .select("event.*")
    )


def get_rejected_requests(checked_requests: DataFrame) -> DataFrame:
    """Return the raw rejected requests with their rejection reasons."""
    return checked_requests.filter(F.col("reason").isNotNull()).select(
        QUARANTINE.fieldNames()
    )
