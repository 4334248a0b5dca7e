"""Event schemas for each pipeline stage: request, message, feed, lake and snapshot.

All stored columns are nullable because a malformed message is stored as a row of nulls.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_EVENT_FIELDS = _fields(
    event_time=TimestampType(),
    user_id=IntegerType(),
    app_name=StringType(),
    event_action=StringType(),
    event_category=StringType(),
    event_value=IntegerType(),
)
_POSITION_FIELDS = _fields(msg_partition=LongType(), msg_offset=LongType())
_DATE_FIELDS = _fields(event_date=DateType())
_METRIC_FIELDS = _fields(u_count=LongType(), u_mp_ea=StringType())

EVENT = StructType(_EVENT_FIELDS)
EVENT_COLUMNS = tuple(EVENT.fieldNames())
REQUIRED_COLUMNS = ("user_id", "app_name", "event_category")
POSITION_COLUMNS = tuple(field.name for field in _POSITION_FIELDS)

REQUEST = StructType(
    _fields(
        request_id=LongType(),
        received_at=TimestampType(),
        x_token=StringType(),
        body=StringType(),
    )
)
QUARANTINE = StructType(REQUEST.fields + _fields(reason=StringType()))
MESSAGE = StructType(
    _POSITION_FIELDS + _fields(logged_at=TimestampType(), value=BinaryType())
)
DEAD_LETTER = StructType(MESSAGE.fields + _fields(reason=StringType()))
FEED = StructType(_fields(arrived_at=TimestampType()) + _EVENT_FIELDS)
ENRICHED_FEED = StructType(FEED.fields + _METRIC_FIELDS)
LAKE = StructType(_EVENT_FIELDS + _DATE_FIELDS)
LAKE_WITH_OFFSETS = StructType(_POSITION_FIELDS + _EVENT_FIELDS + _DATE_FIELDS)
DEDUPLICATED_LAKE = StructType(
    _EVENT_FIELDS + _DATE_FIELDS + _fields(copies=LongType())
)
SNAPSHOT = StructType(_EVENT_FIELDS + _METRIC_FIELDS)
RUN = StructType(
    _fields(
        run_id=LongType(), started_at=TimestampType(), processing_tmstmp=StringType()
    )
)
