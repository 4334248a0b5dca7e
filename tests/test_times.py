"""Test that CLI and column timestamp parsing agree, and that dates are always in UTC."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    parse_time_argument,
    resolve_time,
    utc_date,
    utc_week,
)
from tests.helpers import NOON, at, make_df, collect_rows

VALID_TIMESTAMPS = {
    "2024-01-15 12:00:00": NOON,
    "2024-01-15T12:00": NOON,
    "2024-01-15T12:00Z": NOON,
    "2024-01-15T17:30:00+05:30": NOON,
    "2024-01-15T10:00:00-0200": NOON,
    "2024-01-15T12:00:00.000001999Z": at(micros=1),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    "2024-01-15T12:00:00,5": at(micros=500_000),
    "20240115T120000": NOON,
    "20240115T1300+01": NOON,
    "20240115T173000,25+0530": at(micros=250_000),
    "1705320000": NOON,
    "0": EPOCH,
}
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2024-01-15",
    "2024-02-30 00:00:00",
    "2024-01-15 25:00:00",
    "-5",
    "1.5",
]
INVALID_TIMESTAMPS += [
    "170532000000",
    " 1705320000",
    "2024-01-15 12:00:00\n",
    "20240230T1200",
]


def test_resolve_time_assumes_utc_without_timezone():
    assert {text: resolve_time(text) for text in VALID_TIMESTAMPS} == VALID_TIMESTAMPS
    assert resolve_time(NOON.replace(tzinfo=None)) == resolve_time(1705320000) == NOON
    assert abs(resolve_time(None) - datetime.now(UTC)) < MINUTE


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_resolve_time_rejects_invalid_timestamps(text):
    with pytest.raises(ValueError):
        resolve_time(text)


def test_column_parsing_matches_cli_parsing(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_rows(df.select("text", parse_time_argument(F.col("text")))))
        == expected
    )


def test_dates_weeks_and_time_buckets_round_down_in_utc(spark):
    df = make_df(spark, [(EPOCH - MICROSECOND,), (at(-720),)], "time timestamp")
    assert collect_rows(
        df.select(utc_date("time"), utc_week("time"), floor_time("time", HOUR))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 29), EPOCH - HOUR),
        (date(2024, 1, 15), date(2024, 1, 15), at(-720)),
    ]
