"""Event-time ranges for per-user counts."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MICROSECOND, TimeArgument, resolve_time

DEFAULT_SPAN = timedelta(hours=3)


@dataclass(frozen=True)
class Period:
    """Inclusive event-time range from `first` to `last`, with no lower bound if `first` is None."""

    first: datetime | None
    last: datetime

    @classmethod
    def cumulative(
        cls, processing_time: TimeArgument = None, span: timedelta = DEFAULT_SPAN
    ) -> "Period":
        """Return a period covering all history up to `span` after the processing time.

        Event time and processing time are compared after truncation to whole seconds.
        """
        truncated_time = resolve_time(processing_time).replace(microsecond=0)
        return cls(None, truncated_time + span + timedelta(seconds=1) - MICROSECOND)

    @classmethod
    def trailing(
        cls, processing_time: TimeArgument = None, span: timedelta = DEFAULT_SPAN
    ) -> "Period":
        """Return the period of length `span` ending at the processing time."""
        end_time = resolve_time(processing_time)
        return cls(end_time - span, end_time)

    def holds_event(self) -> Column:
        """Return a predicate for `event_time` falling within the period.

        Compares the raw column with literals to allow predicate pushdown to the Parquet scan.
        """
        event_time = F.col("event_time")
        return (
            event_time <= self.last
            if self.first is None
            else event_time.between(self.first, self.last)
        )

    def touches_date(self) -> Column:
        event_date = F.col("event_date")
        if self.first is None:
            return event_date <= self.last.date()
        return event_date.between(self.first.date(), self.last.date())


def filter_events_in_period(lake_events: DataFrame, period: Period) -> DataFrame:
    """Filter data lake events to the period, pruning date partitions that don't overlap it."""
    return lake_events.filter(period.touches_date() & period.holds_event())
