"""Helpers for merging micro-batches into stored tables while accepting arbitrarily late events.

Spark's state store only evicts by watermark, which drops late events. These jobs keep their state
in Parquet instead, and each micro-batch reads back only the time ranges it affects.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, to_micros, time_bucket_index

_MAX_RANGES = 16


@dataclass(frozen=True)
class TouchedTime:
    """A bounded list of inclusive (first, last) day ranges covering all event times in a batch."""

    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "TouchedTime":
        days = sorted(
            day
            for (day,) in df.select(time_bucket_index(time_col, DAY))
            .distinct()
            .collect()
        )
        gaps = [
            (before, after) for before, after in pairwise(days) if after - before > 1
        ]
        largest_gaps = sorted(
            nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        start_days = days[:1] + [after for _, after in largest_gaps]
        end_days = [before for before, _ in largest_gaps] + days[-1:]
        return cls(list(zip(start_days, end_days, strict=True)))

    def near(
        self,
        start_col: str,
        end_col: str | None = None,
        margin: timedelta = timedelta(0),
    ) -> Column:
        """Build a scan filter for rows whose time or interval is within `margin` of a day range."""
        conditions = [
            (
                F.col(end_col or start_col)
                >= F.timestamp_micros(F.lit(to_micros(first * DAY - margin)))
            )
            & (
                F.col(start_col)
                < F.timestamp_micros(F.lit(to_micros((last + 1) * DAY + margin)))
            )
            for first, last in self.spans
        ]
        return reduce(or_, conditions, F.lit(False))
