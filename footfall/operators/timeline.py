"""Pair each row with the previous row for its key, in a single shuffle regardless of key skew."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows
from footfall.functions.times import to_micros, micros_between
from footfall.operators.stretches import RangePartitioner

SESSION_GAP = timedelta(minutes=30)


class Timeline:
    """Rows with a non-null key, time and label, ordered within each key by time and then label."""

    def __init__(self, rows: DataFrame, key: str, time: str, label: str):
        self._time, self._label = time, label
        self._rows = drop_null_rows(rows.select(key, time, label), key, time, label)
        self.stretches = RangePartitioner(
            self._rows, [key], [time, label], rows.count()
        )

    def steps(self, max_gap: timedelta) -> DataFrame:
        """Add the `previous` label and `gap_micros`; both are null if the gap exceeds `max_gap`.

        Duplicate rows may be collapsed into one, with their count in `copies`. The result is
        partitioned by key and `stretch`, so further windows on those columns need no shuffle.
        """
        partitioner = self.stretches
        partitioned = partitioner.place(self._rows)
        interior_rows = partitioned.filter(~partitioner.at_cut()).withColumn(
            "copies", F.lit(1)
        )
        boundary_counts = (
            partitioned.filter(partitioner.at_cut())
            .groupBy(partitioned.columns)
            .count()
        )
        gap = micros_between(partitioner.lag(self._time), self._time)
        lag_columns = {"previous": partitioner.lag(self._label), "gap_micros": gap}
        is_within_gap = F.col("gap_micros") <= to_micros(max_gap)
        steps = interior_rows.union(boundary_counts).withColumns(lag_columns)
        return steps.withColumns(
            {name: F.when(is_within_gap, F.col(name)) for name in lag_columns}
        )


def get_user_steps(
    events: DataFrame, label: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each user's `label` transitions; `previous` is null at the start of a session."""
    return Timeline(events, "user_id", "event_time", label).steps(gap)
