"""Skew-resistant window functions for groups of any size.

A window sorts each group in one task, and the ID shared by signed-out visitors may account for a
third of all events. Oversized groups are therefore split into ranges (the `stretch` column), each
with its own window partition and state carried over from earlier ranges. As in Spark's own sort,
sampling only determines the boundaries: results match a plain window over all rows, whether a
group's rows span months or a single second.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.functions.frames import with_column_no_pushdown
from footfall.session import max_rows_per_task

# Maps a column name to its aggregate function: F.sum, F.min or F.max.
Aggregates = Mapping[str, Callable[[str], Column]]

# These two limit the size of the sample, the boundary list and every table with one row per range.
_MAX_BOUNDARIES = 10_000
_SAMPLES_PER_BOUNDARY = 32

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_MERGE_FUNCTIONS = {
    F.sum: lambda previous, current: F.coalesce(previous + current, previous, current),
    F.min: F.least,
    F.max: F.greatest,
}


class _RangeBoundaries(NamedTuple):
    positions: Column
    group_hashes: list[int]
    on_large_tie: bool


class RangePartitioner:
    """Split `rows`, grouped by `keys` and sorted ascending by `order`, into ranges.

    A boundary is the sort key of an actual row and the inclusive upper bound of its range. A set of
    tied rows too large for one task falls on a boundary, where callers can isolate it with
    `at_cut`. Pass an approximate row count as `total` to avoid counting the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ):
        self.window = Window.partitionBy(*keys, "stretch").orderBy(*order)
        self._group = F.struct(*keys)
        self._position = F.struct(self._group.alias("group"), *order)
        sort_keys = rows.select(self._position.alias("position"))
        self._cuts = _choose_boundaries(
            sort_keys, rows.count() if total is None else total
        )

    @property
    def has_cuts(self) -> bool:
        return bool(self._cuts.group_hashes)

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the range ID `stretch`, which increases within split groups and is null otherwise."""
        if not self.has_cuts:
            return rows.withColumn("stretch", F.lit(None).cast("int"))
        # Binary search for the number of boundaries before the row. Most groups skip the search.
        hashes = self._cuts.group_hashes
        boundary_index = F.col("passed")
        indexed = rows.withColumn(
            "passed", F.when(F.hash(self._group).isin(*set(hashes)), 0)
        )
        for power in reversed(range(len(hashes).bit_length())):
            is_after_boundary = (
                self._cut(boundary_index + (2**power - 1)) < self._position
            )
            indexed = indexed.withColumn(
                "passed",
                boundary_index + F.when(is_after_boundary, 2**power).otherwise(0),
            )
        # Ranges with odd IDs end at a boundary; those with even IDs follow their group's last one.
        range_id = F.when(self._is_own(boundary_index), 2 * boundary_index + 1)
        range_id = range_id.when(self._is_own(boundary_index - 1), 2 * boundary_index)
        return with_column_no_pushdown(indexed, "stretch", range_id).drop("passed")

    def at_cut(self) -> Column:
        """Return whether a row from `place` ties with the upper boundary of its range.

        This is a constant false if no set of tied rows is too large for one task. Spark then prunes
        the branch that handles such rows, which saves a scan of the input.
        """
        if not self._cuts.on_large_tie:
            return F.lit(False)
        range_id = F.col("stretch")
        return range_id.isNotNull() & self._cut(F.shiftright(range_id, 1)).eqNullSafe(
            self._position
        )

    def lag(self, column: str) -> Column:
        """Return the previous value of an `order` column for rows from `place`, across ranges."""
        previous_index = F.shiftright("stretch", 1) - 1
        boundary_value = F.when(
            self._is_own(previous_index), self._cut(previous_index)[column]
        )
        return F.coalesce(F.lag(column).over(self.window), boundary_value)

    def totals(self, partitioned: DataFrame, aggregates: Aggregates) -> DataFrame:
        """Return structs of cumulative group aggregates `before` and `through` each range."""
        per_range = partitioned.filter(F.col("stretch").isNotNull()).groupBy("stretch")
        per_range = per_range.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )
        group = self._cut(F.shiftright(F.col("stretch") - 1, 1))["group"]
        group_window = Window.partitionBy(group).orderBy("stretch")

        def aggregate_up_to(offset: int) -> Column:
            frame = group_window.rowsBetween(Window.unboundedPreceding, offset)
            totals = [
                agg_fn(name).over(frame).alias(name)
                for name, agg_fn in aggregates.items()
            ]
            return F.struct(*totals)

        totals = per_range.select(
            "stretch",
            aggregate_up_to(-1).alias("before"),
            aggregate_up_to(0).alias("through"),
        )
        return F.broadcast(totals)

    def running(
        self,
        partitioned: DataFrame,
        aggregates: Aggregates,
        totals: DataFrame | None = None,
    ) -> DataFrame:
        """Replace each named column with its running aggregate over the group, including ties.

        Pass precomputed `totals` if they are cheaper to obtain than a second scan of the input.
        """
        if totals is None:
            totals = self.totals(partitioned, aggregates)
        local_aggs = {
            name: agg_fn(name).over(self.window) for name, agg_fn in aggregates.items()
        }
        merged_aggs = {
            name: _MERGE_FUNCTIONS[agg_fn](F.col("before")[name], F.col(name))
            for name, agg_fn in aggregates.items()
        }
        joined = partitioned.withColumns(local_aggs).join(totals, "stretch", "left")
        return joined.withColumns(merged_aggs).select(partitioned.columns)

    def _cut(self, index: Column) -> Column:
        return F.get(self._cuts.positions, index)

    def _is_own(self, index: Column) -> Column:
        return self._cut(index)["group"] == self._group


def _choose_boundaries(sort_keys: DataFrame, total: int) -> _RangeBoundaries:
    """Sample boundaries that split each group into roughly task-sized ranges."""
    boundaries_type = ArrayType(sort_keys.schema["position"].dataType)
    range_size = max(
        max_rows_per_task(sort_keys.sparkSession, total), total / _MAX_BOUNDARIES
    )
    if total <= range_size:
        return _RangeBoundaries(F.array().cast(boundaries_type), [], False)

    # Embed the boundaries as one JSON literal to keep the plan small regardless of their number.
    key_array = F.array("position")
    is_json_lossless = (
        F.from_json(
            F.to_json(key_array, _LOSSLESS_JSON_OPTIONS),
            boundaries_type,
            _LOSSLESS_JSON_OPTIONS,
        )
        == key_array
    )
    stride = int(min(_SAMPLES_PER_BOUNDARY, range_size))
    row_number = F.row_number().over(
        Window.partitionBy("position.group").orderBy("position")
    )
    boundaries = F.array_distinct(F.sort_array(F.collect_list("position")))
    boundaries_json, hashes, candidate_count = (
        sort_keys.sample(stride / range_size, seed=0)
        .withColumn("is_cut", row_number % stride == 0)
        .filter(F.col("is_cut") & is_json_lossless)
        .agg(
            F.to_json(boundaries, _LOSSLESS_JSON_OPTIONS),
            F.transform(boundaries, lambda boundary: F.hash(boundary["group"])),
            F.count("*"),
        )
        .first()
    )
    return _RangeBoundaries(
        F.from_json(F.lit(boundaries_json), boundaries_type, _LOSSLESS_JSON_OPTIONS),
        hashes,
        candidate_count > len(hashes),
    )


def rank_by_count(rows: DataFrame, count_col: str, tiebreaker_col: str) -> DataFrame:
    """Add `rank` by descending `count_col`, then `tiebreaker_col`, and the `cumulative` count.

    `tiebreaker_col` must be unique. No task sorts more than a range. The input is read four times.
    """
    count = F.col(count_col)
    scored = rows.withColumns(
        {"deficit": -count, "rank": F.lit(1), "cumulative": count}
    )
    partitioner = RangePartitioner(scored, [], ["deficit", tiebreaker_col])
    ranked = partitioner.running(
        partitioner.place(scored), {"rank": F.sum, "cumulative": F.sum}
    )
    return ranked.drop("deficit", "stretch")
