"""Exact quantiles computed without collecting or sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counting import ceil_div
from footfall.functions.frames import join_null_safe
from footfall.workspace import store

Position = Callable[[Column], Column]


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Position],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the values at the given ascending ranks among each group's non-null integers.

    `ranks` maps each output column name to a function from the group size to a 1-based rank. Each
    row counts once unless `weight_col` gives its frequency.

    Values are bucketed by their square root, so both the buckets per group and the distinct values
    per bucket are bounded by the square root of the value range, regardless of row count. The first
    pass counts each bucket, and the second sorts only the buckets that contain a requested rank.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.sqrt(F.abs(value.cast("double")))).alias(
        "band"
    )
    weight = (F.col(weight_col) if weight_col else F.lit(1)).alias("weight")
    bucketed = df.filter(value.isNotNull()).select(*keys, value_col, bucket, weight)

    group_window = Window.partitionBy(*keys)
    buckets = bucketed.groupBy(*keys, "band").agg(F.sum("weight").alias("in_band"))
    buckets = buckets.withColumns(
        {
            "below": F.sum("in_band").over(group_window.orderBy("band"))
            - F.col("in_band"),
            "size": F.sum("in_band").over(group_window),
        }
    )
    local_ranks = {
        name: rank_fn(F.col("size")) - F.col("below") for name, rank_fn in ranks.items()
    }
    in_bucket = [rank.between(1, F.col("in_band")) for rank in local_ranks.values()]
    buckets = store(buckets.filter(F.array_contains(F.array(*in_bucket), True)))

    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    statistics = {
        name: F.min(F.when(F.col("reached") >= rank, value))
        for name, rank in local_ranks.items()
    }
    return (
        join_null_safe(bucketed, buckets, [*keys, "band"])
        .groupBy(*buckets.columns, value_col)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reached", cumulative_weight)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in statistics.items()))
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the `median` (mean of the middle one or two values) per group with non-null values."""
    middle_ranks = {
        "lower": lambda n: ceil_div(n, 2),
        "upper": lambda n: ceil_div(n + 1, 2),
    }
    median = ((F.col("lower").cast("double") + F.col("upper")) / 2).alias("median")
    return compute_order_statistics(
        df, keys, value_col, middle_ranks, weight_col
    ).select(*keys, median)
