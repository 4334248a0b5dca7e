"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows
from footfall.functions.times import utc_date

# 2**15 HyperLogLog registers: a standard error of 0.6% in at most 32 KB.
_REGISTER_BITS = 15


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog `sketch` of user IDs per app and date."""
    return (
        drop_null_rows(events, "user_id", "app_name", "event_time")
        .groupBy("app_name", utc_date("event_time").alias("event_date"), "user_id")
        .agg(F.count("*").alias("events"))
        .groupBy("app_name", "event_date")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall users per app from `build_daily_user_sketches` output."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged = (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("app_name", "grain", "period_start")
        .agg(F.sum("events").alias("events"), F.hll_union_agg("sketch").alias("sketch"))
    )
    # An unmerged sketch's estimate depends on input order. A self-union makes it deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.withColumn("users_estimate", estimate).drop("sketch")


def estimate_value_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate value percentiles per date and action, within the relative `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("event_value", probabilities, int(1 / rank_error))
    aggregated = (
        drop_null_rows(events, "event_value")
        .groupBy(utc_date("event_time").alias("event_date"), "event_action")
        .agg(F.count("*").alias("valued"), estimates.alias("estimates"))
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    exploded = aggregated.select(
        "*", F.explode(by_percentile).alias("pct", "value_estimate")
    )
    return exploded.select(
        "event_date", "event_action", "pct", "valued", "value_estimate"
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "event_category"),
    min_support: float = 0.005,
) -> DataFrame:
    """Return the values in at least `min_support` of their column's non-null rows, with counts.

    A frequent-items sketch yields at most 2 / `min_support` candidates per column, with no false
    negatives. A second pass counts each candidate and puts all other values in one group.
    """
    candidates = events.stat.freqItems(list(columns), min_support / 2).first()
    item_structs = [
        F.struct(
            F.when(F.col(name).isNotNull(), name).alias("column_name"),
            F.when(F.col(name).isin(values), F.col(name).cast("string")).alias("item"),
        )
        for name, values in zip(columns, candidates, strict=True)
    ]
    counts = (
        drop_null_rows(events.select(F.inline(F.array(*item_structs))), "column_name")
        .groupBy("column_name", "item")
        .agg(F.count("*").alias("events_estimate"))
    )
    total = F.sum("events_estimate").over(Window.partitionBy("column_name"))
    is_heavy_hitter = F.col("item").isNotNull() & (
        F.col("events_estimate") / F.col("total") >= min_support
    )
    return counts.withColumn("total", total).filter(is_heavy_hitter).drop("total")
