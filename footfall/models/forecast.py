"""Forecast next week's hourly traffic per app from its daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import EPOCH, HOUR, WEEK
from footfall.operators.quality import count_hourly_events
from footfall.workspace import store

HALF_LIFE = 4 * WEEK

_HOURS_PER_WEEK = 168

# Pseudo-count added to observed and expected events to shrink each weekday factor towards 1.
_WEEKDAY_PRIOR = 200


def _build_hourly_grid(counts: DataFrame, cutoff_hour: int) -> DataFrame:
    """Build a zero-filled hourly grid of `actual_events` for each app seen before `cutoff_hour`.

    The grid covers only the app's active days and one week on either side of the cutoff, so an
    outlier timestamp adds a single day rather than years of empty rows.
    """
    day = F.floor((F.col("hour") - cutoff_hour) / 24).alias("day")
    active_days = counts.filter(F.col("hour") < cutoff_hour).select("app_name", day)
    apps = active_days.groupBy("app_name").agg(F.min("day").alias("first_day"))
    days_around_cutoff = apps.select(
        "app_name", F.explode(F.sequence(F.lit(-7), F.lit(6)))
    )
    first_hour = cutoff_hour + 24 * F.col("day")
    return (
        active_days.union(days_around_cutoff)
        .distinct()
        .join(apps, "app_name")
        .withColumn("hour", F.explode(F.sequence(first_hour, first_hour + 23)))
        .join(counts, ["app_name", "hour"], "left")
        .withColumn("actual_events", F.coalesce("events", F.lit(0)))
    )


def forecast_traffic(
    events: DataFrame, cutoff: datetime, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Predict `forecast_events` for the next 168 hours for each app seen before the cutoff.

    `cutoff` must be on the hour. The forecast is the hour-of-day mean times a weekday factor. Both
    are fitted on the last week and all earlier days on which the app was active, with weights that
    halve every `half_life`. Hours without events count as 0, and spikes are clipped. A window
    partition holds at most one app's hours, so its size is bounded by the date range.
    `baseline_events` is the seasonal naive forecast: the count from one week earlier.
    """
    hour = F.col("hour")
    count = F.col("actual_events")
    cutoff_hour = (cutoff - EPOCH) // HOUR
    is_past = F.col("day").between(F.col("first_day"), -1)
    weight = F.when(
        is_past, F.pow(0.5, (cutoff_hour - hour) / (half_life / HOUR))
    ).otherwise(0.0)

    def weighted_sum(column: str, window: WindowSpec) -> Column:
        return F.sum(weight * F.col(column)).over(window)

    def weighted_mean(column: str, window: WindowSpec) -> Column:
        return weighted_sum(column, window) / F.sum(weight).over(window)

    by_app = Window.partitionBy("app_name")
    by_hour_of_day = Window.partitionBy("app_name", F.pmod(hour, 24))
    by_weekday = Window.partitionBy("app_name", F.pmod(F.floor(hour / 24), 7))
    cap = 3 * (
        weighted_mean("actual_events", by_hour_of_day)
        + weighted_mean("actual_events", by_app)
    )
    observed, expected = (
        weighted_sum(name, by_weekday) + _WEEKDAY_PRIOR for name in ("clipped", "usual")
    )
    return (
        _build_hourly_grid(store(count_hourly_events(events)), cutoff_hour)
        .withColumn(
            "baseline_events",
            F.lag(count, _HOURS_PER_WEEK, 0).over(by_app.orderBy(hour)),
        )
        .withColumn("clipped", F.least(count, cap))
        .withColumn("usual", weighted_mean("clipped", by_hour_of_day))
        .withColumn("forecast_events", F.col("usual") * observed / expected)
        .filter(hour >= cutoff_hour)
        .withColumn("hour_start", F.timestamp_seconds(hour * 3600))
        .select(
            "app_name",
            "hour_start",
            "actual_events",
            "forecast_events",
            "baseline_events",
        )
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the model and the baseline over the held-out week."""

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col("actual_events")) ** 2))

    return forecasts.agg(
        F.sum("actual_events").alias("events"),
        rmse("forecast_events").alias("model_error"),
        rmse("baseline_events").alias("baseline_error"),
    )
