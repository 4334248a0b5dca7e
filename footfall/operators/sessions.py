"""Sessionisation and user concurrency.

Events in a time bucket as wide as the session gap always belong to the same session. They are
therefore pre-aggregated per user and bucket before any shuffle, and only these partial sessions are
sorted, so each user contributes one row per bucket regardless of event volume.
"""

from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counting import weighted_mode
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import (
    DAY,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
)
from footfall.operators.quantiles import compute_exact_median
from footfall.operators.stretches import RangePartitioner
from footfall.operators.timeline import SESSION_GAP
from footfall.workspace import store

PRESENCE_TIMEOUT = timedelta(minutes=5)


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, *extra_aggs: Column
) -> DataFrame:
    """Compute `session_start`, `session_end`, `events` and `extra_aggs` per user and `slice`."""
    return (
        drop_null_rows(events, "user_id", "event_time")
        .groupBy("user_id", floor_time("event_time", gap).alias("slice"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("events"),
            *extra_aggs,
        )
    )


def assign_session_numbers(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add `session_no` and the new-session flag `opens` to partial sessions, which may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(max_previous_end, "session_start") > to_micros(gap), F.lit(True)
    )
    flagged = partial_sessions.withColumn("opens", is_new_session)
    return flagged.withColumn("session_no", F.count_if("opens").over(user_window))


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, splitting sessions on inactivity longer than `gap`."""
    timestamped_action = F.when(
        F.col("event_action").isNotNull(), F.struct("event_time", "event_action")
    )
    partial_sessions = build_partial_sessions(
        events,
        gap,
        F.min(timestamped_action).alias("entry"),
        F.max(timestamped_action).alias("exit"),
    )
    return (
        assign_session_numbers(partial_sessions, gap)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.min("entry")["event_action"].alias("entry_action"),
            F.max("exit")["event_action"].alias("exit_action"),
        )
    )


def compute_daily_metrics(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute sessions, users, bounce rate, depth and exact median duration by start date."""
    summaries = store(
        sessions(events, gap).select(
            utc_date("session_start").alias("session_date"),
            "user_id",
            "events",
            micros_between("session_start", "session_end").alias("duration"),
        )
    )
    totals = summaries.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg((F.col("events") == 1).cast("int")).alias("bounce_rate"),
        F.avg("events").alias("mean_events"),
    )
    medians = compute_exact_median(summaries, ["session_date"], "duration")
    median_seconds = (F.col("median") / 1e6).alias("median_seconds")
    return totals.join(medians.select("session_date", median_seconds), "session_date")


def _compute_concurrency_deltas(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the `change` in the number of concurrent users per app and `instant`.

    The result includes a midnight row, flagged by `opens`, for every date with an event.
    """
    # A bucket never crosses midnight and is too short for a user to time out within it.
    bucket = F.greatest(
        floor_time("event_time", timeout), floor_time("event_time", DAY)
    )
    intervals = (
        drop_null_rows(events, "user_id", "app_name", "event_time")
        .groupBy("user_id", "app_name", bucket)
        .agg(
            F.min("event_time").alias("comes"),
            shift_time(F.max("event_time"), timeout).alias("goes"),
        )
    )
    start, end = F.col("comes"), F.col("goes")
    user_app_window = Window.partitionBy("user_id", "app_name").orderBy(start)
    overlaps_previous = F.lag(end).over(user_app_window) >= start
    overlaps_next = F.lead(start).over(user_app_window) <= end
    flagged = intervals.withColumns(
        {"was_there": overlaps_previous, "stays_on": overlaps_next}
    )
    deltas = [
        (start, F.when(F.col("was_there"), 0).otherwise(1), F.lit(False)),
        (end, F.when(F.col("stays_on"), 0).otherwise(-1), F.lit(False)),
        (floor_time(start, DAY), F.lit(0), F.lit(True)),
    ]
    stacked_deltas = F.stack(F.lit(len(deltas)), *chain(*deltas)).alias(
        "instant", "change", "opens"
    )
    return (
        flagged.select("app_name", stacked_deltas)
        .filter((F.col("change") != 0) | F.col("opens"))
        .groupBy("app_name", "instant")
        .agg(F.sum("change").alias("change"), F.max("opens").alias("opens"))
    )


def compute_peak_concurrency(
    events: DataFrame, timeout: timedelta = PRESENCE_TIMEOUT
) -> DataFrame:
    """Return peak concurrent users per app and date, and the time that peak was first reached.

    Each event marks its user as active over the interval [event_time, event_time + `timeout`).
    """
    deltas = store(_compute_concurrency_deltas(events, timeout)).withColumnRenamed(
        "change", "present"
    )
    partitioner = RangePartitioner(deltas, ["app_name"], ["instant"])
    return (
        partitioner.running(partitioner.place(deltas), {"present": F.sum})
        .groupBy("app_name", utc_date("instant").alias("event_date"))
        .agg(
            F.max("present").alias("peak_users"),
            weighted_mode("instant", "present").alias("peak_at"),
            F.max("opens").alias("has_event"),
        )
        .filter("has_event")
        .drop("has_event")
    )
