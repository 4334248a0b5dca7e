"""Reconstruct point-in-time user metrics, which are lost when the snapshot is overwritten."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counting import vote_sort_key
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import (
    floor_time,
    to_micros,
    micros_between,
    parse_time_argument,
    shift_time,
    utc_date,
)
from footfall.operators.periods import DEFAULT_SPAN


def with_processing_time(runs: DataFrame) -> DataFrame:
    """Add `processing_time` from the run's argument (null if invalid), defaulting to its start."""
    argument = F.col("processing_tmstmp")
    time = F.when(argument.isNull(), F.col("started_at")).otherwise(
        parse_time_argument(argument)
    )
    return runs.withColumn("processing_time", time)


def refused_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose argument cannot be parsed as a timestamp."""
    return (
        with_processing_time(runs)
        .filter(F.col("processing_time").isNull())
        .select(runs.columns)
    )


def compute_trailing_counts_per_run(
    events: DataFrame, runs: DataFrame, span: timedelta = DEFAULT_SPAN
) -> DataFrame:
    """Count events per run and user in the trailing `span` ending at the run's processing time.

    Each window overlaps two time buckets of width `span`, which turns the range join into an
    equi-join. Counts are computed once per distinct processing time.
    """
    run_times = with_processing_time(runs).select("run_id", "processing_time")
    end_bucket = floor_time("processing_time", span)
    windows = run_times.select("processing_time").distinct()
    windows = windows.withColumn(
        "slice", F.explode(F.array(shift_time(end_bucket, -span), end_bucket))
    )
    counts = (
        drop_null_rows(events, "user_id", "event_time")
        .withColumn("slice", floor_time("event_time", span))
        .join(windows, "slice")
        .filter(
            micros_between("event_time", "processing_time").between(0, to_micros(span))
        )
        .groupBy("processing_time", "user_id")
        .agg(F.count("*").alias("u_count"))
    )
    counts_per_run = counts.join(run_times, "processing_time")
    return counts_per_run.select("run_id", "user_id", "processing_time", "u_count")


def compute_top_action_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's most popular action (`u_mp_ea`).

    `valid_from` is inclusive and `valid_to` is exclusive. Each window partition holds at most one
    row per date.
    """
    daily_counts = (
        drop_null_rows(events, "user_id", "event_time", "event_action")
        .groupBy("user_id", "event_action", utc_date("event_time").alias("valid_from"))
        .agg(F.count("*").alias("votes"))
    )
    running_total = F.sum("votes").over(
        Window.partitionBy("user_id", "event_action").orderBy("valid_from")
    )
    daily_top_actions = (
        daily_counts.withColumn("best", vote_sort_key(running_total, "event_action"))
        .groupBy("user_id", "valid_from")
        .agg(F.min("best").alias("best"))
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    return (
        daily_top_actions.withColumn(
            "u_mp_ea", F.min("best").over(user_window)["label"]
        )
        .withColumn("before", F.lag("u_mp_ea").over(user_window))
        .filter(~F.equal_null("u_mp_ea", "before"))
        .withColumn("valid_to", F.lead("valid_from").over(user_window))
        .select("user_id", "valid_from", "valid_to", "u_mp_ea")
    )
