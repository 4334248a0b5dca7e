"""Per-user metrics: event counts and most frequent action.

Metrics build on counts per user and action, which are partially aggregated before the shuffle. This
limits skew: even for a user with a third of all events, cost depends only on distinct actions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counting import weighted_mode, null_if_zero
from footfall.functions.frames import top_per_group
from footfall.operators.periods import Period


def count_user_events(
    events: DataFrame, cumulative: Period, trailing: Period
) -> DataFrame:
    """Count events in both periods for each user with an event in the cumulative period."""
    return (
        events.filter(cumulative.holds_event())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("cumulative_count"),
            F.count_if(trailing.holds_event()).alias("trailing_count"),
        )
    )


def count_user_actions(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `event_count` and any `extra_aggs` per user and action.

    A null action gets a count of 0, so it ranks first only if the user has no other action.
    """
    return events.groupBy("user_id", "event_action").agg(
        F.count("event_action").alias("event_count"), *extra_aggs
    )


def rank_user_actions(events: DataFrame, top: int | None = None) -> DataFrame:
    """Rank each user's actions by descending count, then name; keep the first `top` if given."""
    counts = count_user_actions(events)
    sort_order = [F.desc("event_count"), F.asc("event_action")]
    if top is not None:
        return top_per_group(counts, ["user_id"], sort_order, top, "action_rank")
    user_window = Window.partitionBy("user_id").orderBy(*sort_order)
    return counts.withColumn("action_rank", F.row_number().over(user_window))


def get_top_actions(events: DataFrame) -> DataFrame:
    """Return each user's most frequent action, `u_mp_ea`, and its count."""
    return (
        count_user_actions(events)
        .groupBy("user_id")
        .agg(
            weighted_mode("event_action", "event_count").alias("u_mp_ea"),
            F.max("event_count").alias("event_count"),
        )
    )


def compute_user_metrics(events: DataFrame, period: Period) -> DataFrame:
    """Compute metrics for each non-null user ID in a single pass.

    `u_count` covers `period`, while `u_mp_ea` and `events` cover all time.
    """
    counts = count_user_actions(
        events.filter(F.col("user_id").isNotNull()),
        F.count_if(period.holds_event()).alias("in_period"),
        F.count("*").alias("events"),
    )
    return counts.groupBy("user_id").agg(
        null_if_zero(F.sum("in_period")).alias("u_count"),
        weighted_mode("event_action", "event_count").alias("u_mp_ea"),
        F.sum("events").alias("events"),
    )


def compute_metric_changes(
    events: DataFrame, new_events: DataFrame, old_period: Period, new_period: Period
) -> DataFrame:
    """Return users whose metrics differ between a run on `events` and one that adds `new_events`.

    Both runs are computed in a single pass over the data. `change_type` is 'insert' for users
    absent from the first run and 'update' otherwise.
    """
    is_old = F.col("old")
    all_events = events.withColumn("old", F.lit(True)).unionByName(
        new_events.withColumn("old", F.lit(False))
    )
    counts = count_user_actions(
        all_events.filter(F.col("user_id").isNotNull()),
        F.count_if(is_old & F.col("event_action").isNotNull()).alias("old_votes"),
        F.count_if(is_old & old_period.holds_event()).alias("old_count"),
        F.count_if(new_period.holds_event()).alias("new_count"),
        F.max(is_old).alias("known"),
    )
    old_action = F.when(F.col("old_votes") > 0, F.col("event_action"))
    user_metrics = counts.groupBy("user_id").agg(
        F.when(F.max("known"), "update").otherwise("insert").alias("change_type"),
        null_if_zero(F.sum("old_count")).alias("old_count"),
        null_if_zero(F.sum("new_count")).alias("new_count"),
        weighted_mode(old_action, "old_votes").alias("old_action"),
        weighted_mode("event_action", "event_count").alias("new_action"),
    )
    return user_metrics.filter(
        (F.col("change_type") == "insert")
        | ~F.equal_null("old_count", "new_count")
        | ~F.equal_null("old_action", "new_action")
    )
