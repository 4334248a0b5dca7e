"""Predict each user's next action with a personalized Markov chain."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.counting import weighted_mode
from footfall.functions.frames import drop_null_rows
from footfall.operators.timeline import get_user_steps
from footfall.session import shuffle_partitions
from footfall.workspace import store

# The global transition prior carries the same weight as this many of a user's own transitions.
_PRIOR_WEIGHT = 20

_ROWS_PER_CHUNK = 10_000


def _count_action_pairs(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count each user's action transitions as `times`, excluding those that span the cutoff.

    Only held-out pairs keep their `event_time`, so training pairs are aggregated within their
    existing partitions.
    """
    time = F.col("event_time")
    previous_time = F.timestamp_micros(F.unix_micros(time) - F.col("gap_micros"))
    transition = (previous_time, "previous", F.lit(1).cast("long"))
    self_transition = (time, "event_action", F.col("copies") - 1)
    is_held_out = F.col("began") >= cutoff
    return (
        get_user_steps(events, "event_action")
        .select(
            "*",
            F.stack(F.lit(2), *transition, *self_transition).alias(
                "began", "first", "times"
            ),
        )
        .filter(
            (F.col("times") > 0)
            & F.col("first").isNotNull()
            & (is_held_out | (time < cutoff))
        )
        .groupBy(
            "user_id",
            "stretch",
            F.when(is_held_out, F.col("began")),
            "first",
            "event_action",
        )
        .agg(F.sum("times"))
        .drop("stretch")
        .toDF("user_id", "event_time", "event_action", "actual_action", "times")
    )


def _repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `times` times. Large counts are chunked and repartitioned to avoid skew."""
    times = F.col("times")
    chunks = df.filter(times > _ROWS_PER_CHUNK).withColumn(
        "done", F.explode(F.sequence(F.lit(0), times - 1, F.lit(_ROWS_PER_CHUNK)))
    )
    chunks = chunks.repartition(shuffle_partitions(df.sparkSession), "done")
    chunks = chunks.withColumn(
        "times", F.least(times - F.col("done"), F.lit(_ROWS_PER_CHUNK))
    )
    all_chunks = df.filter(times <= _ROWS_PER_CHUNK).unionByName(chunks.drop("done"))
    return all_chunks.withColumn("times", F.explode(F.sequence(F.lit(1), times))).drop(
        "times"
    )


def _get_fallback_action(
    global_counts: DataFrame, events: DataFrame, cutoff: datetime
) -> str | None:
    """Return the most frequent next action in training.

    If there are no training pairs, return the most frequent action before the cutoff.
    """
    (action,) = global_counts.agg(weighted_mode("actual_action", "everyone")).first()
    if action is None:
        valid_events = drop_null_rows(events, "user_id", "event_action")
        counts = (
            valid_events.filter(F.col("event_time") < cutoff)
            .groupBy("event_action")
            .count()
        )
        (action,) = counts.agg(weighted_mode("event_action", "count")).first()
    return action


def predict_next_actions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the second action of each pair that starts at or after the cutoff.

    `predicted_action` smooths the user's own transition counts with the global distribution.
    `baseline_action` is the most frequent successor of the current action across all users. Both
    are trained only on events before the cutoff.
    """
    pairs = store(_count_action_pairs(events, cutoff))
    training = pairs.filter(F.col("event_time").isNull())
    transition_keys = ["event_action", "actual_action"]
    global_counts = store(
        training.groupBy(*transition_keys).agg(F.sum("times").alias("everyone"))
    )
    baselines = global_counts.groupBy("event_action").agg(
        weighted_mode("actual_action", "everyone").alias("baseline_action"),
        (_PRIOR_WEIGHT / F.sum("everyone")).alias("scale"),
        F.max("everyone").alias("most"),
    )
    user_predictions = (
        training.groupBy("user_id", *transition_keys)
        .agg(F.sum("times").alias("own"))
        .join(global_counts.join(baselines, "event_action"), transition_keys)
        .withColumn(
            "lead", F.col("own") + F.col("scale") * (F.col("everyone") - F.col("most"))
        )
        .filter(F.col("lead") > 0)
        .groupBy("user_id", "event_action")
        .agg(weighted_mode("actual_action", "lead").alias("habit"))
    )
    predicted = F.coalesce(
        "habit",
        "baseline_action",
        F.lit(_get_fallback_action(global_counts, events, cutoff)),
    )
    return (
        _repeat_rows(pairs.filter(F.col("event_time") >= cutoff))
        .join(baselines, "event_action", "left")
        .join(store(user_predictions), ["user_id", "event_action"], "left")
        .withColumn("predicted_action", predicted)
        .select(
            "user_id",
            "event_time",
            *transition_keys,
            "predicted_action",
            "baseline_action",
        )
    )


def next_action_quality(predictions: DataFrame) -> DataFrame:
    """Return the number of held-out pairs and the accuracy of the model and the baseline."""

    def accuracy(column: str) -> Column:
        return F.avg(F.equal_null(column, "actual_action").cast("int"))

    return predictions.agg(
        F.count("*").alias("pairs"),
        accuracy("predicted_action").alias("model_accuracy"),
        accuracy("baseline_action").alias("baseline_accuracy"),
    )
