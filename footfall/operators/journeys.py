"""User journey analysis: transitions, paths, the purchase funnel and attribution."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.actions import PAYMENT, PROMOTION, PURCHASE_FUNNEL
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import DAY, WEEK, to_micros, micros_between
from footfall.operators.stretches import RangePartitioner
from footfall.operators.timeline import SESSION_GAP, get_user_steps
from footfall.workspace import store


def transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the count, probability and mean duration of each transition between actions.

    A null `next_action` marks a session exit. Every step is initially counted as an exit, and the
    following step, if any, cancels that count.
    """
    pair_counts = (
        get_user_steps(events, "event_action", gap)
        .groupBy("previous", "event_action")
        .agg(
            F.count("*").alias("steps"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.sum(F.col("gap_micros") / 1e6).alias("seconds"),
        )
    )
    null, count = F.lit(None), F.col("transitions")
    contributions = [
        ("previous", "event_action", "steps", "seconds"),
        ("event_action", "event_action", "repeats", F.lit(0.0)),
        ("event_action", null, "steps", null),
        ("previous", null, -F.col("steps"), null),
    ]
    totals = (
        pair_counts.select(F.stack(F.lit(len(contributions)), *chain(*contributions)))
        .toDF("event_action", "next_action", "transitions", "seconds")
        .groupBy("event_action", "next_action")
        .agg(F.sum(count).alias("transitions"), F.sum("seconds").alias("seconds"))
        .filter(F.col("event_action").isNotNull() & (count > 0))
    )
    return totals.select(
        "event_action",
        "next_action",
        "transitions",
        (count / F.sum(count).over(Window.partitionBy("event_action"))).alias(
            "probability"
        ),
        (F.col("seconds") / count).alias("mean_seconds"),
    )


def find_top_paths(
    events: DataFrame, length: int = 4, top_n: int = 100, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the most frequent in-session paths of `length` steps, collapsing consecutive repeats.

    Paths are built from the rows where the action changes. For range-partitioned timelines, the
    few rows at partition boundaries are combined to find the paths that span partitions.
    """
    max_lag = length - 2
    step_cols = [f"step_{step_no}" for step_no in range(1, length + 1)]
    range_window = Window.partitionBy("user_id", "stretch").orderBy(
        "event_time", "event_action"
    )
    user_window = Window.partitionBy("user_id").orderBy("event_time", "event_action")
    is_split = F.col("stretch").isNotNull()

    def count_paths(
        changes: DataFrame, window: WindowSpec, condition: Column
    ) -> DataFrame:
        lagged = [
            F.lag("previous", offset).over(window) for offset in range(max_lag, 0, -1)
        ]
        step_exprs = dict(
            zip(
                step_cols,
                [*lagged, F.col("previous"), F.col("event_action")],
                strict=True,
            )
        )
        complete_paths = drop_null_rows(
            changes.withColumns(step_exprs).filter(condition), *step_cols
        )
        return complete_paths.groupBy("user_id", "stretch", *step_cols).count()

    steps = get_user_steps(events, "event_action", gap)
    changes = steps.filter(~F.equal_null("previous", "event_action")).withColumns(
        {
            "near_start": F.row_number().over(range_window) <= max_lag,
            "near_end": F.lead("event_time", max_lag).over(range_window).isNull(),
        }
    )
    near_start = F.col("near_start")
    boundary_rows = changes.filter(is_split & (near_start | F.col("near_end")))
    path_counts = count_paths(changes, range_window, ~near_start).union(
        count_paths(boundary_rows, user_window, near_start)
    )

    # Only users with split timelines can have several rows per path and need a distinct count.
    split_user_id = F.when(is_split, F.col("user_id"))
    user_count = F.count_if(~is_split) + F.count_distinct(split_user_id)
    sort_order = [F.desc("occurrences"), *step_cols]
    return (
        path_counts.groupBy(*step_cols)
        .agg(F.sum("count").alias("occurrences"), user_count.alias("users"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("path_rank"), "*"
        )
    )


def _prune_funnel_hits(
    hits: DataFrame, step_count: int, max_duration: timedelta
) -> DataFrame:
    """Prune range-partitioned users' hits to those needed to find their furthest funnel step.

    Each partition is divided into time buckets no longer than `max_duration`. Within a bucket, any
    part of a funnel sequence can be replaced by the earliest or latest occurrence of the same steps
    without exceeding the time limit, so only the hits in those occurrences are kept.
    """
    bucket_window = Window.partitionBy("stretch", "piece")
    step = F.col("step")
    event_micros = F.col("instant")
    bucketed = hits.distinct().withColumn(
        "piece", event_micros - F.pmod(event_micros, to_micros(max_duration) + 1)
    )
    time_bounds = []
    for offset in range(step_count):
        columns = {}
        for first in range(1, step_count - offset + 1):
            last = first + offset
            can_end, can_begin = step == last, step == first
            if offset:
                can_end &= event_micros > F.col(f"earliest_{first}_{last - 1}")
                can_begin &= event_micros < F.col(f"latest_{first + 1}_{last}")
            columns[f"earliest_{first}_{last}"] = F.min(
                F.when(can_end, event_micros)
            ).over(bucket_window)
            columns[f"latest_{first}_{last}"] = F.max(
                F.when(can_begin, event_micros)
            ).over(bucket_window)
        bucketed = bucketed.withColumns(columns)
        time_bounds += [F.col(name) for name in columns]
    return bucketed.filter(event_micros.isin(*time_bounds)).select(hits.columns)


def compute_funnel(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_FUNNEL,
    max_duration: timedelta = DAY,
) -> DataFrame:
    """Count the users per app who reach each funnel step in order within `max_duration`.

    `steps` must be distinct actions. Each hit is assigned the latest start time of any sequence
    leading to it, and counts if it occurs within `max_duration` of that start.
    """
    actions = F.lit(list(steps))
    hits = store(
        drop_null_rows(events, "user_id", "app_name", "event_time")
        .filter(F.col("event_action").isin(*steps))
        .select(
            "app_name",
            "user_id",
            F.unix_micros("event_time").alias("instant"),
            F.array_position(actions, F.col("event_action")).alias("step"),
        )
    )
    hits = RangePartitioner(hits, ["app_name", "user_id"], ["instant"]).place(hits)
    is_split = F.col("stretch").isNotNull()
    hits = hits.filter(~is_split).union(
        _prune_funnel_hits(hits.filter(is_split), len(steps), max_duration)
    )

    step = F.col("step")
    event_micros = F.col("instant")
    preceding_window = Window.partitionBy("app_name", "user_id").orderBy(event_micros)
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    sequences = hits.withColumn("began", F.when(step == 1, event_micros))
    for step_no in range(2, len(steps) + 1):
        latest_start = F.max(F.when(step == step_no - 1, F.col("began"))).over(
            preceding_window
        )
        sequences = sequences.withColumn(
            "began", F.when(step == step_no, latest_start).otherwise(F.col("began"))
        )

    furthest_steps = (
        sequences.filter(event_micros - F.col("began") <= to_micros(max_duration))
        .groupBy("app_name", "user_id")
        .agg(F.max(step).alias("step"))
    )
    users_per_step = F.array(*(F.count_if(step > index) for index in range(len(steps))))
    app_counts = furthest_steps.groupBy("app_name").agg(users_per_step.alias("reached"))
    return app_counts.select(
        "*", F.posexplode("reached").alias("index", "users")
    ).select(
        "app_name",
        (F.col("index") + 1).alias("step_no"),
        actions[F.col("index")].alias("step_action"),
        "users",
        (F.col("users") / F.col("reached")[0]).alias("conversion"),
    )


def attribute_last_touch(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Aggregate payments, buyers and revenue by promotion category, using last-touch attribution.

    Each payment is attributed to the last promotion opened within `lookback`, or to a null
    category if there is none.
    """
    user_id = F.col("user_id")
    event_time = F.col("event_time")
    action = F.col("event_action")
    is_payment = action == PAYMENT
    has_required_fields = (
        user_id.isNotNull()
        & event_time.isNotNull()
        & F.col("event_category").isNotNull()
    )
    is_touchpoint = (action == PROMOTION) & has_required_fields
    attribution_events = store(
        events.filter(is_payment | is_touchpoint).drop("app_name")
    )
    partitioner = RangePartitioner(attribution_events, ["user_id"], ["event_time"])
    per_timestamp = (
        partitioner.place(attribution_events)
        .groupBy(user_id, "stretch", event_time)
        .agg(
            F.count_if(is_payment).alias("payments"),
            F.sum(F.when(is_payment, F.col("event_value"))).alias("revenue"),
            F.min(F.when(is_touchpoint, F.struct(event_time, "event_category"))).alias(
                "touch"
            ),
        )
    )
    in_lookback = micros_between("touch.event_time", event_time) <= to_micros(lookback)
    return (
        partitioner.running(per_timestamp, {"touch": F.max})
        .filter(F.col("payments") > 0)
        .groupBy(
            F.when(in_lookback, F.col("touch.event_category")).alias("promo_category")
        )
        .agg(
            F.sum("payments").alias("payments"),
            F.count_distinct(user_id).alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
