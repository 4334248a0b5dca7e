"""Point-in-time user metrics for each event, with no leakage from later events.

The rolling count is the cumulative event count minus the expired events. Action counts never
decrease, so the top action is the one with the highest running count seen so far. Neither needs a
sliding frame, whose cost is quadratic for a high-volume user, and the events are shuffled once.

When a user's timeline is split into ranges, an event may expire in a later range than its own.
Such users get an expiration row per event that decrements the count, and each of their ranges
starts with a row per action that carries over its count from earlier ranges.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counting import vote_sort_key
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import to_micros
from footfall.operators.periods import DEFAULT_SPAN
from footfall.operators.stretches import RangePartitioner
from footfall.workspace import store

_METRICS = {"u_count": F.sum, "leader": F.min}


def _top_action_sort_key(action_count: Column) -> Column:
    is_candidate = F.col("event_action").isNotNull() & (action_count > 0)
    return F.when(is_candidate, vote_sort_key(action_count, "event_action"))


def _aggregate_by_range(deltas: DataFrame) -> DataFrame:
    """Return the count delta, `earlier` action count and final sort key per range and action."""
    range_counts = deltas.groupBy("user_id", "stretch", "event_action").agg(
        F.sum("u_count").alias("u_count"),
        F.count_if(F.col("u_count") > 0).alias("votes"),
    )
    running_count = F.sum("votes").over(
        Window.partitionBy("user_id", "event_action").orderBy("stretch")
    )
    return range_counts.withColumns(
        {
            "earlier": running_count - F.col("votes"),
            "leader": _top_action_sort_key(running_count),
        }
    )


def enrich_as_of_event(events: DataFrame, span: timedelta = DEFAULT_SPAN) -> DataFrame:
    """Add `u_count` over the trailing `span` and `u_mp_ea` over all history, as of each event.

    Both are null for events with a null user or timestamp.
    """
    ttl_micros = to_micros(span) + 1
    instant = F.col("instant")
    rows = events.withColumn("instant", F.unix_micros("event_time")).drop("event_time")
    valid_rows = drop_null_rows(rows, "user_id", "instant")
    stacked_deltas = F.stack(
        F.lit(2), instant, F.lit(1), instant + ttl_micros, F.lit(-1)
    )
    deltas = valid_rows.select(
        "user_id", "event_action", stacked_deltas.alias("instant", "u_count")
    )
    partitioner = RangePartitioner(deltas, ["user_id"], ["instant"], events.count())

    deltas = drop_null_rows(partitioner.place(deltas), "stretch")
    range_counts = (
        store(_aggregate_by_range(deltas))
        if partitioner.has_cuts
        else _aggregate_by_range(deltas)
    )
    totals = partitioner.totals(range_counts, _METRICS)
    expirations = deltas.filter((F.col("u_count") < 0) & ~partitioner.at_cut()).drop(
        "event_action"
    )
    carryover = range_counts.select(
        "user_id", "stretch", "event_action", F.col("earlier").alias("votes")
    )

    action_window = Window.partitionBy("user_id", "stretch", "event_action").orderBy(
        instant
    )
    expired_count = F.count("*").over(
        partitioner.window.rangeBetween(Window.unboundedPreceding, -ttl_micros)
    )
    interior_events = (
        partitioner.place(valid_rows)
        .filter(~partitioner.at_cut())
        .withColumns({"u_count": F.lit(1), "votes": F.lit(1), "is_event": F.lit(True)})
        .unionByName(expirations, allowMissingColumns=True)
        .unionByName(carryover, allowMissingColumns=True)
        .repartition("user_id", "stretch")
        .withColumn("leader", _top_action_sort_key(F.sum("votes").over(action_window)))
        .withColumn(
            "expired", F.when(F.col("stretch").isNull(), expired_count).otherwise(0)
        )
        .transform(partitioner.running, _METRICS, totals)
        .filter("is_event")
        .select(
            *rows.columns,
            (F.col("u_count") - F.col("expired")).alias("u_count"),
            "leader"
        )
    )

    # Events on a boundary use their range's totals, so they need no shuffle regardless of volume.
    has_null_key = F.col("user_id").isNull() | instant.isNull()
    remaining_events = (
        partitioner.place(rows)
        .filter(has_null_key | partitioner.at_cut())
        .join(totals, "stretch", "left")
        .withColumn("through", F.when(~has_null_key, F.col("through")))
        .select(*rows.columns, "through.*")
    )
    enriched = interior_events.unionByName(remaining_events)
    enriched = enriched.withColumn("event_time", F.timestamp_micros(instant))
    return enriched.select(
        *events.columns, "u_count", F.col("leader.label").alias("u_mp_ea")
    )
