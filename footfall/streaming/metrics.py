"""Streaming jobs that keep the snapshot's per-user metrics up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.counting import null_if_zero
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import HOUR, to_interval_string
from footfall.operators.enrichment import StoredMetrics
from footfall.operators.periods import DEFAULT_SPAN
from footfall.sources.incremental import AggregateTable, UpsertTable
from footfall.streaming.running import (
    EVERY_MINUTE,
    Trigger,
    start_parquet_sink,
    start_foreach_batch,
)


def profile_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = "user_id int, u_count long, u_mp_ea string, last_seen timestamp"
    return UpsertTable(spark, path, schema, ["user_id"])


def start_profiles(
    events: DataFrame, target: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Upsert each user's event count, most frequent action and last event time.

    Results go to the `profile_table` at `target`. The state is one row per user with a count per
    action, and only changed users are written.
    """
    profiles = (
        drop_null_rows(events, "user_id")
        .groupBy("user_id")
        .agg(
            null_if_zero(F.count("event_time")).alias("u_count"),
            F.mode("event_action", deterministic=True).alias("u_mp_ea"),
            F.max("event_time").alias("last_seen"),
        )
    )
    table = profile_table(events.sparkSession, target)
    return start_foreach_batch(profiles, table.write, checkpoint, trigger)


def sliding_count_table(spark: SparkSession, path: str) -> AggregateTable:
    schema = "user_id int, window_start timestamp, window_end timestamp, u_count long"
    keys = ["user_id", "window_start", "window_end"]
    return AggregateTable(spark, path, schema, keys, {"u_count": F.sum})


def start_sliding_counts(
    events: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    span: timedelta = DEFAULT_SPAN,
    slide: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain per-user sliding window event counts in the `sliding_count_table` at `target`.

    Each micro-batch only adds its own counts. The query is stateless, so it never drops late data.
    """
    table = sliding_count_table(events.sparkSession, target)
    window = F.window("event_time", to_interval_string(span), to_interval_string(slide))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            batch_df.groupBy("user_id", window)
            .count()
            .select("user_id", "window.*", "count")
        )
        table.write(counts.toDF(*table.keys, "u_count"), batch_id)

    valid_events = drop_null_rows(
        events.select("user_id", "event_time"), "user_id", "event_time"
    )
    return start_foreach_batch(valid_events, process_batch, checkpoint, trigger)


def start_enrichment(
    events: DataFrame,
    metrics: StoredMetrics,
    target: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Enrich incoming events with per-user metrics from a batch run and append them to `target`."""
    return start_parquet_sink(metrics.attach_to(events), target, checkpoint, trigger)
