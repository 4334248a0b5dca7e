"""Streaming sessionization, where a late event can extend a session or merge two sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.sessions import assign_session_numbers, build_partial_sessions
from footfall.operators.timeline import SESSION_GAP
from footfall.sources.incremental import UpsertTable
from footfall.streaming.batches import TouchedTime
from footfall.streaming.running import EVERY_MINUTE, Trigger, start_foreach_batch
from footfall.workspace import cached


def session_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = "user_id int, session_start timestamp, session_end timestamp, events long"
    return UpsertTable(spark, path, schema, ["user_id", "session_start"])


def _changes(
    existing_df: DataFrame, partial_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge in partial sessions, returning upserts and deletes for sessions merged into others."""
    union_df = existing_df.withColumn("new", F.lit(False)).unionByName(
        partial_df.withColumn("new", F.lit(True))
    )
    session_window = Window.partitionBy("user_id", "session_no").orderBy(
        "session_start", "new"
    )
    full_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_df = assign_session_numbers(union_df, gap).withColumns(
        {
            "session_end": F.max("session_end").over(full_window),
            "events": F.sum("events").over(full_window),
            "altered": F.max("new").over(full_window),
            "removed": F.row_number().over(session_window) > 1,
        }
    )
    changes_df = merged_df.filter(F.col("altered") & ~(F.col("removed") & F.col("new")))
    return changes_df.select(*existing_df.columns, "removed")


def start_sessions(
    events: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally sessionize all events into the `session_table` at `target`.

    Spark's built-in session windows either drop late events or rewrite every session in every
    batch. Instead, each micro-batch is merged only with its users' existing sessions that are
    close to it in event time.
    """
    table = session_table(events.sparkSession, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(batch_df, gap).drop("slice")) as partial_df:
            # A partial session spans up to one gap and can merge with a session one gap later.
            batch_times = TouchedTime.of(partial_df, "session_start")
            time_filter = batch_times.near("session_start", "session_end", 2 * gap)
            existing_df = table.read_matching(
                partial_df.select("user_id").distinct(), batch_id, time_filter
            )
            table.write(_changes(existing_df, partial_df, gap), batch_id)

    return start_foreach_batch(events, upsert_batch, checkpoint, trigger)
