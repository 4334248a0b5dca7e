"""Ingestion queries that load events from the message topic into the lake."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import TimeArgument, resolve_time
from footfall.jobs.collect import store_dead_letters
from footfall.jobs.flow import enrich_beside
from footfall.operators.messages import repair_messages
from footfall.operators.periods import Period
from footfall.schemas import DEAD_LETTER, POSITION_COLUMNS, LAKE_WITH_OFFSETS
from footfall.sources.lake import read_lake
from footfall.sources.replay import Replay
from footfall.sources.snapshot import read_snapshot
from footfall.sources.tables import read_folder, read_table, table_path
from footfall.sources.topics import FolderTopic
from footfall.streaming.ingest import start_ingest
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from footfall.workspace import scratch_folder


def _create_lake_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = scratch_folder(spark, "ingest")
    return scratch_dir.path("lake"), scratch_dir.path("checkpoint")


def _open_event_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "event_topic"))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into a new lake and return the ingested events."""
    lake_path, checkpoint_path = _create_lake_paths(spark)
    await_queries(
        start_ingest(
            spark,
            _open_event_topic(data_dir),
            lake_path,
            checkpoint_path,
            AVAILABLE_NOW,
        )
    )
    return read_lake(spark, lake_path)


def ingest_restart(
    spark: SparkSession, data_dir: str, stopped_at: TimeArgument = "2024-01-25 00:00:00"
) -> DataFrame:
    """Simulate restarts: ingest until `stopped_at`, resume, then rerun with no new input.

    Return the lake's totals per date after each of the three runs.
    """
    lake_path, checkpoint_path = _create_lake_paths(spark)
    messages = read_table(spark, data_dir, "event_topic")
    replay = Replay(messages, "logged_at", cuts=[resolve_time(stopped_at)])

    def run_ingest(run_no: int) -> DataFrame:
        await_queries(
            start_ingest(
                spark,
                FolderTopic(replay.inbox),
                lake_path,
                checkpoint_path,
                AVAILABLE_NOW,
            )
        )
        # The DataFrame lists committed files at creation, so later runs do not affect it.
        return read_lake(spark, lake_path).withColumn("run_no", F.lit(run_no))

    lake_states = [run_ingest(run_no) for run_no in replay.deliver()]
    lake_states.append(run_ingest(len(lake_states) + 1))
    return (
        reduce(DataFrame.union, lake_states)
        .groupBy("run_no", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("event_value").alias("value_sum"),
        )
    )


def ingest_from_position(
    spark: SparkSession, data_dir: str, start: TimeArgument = "2024-01-26 00:00:00"
) -> DataFrame:
    """Ingest from a broker timestamp into a new lake and return rows with partition and offset."""
    lake_path, checkpoint_path = _create_lake_paths(spark)
    topic = _open_event_topic(data_dir)
    start_time = resolve_time(start)
    await_queries(
        start_ingest(
            spark,
            topic,
            lake_path,
            checkpoint_path,
            AVAILABLE_NOW,
            start_time,
            keep_positions=True,
        )
    )
    return read_lake(spark, lake_path, LAKE_WITH_OFFSETS)


def enrich_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot repeatedly while ingestion runs and return the final snapshot.

    Every enrichment run except the last is concurrent with ingestion of the next message batch.
    """
    lake_path, checkpoint_path = _create_lake_paths(spark)
    snapshot_path = scratch_folder(spark, "enrich").path("snapshot")
    replay = Replay(read_table(spark, data_dir, "event_topic"), "logged_at")
    ingest_query = start_ingest(
        spark, FolderTopic(replay.inbox), lake_path, checkpoint_path, "100 milliseconds"
    )

    def iter_run_periods() -> Iterator[Period]:
        for batch_no in replay.deliver():
            if batch_no > 1:
                yield Period.cumulative()
            ingest_query.processAllAvailable()
        yield Period.cumulative()

    enrich_beside(spark, ingest_query, lake_path, snapshot_path, iter_run_periods())
    return read_snapshot(spark, snapshot_path)


def _materialize_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    dead_letter_path = scratch_folder(spark, "dead-letters").path("table")
    store_dead_letters(spark, _open_event_topic(data_dir), dead_letter_path)
    return read_folder(spark, dead_letter_path, DEAD_LETTER)


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter messages that would be ingested as nulls and return their offsets and reasons."""
    dead_letters = _materialize_dead_letters(spark, data_dir)
    return dead_letters.select(
        *POSITION_COLUMNS, "reason", F.length("value").alias("value_bytes")
    )


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events recoverable from dead letters, ready to be merged into a lake."""
    return repair_messages(_materialize_dead_letters(spark, data_dir))
