"""Streaming queries that replay the stored feed, restarting the job after each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import TimeArgument
from footfall.operators.enrichment import StoredMetrics
from footfall.operators.periods import Period
from footfall.plans.enrichment import RUN_BEFORE_FEED
from footfall.schemas import ENRICHED_FEED
from footfall.session import SHUFFLE_PARTITIONS, settings, task_count
from footfall.sources.lake import read_lake
from footfall.sources.replay import Replay
from footfall.sources.tables import read_folder, read_table
from footfall.streaming import (
    alerts,
    checkouts,
    deduplicate,
    metrics,
    sessions,
    windows,
)
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from footfall.workspace import scratch_folder

Job = Callable[..., StreamingQuery | Sequence[StreamingQuery]]


def _run_with_replay(
    spark: SparkSession, data_dir: str, job: Job, **arguments: object
) -> str:
    """Replay the full feed through `job` and return its output path."""
    target = scratch_folder(spark, "stream").root
    if "checkpoint" not in arguments:
        arguments["checkpoint"] = scratch_folder(spark, "checkpoint").root
    replay = Replay(read_table(spark, data_dir, "event_feed"), "arrived_at")
    # AQE doesn't resize streaming shuffles, so size them from the replay's known row count.
    with settings(
        spark, {SHUFFLE_PARTITIONS: str(task_count(spark, replay.row_count))}
    ):
        for _ in replay.deliver():
            await_queries(
                job(replay.stream(), target=target, trigger=AVAILABLE_NOW, **arguments)
            )
    return target


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's event count and most frequent action as events arrive."""
    return metrics.profile_table(
        spark, _run_with_replay(spark, data_dir, metrics.start_profiles)
    ).read()


def stream_enrich_from_history(
    spark: SparkSession, data_dir: str, processing_time: TimeArgument = RUN_BEFORE_FEED
) -> DataFrame:
    """Enrich incoming events with user metrics from the latest batch run over the lake."""
    lake = read_table(spark, data_dir, "event_lake")
    history = StoredMetrics(lake, Period.cumulative(processing_time))
    target = _run_with_replay(
        spark, data_dir, metrics.start_enrichment, metrics=history
    )
    return read_folder(spark, target, ENRICHED_FEED)


def stream_sliding_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user in three-hour windows that slide hourly, including late events."""
    target = _run_with_replay(spark, data_dir, metrics.start_sliding_counts)
    return metrics.sliding_count_table(spark, target).read()


def stream_closed_app_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time events per app in three-hour windows, returning closed and open windows."""
    folder = scratch_folder(spark, "windows")
    paths = {name: folder.path(name) for name in ("untimely", "checkpoint")}
    target = _run_with_replay(spark, data_dir, windows.start_app_windows, **paths)
    closed_windows = windows.read_closed_windows(spark, target)
    return closed_windows.unionByName(
        windows.read_open_windows(spark, paths["checkpoint"])
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events on arrival and return the resulting lake."""
    return read_lake(
        spark, _run_with_replay(spark, data_dir, deduplicate.start_deduplication)
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events incrementally. A late event can extend a session or merge two."""
    return sessions.session_table(
        spark, _run_with_replay(spark, data_dir, sessions.start_sessions)
    ).read()


def stream_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts that are not followed by a payment within 30 minutes."""
    target = _run_with_replay(spark, data_dir, checkouts.start_abandoned_checkouts)
    return checkouts.abandoned_table(spark, target).read()


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute windows in which a user's event rate suggests automated traffic."""
    return alerts.alert_table(
        spark, _run_with_replay(spark, data_dir, alerts.start_rate_alerts)
    ).read()
