"""Lake maintenance queries. Each query works on its own scratch copy of the input."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.frames import join_null_safe
from footfall.functions.times import DAY, TimeArgument, resolve_time, utc_date
from footfall.jobs import maintenance
from footfall.jobs.enrich import publish_snapshot
from footfall.jobs.evolution import append_requests
from footfall.jobs.profiles import ProfileStore
from footfall.jobs.retention import RETENTION_DAYS, Archive
from footfall.operators.added_fields import AddedField
from footfall.operators.periods import Period
from footfall.plans.collection import DEMO_TOKEN
from footfall.schemas import DEDUPLICATED_LAKE, EVENT_COLUMNS
from footfall.sources.files import ManagedFolder
from footfall.sources.lake import (
    folder_name,
    read_lake,
    read_lake_all_columns,
    list_partition_dates,
    write_lake,
)
from footfall.sources.replay import Replay
from footfall.sources.snapshot import read_snapshot
from footfall.sources.tables import read_table, table_path
from footfall.sources.topics import FolderTopic
from footfall.streaming.handover import start_handover
from footfall.streaming.ingest import start_ingest
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from footfall.workspace import scratch_folder, store

# Extra payload fields sent by newer clients, in the format accepted by `AddedField.parse`.
CLIENT_FIELDS = "sdk:string consent:boolean flags:array<string> screen_w:int=screen.w screen_h:int=screen.h"


def _create_scratch_lake(
    spark: SparkSession, data_dir: str, rebalance: bool = True
) -> ManagedFolder:
    lake = scratch_folder(spark, "lake")
    write_lake(
        read_table(spark, data_dir, "event_lake"), lake.root, rebalance=rebalance
    )
    return lake


def _split_feed_by_arrival_date(
    spark: SparkSession, data_dir: str
) -> dict[date, DataFrame]:
    """Split the feed by UTC arrival date, using range filters that allow predicate pushdown."""
    feed = read_table(spark, data_dir, "event_feed")
    arrived_at = F.col("arrived_at")
    daily_batches = {}
    for (day,) in sorted(feed.select(utc_date(arrived_at)).distinct().collect()):
        day_start = datetime.combine(day, time(), UTC)
        batch_df = feed.filter(
            (arrived_at >= day_start) & (arrived_at < day_start + DAY)
        )
        daily_batches[day] = batch_df.select(*EVENT_COLUMNS)
    return daily_batches


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed by day, compact small files, and return row and file stats per date."""
    lake = scratch_folder(spark, "lake").root
    for batch_df in _split_feed_by_arrival_date(spark, data_dir).values():
        write_lake(batch_df, lake, rebalance=False)

    def compute_partition_stats(file_count_column: str) -> DataFrame:
        events = maintenance.with_file_name(read_lake(spark, lake))
        return events.groupBy("event_date").agg(
            F.count("*").alias("events"),
            F.sum("event_value").alias("value_sum"),
            F.count_distinct("file").alias(file_count_column),
        )

    stats_before = store(
        compute_partition_stats("files_before").select("event_date", "files_before")
    )
    maintenance.compact(spark, lake)
    stats = join_null_safe(
        compute_partition_stats("files_after"), stats_before, ["event_date"]
    )
    return stats.select(
        "event_date", "events", "value_sum", "files_before", "files_after"
    )


def merge_feed_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed events that are not already in the lake and return the merged lake."""
    lake = _create_scratch_lake(spark, data_dir).root
    maintenance.merge_events(read_table(spark, data_dir, "event_feed"), lake)
    return read_lake(spark, lake)


def deduplicate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the lake and return each event with its occurrence count."""
    target = scratch_folder(spark, "deduplicate").path("lake")
    maintenance.deduplicate(spark, table_path(data_dir, "event_lake"), target)
    return read_lake(spark, target, DEDUPLICATED_LAKE)


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles from the lake, upsert each daily feed batch, and return the profile table."""
    profiles = ProfileStore(spark, scratch_folder(spark, "profiles").root)
    profiles.apply("history", read_table(spark, data_dir, "event_lake"))
    for day, batch_df in _split_feed_by_arrival_date(spark, data_dir).items():
        profiles.apply(day.isoformat(), batch_df)
    return profiles.read()


def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 1, 16),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive and drop expired partitions; count archived and retained events by user and action."""
    lake = _create_scratch_lake(spark, data_dir)
    archive = Archive(spark, scratch_folder(spark, "archive").root, lake.root)
    for day in archive.add_expired(today, retention_days):
        lake.remove(folder_name(day))
    return archive.lifetime_totals()


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all events of users who deleted their account and return the remaining events."""
    lake = _create_scratch_lake(spark, data_dir).root
    lake_deleted_users, feed_deleted_users = (
        maintenance.get_deleted_users(read_table(spark, data_dir, name))
        for name in ("event_lake", "event_feed")
    )
    maintenance.erase_users(lake_deleted_users.union(feed_deleted_users), lake)
    return read_lake(spark, lake)


def hand_over_landing_lake(
    spark: SparkSession,
    data_dir: str,
    stopped_at: TimeArgument = "2024-01-25 00:00:00",
    processing_time: TimeArgument = "2024-01-29 00:00:00",
) -> DataFrame:
    """Ingest the topic into the main lake through a landing lake and return the full snapshot.

    Ingestion stops at `stopped_at` and then restarts. After each run, the landed rows are appended
    to the main lake without deduplication, the landing partitions are deleted, and the main lake
    is compacted.
    """
    # Compaction repartitions every date, so rebalancing here would shuffle the history twice.
    lake = _create_scratch_lake(spark, data_dir, rebalance=False).root
    folder = scratch_folder(spark, "hand-over")
    landing, checkpoint, snapshot = map(
        folder.path, ("landing", "checkpoint", "snapshot")
    )
    messages = read_table(spark, data_dir, "event_topic")
    replay = Replay(messages, "logged_at", cuts=[resolve_time(stopped_at)])
    topic = FolderTopic(replay.inbox)
    for _ in replay.deliver():
        await_queries(start_ingest(spark, topic, landing, checkpoint, AVAILABLE_NOW))
        await_queries(start_handover(spark, landing, lake))
        for day in list_partition_dates(spark, landing):
            folder.remove("landing", folder_name(day))
        maintenance.compact(spark, lake)
    publish_snapshot(spark, lake, snapshot, Period.cumulative(processing_time))
    return read_snapshot(spark, snapshot)


def evolve_lake_schema(
    spark: SparkSession,
    data_dir: str,
    fields: str = CLIENT_FIELDS,
    token: str = DEMO_TOKEN,
) -> DataFrame:
    """Append accepted requests with extra `fields` and return the lake with the merged schema."""
    lake = _create_scratch_lake(spark, data_dir).root
    added_fields = [AddedField.parse(declaration) for declaration in fields.split()]
    append_requests(
        spark, table_path(data_dir, "track_requests"), lake, token, added_fields
    )
    return read_lake_all_columns(spark, lake)
