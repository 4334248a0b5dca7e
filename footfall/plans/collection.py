"""Collection queries that validate tracking requests and publish them as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, TimeArgument, floor_time
from footfall.jobs.collect import collect, republish
from footfall.jobs.flow import run_flow
from footfall.operators.delivery import measure_clock_skew
from footfall.operators.messages import decode_messages
from footfall.operators.periods import Period
from footfall.operators.requests import check_requests
from footfall.schemas import EVENT_COLUMNS, QUARANTINE
from footfall.sources.replay import Replay
from footfall.sources.snapshot import read_snapshot
from footfall.sources.synthetic import generate_requests
from footfall.sources.tables import read_folder, read_table, spread, table_path
from footfall.sources.topics import FolderTopic
from footfall.streaming.collect import start_collect
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from footfall.workspace import scratch_folder

# Placeholder used in sample request logs instead of a real token.
DEMO_TOKEN = "demo-token"


def _read_published_events(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    events = decode_messages(topic.read(spark), keep=["value"])
    return events.select(*EVENT_COLUMNS, F.col("value").cast("string").alias("message"))


def _load_checked_requests(spark: SparkSession, data_dir: str, token: str) -> DataFrame:
    requests = read_table(spark, data_dir, "track_requests")
    return check_requests(
        spread(requests, table_path(data_dir, "track_requests")), token
    )


def validate_requests(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Return each request's validation result and rejection reason, if any."""
    accepted = F.col("reason").isNull().alias("accepted")
    return _load_checked_requests(spark, data_dir, token).select(
        "request_id", accepted, "reason"
    )


def client_clock_skew(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Measure per-app skew in client timestamps, which collection replaces with server time."""
    return measure_clock_skew(_load_checked_requests(spark, data_dir, token))


def collect_events(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Publish valid requests, quarantine the rest, and return the messages with decoded fields."""
    scratch_dir = scratch_folder(spark, "collect")
    topic = FolderTopic(scratch_dir.path("topic"))
    collect(
        spark,
        table_path(data_dir, "track_requests"),
        topic,
        scratch_dir.path("quarantine"),
        token,
    )
    return _read_published_events(spark, topic)


def collect_events_stream(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Run streaming collection with restarts and return request counts by hour and outcome."""
    scratch_dir = scratch_folder(spark, "collect")
    topic = FolderTopic(scratch_dir.path("topic"))
    quarantine_path = scratch_dir.path("quarantine")
    checkpoint_path = scratch_dir.path("checkpoint")
    replay = Replay(read_table(spark, data_dir, "track_requests"), "received_at")
    for _ in replay.deliver():
        queries = start_collect(
            spark,
            replay.inbox,
            topic,
            quarantine_path,
            token,
            checkpoint_path,
            AVAILABLE_NOW,
        )
        await_queries(queries)

    published = decode_messages(topic.read(spark)).select(
        "event_time", F.lit("published")
    )
    rejected = read_folder(spark, quarantine_path, QUARANTINE).select(
        "received_at", "reason"
    )
    outcomes = published.union(rejected).toDF("time", "outcome")
    hour_start = floor_time("time", HOUR).alias("hour_start")
    return outcomes.groupBy(hour_start, "outcome").agg(F.count("*").alias("requests"))


def republish_lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish lake events for a new consumer and return the messages with decoded fields."""
    topic = FolderTopic(scratch_folder(spark, "republish").path("topic"))
    republish(spark, table_path(data_dir, "event_lake"), topic)
    return _read_published_events(spark, topic)


def requests_to_snapshot(
    spark: SparkSession,
    data_dir: str,
    processing_time: TimeArgument = "2024-02-02 12:00:00",
    token: str = DEMO_TOKEN,
) -> DataFrame:
    """Run the end-to-end pipeline on the requests and return the enriched snapshot."""
    requests_path = table_path(data_dir, "track_requests")
    output_dir = scratch_folder(spark, "flow").root
    snapshot_path = run_flow(
        spark, requests_path, output_dir, token, Period.cumulative(processing_time)
    )
    return read_snapshot(spark, snapshot_path)


def load_test_requests(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Generate synthetic requests with the real log's timing, for load testing without PII."""
    return generate_requests(read_table(spark, data_dir, "track_requests"), token)
