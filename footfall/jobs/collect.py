"""Jobs that publish to the event topic or extract dead letters from it."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators.messages import dead_letters, encode_events
from footfall.operators.requests import (
    get_accepted_events,
    check_requests,
    get_rejected_requests,
)
from footfall.schemas import REQUEST
from footfall.sources import files
from footfall.sources.lake import read_events
from footfall.sources.tables import read_folder, spread
from footfall.sources.topics import Topic
from footfall.workspace import cached


def collect(
    spark: SparkSession,
    source_path: str,
    topic: Topic,
    quarantine_path: str,
    token: str,
) -> int:
    """Publish valid requests from a request log and append rejected ones to `quarantine_path`.

    Returns the number of accepted requests. Results are cached between the two writes so each body
    is parsed once. The cache holds typed events for accepted requests and raw bodies only for
    rejected ones.
    """
    files.require_disjoint_paths(spark, source_path, quarantine_path)
    checked_df = check_requests(
        spread(read_folder(spark, source_path, REQUEST), source_path), token
    )
    is_rejected = F.col("reason").isNotNull()
    with cached(
        checked_df.withColumn("body", F.when(is_rejected, F.col("body")))
    ) as cached_df:
        files.write_parquet(get_rejected_requests(cached_df), quarantine_path, "append")
        observation = Observation()
        topic.publish(
            encode_events(get_accepted_events(cached_df)).observe(
                observation, F.count("*")
            )
        )
    return sum(observation.get.values())


def republish(spark: SparkSession, lake_path: str, topic: Topic) -> None:
    """Republish all stored events unchanged to backfill a new consumer."""
    topic.publish(encode_events(spread(read_events(spark, lake_path), lake_path)))


def store_dead_letters(spark: SparkSession, topic: Topic, target_path: str) -> None:
    """Write malformed messages to a new table with their position, raw bytes and failure reason."""
    files.write_parquet(dead_letters(topic.read(spark)), target_path)
