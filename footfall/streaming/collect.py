"""Streaming collection of incoming requests."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.messages import encode_events
from footfall.operators.requests import (
    get_accepted_events,
    check_requests,
    get_rejected_requests,
)
from footfall.schemas import REQUEST
from footfall.sources import files
from footfall.sources.tables import stream_folder
from footfall.sources.topics import Topic
from footfall.streaming.running import (
    EVERY_MINUTE,
    Trigger,
    start,
    start_parquet_sink,
    start_queries,
)


def start_collect(
    spark: SparkSession,
    source: str,
    topic: Topic,
    quarantine_path: str,
    token: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> list[StreamingQuery]:
    """Publish the valid requests that arrive under `source`, and quarantine the invalid ones.

    Each sink has its own query and commit log, so no request is lost or duplicated if the job
    stops between their commits.
    """
    validated = check_requests(stream_folder(spark, source, REQUEST), token)
    topic_writer = topic.stream_writer(encode_events(get_accepted_events(validated)))
    rejected = get_rejected_requests(validated)
    return start_queries(
        lambda: start_parquet_sink(
            rejected, quarantine_path, files.join(checkpoint, "refused"), trigger
        ),
        lambda: start(
            spark, topic_writer, files.join(checkpoint, "published"), trigger
        ),
    )
