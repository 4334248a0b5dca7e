"""Streaming ingestion from the message topic into the date-partitioned lake."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.messages import decode_messages
from footfall.schemas import POSITION_COLUMNS
from footfall.sources.lake import with_event_date
from footfall.sources.topics import StartPosition, Topic
from footfall.streaming.running import EVERY_MINUTE, Trigger, start_parquet_sink


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    lake: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    start: StartPosition = "earliest",
    keep_positions: bool = False,
) -> StreamingQuery:
    """Append one lake row per message, exactly once across restarts.

    There is no shuffle, state or watermark: late messages always go to their event date's
    partition, and malformed ones go to the null partition. `start` applies only to a new
    checkpoint. With `keep_positions`, rows also include their position in the topic.
    """
    messages = topic.read_stream(spark, checkpoint, start)
    events = decode_messages(messages, keep=POSITION_COLUMNS if keep_positions else ())
    return start_parquet_sink(
        with_event_date(events), lake, checkpoint, trigger, by_date=True
    )
