"""Tests for exactly-once ingestion into the lake across stream restarts and failures."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from footfall.functions.times import WEEK
from footfall.operators.messages import decode_messages
from footfall.schemas import MESSAGE
from footfall.sources.lake import (
    folder_name,
    read_lake,
    list_partition_dates,
    write_lake,
)
from footfall.sources.topics import FolderTopic, KafkaTopic
from footfall.streaming.ingest import start_ingest
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from tests.helpers import (
    NOON,
    at,
    data_files,
    append_parquet_file,
    event,
    remove_last_commit,
    make_df,
    collect_rows,
)


def message(offset: int, event_time=NOON, partition: int = 0, logged=NOON) -> tuple:
    """Build a message row whose user_id equals its offset."""
    body = {"event_time": event_time.isoformat(), "user_id": offset}
    return (partition, offset, logged, json.dumps(body).encode())


class IngestionHarness:
    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.topic, self.lake, self.checkpoint = (
            base_dir / name for name in ("in", "lake", "state")
        )

    def run(self, messages=(), **options) -> list[int]:
        """Publish the messages, ingest all available data, and return the user IDs in the lake."""
        topic = FolderTopic(
            append_parquet_file(self.topic, messages, MESSAGE), files_per_batch=1
        )
        paths = str(self.lake), str(self.checkpoint)
        await_queries(start_ingest(self.spark, topic, *paths, AVAILABLE_NOW, **options))
        return sorted(
            user_id or -1
            for _, user_id, *_ in collect_rows(read_lake(self.spark, str(self.lake)))
        )


@pytest.fixture
def consumer(spark, tmp_path) -> IngestionHarness:
    return IngestionHarness(spark, tmp_path)


def test_late_and_malformed_messages_land_in_correct_partitions(spark, consumer):
    consumer.run([message(1)])
    initial_files = data_files(consumer.lake)
    # The second message is deliberately truncated.
    assert consumer.run([message(2, NOON - WEEK), (0, 3, NOON, b'{"user_id": 3')]) == [
        -1,
        1,
        2,
    ]
    assert set(list_partition_dates(spark, str(consumer.lake))) == {
        "2024-01-08",
        "2024-01-15",
        None,
    }
    assert initial_files < data_files(consumer.lake)


def test_batch_replay_is_idempotent(consumer):
    consumer.run([message(1)])
    consumer.run([message(2), message(2)])
    remove_last_commit(consumer.checkpoint)
    assert consumer.run() == [1, 2, 2]


def test_uncommitted_files_are_ignored(consumer):
    consumer.run([message(1)])
    append_parquet_file(consumer.lake / folder_name(NOON.date()), [event(user=99)])
    assert consumer.run() == [1]


@pytest.mark.parametrize(
    ("start", "users"),
    [("earliest", [1, 2, 3, 4]), ("latest", []), (NOON, [2, 3]), ({0: 3}, [3, 4])],
)
def test_new_consumer_reads_from_start_position(consumer, start, users):
    messages = [message(1, logged=at(-1)), message(2), message(3, logged=at(-2))]
    assert (
        consumer.run([*messages, message(4, partition=1, logged=at(-1))], start=start)
        == users
    )


def test_checkpoint_overrides_start_position(consumer):
    consumer.run([message(1), message(2)], start={0: 2})
    assert consumer.run([message(3)], start="latest") == [2, 3]


def test_rejects_resuming_lake_with_different_checkpoint(consumer, tmp_path):
    consumer.run([message(1)])
    consumer.checkpoint = tmp_path / "another"
    with pytest.raises(ValueError, match="not written under"):
        consumer.run([message(2)])


def test_rejects_batch_write_to_streaming_lake(spark, consumer):
    consumer.run([message(1)])
    with pytest.raises(ValueError, match="landing lake"):
        write_lake(make_df(spark, [event()]), str(consumer.lake))


def test_stream_failure_is_propagated(consumer):
    consumer.topic.mkdir()
    # A deliberately corrupt file.
    (consumer.topic / "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        consumer.run()


@pytest.mark.parametrize(
    ("start", "position"),
    [
        ("earliest", {"startingOffsets": "earliest"}),
        ({0: 5}, {"startingOffsets": '{"events": {"0": 5}}'}),
        (
            at(micros=1),
            {
                "startingTimestamp": "1705320000001",
                "startingOffsetsByTimestampStrategy": "latest",
            },
        ),
    ],
)
def test_kafka_start_position_is_set_only_in_source_options(start, position):
    # Placeholder broker address; it is never contacted.
    topic = KafkaTopic("broker.invalid:9092", options={"maxOffsetsPerTrigger": "9"})
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.source_options(start) == {
        **common_options,
        "subscribe": "events",
        **position,
    }
    assert topic.sink_options() == {**common_options, "topic": "events"}


def test_kafka_records_map_to_messages_with_partition_and_offset(spark, monkeypatch):
    kafka_schema = """key binary, value binary, topic string, partition int, offset long,
        timestamp timestamp, timestampType int"""
    values = [b'{"user_id": 7}', None]
    rows = [(b"key", value, "events", 3, 2**40, NOON, 0) for value in values]
    kafka_df = make_df(spark, rows, kafka_schema)
    monkeypatch.setattr(DataFrameReader, "load", lambda reader: kafka_df)
    messages_df = KafkaTopic().read(spark)
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert collect_rows(messages_df) == [(3, 2**40, NOON, value) for value in values]
    assert collect_rows(decode_messages(messages_df).select("user_id")) == [
        (7,),
        (None,),
    ]
