"""The event topic, backed by either Kafka or a directory of Parquet files.

Both read messages as `(msg_partition, msg_offset, logged_at, value)` and publish only `value`.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import EPOCH, resolve_time
from footfall.schemas import MESSAGE
from footfall.sources import files
from footfall.sources.tables import read_folder, spread, stream_folder

# Where a new consumer starts: earliest, latest, a broker timestamp, or per-partition offsets.
StartPosition = Literal["earliest", "latest"] | datetime | Mapping[int, int]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. security settings or `maxOffsetsPerTrigger`.
    Publishing to Kafka is at-least-once: a retried task may send a message again.
    """

    brokers: str = "localhost:9092"
    name: str = "events"
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, start: StartPosition = "earliest") -> dict[str, str]:
        if isinstance(start, datetime):
            start_millis = -((EPOCH - resolve_time(start)) // timedelta(milliseconds=1))
            start_options = {
                "startingTimestamp": str(start_millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        elif isinstance(start, Mapping):
            start_options = {"startingOffsets": json.dumps({self.name: dict(start)})}
        else:
            start_options = {"startingOffsets": start}
        connection_options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
        }
        return {**connection_options, **start_options, **self.options}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Stream from `start`, which the connector ignores once `checkpoint` contains offsets."""
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        return self._as_messages(reader.load())

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("value").write.format("kafka").mode("append")
        writer.options(**self.sink_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("logged_at"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for exported broker logs or runs without a broker.

    Only a broker assigns partitions and offsets, so messages published here have neither. A
    directory supports either batch publishers or a single streaming publisher.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spread(read_folder(spark, self.path, MESSAGE), self.path)

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Stream from `start`. Restarts ignore it and reuse the offsets saved in `checkpoint`."""
        messages = stream_folder(spark, self.path, MESSAGE, self.files_per_batch)
        offsets_path = files.join(checkpoint, "start_offsets.json")
        if not files.exists(spark, offsets_path):
            files.write_text(
                spark,
                offsets_path,
                json.dumps(list(self._offsets(spark, start).items())),
            )
        offsets = json.loads(files.read_text(spark, offsets_path))
        if offsets:
            start_offsets = F.create_map(
                *(F.lit(value).cast("long") for value in chain(*offsets))
            )
            at_or_after_start = (
                F.col("msg_offset") >= start_offsets[F.col("msg_partition")]
            )
            messages = messages.filter(F.coalesce(at_or_after_start, F.lit(True)))
        return spread(messages, self.path)

    def publish(self, messages: DataFrame) -> None:
        files.write_parquet(messages.select("value"), self.path, "append")

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("value")
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _offsets(self, spark: SparkSession, start: StartPosition) -> Mapping[int, int]:
        """Return the starting offset of each partition. Unlisted partitions are read in full."""
        if isinstance(start, Mapping):
            return start
        if start == "earliest":
            return {}
        start_offset = F.max("msg_offset") + 1
        if start != "latest":
            eligible_offset = F.when(
                F.col("logged_at") >= resolve_time(start), F.col("msg_offset")
            )
            start_offset = F.coalesce(F.min(eligible_offset), start_offset)
        messages = read_folder(spark, self.path, MESSAGE)
        offsets = dict(messages.groupBy("msg_partition").agg(start_offset).collect())
        if None in offsets:
            raise ValueError(
                f"{self.path} holds messages without a position to start from"
            )
        return offsets


Topic = KafkaTopic | FolderTopic
