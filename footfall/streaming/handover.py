"""Incremental copy from a landing lake to a lake that supports compaction, erasure and retention.

The checkpoint is stored in the target lake itself. This prevents a run from starting with the wrong
checkpoint, which would duplicate rows or restore those deleted by maintenance.
"""

import json
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.sources import files
from footfall.sources.lake import (
    add_columns,
    append_once,
    list_partition_dates,
    read_lake_schema,
)
from footfall.streaming.running import AVAILABLE_NOW, Trigger, start_foreach_batch

_HANDOVERS_DIR = "_handovers"


def _checkpoint_path(spark: SparkSession, landing: str, lake: str) -> str:
    return files.join(
        lake,
        _HANDOVERS_DIR,
        sha256(files.canonical_path(spark, landing).encode()).hexdigest(),
    )


def start_handover(
    spark: SparkSession, landing: str, lake: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append every committed row of `landing` to `lake` exactly once, without deduplicating.

    Each run reads only the files not yet copied, and compacts them into a few files per partition.
    Ingestion can run concurrently, and maintenance of `lake` can run between handovers.
    """
    files.require_disjoint_paths(spark, landing, lake)
    checkpoint = _checkpoint_path(spark, landing, lake)
    schema = read_lake_schema(spark, landing)
    add_columns(spark, lake, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(spark, files.join(checkpoint, "metadata"))
        )["id"]
        append_once(batch_df, lake, f"{query_id}-{batch_id}")

    events = spark.readStream.schema(schema).parquet(landing)
    return start_foreach_batch(events, process_batch, checkpoint, trigger)


def handed_over_files(spark: SparkSession, landing: str, lake: str) -> DataFrame:
    """Return the `path` of each data file in `landing` that has already been copied to `lake`.

    The landing lake's owner can delete these at any time without affecting ingestion or handovers.
    After that, historical data must be read from `lake`.
    """
    checkpoint = _checkpoint_path(spark, landing, lake)
    commits = files.list_names(spark, files.join(checkpoint, "commits"))
    last_commit = max(filter(str.isdigit, commits), key=int, default=None)
    if last_commit is None or not list_partition_dates(spark, landing):
        return spark.createDataFrame([], "path string")
    offset_json = files.read_text(
        spark, files.join(checkpoint, "offsets", last_commit)
    ).splitlines()[-1]
    source_log = spark.read.schema("path string, batchId long").json(
        files.join(checkpoint, "sources/0")
    )
    copied_files = source_log.filter(
        F.col("batchId") <= json.loads(offset_json)["logOffset"]
    )
    landing_files = spark.read.format("binaryFile").load(
        files.join(landing, "event_date=*")
    )
    file_name = F.substring_index("path", "/", -1).alias("name")
    return (
        landing_files.select("path", file_name)
        .join(copied_files.select(file_name), "name", "semi")
        .select("path")
    )
