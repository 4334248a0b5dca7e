"""The published snapshot: an unpartitioned Parquet table that each enrichment run overwrites.

Overwrites are not atomic, so the new snapshot is first staged in a hidden sibling directory.
A failure during staging leaves the old snapshot intact; a later one leaves the staged copy.
"""

import posixpath
import time

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import SNAPSHOT
from footfall.sources import files


def _staging_prefix(target: str) -> str:
    parent, name = posixpath.split(target.rstrip("/"))
    return files.join(parent or ".", f".{name}-staged-")


def write_snapshot(
    enriched: DataFrame, target: str, file_count: int | None = None
) -> None:
    """Overwrite the snapshot, writing `file_count` files if given and otherwise one per task.

    Raises ValueError if the target contains anything other than an unpartitioned table, so that a
    mistyped path can't overwrite unrelated data.
    """
    spark = enriched.sparkSession
    snapshot = enriched.select(SNAPSHOT.fieldNames())
    names = files.list_names(spark, target)
    unexpected_names = [
        name for name in names if not name.startswith(("part-", "_", "."))
    ]
    if unexpected_names:
        raise ValueError(f"{target} is not a snapshot: it holds {unexpected_names[0]}")

    def publish(df: DataFrame) -> None:
        output_df = df.repartition(file_count) if file_count else df
        files.write_parquet(output_df, target, "overwrite")

    if not files.is_complete(spark, target):
        publish(snapshot)
        return
    staging = files.ManagedFolder(spark, f"{_staging_prefix(target)}{time.time_ns()}")
    try:
        files.write_parquet(snapshot, staging.path("rows"))
        publish(spark.read.schema(SNAPSHOT).parquet(staging.path("rows")))
    finally:
        if files.is_complete(spark, target):
            staging.remove()


def locate_snapshot(spark: SparkSession, path: str) -> str:
    """Return `path` if its snapshot is complete, or else the latest complete staged copy.

    Raises FileNotFoundError rather than returning a partial snapshot.
    """
    if files.is_complete(spark, path):
        return path
    parent, prefix = posixpath.split(_staging_prefix(path))
    for name in reversed(files.list_names(spark, parent)):
        if name.startswith(prefix) and files.is_complete(
            spark, files.join(parent, name, "rows")
        ):
            return files.join(parent, name, "rows")
    raise FileNotFoundError(f"{path} holds no complete snapshot")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT).parquet(locate_snapshot(spark, path))
