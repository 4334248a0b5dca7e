"""Readers for the five input tables in a data directory, using their declared schemas."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.sources import files

TABLE_SCHEMAS = {
    "track_requests": schemas.REQUEST,
    "event_topic": schemas.MESSAGE,
    "event_feed": schemas.FEED,
    "event_lake": schemas.EVENT,
    "enrich_runs": schemas.RUN,
}

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 256 * 1024


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns from a file or an optionally date-partitioned directory."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.fieldNames())
    )


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file, or all Parquet files under a directory recursively."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under a directory, or the single file at `path`."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        folder, name = posixpath.split(re.sub(r"([\\*?\[\]{},])", r"\\\1", path))
        path = files.join(folder, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition single-file input across cores, for downstream work that justifies a shuffle.

    Spark can only split a Parquet file at row group boundaries. Directories, and files with row
    groups for at least half the cores, are not repartitioned.
    """
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(files.size_in_bytes(spark, path) // _MIN_TASK_BYTES, num_cores)
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * files.row_group_count(spark, path)
        else df
    )
