"""Spark session helpers. Library functions use the caller's session and leave it unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# Parquet has no statistics for Spark's default INT96 timestamps, which prevents data skipping.
MICROSECOND_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Config key and default for the minimum row count that justifies a separate task.
MIN_TASK_ROWS = "spark.footfall.minTaskRows"
_DEFAULT_MIN_TASK_ROWS = "50000"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans; these settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` selects the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create a session with `spark`'s config overridden by `values`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | values
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def min_task_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task."""
    return int(spark.conf.get(MIN_TASK_ROWS, _DEFAULT_MIN_TASK_ROWS))


def max_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows that a single group may contribute to a task.

    The limit is a quarter of the average shuffle partition size, but at least `min_task_rows`.
    """
    return max(min_task_rows(spark), ceil(total_rows / (4 * shuffle_partitions(spark))))


def task_count(spark: SparkSession, total_rows: int) -> int:
    """Return the number of tasks to use for `total_rows`, capped at the shuffle partition count."""
    return min(
        max(total_rows // max_rows_per_task(spark, total_rows), 1),
        shuffle_partitions(spark),
    )
