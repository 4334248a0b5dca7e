"""Per-app tumbling window aggregates, emitted once when each window closes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import HOUR, to_interval_string, to_micros, micros_between
from footfall.operators.periods import DEFAULT_SPAN
from footfall.sources import files
from footfall.streaming.running import (
    EVERY_MINUTE,
    Trigger,
    start_parquet_sink,
    start_queries,
)

_SCHEMA = (
    "window_start timestamp, app_name string, events long, users long, value_sum long"
)


def _aggregate_by_app(per_user_df: DataFrame) -> DataFrame:
    totals_df = per_user_df.groupBy("window", "app_name").agg(
        F.sum("events").alias("events"),
        F.count("user_id").alias("users"),
        F.sum("value_sum").alias("value_sum"),
    )
    window_start = F.col("window.start").alias("window_start")
    return totals_df.select(window_start, "app_name", "events", "users", "value_sum")


def start_app_windows(
    feed: DataFrame,
    target: str,
    untimely: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    width: timedelta = DEFAULT_SPAN,
    tolerance: timedelta = HOUR,
) -> list[StreamingQuery]:
    """Append the event count, exact user count and value sum per app as each window closes.

    A row is on time if its event time is within `tolerance` of its arrival time; all other rows
    go to the `untimely` table. In a feed ordered by arrival, an on-time row lags any earlier one
    by at most twice the tolerance. With that as the watermark delay, no rows are dropped, faulty
    clocks can't advance the watermark, and state holds only the users in open windows.
    """
    skew_micros = F.abs(micros_between("arrived_at", "event_time"))
    is_on_time = F.coalesce(skew_micros <= to_micros(tolerance), F.lit(False))
    per_user_df = (
        feed.filter(is_on_time)
        .withWatermark("event_time", to_interval_string(2 * tolerance))
        .groupBy(
            F.window("event_time", to_interval_string(width)), "app_name", "user_id"
        )
        .agg(F.count("*").alias("events"), F.sum("event_value").alias("value_sum"))
    )
    totals_df = _aggregate_by_app(per_user_df)
    rejected_df = feed.filter(~is_on_time)
    return start_queries(
        lambda: start_parquet_sink(
            totals_df, target, files.join(checkpoint, "windows"), trigger
        ),
        lambda: start_parquet_sink(
            rejected_df, untimely, files.join(checkpoint, "untimely"), trigger
        ),
    )


def read_closed_windows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(target)


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read partial aggregates for open windows from the state store of a stopped job."""
    query_checkpoint = files.join(checkpoint, "windows")
    if not files.list_names(spark, files.join(query_checkpoint, "commits")):
        return spark.createDataFrame([], _SCHEMA)
    # Stateful operators are numbered from the sink, so the per-user aggregation has ID 1.
    state_df = (
        spark.read.format("statestore").option("operatorId", 1).load(query_checkpoint)
    )
    columns = ["window", "app_name", "user_id", "events", "value_sum"]
    return _aggregate_by_app(state_df.select("key.*", "value.*").toDF(*columns))
