"""Rate alerts for user IDs that send events faster than a human could."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.frames import drop_null_rows
from footfall.functions.times import MINUTE, floor_time
from footfall.sources import files
from footfall.sources.incremental import AggregateTable, UpsertTable
from footfall.streaming.batches import TouchedTime
from footfall.streaming.running import EVERY_MINUTE, Trigger, start_foreach_batch
from footfall.workspace import cached

MAX_EVENTS_PER_MINUTE = 20

_ALERT_KEY = ["user_id", "minute_start"]


def alert_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = "user_id int, minute_start timestamp, events long, categories long"
    return UpsertTable(spark, files.join(path, "alerts"), schema, _ALERT_KEY)


def start_rate_alerts(
    events: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    limit: int = MAX_EVENTS_PER_MINUTE,
) -> StreamingQuery:
    """Upsert each (user, minute) with at least `limit` events into the `alert_table` at `target`.

    An alert is written by the micro-batch that reaches the limit and updated as more events arrive
    for that minute. Counts are stored per category, so no task has to hold a high-volume user's
    set of categories in memory.
    """
    spark = events.sparkSession
    alerts = alert_table(spark, target)
    category_counts = AggregateTable(
        spark,
        files.join(target, "tallies"),
        "user_id int, minute_start timestamp, event_category string, events long",
        [*_ALERT_KEY, "event_category"],
        {"events": F.sum},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(*category_counts.keys).agg(F.count("*").alias("events"))
        ) as counts:
            category_counts.write(counts, batch_id)
            time_filter = TouchedTime.of(counts, "minute_start").near("minute_start")
            updated_counts = category_counts.read_matching(
                counts.select(*_ALERT_KEY).distinct(), where=time_filter
            )
            totals = updated_counts.groupBy(*_ALERT_KEY).agg(
                F.sum("events").alias("events"),
                F.count("event_category").alias("categories"),
            )
            alerts.write(totals.filter(F.col("events") >= limit), batch_id)

    valid_events = drop_null_rows(events, "user_id", "event_time")
    by_minute = valid_events.withColumn(
        "minute_start", floor_time("event_time", MINUTE)
    )
    return start_foreach_batch(
        by_minute.select(*category_counts.keys), process_batch, checkpoint, trigger
    )
