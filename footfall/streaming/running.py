"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import MICROSECOND_PARQUET_CONF, settings
from footfall.sources import files

# A trigger is a processing-time interval, or AVAILABLE_NOW to process available input and stop.
Trigger = str | None
EVERY_MINUTE = "1 minute"
AVAILABLE_NOW = None

# State grows with the user count, so keep it on disk in RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint` if it has run before."""
    trigger_args = (
        {"availableNow": True}
        if trigger is AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    state_conf = {
        key: spark.conf.get(key, value) for key, value in _ROCKSDB_STATE_CONF.items()
    }
    with settings(spark, MICROSECOND_PARQUET_CONF | state_conf):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_args)
            .start()
        )


def start_parquet_sink(
    df: DataFrame, target: str, checkpoint: str, trigger: Trigger, by_date: bool = False
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, partitioned by date if `by_date`.

    Raises ValueError if the checkpoint is new but the table already has data. In that case Spark
    would silently skip batch IDs the table has already committed, or hide its older files.
    """
    spark = df.sparkSession
    is_new_checkpoint = not files.contains_data(
        spark, files.join(checkpoint, "offsets")
    )
    if is_new_checkpoint and files.contains_data(spark, target):
        raise ValueError(f"{target} holds data that was not written under {checkpoint}")
    writer = df.writeStream.outputMode("append").format("parquet")
    writer = writer.options(path=target, compression="snappy")
    if by_date:
        writer = writer.partitionBy("event_date")
    return start(spark, writer, checkpoint, trigger)


def start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch's new or updated rows. The last batch may be replayed."""
    writer = df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return start(df.sparkSession, writer, checkpoint, trigger)


def start_queries(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start all of a job's queries. If one fails to start, stop those already running."""
    with ExitStack() as cleanup:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


def await_queries(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in active:
            query.stop()
