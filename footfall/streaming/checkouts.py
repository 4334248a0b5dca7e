"""Streaming detection of abandoned checkouts: those with no payment within a timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.actions import CHECKOUT, PAYMENT
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import floor_time, shift_time
from footfall.sources import files
from footfall.sources.incremental import AggregateTable, UpsertTable
from footfall.streaming.batches import TouchedTime
from footfall.streaming.running import EVERY_MINUTE, Trigger, start_foreach_batch
from footfall.workspace import cached

PAYMENT_TIMEOUT = timedelta(minutes=30)

_CHECKOUT_KEY = ["user_id", "app_name", "checkout_time"]
_SLICE_KEY = ["user_id", "app_name", "slice"]


def abandoned_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = "user_id int, app_name string, checkout_time timestamp"
    return UpsertTable(spark, files.join(path, "abandoned"), schema, _CHECKOUT_KEY)


def _with_paid_flag(
    checkouts: DataFrame, payments: DataFrame, patience: timedelta
) -> DataFrame:
    """Add a `settled` flag for checkouts followed by a payment within the `patience` timeout.

    Time is bucketed into slices as wide as the timeout. Only the last payment in the checkout's
    slice and the first in the next need checking, which avoids a range join against all payments.
    """
    stacked_bounds = F.stack(
        F.lit(2),
        "slice",
        "last",
        F.lit(None),
        shift_time("slice", -patience),
        F.lit(None),
        "first",
    )
    payment_bounds = (
        payments.select(
            "user_id",
            "app_name",
            stacked_bounds.alias("slice", "last_here", "first_next"),
        )
        .groupBy(*_SLICE_KEY)
        .agg(
            F.max("last_here").alias("last_here"),
            F.max("first_next").alias("first_next"),
        )
    )
    checkout_time = F.col("checkout_time")
    is_paid = (F.col("last_here") >= checkout_time) | (
        F.col("first_next") <= shift_time(checkout_time, patience)
    )
    bucketed = checkouts.withColumn("slice", floor_time(checkout_time, patience))
    return bucketed.join(payment_bounds, _SLICE_KEY, "left").withColumn(
        "settled", is_paid.eqNullSafe(True)
    )


def start_abandoned_checkouts(
    events: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    patience: timedelta = PAYMENT_TIMEOUT,
) -> StreamingQuery:
    """Maintain the currently unpaid checkouts in the `abandoned_table` at `target`.

    A checkout counts as paid if the same user pays in the same app at most `patience` later in
    event time. Arrival order doesn't matter: the payment may arrive first or days late.
    """
    spark = events.sparkSession
    abandoned = abandoned_table(spark, target)
    payments = AggregateTable(
        spark,
        files.join(target, "payments"),
        "user_id int, app_name string, slice timestamp, first timestamp, last timestamp",
        _SLICE_KEY,
        {"first": F.min, "last": F.max},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as batch_events:
            time_ranges = TouchedTime.of(batch_events, "event_time")
            payments.write(
                batch_events.filter(F.col("event_action") == PAYMENT)
                .groupBy(
                    "user_id",
                    "app_name",
                    floor_time("event_time", patience).alias("slice"),
                )
                .agg(
                    F.min("event_time").alias("first"),
                    F.max("event_time").alias("last"),
                ),
                batch_id,
            )
            users = batch_events.select("user_id").distinct()
            user_payments = payments.read_matching(
                users, where=time_ranges.near("slice", margin=2 * patience)
            )
            time_filter = time_ranges.near("checkout_time", margin=patience)
            stored_checkouts = abandoned.read_matching(users, batch_id, time_filter)
            new_checkouts = batch_events.filter(F.col("event_action") == CHECKOUT).drop(
                "event_action"
            )
            checkouts = (
                stored_checkouts.withColumn("listed", F.lit(True))
                .union(new_checkouts.withColumn("listed", F.lit(False)))
                .groupBy(*_CHECKOUT_KEY)
                .agg(F.max("listed").alias("listed"))
            )
            # Delete stored checkouts that are now paid, and insert new ones that are unpaid.
            changes = _with_paid_flag(checkouts, user_payments, patience).filter(
                "listed = settled"
            )
            is_removed = F.col("settled").alias("removed")
            abandoned.write(changes.select(*_CHECKOUT_KEY, is_removed), batch_id)

    relevant_events = drop_null_rows(events, "user_id", "app_name", "event_time")
    relevant_events = relevant_events.filter(
        F.col("event_action").isin(CHECKOUT, PAYMENT)
    )
    relevant_events = relevant_events.select(
        "user_id", "app_name", "event_time", "event_action"
    )
    return start_foreach_batch(relevant_events, process_batch, checkpoint, trigger)
