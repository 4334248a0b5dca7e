"""Event delivery audits for requests, the topic and the feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import payloads
from footfall.functions.counting import ceil_div
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import MINUTE, to_micros, micros_between, utc_date
from footfall.operators.periods import DEFAULT_SPAN
from footfall.operators.quantiles import compute_order_statistics
from footfall.operators.timeline import Timeline
from footfall.schemas import EVENT_COLUMNS
from footfall.workspace import store

RETRY_WINDOW = timedelta(seconds=10)


def _digest(column: str) -> Column:
    """Hash a payload into a fixed-size shuffle key; SHA-256 has no known collisions."""
    return F.unhex(F.sha2(column, 256)).alias("digest")


def _summarize_offsets(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range, and missing offset and gap counts per partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, so no sort is needed. Consecutive
    offsets form a run, and a carry bit continues runs across word boundaries.
    """
    offset, bits = F.col("msg_offset"), F.col("bits")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps = messages.groupBy(
        "msg_partition", F.shiftright(offset, 6).alias("word")
    ).agg(
        F.bit_or(bit).alias("bits"),
        F.count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
    carry_bits = bitmaps.filter(bits < 0).select(
        "msg_partition", (F.col("word") + 1).alias("word"), F.lit(1).alias("carry")
    )
    predecessor_mask = F.shiftleft(bits, 1).bitwiseOR(F.coalesce("carry", F.lit(0)))
    run_count = F.bit_count(bits.bitwiseAND(F.bitwise_not(predecessor_mask)))
    expected_count = F.max("last_offset") - F.min("first_offset") + 1
    return (
        bitmaps.join(carry_bits, ["msg_partition", "word"], "left")
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (expected_count - F.sum(F.bit_count(bits))).alias("missing_offsets"),
            (F.sum(run_count) - 1).alias("gaps"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps and duplicates of previously logged values (`repeats`) per partition."""
    non_null_messages = drop_null_rows(messages, "value")
    first_partition = F.min(F.struct("logged_at", "msg_partition"))["msg_partition"]
    originals = non_null_messages.groupBy(_digest("value")).agg(
        first_partition.alias("msg_partition")
    )
    duplicates = (
        non_null_messages.select("msg_partition", F.lit(1).alias("repeats"))
        .unionByName(originals.select("msg_partition", F.lit(-1).alias("repeats")))
        .groupBy("msg_partition")
        .agg(F.sum("repeats").alias("repeats"))
    )
    return (
        _summarize_offsets(messages)
        .join(duplicates, "msg_partition", "left")
        .fillna({"repeats": 0})
    )


def profile_payload_fields(requests: DataFrame) -> DataFrame:
    """Report request counts and first and last seen times per top-level key and JSON type.

    Requests are aggregated by payload outline first, so each outline is parsed only once.
    """
    outlines = requests.groupBy(payloads.outline(F.col("body")).alias("outline")).agg(
        F.count("*").alias("requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    field_name = F.col("key").alias("field_name")
    json_type = payloads.json_type(F.col("raw"))
    return (
        payloads.explode_members(outlines, F.col("outline"))
        .groupBy(field_name, json_type.alias("json_type"))
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*EVENT_COLUMNS))
    )


def find_retries(requests: DataFrame, max_gap: timedelta = RETRY_WINDOW) -> DataFrame:
    """Return requests received within `max_gap` of the previous request with the same body."""
    digests = drop_null_rows(requests, "body").select(
        _digest("body"), "received_at", "request_id"
    )
    steps = Timeline(store(digests), "digest", "received_at", "request_id").steps(
        max_gap
    )
    return drop_null_rows(steps, "previous").select(
        "request_id", F.col("previous").alias("previous_request_id"), "gap_micros"
    )


def measure_clock_skew(
    validated_requests: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Measure the skew between client and server timestamps of accepted requests, per app.

    `stamped` counts requests with an event time; `ahead` and `behind` count skews over `tolerance`.
    """
    skew = F.col("skew")
    accepted = validated_requests.filter(F.col("reason").isNull())
    return (
        accepted.select(
            "event.app_name", micros_between("received_at", "event.event_time")
        )
        .toDF("app_name", "skew")
        .groupBy("app_name")
        .agg(
            F.count("*").alias("requests"),
            F.count(skew).alias("stamped"),
            F.count_if(skew > to_micros(tolerance)).alias("ahead"),
            F.count_if(skew < -to_micros(tolerance)).alias("behind"),
            F.max(F.abs(skew)).alias("worst_micros"),
        )
    )


def measure_arrival_delays(
    feed: DataFrame, late_after: timedelta = DEFAULT_SPAN
) -> DataFrame:
    """Report early, late and backdated event counts and delay percentiles per arrival date."""
    delay = F.col("delay")
    delays = feed.withColumns(
        {
            "arrival_date": utc_date("arrived_at"),
            "delay": micros_between("event_time", "arrived_at"),
        }
    )
    counts = delays.groupBy("arrival_date").agg(
        F.count("*").alias("events"),
        F.count_if(delay.isNull()).alias("untimed"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay > to_micros(late_after)).alias("late"),
        F.count_if(utc_date("event_time") < F.col("arrival_date")).alias("backdated"),
        F.max(delay).alias("max_micros"),
    )
    positions = {
        "p50_micros": lambda size: ceil_div(size, 2),
        "p99_micros": lambda size: ceil_div(99 * size, 100),
    }
    percentiles = compute_order_statistics(delays, ["arrival_date"], "delay", positions)
    report = counts.join(percentiles, "arrival_date", "left")
    return report.select(*counts.drop("max_micros").columns, *positions, "max_micros")
