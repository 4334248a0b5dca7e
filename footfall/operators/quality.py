"""Data quality checks that detect broken or changed tracking in stored events."""

import unicodedata
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from footfall.functions.counting import vote_sort_key
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    time_bucket_index,
    utc_date,
    utc_week,
)
from footfall.operators.periods import DEFAULT_SPAN
from footfall.schemas import EVENT, EVENT_COLUMNS, REQUIRED_COLUMNS


def _to_profile_value(field: StructField) -> Column:
    """Wrap a value in a struct type shared by all columns, without casting numbers to strings."""
    text, number = F.lit(None), F.lit(None)
    if isinstance(field.dataType, StringType):
        text = F.col(field.name)
    elif isinstance(field.dataType, TimestampType):
        number = F.unix_micros(field.name)
    else:
        number = F.col(field.name)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("long").alias("number"),
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per date and column; flag nulls in required columns."""
    unpivoted = events.withColumn("event_date", utc_date("event_time")).select(
        "event_date", F.inline(F.array(*(_to_profile_value(field) for field in EVENT)))
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(
        F.count("*").alias("copies")
    )
    frequency = F.col("copies")
    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_required = F.col("column_name").isin(*REQUIRED_COLUMNS)
    return (
        value_counts.groupBy("event_date", "column_name")
        .agg(
            F.sum(frequency).alias("events"),
            F.sum(F.when(is_null, frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.col("text") == "", frequency).otherwise(0)).alias(
                "empty_count"
            ),
            F.count_if(~is_null).alias("distinct_count"),
        )
        .withColumn("breaks_schema", is_required & (F.col("null_count") > 0))
    )


def compare_with_lake(snapshot: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each table's event count per date and whether the rows match, including duplicates.

    Row hashes are summed into a checksum, so the tables are compared without shuffling events.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*EVENT_COLUMNS, *map(F.isnull, EVENT_COLUMNS)).cast(
        "decimal(20)"
    )

    def summarize_by_date(events: DataFrame, prefix: str) -> DataFrame:
        return events.groupBy(utc_date("event_time").alias("event_date")).agg(
            F.count("*").alias(f"{prefix}_events"),
            F.sum(row_hash).alias(f"{prefix}_checksum"),
        )

    count_columns = ["lake_events", "snapshot_events"]
    combined = summarize_by_date(lake, "lake").unionByName(
        summarize_by_date(snapshot, "snapshot"), allowMissingColumns=True
    )
    per_date = combined.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.equal_null(F.max("lake_checksum"), F.max("snapshot_checksum")).alias(
            "is_current"
        ),
    )
    return per_date.fillna(0, count_columns)


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Return each action spelling with its normalised key and that key's most frequent spelling."""

    # Spark has no Unicode normalisation. The UDF processes distinct actions, not individual events.
    @F.pandas_udf(StringType())
    def normalize_actions(actions: pd.Series) -> pd.Series:
        return actions.map(lambda action: unicodedata.normalize("NFKC", action).lower())

    action_key = F.translate(
        F.btrim(normalize_actions("event_action"), F.lit(" \t\r\n")), " -", "__"
    )
    most_frequent = F.min(vote_sort_key(F.col("events"), "event_action")).over(
        Window.partitionBy("action_key")
    )
    return (
        drop_null_rows(events, "event_action")
        .groupBy("event_action")
        .agg(F.count("*").alias("events"))
        .withColumn("action_key", action_key)
        .withColumn("usual_spelling", most_frequent["label"])
    )


def detect_outages(
    events: DataFrame, gap_threshold: timedelta = DEFAULT_SPAN
) -> DataFrame:
    """Return the gaps between an app's consecutive events that exceed `gap_threshold`.

    Such a gap can't fit inside a time bucket of that width, so only the first and last timestamps
    of each bucket are compared.
    """
    buckets = (
        drop_null_rows(events, "app_name", "event_time")
        .groupBy("app_name", floor_time("event_time", gap_threshold).alias("slice"))
        .agg(
            F.min("event_time").alias("silent_until"), F.max("event_time").alias("last")
        )
    )
    gap_micros = micros_between("silent_from", "silent_until")
    gap_seconds = F.call_function("div", gap_micros, F.lit(1_000_000))
    app_window = Window.partitionBy("app_name").orderBy("slice")
    return (
        buckets.withColumn("silent_from", F.lag("last").over(app_window))
        .where(gap_micros > to_micros(gap_threshold))
        .select(
            "app_name",
            "silent_from",
            "silent_until",
            gap_seconds.alias("silent_seconds"),
        )
    )


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count `events` per app and `hour` since the epoch, omitting hours with no events."""
    return (
        drop_null_rows(events, "app_name", "event_time")
        .groupBy("app_name", time_bucket_index("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("events"))
    )


def score_hourly_anomalies(
    events: DataFrame, lookback_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute the z-score of each app's hourly count against the same hour on recent active days.

    A day is scored if the app was active on at least `min_days` of the preceding `lookback_days`.
    """
    hour, count = F.col("hour"), F.col("events")
    hourly_sums = [
        F.sum(F.when(F.pmod(hour, 24) == index, count).otherwise(0))
        for index in range(24)
    ]
    dense_counts = (
        count_hourly_events(events)
        .groupBy("app_name", F.floor(hour / 24).alias("day"))
        .agg(F.array(*hourly_sums).alias("by_hour"))
        .select("app_name", "day", F.posexplode("by_hour").alias("hour", "events"))
    )
    baseline_window = (
        Window.partitionBy("app_name", "hour")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = dense_counts.withColumns(
        {
            "days": F.count("*").over(baseline_window),
            "expected": F.avg(count).over(baseline_window),
            "spread": F.stddev_samp(count).over(baseline_window),
        }
    )
    return with_baseline.where(F.col("days") >= min_days).select(
        "app_name",
        F.timestamp_seconds((F.col("day") * 24 + hour) * 3600).alias("hour_start"),
        "events",
        "expected",
        "spread",
        F.try_divide(count - F.col("expected"), "spread").alias("z_score"),
    )


def compute_action_mix_drift(events: DataFrame) -> DataFrame:
    """Compute the week-over-week total variation distance of each app's action distribution.

    Proportions are compared by exact cross-multiplication, so equal distributions give exactly 0.
    """
    keys = ["app_name", "week_start"]
    counts = (
        drop_null_rows(events, "app_name", "event_time")
        .groupBy("app_name", utc_week("event_time").alias("week"), "event_action")
        .agg(F.count("*").alias("uses"))
        .withColumn("age", F.explode(F.lit([0, 7])))
    )

    def sum_counts_at_lag(lag_days: int) -> Column:
        return F.sum(F.when(F.col("age") == lag_days, F.col("uses")).otherwise(0))

    paired_counts = (
        counts.withColumn("week_start", F.date_add("week", F.col("age")))
        .groupBy(*keys, "event_action")
        .agg(sum_counts_at_lag(0).alias("now"), sum_counts_at_lag(7).alias("before"))
    )
    totals = paired_counts.groupBy(*keys).agg(
        F.sum("now").alias("events"), F.sum("before").alias("previous_events")
    )
    total, previous_total = (
        F.col(name).cast("decimal(18)") for name in ("events", "previous_events")
    )
    difference = F.sum(F.abs(F.col("now") * previous_total - F.col("before") * total))
    return (
        paired_counts.join(totals.where((total > 0) & (previous_total > 0)), keys)
        .groupBy(*keys, "events", "previous_events")
        .agg(
            (
                difference.cast("double") / (total * previous_total).cast("double") / 2
            ).alias("drift")
        )
    )
