"""Dashboard tables built from the lake and the snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows, join_null_safe, top_per_group
from footfall.functions.times import utc_date
from footfall.operators.quantiles import compute_exact_median
from footfall.workspace import store


def build_segment_report(snapshot: DataFrame) -> DataFrame:
    """Return event count, user count and mean per-user `u_count` by app and most popular action."""
    per_user = snapshot.groupBy("app_name", "u_mp_ea", "user_id").agg(
        F.count("*").alias("events"), F.max("u_count").alias("u_count")
    )
    return per_user.groupBy("app_name", "u_mp_ea").agg(
        F.sum("events").alias("events"),
        F.count("user_id").alias("users"),
        F.avg("u_count").alias("mean_u_count"),
    )


def build_activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up events, exact users and value by date, app and action; `depth` is the rollup level.

    Events are first aggregated per user at the finest grain. Flagging each user's first row per
    group at every depth turns distinct counts into sums, so only the aggregates need rolling up.
    """
    levels = ["event_date", "app_name", "event_action"]
    sums = [F.sum(name).alias(name) for name in ("events", "value_sum")]
    user_window = Window.partitionBy("user_id").orderBy(*levels)
    flags = {}
    is_first = F.row_number().over(user_window) == 1
    for level in levels:
        flags[f"first_above_{level}"] = is_first
        is_first |= ~F.lag(level).over(user_window).eqNullSafe(F.col(level))
    flags["first_in_cell"] = F.lit(True)

    has_user = F.col("user_id").isNotNull()
    base_aggregates = (
        events.withColumn("event_date", utc_date("event_time"))
        .groupBy(*levels, "user_id")
        .agg(F.count("*").alias("events"), F.sum("event_value").alias("value_sum"))
        .withColumns(flags)
        .groupBy(*levels)
        .agg(*sums, *(F.count_if(has_user & F.col(flag)).alias(flag) for flag in flags))
    )
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    totals = base_aggregates.rollup(*levels).agg(
        depth, *sums, F.array(*map(F.sum, flags)).alias("users")
    )
    users = F.get("users", "depth").alias("users")
    return totals.select("depth", *levels, "events", users, "value_sum")


def get_top_categories(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` categories per date and app, ranked by users, then events, then name."""
    category_counts = (
        drop_null_rows(events, "app_name", "event_category", "event_time")
        .groupBy(
            utc_date("event_time").alias("event_date"), "app_name", "event_category"
        )
        .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("events"))
    )
    keys = ["event_date", "app_name"]
    order = [F.desc("users"), F.desc("events"), "event_category"]
    ranked = top_per_group(category_counts, keys, order, top_n, "category_rank")
    return ranked.select(*keys, "category_rank", "event_category", "users", "events")


def compute_value_statistics(events: DataFrame) -> DataFrame:
    """Compute count, sum, min, max, mean, stddev and exact median of values per app and action."""
    keys = ["app_name", "event_action"]
    summary_stats = events.groupBy(*keys).agg(
        F.count("*").alias("events"),
        F.count("event_value").alias("valued"),
        F.sum("event_value").alias("value_sum"),
        F.min("event_value").alias("value_min"),
        F.max("event_value").alias("value_max"),
        (F.sum("event_value") / F.count("event_value")).alias("value_mean"),
        F.stddev_samp("event_value").alias("value_stddev"),
    )
    value_counts = store(
        events.groupBy(*keys, "event_value").agg(F.count("*").alias("copies"))
    )
    medians = compute_exact_median(value_counts, keys, "event_value", "copies").toDF(
        *keys, "value_median"
    )
    return join_null_safe(summary_stats, medians, keys, "left")
