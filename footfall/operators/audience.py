"""Audience metrics: rolling active users, cohorts, growth, app overlap and engagement ranking.

Events are first reduced to one row per user and day, week or app. This bounds the size of per-user
window partitions, regardless of how many events a user has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counting import ceil_div, sum_if
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import utc_date, utc_week
from footfall.operators.stretches import rank_by_count
from footfall.workspace import store, store_with_metrics


def count_rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active user counts per trailing window, and stickiness, for each active date.

    Each active day starts an interval that lasts until the user's next active day. Aggregating the
    intervals by start and length avoids exploding each user into every date they count toward.
    """
    max_window = max(window_days)
    user_days = (
        drop_null_rows(events, "user_id", "event_time")
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
    )
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    intervals = (
        user_days.withColumn("length", F.least(days_to_next, F.lit(max_window)))
        .groupBy("day", "length")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
    )
    age = F.col("age")
    user_counts = {
        days: F.sum(F.when(age < days, F.col("users"))) for days in window_days
    }
    return (
        intervals.groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *(count.alias(f"users_{days}d") for days, count in user_counts.items()),
            (user_counts[min(window_days)] / user_counts[max_window]).alias(
                "stickiness"
            ),
            F.min(age).alias("age"),
        )
        .filter(age == 0)
        .drop("age")
    )


def _get_active_weeks(events: DataFrame, *keys: str) -> DataFrame:
    valid_events = drop_null_rows(events, *keys, "event_time")
    return valid_events.select(
        *keys, utc_week("event_time").alias("week_start")
    ).distinct()


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    first_week = F.min("week_start").over(Window.partitionBy("user_id"))
    week_no = (F.datediff("week_start", "cohort_week") / 7).cast("int")
    cohort_counts = (
        _get_active_weeks(events, "user_id")
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed users per app and week."""
    user_window = Window.partitionBy("app_name", "user_id").orderBy("week_start")
    days_away = F.col("days_away")
    weekly_counts = (
        _get_active_weeks(events, "app_name", "user_id")
        .withColumn(
            "days_away", F.datediff("week_start", F.lag("week_start").over(user_window))
        )
        .groupBy("app_name", "week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(days_away.isNull()).alias("new_users"),
            F.count_if(days_away == 7).alias("retained_users"),
            F.count_if(days_away > 7).alias("returning_users"),
        )
    )
    app_window = Window.partitionBy("app_name").orderBy(F.unix_date("week_start"))
    prev_active = F.coalesce(
        F.sum("active_users").over(app_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return weekly_counts.withColumn(
        "lapsed_users", prev_active - F.col("retained_users")
    )


def compute_app_overlap(events: DataFrame) -> DataFrame:
    """Compute shared users, Jaccard similarity and adoption order counts for each pair of apps.

    Users who adopted the same apps in the same order are aggregated first, so pairs are generated
    per distinct sequence rather than per user. Every generated pair contributes to the result, and
    pairs are partially aggregated before the shuffle.
    """
    first_uses = (
        drop_null_rows(events, "user_id", "app_name", "event_time")
        .groupBy("user_id", "app_name")
        .agg(F.min("event_time").alias("first_seen"))
        .withColumn(
            "place", F.rank().over(Window.partitionBy("user_id").orderBy("first_seen"))
        )
    )
    app_sequences = (
        first_uses.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("app_name", "place"))).alias("apps"))
        .groupBy("apps")
        .agg(F.count("*").alias("users"))
    )
    # Include self-pairs, which give each app's total user count.
    pairs = store(
        app_sequences.select("*", F.posexplode("apps").alias("index", "a"))
        .withColumn("b", F.explode(F.slice("apps", F.col("index") + 1, F.size("apps"))))
        .groupBy(F.col("a.app_name").alias("app_a"), F.col("b.app_name").alias("app_b"))
        .agg(
            F.sum("users").alias("shared_users"),
            sum_if(F.col("a.place") < F.col("b.place"), "users").alias("a_first"),
            sum_if(F.col("b.place") < F.col("a.place"), "users").alias("b_first"),
        )
    )
    is_self_pair = F.col("app_a") == F.col("app_b")
    audience_sizes = pairs.filter(is_self_pair).select("app_a", "shared_users")
    shared = F.col("shared_users")
    jaccard = (shared / (F.col("users_a") + F.col("users_b") - shared)).alias("jaccard")
    return (
        pairs.filter(~is_self_pair)
        .join(audience_sizes.toDF("app_a", "users_a"), "app_a")
        .join(audience_sizes.toDF("app_b", "users_b"), "app_b")
        .select(
            "app_a",
            "app_b",
            "users_a",
            "users_b",
            shared,
            jaccard,
            "a_first",
            "b_first",
        )
    )


def rank_users_by_engagement(events: DataFrame) -> DataFrame:
    """Rank users by descending event count, then id, adding their decile and cumulative share."""
    user_stats = (
        drop_null_rows(events, "user_id", "event_time")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(utc_date("event_time")).alias("active_days"),
            F.max("event_time").alias("last_seen"),
        )
    )
    users, totals = store_with_metrics(
        user_stats, users=F.count("*"), events=F.sum("events")
    )
    return rank_by_count(users, "events", "user_id").select(
        *users.columns,
        F.col("rank").alias("user_rank"),
        ceil_div(10 * F.col("rank"), totals["users"]).cast("int").alias("decile"),
        (F.col("cumulative") / totals["events"]).alias("cumulative_share"),
    )


def sample_by_user(events: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a fraction `rate` of users, sampled by hashing `user_id` and `seed`."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be between 0 and 1, not {rate}")
    user_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), "user_id"), 32
    )
    return events.filter(F.col("user_id").isNotNull() & (user_hash < int(rate * 2**32)))
