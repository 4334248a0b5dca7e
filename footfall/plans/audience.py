"""Queries for audience size, growth, retention and engagement."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audience, reports, sketches
from footfall.sources.tables import read_table
from footfall.workspace import store


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users and value by date, app and action, with subtotals for a dashboard."""
    return reports.build_activity_rollup(read_table(spark, data_dir, "event_lake"))


def event_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of event values per app and action, with an exact median."""
    return reports.compute_value_statistics(read_table(spark, data_dir, "event_lake"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, and stickiness."""
    return audience.count_rolling_active_users(
        read_table(spark, data_dir, "event_lake")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall users per app from materialised daily sketches."""
    daily_sketches = store(
        sketches.build_daily_user_sketches(read_table(spark, data_dir, "event_lake"))
    )
    return sketches.estimate_active_users(daily_sketches)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each weekly cohort of new users that is active in each later week."""
    return audience.compute_cohort_retention(read_table(spark, data_dir, "event_lake"))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each app's weekly users into new, retained, returning and lapsed."""
    return audience.compute_growth_accounting(read_table(spark, data_dir, "event_lake"))


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user overlap for each pair of apps, and which app those users used first."""
    return audience.compute_app_overlap(read_table(spark, data_dir, "event_lake"))


def user_engagement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by activity to show how concentrated the traffic is."""
    return audience.rank_users_by_engagement(read_table(spark, data_dir, "event_lake"))


def sample_users(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample users deterministically, keeping all their events so per-user metrics stay valid."""
    return audience.sample_by_user(
        read_table(spark, data_dir, "event_lake"), rate, seed
    )
