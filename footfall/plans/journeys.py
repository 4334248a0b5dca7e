"""Session, user journey and conversion queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import journeys, markov, sessions
from footfall.sources.tables import read_table


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return sessions.sessions(read_table(spark, data_dir, "event_lake"))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session count, bounce rate, events per session and median duration."""
    return sessions.compute_daily_metrics(read_table(spark, data_dir, "event_lake"))


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent users per app and day, for capacity planning."""
    return sessions.compute_peak_concurrency(read_table(spark, data_dir, "event_lake"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per app who reach each step (item view, cart, checkout, payment) in 24 hours."""
    return journeys.compute_funnel(read_table(spark, data_dir, "event_lake"))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, probability and mean time of each action transition, including exits."""
    return journeys.transitions(read_table(spark, data_dir, "event_lake"))


def top_action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent four-step action paths."""
    return journeys.find_top_paths(read_table(spark, data_dir, "event_lake"))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments to the last promotion the buyer opened in a seven-day lookback window."""
    return journeys.attribute_last_touch(read_table(spark, data_dir, "event_lake"))


def conversion_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session ends in a payment, with and without each action."""
    return markov.compute_removal_effects(read_table(spark, data_dir, "event_lake"))
