"""ML prediction and clustering queries over the lake, with their evaluation reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.reporting import publish_report
from footfall.models import (
    automation,
    churn,
    forecast,
    next_action,
    recommendations,
    segments,
)
from footfall.sources.tables import read_table
from footfall.workspace import store

# Default train/test split: models train on earlier events and are tested on the lake's last week.
CUTOFF = datetime(2024, 1, 9, tzinfo=UTC)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each recently active user's churn probability for the week starting at `cutoff`."""
    predictions = churn.predict_churn(read_table(spark, data_dir, "event_lake"), cutoff)
    publish_report(churn.churn_quality(predictions, cutoff), "churn-quality")
    return predictions


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their action distribution."""
    shares = segments.compute_action_shares(read_table(spark, data_dir, "event_lake"))
    assignments = segments.assign_segments(shares)
    publish_report(segments.describe_segments(shares, assignments), "segment-profiles")
    return assignments


def next_action_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted and actual next action for each transition from `cutoff` onward."""
    events = read_table(spark, data_dir, "event_lake")
    predictions = store(next_action.predict_next_actions(events, cutoff))
    publish_report(next_action.next_action_quality(predictions), "next-action-quality")
    return predictions.drop("baseline_action")


def category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten categories per user, excluding those they visited before `cutoff`."""
    model = recommendations.Recommender(
        read_table(spark, data_dir, "event_lake"), cutoff
    )
    recommended = store(model.recommend())
    publish_report(model.quality(recommended), "recommendation-quality")
    return recommended


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly event counts per app for the week starting at `cutoff`."""
    forecasts = store(
        forecast.forecast_traffic(read_table(spark, data_dir, "event_lake"), cutoff)
    )
    publish_report(forecast.forecast_quality(forecasts), "forecast-quality")
    return forecasts.drop("baseline_events")


def automated_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user IDs for bot or shared-account behavior so they can be excluded from metrics."""
    return automation.compute_automation_scores(
        read_table(spark, data_dir, "event_lake")
    )
