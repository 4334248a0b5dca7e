"""Monitoring queries for event tracking, message delivery and data quality."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import delivery, quality, sketches
from footfall.sources.tables import read_table


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps and duplicate values per partition to detect lost or duplicate messages."""
    return delivery.audit_offsets(read_table(spark, data_dir, "event_topic"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields, declared or not, with JSON types and first-seen times."""
    return delivery.profile_payload_fields(
        read_table(spark, data_dir, "track_requests")
    )


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely client retries, which deduplication misses as they get new server timestamps."""
    return delivery.find_retries(read_table(spark, data_dir, "track_requests"))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and the number of late events belonging to earlier dates."""
    return delivery.measure_arrival_delays(read_table(spark, data_dir, "event_feed"))


def lake_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in the lake per date and column."""
    return quality.profile_columns(read_table(spark, data_dir, "event_lake"))


def action_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants, which split an action's counts, to the canonical action name."""
    return quality.find_spelling_variants(read_table(spark, data_dir, "event_lake"))


def tracking_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three hours in which an app sent no events."""
    return quality.detect_outages(read_table(spark, data_dir, "event_lake"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for each app's hourly traffic against the same hour on recent days."""
    return quality.score_hourly_anomalies(read_table(spark, data_dir, "event_lake"))


def action_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each app's action distribution, e.g. after a bad release."""
    return quality.compute_action_mix_drift(read_table(spark, data_dir, "event_lake"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of event values per date and action."""
    return sketches.estimate_value_quantiles(read_table(spark, data_dir, "event_lake"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and categories that account for at least 0.5% of events."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "event_lake"))
