"""Enrichment queries that build per-user metrics and the enriched snapshot from the lake."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import TimeArgument, hours_after, resolve_time
from footfall.jobs.enrich import inspect, get_latest_rows, publish_snapshot
from footfall.jobs.export import FORMATS, read_export, write_export
from footfall.jobs.reporting import publish_report
from footfall.operators import history, metrics
from footfall.operators.periods import DEFAULT_SPAN, Period, filter_events_in_period
from footfall.operators.point_in_time import enrich_as_of_event
from footfall.operators.quality import compare_with_lake
from footfall.operators.reports import build_segment_report
from footfall.schemas import EVENT_COLUMNS
from footfall.sources.lake import read_lake, with_event_date, write_lake
from footfall.sources.snapshot import read_snapshot
from footfall.sources.tables import read_table, table_path
from footfall.workspace import scratch_folder

# Default processing times: midday on the lake's last day, the end of that day, and after the feed.
MIDDAY_RUN = "2024-01-15 12:00:00"
RUN_BEFORE_FEED = "2024-01-16 00:00:00"
RUN_AFTER_FEED = "2024-01-22 00:00:00"


def _publish_enriched_snapshot(
    spark: SparkSession, data_dir: str, period: Period
) -> str:
    snapshot_path = scratch_folder(spark, "enrich").path("snapshot")
    publish_snapshot(spark, table_path(data_dir, "event_lake"), snapshot_path, period)
    return snapshot_path


def enrich_events(
    spark: SparkSession, data_dir: str, processing_time: TimeArgument = MIDDAY_RUN
) -> DataFrame:
    """Publish and return all events enriched with the user's cumulative count and top action."""
    return read_snapshot(
        spark,
        _publish_enriched_snapshot(spark, data_dir, Period.cumulative(processing_time)),
    )


def enrich_events_trailing(
    spark: SparkSession,
    data_dir: str,
    processing_time: TimeArgument = MIDDAY_RUN,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Publish and return all events enriched with the user's trailing count and top action."""
    return read_snapshot(
        spark,
        _publish_enriched_snapshot(
            spark, data_dir, Period.trailing(processing_time, span)
        ),
    )


def enrich_next_run(
    spark: SparkSession,
    data_dir: str,
    first_run: TimeArgument = RUN_BEFORE_FEED,
    second_run: TimeArgument = RUN_AFTER_FEED,
) -> DataFrame:
    """Publish a snapshot, append the feed to the lake, then replace and return the snapshot."""
    scratch_dir = scratch_folder(spark, "enrich")
    lake_path = scratch_dir.path("lake")
    snapshot_path = scratch_dir.path("snapshot")
    for table, processing_time in (
        ("event_lake", first_run),
        ("event_feed", second_run),
    ):
        write_lake(read_table(spark, data_dir, table).select(*EVENT_COLUMNS), lake_path)
        publish_snapshot(
            spark, lake_path, snapshot_path, Period.cumulative(processing_time)
        )
    return read_snapshot(spark, snapshot_path)


def inspect_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot and a preview report, and return the stored schema and row count."""
    inspection = inspect(
        spark,
        _publish_enriched_snapshot(spark, data_dir, Period.cumulative(MIDDAY_RUN)),
    )
    publish_report(inspection.preview, "snapshot-preview")
    return inspection.columns


def preview_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot and return its 50 most recent rows."""
    return get_latest_rows(enrich_events(spark, data_dir))


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a published snapshot as CSV and JSON Lines and return the rows read back from each."""
    snapshot_path = _publish_enriched_snapshot(
        spark, data_dir, Period.cumulative(MIDDAY_RUN)
    )
    scratch_dir = scratch_folder(spark, "export")

    def export_and_read(file_format: str) -> DataFrame:
        write_export(spark, snapshot_path, file_format, scratch_dir.path(file_format))
        exported_df = read_export(spark, scratch_dir.path(file_format), file_format)
        return exported_df.select(F.lit(file_format).alias("export_format"), "*")

    return reduce(DataFrame.union, map(export_and_read, FORMATS))


def audit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per date whether a published snapshot still matches the lake after adding the feed."""
    lake_events, feed_events = (
        read_table(spark, data_dir, table) for table in ("event_lake", "event_feed")
    )
    all_events = lake_events.unionByName(feed_events.select(*EVENT_COLUMNS))
    return compare_with_lake(
        enrich_events(spark, data_dir, RUN_BEFORE_FEED), all_events
    )


def snapshot_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app's traffic in a published snapshot, segmented by the users' top action."""
    return build_segment_report(enrich_events(spark, data_dir))


def lake_recent_events(
    spark: SparkSession,
    data_dir: str,
    processing_time: TimeArgument = MIDDAY_RUN,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Read events in the trailing window, pruning date partitions to avoid a full lake scan."""
    lake_path = scratch_folder(spark, "recent").path("lake")
    write_lake(read_table(spark, data_dir, "event_lake"), lake_path)
    return filter_events_in_period(
        read_lake(spark, lake_path), Period.trailing(processing_time, span)
    )


def counted_events(
    spark: SparkSession, data_dir: str, processing_time: TimeArgument = MIDDAY_RUN
) -> DataFrame:
    """Return events in the cumulative count with their offset in hours from the processing time."""
    run_time = resolve_time(processing_time)
    in_period = Period.cumulative(run_time).holds_event()
    events = read_table(spark, data_dir, "event_lake").filter(in_period)
    return with_event_date(events).withColumn(
        "hours_after", hours_after("event_time", run_time)
    )


def user_event_counts(
    spark: SparkSession, data_dir: str, processing_time: TimeArgument = MIDDAY_RUN
) -> DataFrame:
    """Return each user's cumulative and trailing three-hour event counts."""
    events = read_table(spark, data_dir, "event_lake")
    run_time = resolve_time(processing_time)
    return metrics.count_user_events(
        events, Period.cumulative(run_time), Period.trailing(run_time)
    )


def user_action_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's actions and rank them by frequency."""
    return metrics.rank_user_actions(read_table(spark, data_dir, "event_lake"))


def user_top_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent action."""
    return metrics.get_top_actions(read_table(spark, data_dir, "event_lake"))


def user_profile_changes(
    spark: SparkSession,
    data_dir: str,
    first_run: TimeArgument = RUN_BEFORE_FEED,
    second_run: TimeArgument = RUN_AFTER_FEED,
) -> DataFrame:
    """Return the users whose metrics change after the feed, for incremental downstream loads."""
    lake_events, feed_events = (
        read_table(spark, data_dir, table) for table in ("event_lake", "event_feed")
    )
    periods = Period.cumulative(first_run), Period.cumulative(second_run)
    return metrics.compute_metric_changes(
        lake_events, feed_events.select(*EVENT_COLUMNS), *periods
    )


def backfill_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-user three-hour counts for past runs and report runs with invalid timestamps."""
    runs = read_table(spark, data_dir, "enrich_runs")
    publish_report(history.refused_runs(runs), "refused-runs")
    return history.compute_trailing_counts_per_run(
        read_table(spark, data_dir, "event_lake"), runs
    )


def enrich_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with point-in-time user metrics to avoid data leakage in training."""
    return enrich_as_of_event(read_table(spark, data_dir, "event_lake"))


def top_action_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top action history as validity intervals (SCD Type 2)."""
    return history.compute_top_action_periods(read_table(spark, data_dir, "event_lake"))
