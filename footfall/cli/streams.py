"""Streaming commands that incrementally update tables from a feed of decoded events."""

from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli.options import (
    command,
    deliver,
    option,
    output_options,
    path,
    period_from_args,
    period_options,
    stream_options,
)
from footfall.jobs.profiles import ProfileStore
from footfall.operators.enrichment import StoredMetrics
from footfall.schemas import FEED
from footfall.sources.lake import read_events
from footfall.sources.tables import stream_folder
from footfall.streaming import (
    alerts,
    checkouts,
    deduplicate,
    metrics,
    sessions,
    windows,
)
from footfall.streaming.running import await_queries

_JOBS = {
    "profiles": metrics.start_profiles,
    "sliding-counts": metrics.start_sliding_counts,
    "sessions": sessions.start_sessions,
    "abandoned-checkouts": checkouts.start_abandoned_checkouts,
    "rate-alerts": alerts.start_rate_alerts,
    "deduplicate": deduplicate.start_deduplication,
}
_TABLES = {
    "profiles": metrics.profile_table,
    "sliding-counts": metrics.sliding_count_table,
    "sessions": sessions.session_table,
    "abandoned-checkouts": checkouts.abandoned_table,
    "rate-alerts": alerts.alert_table,
    "upserted-profiles": ProfileStore,
}
_FEED_OPTIONS = (
    path("source", "the folder of feed files"),
    path("target", "the table"),
    stream_options,
)


@command("stream", option("job", choices=_JOBS), *_FEED_OPTIONS)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table incrementally as events arrive, with no limit on lateness."""
    feed_df = stream_folder(spark, args.source, FEED)
    await_queries(_JOBS[args.job](feed_df, args.target, args.checkpoint, args.trigger))


@command(
    "stream-windows",
    *_FEED_OPTIONS,
    path("untimely", "the table of events too late or too early")
)
def _stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Append finalized three-hour aggregates per app, and quarantine late or early events."""
    feed_df = stream_folder(spark, args.source, FEED)
    paths = (args.target, args.untimely)
    await_queries(
        windows.start_app_windows(feed_df, *paths, args.checkpoint, args.trigger)
    )


@command(
    "stream-enrich",
    *_FEED_OPTIONS,
    path("lake", "the history to take metrics from"),
    period_options
)
def _stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Append incoming events enriched with user metrics from the lake's current contents."""
    stored_metrics = StoredMetrics(
        read_events(spark, args.lake), period_from_args(args)
    )
    feed_df = stream_folder(spark, args.source, FEED)
    await_queries(
        metrics.start_enrichment(
            feed_df, stored_metrics, args.target, args.checkpoint, args.trigger
        )
    )


@command(
    "export",
    option("table", choices=_TABLES),
    path("source", "the table"),
    output_options,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current state of a table stored as a changelog."""
    deliver(_TABLES[args.table](spark, args.source).read(), args)


COMMANDS = (_stream, _stream_windows, _stream_enrich, _export)
