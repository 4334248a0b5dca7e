"""Commands for the pipeline stages from tracking requests to the enriched snapshot."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli.options import (
    command,
    deliver,
    hours,
    option,
    output_options,
    path,
    period_from_args,
    period_options,
    start_position,
    stream_options,
    token_option,
    topic_from_args,
    topic_options,
)
from footfall.functions.times import resolve_time
from footfall.jobs.collect import collect, republish, store_dead_letters
from footfall.jobs.enrich import PREVIEW_ROWS, inspect, publish_snapshot
from footfall.jobs.export import FORMATS, write_export
from footfall.jobs.flow import ENRICH_INTERVAL, operate, run_flow
from footfall.operators.messages import repair_messages
from footfall.operators.quality import compare_with_lake
from footfall.schemas import DEAD_LETTER
from footfall.sources import files, synthetic
from footfall.sources.lake import read_events
from footfall.sources.snapshot import read_snapshot
from footfall.sources.tables import read_folder
from footfall.streaming.collect import start_collect
from footfall.streaming.ingest import start_ingest
from footfall.streaming.running import await_queries

_log = logging.getLogger(__name__)

_COLLECT_OPTIONS = (
    path("source", "the request log"),
    topic_options,
    path("quarantine", "the table of refused requests"),
    token_option,
)


@command("collect", *_COLLECT_OPTIONS)
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Publish valid requests from a request log and quarantine invalid ones."""
    accepted_count = collect(
        spark, args.source, topic_from_args(args), args.quarantine, args.token
    )
    _log.info("published %d events", accepted_count)


@command("collect-stream", *_COLLECT_OPTIONS, stream_options)
def _collect_stream(spark: SparkSession, args: Namespace) -> None:
    """Collect requests continuously as their files arrive."""
    sinks = topic_from_args(args), args.quarantine
    await_queries(
        start_collect(
            spark, args.source, *sinks, args.token, args.checkpoint, args.trigger
        )
    )


@command(
    "ingest",
    topic_options,
    path("target", "the lake"),
    stream_options,
    option(
        "--start",
        type=start_position,
        default="earliest",
        help='where a new checkpoint begins: earliest, latest, a time, or {"PARTITION": OFFSET}',
    ),
    option(
        "--keep-positions",
        action="store_true",
        help="store each row's partition and offset",
    ),
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode the topic's messages and append them to the date-partitioned lake."""
    ingest_options = args.trigger, args.start, args.keep_positions
    await_queries(
        start_ingest(
            spark, topic_from_args(args), args.target, args.checkpoint, *ingest_options
        )
    )


@command(
    "enrich",
    path("source", "the lake"),
    path("target", "the snapshot to replace"),
    period_options,
    option(
        "--files",
        type=int,
        metavar="N",
        help="the number of output files (one per task)",
    ),
    option(
        "--cache",
        action="store_true",
        help="keep the events in memory between both passes",
    ),
)
def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Publish every event enriched with its user's event count and most frequent action."""
    publish_snapshot(
        spark, args.source, args.target, period_from_args(args), args.files, args.cache
    )


@command(
    "inspect",
    path("snapshot", "the published snapshot"),
    option(
        "--rows", type=int, default=PREVIEW_ROWS, help="the rows to show (%(default)s)"
    ),
    option(
        "--newest", action="store_true", help="show the newest rows rather than any"
    ),
)
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show a preview of a snapshot, its stored schema and its row count."""
    inspection = inspect(spark, args.snapshot, args.rows, args.newest)
    inspection.preview.show(args.rows, truncate=False)
    inspection.columns.show(len(inspection.preview.columns), truncate=False)


@command(
    "export-snapshot",
    path("snapshot", "the published snapshot"),
    option("--format", choices=FORMATS, required=True),
    path("target", "the export to replace"),
    option(
        "--compression",
        default="none",
        metavar="CODEC",
        help="such as gzip (%(default)s)",
    ),
)
def _export_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot as CSV or JSON Lines and verify that all rows were written."""
    row_count = write_export(
        spark, args.snapshot, args.format, args.target, args.compression
    )
    _log.info("exported %d rows", row_count)


@command(
    "audit",
    path("snapshot", "the snapshot"),
    path("lake", "its source"),
    output_options,
)
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a snapshot with its source lake and list the dates whose events differ."""
    comparison_df = compare_with_lake(
        read_snapshot(spark, args.snapshot), read_events(spark, args.lake)
    )
    deliver(comparison_df.filter("NOT is_current").orderBy("event_date"), args)


@command(
    "flow",
    path("source", "the request log"),
    path("target", "a new folder for the results of all stages"),
    token_option,
    period_options,
)
def _run_flow(spark: SparkSession, args: Namespace) -> None:
    """Collect, ingest and enrich a request log, checking that no accepted event is lost."""
    snapshot = run_flow(
        spark, args.source, args.target, args.token, period_from_args(args)
    )
    _log.info("published %s", snapshot)


@command(
    "operate",
    topic_options,
    path("lake", "the lake"),
    path("snapshot", "the snapshot to keep replacing"),
    stream_options,
    option(
        "--enrich-every",
        type=hours,
        default=ENRICH_INTERVAL,
        metavar="HOURS",
        help="(3)",
    ),
    option(
        "--main-lake", metavar="PATH", help="a lake to hand over to, compact and enrich"
    ),
)
def _run_continuously(spark: SparkSession, args: Namespace) -> None:
    """Ingest continuously and periodically enrich the committed batches."""
    paths = args.lake, args.checkpoint, args.snapshot
    operate(
        spark,
        topic_from_args(args),
        *paths,
        args.trigger,
        args.enrich_every,
        args.main_lake,
    )


@command("republish", path("source", "the lake"), topic_options)
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Republish all stored events to backfill a new consumer."""
    republish(spark, args.source, topic_from_args(args))


@command(
    "dead-letters", topic_options, path("target", "a new table for the faulty messages")
)
def _store_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Write messages that cannot be decoded without data loss to a dead-letter table."""
    store_dead_letters(spark, topic_from_args(args), args.target)


@command("repair", path("source", "a table of dead letters"), output_options)
def _repair_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Recover events from dead letters with lenient parsing, as input for `merge`."""
    deliver(repair_messages(read_folder(spark, args.source, DEAD_LETTER)), args)


@command(
    "generate",
    path("target", "the request log to append to"),
    token_option,
    option("--requests", type=int, default=10_000, help="(%(default)s)"),
    option("--users", type=int, default=synthetic.USERS, help="(%(default)s)"),
    option(
        "--start", type=resolve_time, metavar="TIME", help="of the first request (now)"
    ),
    option("--seed", type=int, default=0),
)
def _generate_requests(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic requests for a trial run or load test."""
    arrivals_df = synthetic.generate_arrivals(spark, args.requests, args.start)
    requests_df = synthetic.generate_requests(
        arrivals_df, args.token, args.users, args.seed
    )
    files.write_parquet(requests_df, args.target, "append")


COMMANDS = (
    _collect,
    _collect_stream,
    _ingest,
    _enrich,
    _inspect,
    _export_snapshot,
    _audit,
    _run_flow,
    _run_continuously,
    _republish,
    _store_dead_letters,
    _repair_dead_letters,
    _generate_requests,
)
