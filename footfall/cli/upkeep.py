"""Maintenance commands for a lake and its derived tables."""

import logging
from argparse import Namespace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.options import (
    command,
    deliver,
    option,
    output_options,
    path,
    token_option,
)
from footfall.functions.times import resolve_time
from footfall.jobs import maintenance
from footfall.jobs.evolution import append_requests
from footfall.jobs.profiles import ProfileStore
from footfall.jobs.retention import RETENTION_DAYS, Archive
from footfall.operators.added_fields import AddedField
from footfall.sources import files
from footfall.sources.lake import ROWS_PER_FILE, folder_name, read_events
from footfall.streaming.handover import handed_over_files, start_handover
from footfall.streaming.running import await_queries

_log = logging.getLogger(__name__)

_LAKE_OPTION = path("lake", "the lake to change")
_LANDING_OPTION = path("source", "a landing lake, which a stream writes")


@command("hand-over", _LANDING_OPTION, _LAKE_OPTION)
def _promote_landing_rows(spark: SparkSession, args: Namespace) -> None:
    """Append all new rows from a landing lake to the target lake, including duplicates."""
    await_queries(start_handover(spark, args.source, args.lake))


@command(
    "handed-over",
    _LANDING_OPTION,
    path("lake", "the lake that receives its rows"),
    output_options,
)
def _list_promoted_files(spark: SparkSession, args: Namespace) -> None:
    """List landing files that have been promoted to the target lake and are safe to delete."""
    deliver(handed_over_files(spark, args.source, args.lake), args)


@command(
    "extend",
    path("source", "the request log"),
    _LAKE_OPTION,
    token_option,
    option(
        "--fields",
        type=AddedField.parse,
        nargs="+",
        required=True,
        metavar="NAME:TYPE[=KEY.KEY]",
        help="the added columns; a type is string, boolean, int, timestamp or array<string>",
    ),
)
def _append_with_new_fields(spark: SparkSession, args: Namespace) -> None:
    """Append accepted requests to a lake with new columns, without rewriting existing data."""
    append_requests(spark, args.source, args.lake, args.token, args.fields)


@command("merge", path("source", "a table of delivered events"), _LAKE_OPTION)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge source events into a lake, inserting only those not already present."""
    maintenance.merge_events(read_events(spark, args.source), args.lake)


@command(
    "deduplicate", path("source", "the lake to copy"), path("target", "a new lake")
)
def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of a lake, recording each event's occurrence count."""
    maintenance.deduplicate(spark, args.source, args.target)


@command(
    "compact", _LAKE_OPTION, option("--rows-per-file", type=int, default=ROWS_PER_FILE)
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each date partition of a lake into as few files as possible."""
    _log.info(
        "compacted %d dates",
        len(maintenance.compact(spark, args.lake, args.rows_per_file)),
    )


@command(
    "erase",
    _LAKE_OPTION,
    option(
        "--also-from",
        nargs="*",
        default=[],
        metavar="PATH",
        help="more events with deletions",
    ),
)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete all events in a lake that belong to users who deleted their account."""
    source_dfs = [read_events(spark, source) for source in (args.lake, *args.also_from)]
    deleted_users = maintenance.get_deleted_users(reduce(DataFrame.union, source_dfs))
    _log.info(
        "rewrote %d dates", len(maintenance.erase_users(deleted_users, args.lake))
    )


@command(
    "expire",
    _LAKE_OPTION,
    path("archive", "the totals of expired events"),
    option("--today", type=date.fromisoformat, metavar="DATE", help="(the UTC date)"),
    option("--retention-days", type=int, default=RETENTION_DAYS, help="(%(default)s)"),
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Archive expired date partitions and print the directories that are now safe to delete."""
    archive = Archive(spark, args.archive, args.lake)
    today = args.today or resolve_time(None).date()
    for expired_date in archive.add_expired(today, args.retention_days):
        print(files.join(args.lake, folder_name(expired_date)))


@command(
    "upsert-profiles",
    path("source", "a table of delivered events"),
    path("target", "the profile store"),
    option(
        "--delivery", required=True, metavar="NAME", help="a name is applied only once"
    ),
)
def _upsert_profiles(spark: SparkSession, args: Namespace) -> None:
    """Upsert user profiles from one batch of events."""
    if not ProfileStore(spark, args.target).apply(
        args.delivery, read_events(spark, args.source)
    ):
        _log.info("%s had been applied already", args.delivery)


COMMANDS = (
    _promote_landing_rows,
    _list_promoted_files,
    _append_with_new_fields,
    _merge,
    _deduplicate,
    _compact,
    _erase,
    _expire,
    _upsert_profiles,
)
