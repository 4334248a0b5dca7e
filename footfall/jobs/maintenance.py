"""Lake maintenance jobs: merge, deduplication, compaction and user erasure.

Each job is idempotent and touches only the affected date partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.actions import ACCOUNT_DELETION
from footfall.functions.counting import ceil_div
from footfall.functions.frames import drop_null_rows, join_null_safe
from footfall.schemas import EVENT_COLUMNS
from footfall.session import settings
from footfall.sources import files
from footfall.sources.lake import (
    ROWS_PER_FILE,
    LakeDate,
    event_date_string,
    collect_event_dates,
    list_leftover_staging_dirs,
    date_partition_filter,
    prepare_for_write,
    read_events,
    read_for_rewrite,
    read_lake,
    overwrite_partitions,
    with_event_date,
    write_lake,
)
from footfall.workspace import store

# Maximum number of incoming events whose 8-byte hashes are broadcast to prefilter the lake.
MAX_BROADCAST_EVENTS = 4_000_000

# Spark's default open cost is 4 MB per file, so with many small files the few large ones would be
# packed into a single task.
_LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "256k"}


def merge_events(
    events: DataFrame, lake: str, broadcast_limit: int = MAX_BROADCAST_EVENTS
) -> None:
    """Append distinct events that aren't already in the lake, without rewriting existing files.

    Only partitions for the incoming dates are read. For small inputs, existing rows are prefiltered
    by event hash before the shuffle. Existing and incoming rows are compared in one aggregation,
    which combines duplicates map-side and treats nulls as equal.
    """
    spark = events.sparkSession
    files.make_folder(spark, lake)
    prepare_for_write(spark, lake)
    incoming = events.select(*EVENT_COLUMNS)
    counts = with_event_date(incoming).groupBy("event_date").count()
    date_counts = dict(counts.select(event_date_string(), "count").collect())
    if not date_counts:
        return

    existing = (
        read_lake(spark, lake)
        .filter(date_partition_filter(date_counts))
        .select(*EVENT_COLUMNS)
    )
    if sum(date_counts.values()) <= broadcast_limit:
        event_hash = F.xxhash64(*EVENT_COLUMNS)
        hashes = F.broadcast(incoming.select(event_hash.alias("hash")))
        existing = existing.join(hashes, event_hash == F.col("hash"), "semi")
    combined = existing.withColumn("new", F.lit(False)).union(
        incoming.withColumn("new", F.lit(True))
    )
    distinct = combined.groupBy(*EVENT_COLUMNS).agg(F.min("new").alias("new"))
    write_lake(distinct.filter("new").drop("new"), lake)


def deduplicate(spark: SparkSession, source: str, target: str) -> None:
    """Write the distinct events of `source` to a new lake, with occurrence counts in `copies`."""
    files.require_disjoint_paths(spark, source, target)
    distinct = (
        read_events(spark, source)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    write_lake(distinct, target, "errorifexists")


def with_file_name(lake_df: DataFrame) -> DataFrame:
    """Add a `file` column with the source file name, which is unique within a date partition."""
    return lake_df.withColumn("file", F.col("_metadata.file_name"))


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return each file's row count (`size`) and row offset (`earlier`) in its date partition."""
    file_stats = df.groupBy("event_date", "file").agg(F.count("*").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("event_date").orderBy("file"))
    return file_stats.withColumn("earlier", running_total - F.col("size"))


def _find_dates_to_compact(file_stats: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the dates to compact. `earlier_files` counts the output files of preceding dates."""
    num_files = ceil_div(F.sum("size"), rows_per_file)
    needs_rewrite = (
        (F.count("*") > num_files) | (F.max("size") > rows_per_file)
    ).alias("untidy")
    dates = (
        file_stats.groupBy("event_date")
        .agg(num_files.alias("needed"), needs_rewrite)
        .filter("untidy")
    )
    running_total = F.sum("needed").over(
        Window.partitionBy("untidy").orderBy("event_date")
    )
    return dates.select(
        "event_date", (running_total - F.col("needed")).alias("earlier_files")
    )


def compact(
    spark: SparkSession, lake: str, rows_per_file: int = ROWS_PER_FILE
) -> list[LakeDate]:
    """Compact each date partition into as few files as possible and return the rewritten dates.

    A row's position in its partition is its file's row offset plus its index in that file. This
    fills output files to the `rows_per_file` limit without a sort. Each file is written by a
    separate task, so memory per task stays bounded as the lake grows.
    """
    existing = read_for_rewrite(spark, lake)
    df = with_file_name(existing).withColumn("place", F.col("_metadata.row_index"))
    with settings(spark, _LOW_OPEN_COST_CONF):
        file_stats = store(_count_rows_per_file(df))
        dates_to_compact = _find_dates_to_compact(file_stats, rows_per_file)
        if dates := collect_event_dates(dates_to_compact):
            with_stats = join_null_safe(
                df.filter(date_partition_filter(dates)),
                file_stats,
                ["event_date", "file"],
            )
            with_offsets = join_null_safe(
                with_stats, F.broadcast(dates_to_compact), ["event_date"]
            )
            partition_file_no = ceil_div(
                F.col("earlier") + F.col("place") + 1, rows_per_file
            )
            file_no = F.col("earlier_files") + partition_file_no
            output_df = with_offsets.select(*existing.columns, file_no.alias("file_no"))
            overwrite_partitions(output_df, lake, dates, rows_per_file)
    return dates


def get_deleted_users(events: DataFrame, action: str = ACCOUNT_DELETION) -> DataFrame:
    """Return the `user_id` of every account deletion event."""
    return events.filter(F.col("event_action") == action).select("user_id")


def _erase_from_staged_copies(user_ids: DataFrame, lake: str) -> None:
    """Delete the given users' rows from staging directories left by interrupted runs."""
    spark, incomplete = user_ids.sparkSession, []
    for path in (
        files.join(staging_dir, "rows")
        for staging_dir in list_leftover_staging_dirs(spark, lake)
    ):
        if not files.contains_parquet(spark, path):
            continue
        if not files.is_complete(spark, path):
            incomplete.append(path)
        elif (
            not (df := spark.read.parquet(path))
            .join(user_ids, "user_id", "semi")
            .isEmpty()
        ):
            retained_df = df.join(user_ids, "user_id", "anti").select(df.columns)
            files.write_parquet(store(retained_df), path, "overwrite")
    if incomplete:
        raise RuntimeError(
            f"to finish erasing, delete the half-written {', '.join(incomplete)}"
        )


def erase_users(users: DataFrame, lake: str) -> list[LakeDate]:
    """Delete the given users' rows by rewriting the affected partitions, and return their dates.

    Raises at the end if a killed job left incomplete files that can't be scanned for these users.
    """
    user_ids = store(drop_null_rows(users.select("user_id"), "user_id").distinct())
    df = read_for_rewrite(users.sparkSession, lake)
    dates = collect_event_dates(df.join(user_ids, "user_id", "semi"))
    if dates:
        retained_df = df.filter(date_partition_filter(dates)).join(
            user_ids, "user_id", "anti"
        )
        overwrite_partitions(retained_df.select(df.columns), lake, dates)
    _erase_from_staged_copies(user_ids, lake)
    return dates
