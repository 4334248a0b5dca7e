"""Jobs for publishing and inspecting the enriched snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.enrichment import enrich
from footfall.operators.periods import Period
from footfall.schemas import EVENT_COLUMNS
from footfall.sources import files
from footfall.sources.lake import read_events
from footfall.sources.snapshot import write_snapshot

PREVIEW_ROWS = 50


def publish_snapshot(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period | None = None,
    file_count: int | None = None,
    cache: bool = False,
) -> None:
    """Enrich all partitions of the lake at `source` and overwrite the snapshot at `target`.

    Counts cover `period`, which defaults to all history up to now. Both scans of the lake read the
    files that were committed when the job started. `cache` persists the events between scans,
    which only helps for a small lake on slow storage.
    """
    files.require_disjoint_paths(spark, source, target)
    events = read_events(spark, source)
    if cache:
        events.persist()
    try:
        write_snapshot(
            enrich(events, period or Period.cumulative()), target, file_count
        )
    finally:
        if cache:
            events.unpersist()


@dataclass(frozen=True)
class SnapshotInspection:
    """Snapshot schema and preview. `columns` has one row per column, with the table's row count."""

    columns: DataFrame
    preview: DataFrame


def inspect(
    spark: SparkSession,
    path: str,
    preview_rows: int = PREVIEW_ROWS,
    newest: bool = False,
) -> SnapshotInspection:
    """Describe a snapshot using the schema inferred from its files, not a declared schema.

    The preview contains arbitrary rows. Set `newest` for the latest rows, which needs a full scan.
    """
    snapshot = spark.read.parquet(path)
    column_metadata = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.typeName()).alias("data_type"),
            F.lit(field.nullable).alias("is_nullable"),
        )
        for position, field in enumerate(snapshot.schema, start=1)
    ]
    row_count_df = snapshot.agg(F.count("*").alias("row_count"))
    columns = row_count_df.select(F.inline(F.array(*column_metadata)), "row_count")
    preview = (
        get_latest_rows(snapshot, preview_rows)
        if newest
        else snapshot.limit(preview_rows)
    )
    return SnapshotInspection(columns, preview)


def get_latest_rows(snapshot: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest rows, breaking ties deterministically on the other event columns."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in EVENT_COLUMNS if name != "event_time"
    ]
    return snapshot.orderBy(F.desc_nulls_last("event_time"), *tiebreakers).limit(limit)
