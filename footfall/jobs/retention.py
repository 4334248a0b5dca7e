"""Data retention: roll up expired partitions by user and action so they can be deleted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files
from footfall.sources.incremental import AggregateTable, UpsertTable
from footfall.sources.lake import (
    LakeDate,
    mark_archived,
    prepare_for_write,
    read_with_origin,
    list_partition_dates,
)

RETENTION_DAYS = 30

_USER_ACTION_KEYS = ["user_id", "event_action"]
_FILE_KEYS = ["event_date", "file"]


class Archive:
    """Aggregated counts of a lake's expired events, with a manifest of their source files.

    Tracking files instead of dates prevents double counting on reruns, while late-arriving events
    in expired partitions are still counted. Compaction and erasure change file names, but they
    record each row's original file name in archived partitions.
    """

    def __init__(self, spark: SparkSession, path: str, lake: str):
        files.require_disjoint_paths(spark, path, lake)
        self._spark = spark
        self._lake = lake
        self._files = UpsertTable(
            spark, files.join(path, "files"), "event_date date, file string", _FILE_KEYS
        )
        self._totals = AggregateTable(
            spark,
            files.join(path, "totals"),
            "user_id int, event_action string, archived_events long",
            _USER_ACTION_KEYS,
            {"archived_events": F.sum},
        )

    def add_expired(
        self, today: date, retention_days: int = RETENTION_DAYS
    ) -> list[LakeDate]:
        """Archive partitions more than `retention_days` before `today` and return their dates.

        The partition directories are then safe to delete. Deletion is left to the lake's owner.
        """
        prepare_for_write(self._spark, self._lake)
        cutoff_date = today - timedelta(days=retention_days)
        # Years after 9999 start with a plus sign; all other dates sort lexicographically.
        dates = [
            day
            for day in list_partition_dates(self._spark, self._lake)
            if day and day[0] != "+"
        ]
        if expired := [day for day in dates if day < cutoff_date.isoformat()]:
            mark_archived(self._spark, self._lake, expired)
            # Writing the totals commits the batch. A manifest without totals is rewritten on retry.
            batch_id = self._totals.next_batch()
            expired_df = self._unarchived(batch_id).filter(
                F.col("event_date") < cutoff_date
            )
            self._files.write(expired_df.select(*_FILE_KEYS).distinct(), batch_id)
            totals = expired_df.groupBy(*_USER_ACTION_KEYS).agg(
                F.count("*").alias("archived_events")
            )
            self._totals.write(totals, batch_id)
        return expired

    def lifetime_totals(self) -> DataFrame:
        """Return `archived_events` and `kept_events` (unarchived) counts per user and action."""
        batch_id = self._totals.next_batch()
        unarchived = self._unarchived(batch_id).select(
            *_USER_ACTION_KEYS, F.lit(1).alias("kept_events")
        )
        combined = self._totals.read(before=batch_id).unionByName(
            unarchived, allowMissingColumns=True
        )
        count_cols = ["archived_events", "kept_events"]
        totals = combined.groupBy(*_USER_ACTION_KEYS).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        return totals.fillna(0, count_cols)

    def _unarchived(self, batch_id: int) -> DataFrame:
        df = read_with_origin(self._spark, self._lake).withColumnRenamed(
            "origin_file", "file"
        )
        return df.join(self._files.read(before=batch_id), _FILE_KEYS, "anti")
