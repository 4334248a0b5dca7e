"""A user profile table updated incrementally from deliveries, without rereading past events."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.counting import weighted_mode, null_if_zero
from footfall.functions.frames import drop_null_rows, equals_any
from footfall.operators.metrics import count_user_actions
from footfall.sources import files
from footfall.sources.incremental import AggregateTable, UpsertTable

_MAX_LOOKUPS = 256


class ProfileStore:
    """Stores each user's event count, top action and first/last seen times in one directory.

    Aggregates per user and action are stored alongside the profiles, because the new top action
    can't be derived from the previous one alone. A delivery's commit marker is written last.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._markers = files.join(path, "applied")
        self._tallies = AggregateTable(
            spark,
            files.join(path, "tallies"),
            "user_id int, event_action string, event_count long, timed long,"
            " first_seen timestamp, last_seen timestamp",
            ["user_id", "event_action"],
            {
                "event_count": F.sum,
                "timed": F.sum,
                "first_seen": F.min,
                "last_seen": F.max,
            },
        )
        self._profiles = UpsertTable(
            spark,
            files.join(path, "profiles"),
            "user_id int, u_count long, u_mp_ea string, first_seen timestamp, last_seen timestamp",
            ["user_id"],
        )

    def applied(self) -> list[str]:
        return files.list_names(self._spark, self._markers)

    def read(self) -> DataFrame:
        return self._profiles.read(before=len(self.applied()))

    def apply(self, delivery_id: str, events: DataFrame) -> bool:
        """Upsert profiles for the users in a delivery. Return False if it was already applied."""
        if not re.fullmatch(r"\w[\w.-]*", delivery_id):
            raise ValueError(f"{delivery_id!r} is not usable as a folder name")
        applied_ids = self.applied()
        if delivery_id in applied_ids:
            return False
        batch_id = len(applied_ids)
        action_stats = count_user_actions(
            drop_null_rows(events, "user_id"),
            F.count("event_time").alias("timed"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        observation = Observation()
        user_count = F.approx_count_distinct("user_id").alias("users")
        self._tallies.write(action_stats.observe(observation, user_count), batch_id)
        use_lookup = (observation.get.get("users") or 0) <= _MAX_LOOKUPS
        self._profiles.write(
            self.recompute(action_stats.select("user_id").distinct(), use_lookup),
            batch_id,
        )
        files.make_folder(self._spark, files.join(self._markers, delivery_id))
        return True

    def recompute(self, users: DataFrame, are_few: bool = False) -> DataFrame:
        """Recompute the profile of each distinct `user_id` from its stored aggregates.

        Set `are_few` to push down a user ID filter so the scan can skip Parquet pages. A large set
        of users would touch most pages anyway.
        """
        predicate = (
            equals_any("user_id", [user_id for (user_id,) in users.collect()])
            if are_few
            else None
        )
        totals = self._tallies.read_matching(users, where=predicate)
        return totals.groupBy("user_id").agg(
            null_if_zero(F.sum("timed")).alias("u_count"),
            weighted_mode("event_action", "event_count").alias("u_mp_ea"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
