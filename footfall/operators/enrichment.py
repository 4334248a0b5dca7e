"""Enrich each event with its user's event count and most popular action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.metrics import compute_user_metrics
from footfall.operators.periods import Period
from footfall.session import shuffle_partitions
from footfall.workspace import store_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated size of a user's entry in a broadcast hash table, excluding the action string.
_BYTES_PER_USER = 64


class StoredMetrics:
    """Materialized per-user metrics, with size statistics used to choose a join strategy.

    Metrics of up to `broadcast_bytes` are broadcast, which avoids shuffling the events. Larger
    metrics use a salted shuffle join that spreads skewed users across tasks.
    """

    def __init__(
        self, history: DataFrame, period: Period, broadcast_bytes: int = BROADCAST_BYTES
    ):
        self._broadcast_bytes = broadcast_bytes
        user_bytes = _BYTES_PER_USER + F.coalesce(F.octet_length("u_mp_ea"), F.lit(0))
        self._users, self._totals = store_with_metrics(
            compute_user_metrics(history, period),
            size=F.sum(user_bytes),
            events=F.sum("events"),
        )

    def attach_to(self, events: DataFrame) -> DataFrame:
        """Add `u_count` and `u_mp_ea` to a batch or stream of events; null for unknown users."""
        if self._totals["size"] <= self._broadcast_bytes:
            joined = events.join(F.broadcast(self._users), "user_id", "left")
        else:
            joined = self._salted_join(events)
        return joined.select(*events.columns, "u_count", "u_mp_ea")

    def _salted_join(self, events: DataFrame) -> DataFrame:
        """Join on a salted key, sizing salt buckets to at most half the average events per task."""
        num_tasks = shuffle_partitions(events.sparkSession)
        max_salts = 2 * num_tasks
        required_salts = F.ceil(
            F.col("events") / self._totals["events"] * max_salts
        ).cast("int")
        users = self._users.withColumn("pieces", required_salts)
        # Fewer than `max_salts` users can need more than one salt, which bounds the broadcast size.
        skewed_users = F.broadcast(
            users.filter(F.col("pieces") > 1).select("user_id", "pieces")
        )
        num_salts = F.when(F.col("user_id").isNull(), max_salts).otherwise(
            F.coalesce("pieces", F.lit(1))
        )
        # Salting by input partition id spreads even identical rows and is stable across retries.
        salt = F.spark_partition_id() % num_salts
        salted_events = events.join(skewed_users, "user_id", "left").withColumn(
            "piece", salt
        )
        salted_users = users.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
        if self._totals["size"] / num_tasks <= self._broadcast_bytes:
            # Each partition of users fits in memory, so use a hash join to avoid sorting events.
            salted_users = salted_users.hint("shuffle_hash")
        return salted_events.join(salted_users, ["user_id", "piece"], "left")


def enrich(
    events: DataFrame, period: Period, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add the user's event count in the period (`u_count`) and all-time top action (`u_mp_ea`).

    All rows are preserved. Both columns are null for rows without a user.
    """
    return StoredMetrics(events, period, broadcast_bytes).attach_to(events)
