"""Behaviour segments: users clustered by their whole mix of actions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.functions.frames import drop_null_rows
from footfall.operators.metrics import count_user_actions
from footfall.operators.stretches import rank_by_count
from footfall.workspace import store, store_with_metrics


def compute_action_shares(events: DataFrame, min_events: int = 10) -> DataFrame:
    """For users with `min_events` named actions: their `events`, and each action's `share`."""
    counts = count_user_actions(drop_null_rows(events, "user_id", "event_action"))
    users = counts.groupBy("user_id").agg(F.sum("event_count").alias("events"))
    shares = counts.join(users.filter(F.col("events") >= min_events), "user_id")
    return store(shares.withColumn("share", F.col("event_count") / F.col("events")))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib vector. No function builds a sparse one, but JSON of its fields parses as one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    described = F.array(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    return F.from_json(F.to_json(described), ArrayType(VectorUDT()))[0]


def assign_segments(shares: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Each user's `segment`, from k-means on `action_shares` with a dimension for every action."""
    actions, counted = store_with_metrics(
        shares.groupBy("event_action").count(), size=F.count("*")
    )
    if not counted["size"]:
        return shares.select("user_id", "events", F.lit(0).alias("segment"))

    numbered = shares.join(
        store(rank_by_count(actions, "count", "event_action")), "event_action"
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("rank") - 1).alias("index"), "share"))
    )
    profile = _sparse_vector(counted["size"], entries["index"], entries["share"])
    profiles = store(
        numbered.groupBy("user_id", "events").agg(profile.alias("features"))
    )
    k_means = KMeans(
        k=segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    )
    return (
        k_means.fit(profiles).transform(profiles).select("user_id", "events", "segment")
    )


def describe_segments(shares: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per segment and action, the segment's `users` and their `mean_share` of that action."""
    sizes = assigned.groupBy("segment").agg(F.count("*").alias("users"))
    return (
        shares.join(assigned, "user_id")
        .groupBy("segment", "event_action")
        .agg(F.sum("share").alias("share"))
        .join(sizes, "segment")
        .withColumn("mean_share", F.col("share") / F.col("users"))
        .select("segment", "users", "event_action", "mean_share")
    )
