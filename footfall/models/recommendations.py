"""Recommend unvisited categories based on what similar users visit.

The model is a mixture of distributions over categories, fitted to all visits with hard EM: assign
each user to their most likely cluster (the `taste` column), then recompute the counts. Each cluster
ranks all categories, and a user gets the highest-ranked ones they haven't visited, with no limit on
ranking depth. Every step is linear in the number of visits, and no user, category or visit table is
broadcast.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows, shuffle_join, top_per_group
from footfall.operators.stretches import RangePartitioner, rank_by_count
from footfall.workspace import store

NUM_FACTORS = 64

# Pseudo-count of visits that smooths each cluster's distribution towards overall popularity.
_PRIOR_VISITS = 300

# Fixed-point scale for log-likelihoods. Summing integers makes the result order-independent.
_PRECISION = 1000

_POSITIONS_PER_CHUNK = 10_000

_VISIT_KEYS = ["user_id", "item"]


class Recommender:
    """Fits `tastes` clusters in `steps` iterations to the visits before `cutoff`, and recommends
    `count` categories per user.

    Internally, a category is identified by `item`: its 1-based rank by descending user count.
    """

    def __init__(
        self,
        events: DataFrame,
        cutoff: datetime,
        count: int = 10,
        tastes: int = NUM_FACTORS,
        steps: int = 3,
    ):
        self._count, self._tastes = count, tastes
        valid_events = drop_null_rows(events, "user_id", "event_category")
        time = F.col("event_time")
        self._held_out = valid_events.filter(time >= cutoff)

        training_groups = valid_events.filter(time < cutoff).groupBy(
            "user_id", "event_category"
        )
        visits = store(training_groups.agg(F.count("*").alias("events")))
        user_counts = store(
            visits.groupBy("event_category").agg(F.count("*").alias("users"))
        )
        ranked = rank_by_count(user_counts, "users", "event_category")
        self._items = store(
            ranked.select("event_category", F.col("rank").alias("item"))
        )
        indexed_visits = shuffle_join(visits, self._items, "event_category")
        self._visits = store(indexed_visits.select(*_VISIT_KEYS, "events"))

        top_item = F.min_by("item", F.struct(-F.col("events"), "item"))
        self._users = self._assign(self._visits, top_item % tastes)
        for _ in range(steps):
            self._users = self._reassign()

    def recommend(self) -> DataFrame:
        """Return up to `count` unvisited categories per user, ranked by `rec_rank`."""
        max_rank = F.col("visited") + self._count
        chunk_start = F.col("first")
        chunk_end = F.least(chunk_start + _POSITIONS_PER_CHUNK - 1, max_rank)
        chunk_starts = F.explode(
            F.sequence(F.lit(1), max_rank, F.lit(_POSITIONS_PER_CHUNK))
        )
        positions = (
            self._users.withColumn("first", chunk_starts)
            .repartition("user_id", "first")
            .withColumn("place", F.explode(F.sequence(chunk_start, chunk_end)))
        )
        candidates = shuffle_join(positions, self._rankings(), ["taste", "place"])
        unvisited = shuffle_join(candidates, self._visits, _VISIT_KEYS, "anti")
        top_items = top_per_group(
            unvisited, ["user_id"], ["place"], self._count, "rec_rank"
        )
        recommendations = shuffle_join(top_items, self._items, "item")
        return recommendations.select("user_id", "rec_rank", "event_category")

    def quality(self, recommendations: DataFrame) -> DataFrame:
        """Compute the hit rate of the model and the baseline on the held-out visits.

        Only training users who later visit a training category for the first time are evaluated.
        The baseline recommends the most popular unvisited categories. It hits if the user's most
        popular new category is among the top `count` of those.
        """
        keys = ["user_id", "event_category"]
        held_out = shuffle_join(
            self._held_out.select(*keys).distinct(), recommendations, keys, "left"
        )
        indexed_visits = shuffle_join(held_out, self._items, "event_category")
        eval_users = (
            shuffle_join(indexed_visits, self._visits, _VISIT_KEYS, "anti")
            .groupBy("user_id")
            .agg(
                F.min("item").alias("discovery"), (F.count("rec_rank") > 0).alias("hit")
            )
        )
        user_results = (
            shuffle_join(self._visits, eval_users, "user_id")
            .groupBy(eval_users.columns)
            .agg(F.count_if(F.col("item") < F.col("discovery")).alias("passed_over"))
        )
        baseline_hit = F.col("discovery") - F.col("passed_over") <= self._count
        return user_results.agg(
            F.count("*").alias("users"),
            F.avg(F.col("hit").cast("int")).alias("model_hit_rate"),
            F.avg(baseline_hit.cast("int")).alias("baseline_hit_rate"),
        )

    @staticmethod
    def _assign(visits: DataFrame, cluster_expr: Column) -> DataFrame:
        """Assign each user's `taste` with the aggregate `cluster_expr` and count items `visited`."""
        visited_count = F.count("*").alias("visited")
        return store(
            visits.groupBy("user_id").agg(cluster_expr.alias("taste"), visited_count)
        )

    def _chances(self) -> DataFrame:
        """Compute each item's smoothed probability in every cluster, as the `chances` array."""
        sizes = dict(self._users.groupBy("taste").agg(F.sum("visited")).collect())
        counts = (
            shuffle_join(self._visits, self._users, "user_id")
            .groupBy("item", "taste")
            .count()
        )
        items = counts.groupBy("item").agg(
            F.map_from_entries(F.collect_list(F.struct("taste", "count"))).alias(
                "fans"
            ),
            (_PRIOR_VISITS * F.sum("count") / sum(sizes.values())).alias("prior"),
        )
        probabilities = F.transform(
            F.lit(
                [
                    float(sizes.get(cluster, 0) + _PRIOR_VISITS)
                    for cluster in range(self._tastes)
                ]
            ),
            lambda size, cluster: (
                F.zeroifnull(F.col("fans")[cluster]) + F.col("prior")
            )
            / size,
        )
        return store(items.select("item", probabilities.alias("chances")))

    def _reassign(self) -> DataFrame:
        """Reassign users to their maximum-likelihood cluster, log-weighting repeat visits."""
        scores = ", ".join(
            f"sum(bigint(weight * logs[{cluster}]))" for cluster in range(self._tastes)
        )
        best_cluster = F.expr(
            f"array_position(array({scores}), greatest({scores}, NULL)) - 1"
        )
        weighted = self._visits.withColumn("weight", _PRECISION * F.log1p("events"))
        log_probs = self._chances().select(
            "item", F.transform("chances", F.ln).alias("logs")
        )
        # Shuffle before aggregating: an item's visits are contiguous and compress well, unlike
        # per-user partial sums.
        by_user = shuffle_join(weighted, log_probs, "item").repartition("user_id")
        return self._assign(by_user, best_cluster)

    def _rankings(self) -> DataFrame:
        """Rank the items in each cluster by descending probability, as `place`."""
        probs = self._chances().select(
            "item", F.posexplode("chances").alias("taste", "chance")
        )
        scored = probs.withColumns({"deficit": -F.col("chance"), "place": F.lit(1)})
        partitioner = RangePartitioner(scored, ["taste"], ["deficit", "item"])
        ranked = partitioner.running(partitioner.place(scored), {"place": F.sum})
        return store(ranked.select("taste", "place", "item"))
