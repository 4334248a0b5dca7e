"""Category navigation graph analysis: PageRank, click depth and clustering."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows
from footfall.operators import graphs
from footfall.operators.timeline import SESSION_GAP, get_user_steps
from footfall.workspace import store, store_with_metrics

# Category nodes are prefixed so that their names cannot collide with the teleport node, `_POOL`.
_CATEGORY, _POOL = ">", "pool"


class NavigationGraph:
    """Directed graph of transitions between categories, materialized as two tables.

    `moves` holds the edges: in-session transition counts from a `node` to a different `target`.
    `categories` holds every visited `node`, with its outgoing transition count in `leaving`.
    """

    def __init__(self, events: DataFrame, gap: timedelta = SESSION_GAP):
        previous = F.col("previous")
        category = F.col("event_category")
        transitions = store(
            get_user_steps(events, "event_category", gap)
            .groupBy(
                F.when(previous != category, previous).alias("node"),
                category.alias("target"),
            )
            .agg(F.count("*").alias("moves"))
        )
        self.moves = drop_null_rows(transitions, "node")
        endpoints = self.moves.select("node", "moves").union(
            transitions.select("target", F.lit(0))
        )
        categories = endpoints.groupBy("node").agg(F.sum("moves").alias("leaving"))
        self.categories, metrics = store_with_metrics(categories, size=F.count("*"))
        self.size = metrics["size"]


def compute_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each category's weighted PageRank `score` using a fixed number of iterations.

    Teleport and dangling-node mass is redistributed uniformly, which normally needs a global sum in
    every iteration. Instead, a virtual teleport node holds that mass and distributes it to all
    categories. Each edge also sends it the share that the edge's target won't pass along edges.
    """
    graph = NavigationGraph(events)
    node, target = (
        F.concat(F.lit(_CATEGORY), endpoint).alias(endpoint)
        for endpoint in ("node", "target")
    )
    damped_edges = graph.moves.join(graph.categories, "node").select(
        node, "target", (damping * F.col("moves") / F.col("leaving")).alias("weight")
    )
    teleport_edges = graph.categories.select(
        F.lit(_POOL), "node", F.lit(1 / max(graph.size, 1))
    )
    teleport_prob = F.when(F.col("leaving") > 0, 1 - damping).otherwise(1.0)
    teleport_shares = graph.categories.select(
        F.col("node").alias("target"), teleport_prob.alias("unlinked")
    )
    stacked_edges = F.stack(
        F.lit(2), target, "weight", F.lit(_POOL), F.col("weight") * F.col("unlinked")
    )
    edges = (
        damped_edges.union(teleport_edges)
        .join(teleport_shares, "target")
        .select("node", stacked_edges.alias("target", "weight"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    # The extra first step produces the uniform initial distribution.
    scores = graphs.walk(edges, _POOL, iterations + 1).filter(F.col("node") != _POOL)
    category = F.substr("node", F.lit(len(_CATEGORY) + 1))
    return scores.select(
        category.alias("event_category"), F.col("value").alias("score")
    )


def compute_click_depth(events: DataFrame) -> DataFrame:
    """Return each category's user count and its `depth` from the category with the most users.

    `depth` is null for unreachable categories.
    """
    user_counts = store(
        drop_null_rows(events, "user_id", "event_time", "event_category")
        .groupBy(F.col("event_category").alias("node"))
        .agg(F.count_distinct("user_id").alias("users"))
    )
    root = user_counts.orderBy(F.desc("users"), "node").limit(1)
    depths = graphs.compute_shortest_distances(NavigationGraph(events).moves, root)
    return user_counts.join(depths, "node", "left").withColumnRenamed(
        "node", "event_category"
    )


def cluster_categories(
    events: DataFrame, min_transitions: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Cluster categories into connected components, each named after the member that sorts first.

    An edge is used only if its count is at least `min_transitions` and it accounts for at least
    `min_share` of its source's outgoing transitions.
    """
    graph = NavigationGraph(events)
    frequent_edges = graph.moves.filter(F.col("moves") >= min_transitions).join(
        graph.categories, "node"
    )
    labels = graphs.find_connected_components(
        frequent_edges.filter(F.try_divide("moves", "leaving") >= min_share)
    )
    clusters = labels.groupBy("label").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return graph.categories.join(
        labels.join(store(clusters), "label"), "node", "left"
    ).select(
        F.col("node").alias("event_category"),
        F.coalesce("name", "node").alias("cluster_name"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
