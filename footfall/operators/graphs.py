"""Iterative graph algorithms on a table of edges from `node` to `target`.

State is checkpointed to shared storage every few steps to limit recomputation after executor loss.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators import contraction
from footfall.session import (
    SHUFFLE_PARTITIONS,
    max_rows_per_task,
    clone_session,
    task_count,
)
from footfall.workspace import (
    cached,
    read_in_session,
    ship_package,
    store,
    store_with_metrics,
)

_STEPS_PER_CHECKPOINT = 7

# All steps have the same plan and are already balanced, so skip per-step replanning and compilation.
_STABLE_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Maximum Arrow batches of edges that a task labels at once, which bounds its memory.
_MAX_BUFFERED_BATCHES = 100


@contextmanager
def _message_passing(
    links: DataFrame, merge: Column
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Partition and cache the edges once, and yield a function that propagates stored node values.

    In each step, every node sends its `value` along its edges, and `merge` aggregates the messages
    into each target's new value. Only values are shuffled. Hubs with too many edges for one task
    are sharded across all tasks; there are at most four times as many hubs as tasks.
    """
    spark = links.sparkSession
    links, metrics = store_with_metrics(links, size=F.count("*"))
    num_tasks, hubs = task_count(spark, metrics["size"]), []
    if num_tasks > 1:
        degrees = links.groupBy("node").count()
        exceeds_task_limit = F.col("count") > max_rows_per_task(spark, metrics["size"])
        hubs = [row.node for row in degrees.where(exceeds_task_limit).collect()]
    is_hub = F.col("node").isin(hubs)
    join_keys = ["node", "shard"] if hubs else ["node"]
    shard = (
        F.when(is_hub, F.pmod(F.xxhash64("target"), num_tasks)).otherwise(0).cast("int")
    )
    shards = F.sequence(F.lit(0), F.when(is_hub, num_tasks - 1).otherwise(0))
    cloned_session = clone_session(
        spark, _STABLE_PLAN_CONF | {SHUFFLE_PARTITIONS: str(num_tasks)}
    )

    def propagate(stored_values: DataFrame, steps: int) -> DataFrame:
        values = read_in_session(stored_values, cloned_session)
        for _ in range(steps):
            messages = values.withColumn("shard", F.explode(shards)) if hubs else values
            received = cached_edges.join(
                messages.hint("shuffle_hash"), join_keys
            ).groupBy("target")
            values = received.agg(merge).toDF("node", "value")
        return read_in_session(store(values), spark)

    sharded_edges = read_in_session(links, cloned_session).withColumn("shard", shard)
    with cached(sharded_edges.repartition(num_tasks, *join_keys)) as cached_edges:
        yield propagate


def walk(links: DataFrame, start: str, steps: int) -> DataFrame:
    """Propagate a value of 1 from `start` for `steps` steps and return the `value` per `node`.

    Each edge sends its source node's value multiplied by its `weight`.
    """
    initial = links.sparkSession.range(1, numPartitions=1).select(
        F.lit(start), F.lit(1.0)
    )
    values = store(initial.toDF("node", "value"))
    with _message_passing(links, F.sum(F.col("value") * F.col("weight"))) as propagate:
        for completed_steps in range(0, steps, _STEPS_PER_CHECKPOINT):
            values = propagate(
                values, min(_STEPS_PER_CHECKPOINT, steps - completed_steps)
            )
    return values


def _expand_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return each node's minimum `depth` after a few steps; `fresh` flags last-step updates."""
    # Pack the depth and step count into one value, with the step count as the lowest digit.
    base = _STEPS_PER_CHECKPOINT + 1
    # Add zero-length self-loops so that nodes retain their current values.
    nodes = links.select("target").union(frontier.select("node")).distinct()
    encoded_edges = links.withColumn("length", base * F.col("length") + 1)
    encoded_edges = encoded_edges.union(nodes.select("target", "target", F.lit(0)))
    values = store(frontier.select("node", (base * F.col("depth")).alias("value")))
    with _message_passing(
        encoded_edges, F.min(F.col("value") + F.col("length"))
    ) as propagate:
        reached = propagate(values, _STEPS_PER_CHECKPOINT)
    is_fresh = F.col("value") % base == _STEPS_PER_CHECKPOINT
    return reached.select(
        "node", F.expr(f"value div {base} AS depth"), is_fresh.alias("fresh")
    )


def compute_shortest_distances(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the minimum hop count (`depth`) from any `node` in `roots` to each reachable node.

    Each pass runs a few search steps, drops the settled nodes, and contracts the remaining
    low-degree nodes. Long chains therefore shrink by a constant factor per pass instead of costing
    one shuffle per level. Depths of contracted nodes are recovered last, in reverse pass order.
    """
    depth, passes = F.col("depth"), []
    frontier = roots.select("node", F.lit(0).cast("long").alias("depth"))
    links = links.select("node", "target", F.lit(1).cast("long").alias("length"))
    while True:
        reached = _expand_frontier(links, frontier)
        cutoff = reached.agg(F.min(F.when(F.col("fresh"), depth))).first()[0]
        distances = reached.drop("fresh")
        if cutoff is None:
            break
        settled = distances.where(depth < cutoff)
        frontier = distances.where(depth >= cutoff)
        remaining_edges = links.join(settled, "node", "anti")
        remaining_edges = remaining_edges.join(
            settled.toDF("target", "depth"), "target", "anti"
        )
        partitioned_edges = contraction.partition_edges(remaining_edges, kept=frontier)
        passes.append((partitioned_edges, settled))
        links = contraction.contract_graph(partitioned_edges)
    for partitioned_edges, settled in reversed(passes):
        distances = contraction.expand_distances(partitioned_edges, distances).union(
            settled
        )
    return distances.withColumn("depth", depth.cast("int"))


def find_component_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node index in each node's component, for edges `edges[0]` to `edges[1]`.

    Hooks each edge's higher endpoint to the lower and applies path compression until convergence.
    """
    parents = np.arange(node_count)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    return parents


def _label_local_components(links: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with the node of lowest hash (`draw`) in its task-local component."""

    def label_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            edges = pd.concat(chunk)
            nodes = np.concatenate([edges["node"], edges["target"]])
            hashes = np.concatenate([edges["node_draw"], edges["target_draw"]])
            _, first_indices, codes = np.unique(
                nodes, return_index=True, return_inverse=True
            )
            # Index nodes in hash order, so that a component's lowest index identifies its label.
            hash_order = np.argsort(hashes[first_indices])
            nodes = nodes[first_indices[hash_order]]
            hashes = hashes[first_indices[hash_order]]
            roots = find_component_roots(
                np.argsort(hash_order)[codes].reshape(2, -1), len(nodes)
            )
            yield pd.DataFrame(
                {"node": nodes, "draw": hashes[roots], "label": nodes[roots]}
            )

    hash_cols = {
        f"{key}_draw": F.xxhash64(F.lit(seed), key) for key in ("node", "target")
    }
    dtype = links.schema["node"].dataType.simpleString()
    ship_package(links.sparkSession)
    return links.withColumns(hash_cols).mapInPandas(
        label_nodes, f"node {dtype}, draw long, label {dtype}"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Assign a connected component `label` to every `node` that is an endpoint of an edge.

    Each pass merges every node into the lowest-hash node that any task can connect it to. That hash
    is no greater than any of its neighbours', so even a long chain shrinks by a constant factor
    per pass.
    """
    spark, passes = links.sparkSession, []
    links, metrics = store_with_metrics(
        links.select("node", "target"), size=F.count("*")
    )
    while metrics["size"] or not passes:
        candidates = _label_local_components(
            links.coalesce(task_count(spark, metrics["size"])), len(passes)
        )
        labels = store(
            candidates.groupBy("node").agg(F.min_by("label", "draw").alias("label"))
        )
        passes.append(labels)
        merged = links.join(labels, "node").join(
            labels.toDF("target", "other"), "target"
        )
        merged = merged.where(F.col("label") != F.col("other")).select(
            F.least("label", "other").alias("node"),
            F.greatest("label", "other").alias("target"),
        )
        links, metrics = store_with_metrics(merged.distinct(), size=F.count("*"))

    def compose_labels(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
        joined = earlier_labels.join(
            later_labels.toDF("label", "final"), "label", "left"
        )
        return store(joined.select("node", F.coalesce("final", "label").alias("label")))

    return reduce(compose_labels, reversed(passes))
