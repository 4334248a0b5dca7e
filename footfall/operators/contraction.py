"""Graph contraction: replace low-degree nodes with shortcut edges that preserve shortest distances.

Edges go from `node` to `target` and have a `length`. They are split into partitions of bounded
size, and each task contracts the nodes whose edges all lie in its partition.
"""

from collections import defaultdict
from heapq import heappop, heappush
from itertools import product
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import min_task_rows
from footfall.workspace import ship_package, store, store_with_metrics

# Only contract a node if it requires at most this many shortcut edges.
_MAX_SHORTCUTS = 36

_EDGE_KEYS = ["node", "target"]


def partition_edges(edges: DataFrame, kept: DataFrame) -> DataFrame:
    """Deduplicate edges, adding a `part` and the endpoint degrees used to detect interior nodes.

    Edges are partitioned by their lower-degree endpoint, which spreads a hub's edges across all
    partitions. Each `node` in `kept` has its degree inflated by one, so it is never treated as
    interior to a partition or contracted.
    """
    grouped = edges.filter(F.col("node") != F.col("target")).groupBy(*_EDGE_KEYS)
    edges, metrics = store_with_metrics(
        grouped.agg(F.min("length").alias("length")), size=F.count("*")
    )
    endpoints = kept.select("node").union(edges.select(F.explode(F.array(*_EDGE_KEYS))))
    degrees = store(endpoints.groupBy("node").count())
    for key in _EDGE_KEYS:
        edges = edges.join(degrees.toDF(key, f"{key}_degree"), key)
    # Seed the hash with the edge count so that partitioning changes between passes.
    sort_keys = [
        F.array(f"{key}_degree", F.xxhash64(F.lit(metrics["size"]), key))
        for key in _EDGE_KEYS
    ]
    num_partitions = max(metrics["size"] // min_task_rows(edges.sparkSession), 1)
    return store(
        edges.withColumn("part", F.pmod(F.least(*sort_keys)[1], num_partitions))
    )


def _rows(part: pa.Table, *columns: str) -> zip:
    return zip(*(part[column].to_pylist() for column in columns), strict=True)


def _contract_partition(part: pa.Table) -> pa.Table:
    out_edges = defaultdict(dict)
    in_edges = defaultdict(dict)
    for node, target, length in _rows(part, *_EDGE_KEYS, "length"):
        out_edges[node][target] = in_edges[target][node] = length
    degrees = {
        node: degree
        for key in _EDGE_KEYS
        for node, degree in _rows(part, key, f"{key}_degree")
    }
    interior = [
        node
        for node in degrees
        if len(out_edges[node]) + len(in_edges[node]) == degrees[node]
    ]
    for node in sorted(interior, key=degrees.get):
        if len(in_edges[node]) * len(out_edges[node]) > _MAX_SHORTCUTS:
            continue
        incoming = [
            (source, out_edges[source].pop(node)) for source in in_edges.pop(node)
        ]
        outgoing = [
            (target, in_edges[target].pop(node)) for target in out_edges.pop(node)
        ]
        for (source, in_length), (target, out_length) in product(incoming, outgoing):
            if source != target and in_length + out_length < out_edges[source].get(
                target, inf
            ):
                out_edges[source][target] = in_edges[target][source] = (
                    in_length + out_length
                )
    edges = [
        (node, *edge)
        for node, neighbours in out_edges.items()
        for edge in neighbours.items()
    ]
    edge_type = pa.struct(part.select([*_EDGE_KEYS, "length"]).schema)
    return pa.Table.from_struct_array(pa.array(edges, edge_type))


def contract_graph(partitioned_edges: DataFrame) -> DataFrame:
    """Return the contracted graph's edges, preserving distances between the remaining nodes."""
    ship_package(partitioned_edges.sparkSession)
    schema = partitioned_edges.select(*_EDGE_KEYS, "length").schema
    return store(
        partitioned_edges.groupBy("part").applyInArrow(_contract_partition, schema)
    )


def _expand_partition(part: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra from the nodes with a known `depth`."""
    out_edges, depths = defaultdict(list), {}
    for node, target, length in _rows(part, *_EDGE_KEYS, "length"):
        out_edges[node].append((target, length))
    queue = sorted(
        {start for start in _rows(part, "depth", "node") if start[0] is not None}
    )
    while queue:
        depth, node = heappop(queue)
        if node not in depths:
            depths[node] = depth
            for target, length in out_edges[node]:
                heappush(queue, (depth + length, target))
    return pa.table(
        [list(depths), list(depths.values())], part.select(["node", "depth"]).schema
    )


def expand_distances(partitioned_edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Propagate `depth` from each reached `node` of the contracted graph to the removed nodes."""
    seeded_edges = partitioned_edges.join(distances, "node", "left")
    reached = seeded_edges.groupBy("part").applyInArrow(
        _expand_partition, distances.schema
    )
    return store(
        distances.union(reached).groupBy("node").agg(F.min("depth").alias("depth"))
    )
