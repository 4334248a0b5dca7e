"""Expected visits in a Markov chain, computed by block Gauss-Jordan elimination on a tiled matrix.

The matrix starts with one-step transition probabilities. Each pass allows one more block of
intermediate states, so the final matrix sums over walks of every length. The tiles stay
distributed, and each task holds only a few.
"""

from collections.abc import Callable
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.stretches import rank_by_count
from footfall.workspace import ship_package, store, store_with_metrics

# States per block, giving 2 MB tiles.
BLOCK_STATES = 512

_TILES_PER_TASK = 16

_TILE_KEYS = ["source_block", "target_block"]


def _apply_tile_udf(
    tile_size: int, func: Callable[..., np.ndarray], *tiles: str
) -> Column:
    """Apply `func` to binary-encoded tile columns and return the result as a binary column."""

    def apply_batch(batch: pa.Array) -> pa.Array:
        columns = [
            [
                np.frombuffer(tile.as_buffer()).reshape(tile_size, tile_size)
                for tile in column
            ]
            for column in batch.flatten()
        ]
        return pa.array([tile.tobytes() for tile in map(func, *columns)], pa.binary())

    return F.arrow_udf(apply_batch, "binary")(F.struct(*tiles))


def _get_cell_indices(edges: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        edges.values.field(f"{key}_place").to_numpy() for key in ("source", "target")
    )


def _build_tiles(indexed: DataFrame, num_blocks: int, tile_size: int) -> DataFrame:
    """Build a dense `tile` of transition probabilities for every position in the block grid."""

    def to_dense(lists: pa.Array) -> pa.Array:
        tiles = np.zeros((len(lists), tile_size, tile_size))
        for tile, edges in zip(tiles, lists, strict=True):
            if edges.is_valid:
                tile[_get_cell_indices(edges)] = edges.values.field("chance")
        return pa.array([tile.tobytes() for tile in tiles], pa.binary())

    entries = F.collect_list(F.struct("source_place", "target_place", "chance")).alias(
        "links"
    )
    grid = indexed.sparkSession.range(num_blocks**2).selectExpr(
        f"id div {num_blocks}", f"id % {num_blocks}"
    )
    sparse = grid.toDF(*_TILE_KEYS).join(
        indexed.groupBy(*_TILE_KEYS).agg(entries), _TILE_KEYS, "left"
    )
    # Dense tiles are much larger than their edge lists, so repartition by tile count.
    balanced = sparse.repartition(ceil(num_blocks**2 / _TILES_PER_TASK))
    return store(
        balanced.select(
            *_TILE_KEYS, F.arrow_udf(to_dense, "binary")("links").alias("tile")
        )
    )


def _eliminate_block(tiles: DataFrame, block: int, tile_size: int) -> DataFrame:
    """Pivot on `block`, adding walks that enter it, revisit it any number of times, and leave."""

    def solve_pivot(pivot_tile: np.ndarray, outgoing: np.ndarray) -> np.ndarray:
        return np.linalg.solve(np.eye(tile_size) - pivot_tile, outgoing)

    def update_tile(
        tile: np.ndarray, incoming: np.ndarray, outgoing: np.ndarray
    ) -> np.ndarray:
        return tile + incoming @ outgoing

    in_pivot_col = F.col("target_block") == block
    in_pivot_row = F.col("source_block") == block
    pivot = tiles.filter(in_pivot_col & in_pivot_row).select(
        "source_block", F.col("tile").alias("within")
    )
    solved_tile = _apply_tile_udf(tile_size, solve_pivot, "within", "tile").alias(
        "leaving"
    )
    outgoing = tiles.join(F.broadcast(pivot), "source_block").select(
        "target_block", solved_tile
    )
    incoming = tiles.filter(in_pivot_col).select(
        "source_block", F.col("tile").alias("entering")
    )
    joined = tiles.join(incoming, "source_block").join(outgoing, "target_block")
    updated_tile = _apply_tile_udf(
        tile_size, update_tile, "tile", "entering", "leaving"
    )
    return store(joined.select(*_TILE_KEYS, updated_tile.alias("tile")))


def _gather_reverse_cells(tiles: pa.Array, lists: pa.Array) -> pa.Array:
    """Look up the (target, source) matrix entry for each edge in `lists`."""
    values = []
    for tile, edges in zip(tiles, lists, strict=True):
        flat_tile = np.frombuffer(tile.as_buffer())
        values.append(
            flat_tile.reshape(isqrt(len(flat_tile)), -1).T[_get_cell_indices(edges)]
        )
    return pa.array(values, pa.list_(pa.float64()))


def compute_reverse_visits(
    edges: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """For each edge, compute the expected `visits` to `source` by a random walk from `target`.

    `chance` is the edge's transition probability. Every walk must eventually terminate. The cost is
    cubic in the number of states.
    """
    ship_package(edges.sparkSession)
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("state"))
    states, metrics = store_with_metrics(
        endpoints.groupBy("state").count(), size=F.count("*")
    )
    num_states = max(metrics["size"], 1)
    num_blocks = ceil(num_states / block_states)
    tile_size = ceil(num_states / num_blocks)
    ranked_states = rank_by_count(states, "count", "state")
    index_exprs = (
        f"(rank - 1) div {tile_size} AS block",
        f"(rank - 1) % {tile_size} AS place",
    )
    state_index = store(ranked_states.selectExpr("state", *index_exprs))
    for key in ("source", "target"):
        edges = edges.join(state_index.toDF(key, f"{key}_block", f"{key}_place"), key)

    tiles = _build_tiles(edges, num_blocks, tile_size)
    for block in range(num_blocks):
        tiles = _eliminate_block(tiles, block, tile_size)

    entries = F.collect_list(
        F.struct("source", "target", "source_place", "target_place")
    )
    edges_by_tile = edges.groupBy(*_TILE_KEYS).agg(entries.alias("links"))
    reverse_tiles = edges_by_tile.join(
        tiles.toDF(*reversed(_TILE_KEYS), "tile"), _TILE_KEYS
    )
    gather_udf = F.arrow_udf(_gather_reverse_cells, "array<double>")
    gathered = reverse_tiles.select("links", gather_udf("tile", "links").alias("walks"))
    exploded = gathered.select(F.inline(F.arrays_zip("links", "walks"))).select(
        "links.*", "walks"
    )
    initial_visit = (F.col("source") == F.col("target")).cast("double")
    return store(
        exploded.select(
            "source", "target", (F.col("walks") + initial_visit).alias("visits")
        )
    )
