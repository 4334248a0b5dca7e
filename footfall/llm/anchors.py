"""Link 64-bit fingerprints within a Hamming distance using anchor points (Afrati et al., 2014).

Anchors are the codewords of a Hamming code, a perfect covering code of radius 1: every bit string
is assigned to the unique anchor within one bit of it. By probing all anchors within the radius plus
a threshold, a string finds every string within that threshold at that string's assigned anchor.

Over all 64 bits, a threshold of 3 would need about ten thousand probes. Fingerprints are therefore
split into enough blocks that a matching pair differs by at most one bit in some block, and each
block is searched with a threshold of 1. For a distance of 3, this takes 32 probes over 2^27 anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import sizes_to_offsets, offsets_to_group_ids
from footfall.operators.graphs import find_component_roots
from footfall.workspace import ship_package, store_for_join

# Block values shared by fewer fingerprints can't cause skew, since few values map to each anchor.
_MIN_ANCHOR_MEMBERS = 3


def _explode_blocks(
    fingerprints: DataFrame, num_blocks: int, block_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per `block`, with that block's bits in `value`."""
    values = [
        F.shiftrightunsigned("fingerprint", block * block_bits).bitwiseAND(
            (1 << block_bits) - 1
        )
        for block in range(num_blocks)
    ]
    return fingerprints.select(
        "fingerprint", F.posexplode(F.array(values)).alias("block", "value")
    )


def _bit_mask(position: Column) -> Column:
    """Return the mask for a 1-based bit position, or 0 for position 0."""
    return F.shiftrightunsigned(
        F.call_function("shiftleft", F.lit(1).cast("long"), position), 1
    )


def _visits(blocks: DataFrame, num_blocks: int, block_bits: int) -> DataFrame:
    """Emit a probe row for every `anchor` within two bits of each value, plus one build row.

    The build row goes to the nearest anchor and is flagged `is_resident`. The syndrome is the XOR
    of the set bit positions and is 0 for anchors, so anchors are found by flipping two positions
    whose XOR equals the syndrome. Position 0 gives the nearest anchor.
    """
    syndrome = F.lit(0)
    for parity_bit in range(block_bits.bit_length()):
        mask = sum(
            1 << pos - 1 for pos in range(1, block_bits + 1) if pos >> parity_bit & 1
        )
        syndrome += F.shiftleft(
            F.bit_count(F.col("value").bitwiseAND(mask)) % 2, parity_bit
        )
    candidates = blocks.withColumn("syndrome", syndrome)
    candidates = candidates.withColumn(
        "step", F.explode(F.sequence(F.lit(-1), F.lit(block_bits)))
    )
    first_pos = F.greatest("step", F.lit(0))
    second_pos = first_pos.bitwiseXOR(F.col("syndrome"))
    anchor = (
        F.col("value")
        .bitwiseXOR(_bit_mask(first_pos))
        .bitwiseXOR(_bit_mask(second_pos))
    )
    return candidates.filter((first_pos == 0) | (first_pos < second_pos)).withColumns(
        {
            "anchor": anchor * num_blocks + F.col("block"),
            "is_resident": F.col("step") < 0,
        }
    )


def _find_skewed_anchors(
    blocks: DataFrame, num_blocks: int, block_bits: int, tile_size: int
) -> DataFrame:
    """Return each skewed anchor's tile grid size: build-side `rows` by probe-side `columns`."""
    frequent = (
        blocks.groupBy("block", "value")
        .count()
        .filter(F.col("count") >= _MIN_ANCHOR_MEMBERS)
    )

    def count_splits(side_filter: Column) -> Column:
        row_count = F.sum(F.when(side_filter, F.col("count")))
        return F.greatest(F.ceil(row_count / tile_size), F.lit(1))

    is_build = F.col("is_resident")
    grids = _visits(frequent, num_blocks, block_bits).groupBy("anchor")
    grids = grids.agg(
        count_splits(is_build).alias("rows"), count_splits(~is_build).alias("columns")
    )
    return store_for_join(grids.filter(F.col("columns") > 1))


def _assign_tiles(candidates: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Replicate build records to each `tile` in their grid row, and probes to each in their column."""
    rows = F.coalesce("rows", F.lit(1))
    columns = F.coalesce("columns", F.lit(1))
    is_build = F.col("is_resident")
    salt = F.xxhash64("fingerprint")
    replica_id = F.col("other")
    replica_ids = F.sequence(F.lit(0), F.when(is_build, columns).otherwise(rows) - 1)
    row = F.when(is_build, F.pmod(salt, rows)).otherwise(replica_id)
    column = F.when(is_build, replica_id).otherwise(F.pmod(salt, columns))
    replicated = candidates.join(skewed_anchors, "anchor", "left").withColumn(
        "other", F.explode(replica_ids)
    )
    tile = (row * columns + column).alias("tile")
    return replicated.select("anchor", tile, "is_resident", "fingerprint")


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    changes = np.diff(batch["anchor"].to_numpy()) | np.diff(batch["tile"].to_numpy())
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(batch)]])


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no tile spans a batch boundary."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_tile_start = _tile_bounds(combined)[-2]
        carryover = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from carryover


def _link_within_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare build and probe rows within each tile and return a spanning forest of the matches."""
    bounds = _tile_bounds(batch)
    fingerprints = batch["fingerprint"].to_numpy()
    is_build = batch["is_resident"].to_numpy(zero_copy_only=False)
    build_idx = np.flatnonzero(is_build)
    tile_ids = offsets_to_group_ids(bounds)[build_idx]
    probe_idx = bounds[tile_ids]
    probe_ends = probe_idx + np.diff(sizes_to_offsets(~is_build)[bounds])[tile_ids]
    edges = [np.zeros((2, 0), np.int64)]
    while (active := probe_idx < probe_ends).any():
        build_idx = build_idx[active]
        probe_idx = probe_idx[active]
        probe_ends = probe_ends[active]
        endpoints = fingerprints[np.stack([build_idx, probe_idx])]
        distances = np.bitwise_count((endpoints[0] ^ endpoints[1]).view(np.uint64))
        edges.append(endpoints[:, (distances > 0) & (distances <= max_distance)])
        probe_idx = probe_idx + 1
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "target": roots[nodes != roots]}
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return (`node`, `target`) edges between distinct `fingerprint` values. The edges give the
    same connected components as all pairs within `max_distance` bits, without listing every pair.

    An anchor with far more than `tile_size` probe rows is split into tiles across tasks. The table
    of skewed anchors is broadcast only if its measured size is small enough.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("max_distance must be between 0 and 15")
    num_blocks = max_distance // 2 + 1
    block_bits = (1 << (64 // num_blocks + 1).bit_length() - 1) - 1
    blocks = _explode_blocks(fingerprints, num_blocks, block_bits)
    skewed_anchors = _find_skewed_anchors(blocks, num_blocks, block_bits, tile_size)
    tiles = _assign_tiles(
        _visits(blocks, num_blocks, block_bits), skewed_anchors
    ).repartition("anchor", "tile")

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_within_tiles(batch, max_distance)
            for batch in _align_batches_to_tiles(batches)
        )

    ship_package(fingerprints.sparkSession)
    sorted_tiles = tiles.sortWithinPartitions("anchor", "tile", "is_resident")
    return sorted_tiles.mapInArrow(link_partition, "node long, target long")
