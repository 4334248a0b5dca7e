"""Top-k set similarity search among the visitors of a popular item, without shuffling user pairs.

The number of pairs is quadratic in an item's visitor count. To avoid shuffling them, each visit
includes the suffix of its user's set, from that item to the most frequent one. Each task compares
the visits in a tile and keeps only the top matches per user.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import shuffle_join
from footfall.session import shuffle_partitions
from footfall.workspace import ship_package, store_with_metrics

# Prevents floating-point error from increasing the required overlap.
EPSILON = 1e-6

_TILES_PER_TASK = 4
# Approximate limit on the visits in each of a tile's two slices, which bounds task memory.
_MAX_SLICE_SIZE = 100_000
# Batch dimensions for vectorized set comparisons.
_ROWS, _COLUMNS = 64, 1_024
_MAX_BUFFERED_MATCHES = 100_000


class _Visits(NamedTuple):
    """Visit `i` has a suffix of length `rests[i]` at `items[starts[i]]`, and its 128-bit bitmap."""

    users: np.ndarray
    sizes: np.ndarray
    rests: np.ndarray
    served: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    bitmaps: np.ndarray


def _read_tile_visits(tile: pa.Table) -> _Visits:
    """Load a tile, encoding items by descending frequency so the most frequent get distinct bits."""
    columns = [tile[name].to_numpy() for name in ("user_id", "size", "rest", "served")]
    codes = (
        tile["items"].combine_chunks().flatten().dictionary_encode().indices.to_numpy()
    )
    items = np.argsort(np.argsort(-np.bincount(codes))).astype(np.int32)[codes]
    offsets = columns[2].cumsum() - columns[2]
    bits = np.uint64(1) << (items & 63).astype(np.uint8)
    words = [
        np.bitwise_or.reduceat(bits * (items & 64 == base_bit), offsets)
        for base_bit in (0, 64)
    ]
    return _Visits(*columns, offsets, items, np.array(words))


def _gather_items(
    visits: _Visits, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated items of the selected visits and each visit's start offset."""
    lengths = visits.rests[indices]
    offsets = lengths.cumsum() - lengths
    positions = np.repeat(visits.starts[indices] - offsets, lengths) + np.arange(
        lengths.sum()
    )
    return visits.items[positions], offsets


def _iter_matches(
    visits: _Visits, larger: np.ndarray, smaller: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of visit pairs and similarities. Both index arrays must ascend by set size."""
    users, sizes, suffix_sizes, served = visits[:4]
    overlap_ratio = threshold / (1 + threshold)
    smaller = smaller[
        suffix_sizes[smaller] >= 2 * overlap_ratio * sizes[smaller] - EPSILON
    ]
    # The Hamming distance between a matching pair's suffixes cannot exceed their combined slack.
    slack = suffix_sizes - 2 * overlap_ratio * sizes + EPSILON
    sorted_sizes = sizes[smaller]
    item_mask = np.zeros((_ROWS, visits.items.max() + 1), bool)
    for row_start in range(0, len(larger), _ROWS):
        rows = larger[row_start : row_start + _ROWS]
        max_size = np.minimum(
            sizes[rows], suffix_sizes[rows] / overlap_ratio - sizes[rows]
        ).max()
        lo, hi = sorted_sizes.searchsorted(
            [int(threshold * sizes[rows[0]]), int(max_size + 1 + EPSILON)]
        )
        cells = (
            np.repeat(np.arange(len(rows)), suffix_sizes[rows]),
            _gather_items(visits, rows)[0],
        )
        item_mask[cells] = True
        for column_start in range(lo, hi, _COLUMNS):
            columns = smaller[column_start : min(column_start + _COLUMNS, hi)]
            hamming = sum(
                np.bitwise_count(w[rows, None] ^ w[columns]) for w in visits.bitmaps
            )
            candidates = np.flatnonzero(hamming <= slack[rows, None] + slack[columns])
            row, column = np.divmod(candidates, len(columns))
            left, right = rows[row], columns[column]
            size_diff = sizes[left] - sizes[right]
            is_ordered = (size_diff > 0) | (size_diff == 0) & (
                users[left] < users[right]
            )
            is_eligible = is_ordered & ~(served[left] & served[right])
            row, left, right = row[is_eligible], left[is_eligible], right[is_eligible]
            items, offsets = _gather_items(visits, right)
            is_shared = item_mask.take(
                np.repeat(row * item_mask.shape[1], suffix_sizes[right]) + items
            )
            overlap = np.add.reduceat(is_shared, offsets, dtype=np.int32)
            jaccard = overlap / (sizes[left] + sizes[right] - overlap)
            yield tuple(array[jaccard >= threshold] for array in (left, right, jaccard))
        item_mask[cells] = False


def _find_top_matches_in_tile(tile: pa.Table, threshold: float, top_k: int) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("rest", "ascending")])
    visits = _read_tile_visits(tile)
    slice_ids = tile["slice"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    buffer, min_scores = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], np.zeros(
        len(tile)
    )

    def select_top_k() -> tuple[np.ndarray, ...]:
        """Return each visit's top k matches so far and set its cutoff to the k-th best score."""
        left, right, jaccard = map(np.concatenate, zip(*buffer, strict=True))
        order = np.lexsort((visits.users[right], -jaccard, left))
        ranks = np.arange(1, len(order) + 1) - left[order].searchsorted(left[order])
        top_indices = order[ranks <= top_k]
        kth_indices = order[ranks == top_k]
        min_scores[left[kth_indices]] = jaccard[kth_indices]
        return left[top_indices], right[top_indices], jaccard[top_indices]

    num_added = 0
    for slice_pair in {(low, high), (high, low)}:
        larger, smaller = (
            np.flatnonzero(slice_ids == slice_id) for slice_id in slice_pair
        )
        for *pair, jaccard in _iter_matches(visits, larger, smaller, threshold):
            for left, right in (pair, pair[::-1]):
                accepted = np.flatnonzero(jaccard >= min_scores[left])
                buffer.append((left[accepted], right[accepted], jaccard[accepted]))
                num_added += len(accepted)
            if num_added > _MAX_BUFFERED_MATCHES + top_k * len(tile):
                buffer, num_added = [select_top_k()], 0
    *pair, jaccard = select_top_k()
    users = map(tile["user_id"].take, pair)
    return pa.table([*users, jaccard], ["user_id", "similar_user_id", "jaccard"])


def find_top_matches_by_item(
    visits: DataFrame,
    user_items: DataFrame,
    threshold: float,
    top_k: int,
    tile_size: int,
) -> DataFrame:
    """Find each user's `top_k` matches per item and tile, skipping pairs where both are `served`.

    `user_items` holds each user's `items` by descending frequency, and a visit uses the first
    `rest` of them. `jaccard` is therefore exact at a pair's rarest shared item and underestimated
    at more frequent ones. Tiles grow beyond `tile_size` with visitor counts to limit replication.
    """
    spark = visits.sparkSession
    pair_count = F.sum(F.pow("count", 2))
    ship_package(spark)
    num_tasks = shuffle_partitions(spark)
    item_counts, totals = store_with_metrics(
        visits.groupBy("item").count(), pairs=pair_count
    )
    balanced_size = isqrt(int(totals["pairs"]) // (_TILES_PER_TASK * num_tasks))
    num_slices = F.ceil(
        F.col("count") / max(tile_size, min(balanced_size, _MAX_SLICE_SIZE))
    )
    tile_keys = {
        "low": F.least("slice", "partner"),
        "high": F.greatest("slice", "partner"),
    }
    enriched_visits = shuffle_join(
        shuffle_join(visits, item_counts, "item"), user_items, "user_id"
    )
    user_id_type = visits.schema["user_id"].dataType.simpleString()
    schema = f"user_id {user_id_type}, similar_user_id {user_id_type}, jaccard double"
    return (
        enriched_visits.withColumn(
            "items", F.slice("items", 1, F.col("rest").cast("int"))
        )
        .withColumn("slice", F.pmod(F.xxhash64("user_id"), num_slices))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumns(tile_keys)
        .select(
            "item", *tile_keys, "slice", "user_id", "size", "rest", "served", "items"
        )
        .repartition(_TILES_PER_TASK * num_tasks, "item", *tile_keys)
        .groupBy("item", *tile_keys)
        .applyInArrow(
            lambda tile: _find_top_matches_in_tile(tile, threshold, top_k), schema
        )
    )
