"""A hierarchical softmax (Morin and Bengio, 2005) with one leaf per vocabulary word.

Word ids are assigned by unit, with head words first, and then by descending count. Each node splits
a range of ids into halves of roughly equal mass. A word's path can therefore be derived from its id
and the histogram of word counts, so no task has to hold the words themselves.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import Columns, apply_text_kernel
from footfall.llm.vocabulary import VocabularyHead, Vocabulary, tokens_to_words
from footfall.llm.words import GOLDEN_RATIO_64, Words, sizes_to_offsets
from footfall.workspace import store

# `monotonically_increasing_id` puts the row offset in this many low bits, below the partition id.
_POSITION_BITS = 33


class BranchDecisions(NamedTuple):
    """One branch decision for each of `tokens`: its node's odd hash multiplier, the prior log odds
    of the upper branch, and whether that branch was taken.
    """

    tokens: np.ndarray
    multipliers: np.ndarray
    priors: np.ndarray
    is_upper: np.ndarray

    def cells(self, features: np.ndarray, bits: int) -> np.ndarray:
        """Hash one template's `features` to a weight index for each token at its node."""
        hashes = pick(features, self.tokens)
        hashes *= self.multipliers
        hashes >>= 32 - bits
        return hashes.astype(np.intp)


class Nodes(NamedTuple):
    """Internal nodes that split word id ranges at `splits`. Each unit has one entry in `roots`, and
    each node has two in `children`; -1 marks a leaf.
    """

    roots: np.ndarray
    children: np.ndarray
    splits: np.ndarray
    multipliers: np.ndarray
    priors: np.ndarray

    def walk(
        self, tokens: np.ndarray, units: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[BranchDecisions]:
        """Yield the decisions for `tokens` level by level, from the unit's root to the word's leaf."""
        tokens = tokens.compress(pick(self.roots, pick(units, tokens)) >= 0)
        nodes, word_ids = pick(self.roots, pick(units, tokens)), pick(word_ids, tokens)
        while len(tokens):
            is_upper = word_ids >= pick(self.splits, nodes)
            yield BranchDecisions(
                tokens,
                pick(self.multipliers, nodes),
                pick(self.priors, nodes),
                is_upper,
            )
            nodes = pick(self.children, 2 * nodes + is_upper)
            active = np.flatnonzero(nodes >= 0)
            tokens, word_ids, nodes = (
                pick(array, active) for array in (tokens, word_ids, nodes)
            )


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the rows at the indices `places`, which must be in range, without a bounds check."""
    return values.take(places, axis=0, mode="wrap")


def _hash_multipliers(splits: np.ndarray) -> np.ndarray:
    return (splits.astype(np.uint64) * GOLDEN_RATIO_64 >> 32).astype(np.uint32) | 1


def _bisect_ranges(bounds: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Split ranges with lower and upper `bounds` at `splits`, returning the halves' bounds in order."""
    halves = np.empty((2, 2 * len(splits)), bounds.dtype)
    halves[0, ::2], halves[1, 1::2] = bounds
    halves[0, 1::2] = halves[1, ::2] = splits
    return halves


@dataclass(frozen=True)
class WordTree:
    """An implicit binary tree over the word ids of each unit.

    A unit covers the ids from `firsts` up to `ends` (exclusive), and its rare words start at
    `borders`. The last id of a shared unit is reserved for out-of-vocabulary words. `masses` holds
    the cumulative mass below each of the `knots`; words between adjacent knots have equal counts.
    """

    firsts: np.ndarray
    borders: np.ndarray
    ends: np.ndarray
    knots: np.ndarray
    masses: np.ndarray

    def _below(self, word_ids: np.ndarray) -> np.ndarray:
        return np.interp(word_ids, self.knots, self.masses)

    def _split(self, ranges: np.ndarray, masses: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each range's split point and prior, plus the ranges and masses of all halves."""
        (low, high), (low_mass, high_mass) = ranges, masses
        medians = np.interp((low_mass + high_mass) / 2, self.masses, self.knots)
        splits = np.rint(medians).astype(np.int64).clip(low + 1, high - 1)
        split_mass = self._below(splits)
        priors = np.log(
            (high_mass - split_mass) / (split_mass - low_mass), dtype=np.float32
        )
        return (
            splits,
            priors,
            _bisect_ranges(ranges, splits),
            _bisect_ranges(masses, split_mass),
        )

    def _nodes(self, ranges: np.ndarray, min_count: int = 0) -> Nodes:
        """Build the nodes in each unit's range that lead to a word seen at least `min_count` times."""
        masses, levels = self._below(ranges), []
        while ranges.size:
            max_counts = np.rint(self._below(ranges[0] + 1) - masses[0]) - 1
            is_internal = (ranges[1] - ranges[0] > 1) & (max_counts >= min_count)
            splits, priors, ranges, masses = self._split(
                ranges[:, is_internal], masses[:, is_internal]
            )
            levels.append((is_internal, splits, priors))
        is_internal, splits, priors = map(np.concatenate, zip(*levels, strict=True))
        roots, children = np.split(
            np.where(is_internal, is_internal.cumsum() - 1, -1), [len(self.firsts)]
        )
        return Nodes(roots, children, splits, _hash_multipliers(splits), priors)

    @cached_property
    def _head_nodes(self) -> Nodes:
        """All nodes for head words, cached because every batch of texts traverses them."""
        return self._nodes(np.stack([self.firsts, self.borders]))

    def rare_nodes(self, min_count: int) -> Nodes:
        """Build the nodes that `rare_forks` visits, limited to words seen at least `min_count` times."""
        return self._nodes(np.stack([self.borders, self.ends]), min_count)

    def least_count(self, max_words: int) -> int:
        """Return the smallest positive count threshold that at most `max_words` words meet."""
        num_words = np.diff(self.knots)
        counts = np.rint(np.diff(self.masses) / num_words) - 1
        order = np.argsort(-counts)
        return (
            int(counts[order[num_words[order].cumsum() > max_words]].max(initial=0)) + 1
        )

    def _walk(
        self,
        tokens: np.ndarray,
        word_ids: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Iterator[BranchDecisions]:
        """Yield, level by level, the decisions that narrow each range down to the token's word id.

        Sorting by word id makes the tokens in a range contiguous, so each node is computed only
        once, however many tokens pass through it.
        """
        active = np.flatnonzero(high - low > 1)
        active = active[np.argsort(word_ids[active])]
        tokens, word_ids, low = (
            array.take(active) for array in (tokens, word_ids, low)
        )
        is_first = np.diff(low, prepend=-1) != 0
        ranges = np.stack([low[is_first], high[active[is_first]]])
        masses, nodes = self._below(ranges), is_first.cumsum() - 1
        while len(tokens):
            splits, priors, ranges, masses = self._split(ranges, masses)
            is_upper = word_ids >= pick(splits, nodes)
            yield BranchDecisions(
                tokens,
                pick(_hash_multipliers(splits), nodes),
                pick(priors, nodes),
                is_upper,
            )
            branches = 2 * nodes + is_upper
            is_visited = np.zeros(2 * len(splits), bool)
            is_visited[branches] = True
            frontier = np.flatnonzero(is_visited & (ranges[1] - ranges[0] > 1))
            ranges, masses = (
                array.take(frontier, axis=1) for array in (ranges, masses)
            )
            children = np.full(len(is_visited), -1)
            children[frontier] = np.arange(len(frontier))
            nodes = pick(children, branches)
            active = np.flatnonzero(nodes >= 0)
            tokens, word_ids, nodes = (
                pick(array, active) for array in (tokens, word_ids, nodes)
            )

    def head_forks(
        self, units: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[BranchDecisions]:
        """Yield the head-or-rare decisions, then the decisions that identify each head word.

        A negative word id marks a rare token.
        """
        is_mixed = (self.firsts < self.borders) & (self.borders < self.ends)
        head_mass, rare_mass = np.diff(
            self._below([self.firsts, self.borders, self.ends]), axis=0
        )
        priors = np.log(
            np.maximum(rare_mass, 1) / np.maximum(head_mass, 1), dtype=np.float32
        )
        tokens = np.flatnonzero(pick(is_mixed, units))
        is_rare = word_ids < 0
        mixed_units = pick(units, tokens)
        multipliers = _hash_multipliers(self.borders)
        yield BranchDecisions(
            tokens,
            pick(multipliers, mixed_units),
            pick(priors, mixed_units),
            pick(is_rare, tokens),
        )
        yield from self._head_nodes.walk(np.flatnonzero(~is_rare), units, word_ids)

    def rare_forks(
        self, units: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[BranchDecisions]:
        """Yield the decisions that identify each token among its unit's rare words.

        A negative word id marks an out-of-vocabulary token.
        """
        ends = self.ends[units]
        word_ids = np.where(word_ids < 0, ends - 1, word_ids)
        return self._walk(np.arange(len(units)), word_ids, self.borders[units], ends)


def _build_tree(histogram: pa.Table, is_shared: np.ndarray) -> WordTree:
    """Build the tree from the number of `words` per (`unit`, `is_rare`, `count`) group."""
    all_units = np.arange(len(is_shared))
    zeros = np.zeros(len(is_shared), np.int64)
    oov_rows = {
        "unit": all_units,
        "is_rare": zeros == 0,
        "count": zeros,
        "words": zeros + 1,
    }
    units, is_rare, counts, num_words = (
        np.append(histogram[name], oov_rows[name]) for name in oov_rows
    )
    order = np.lexsort((-counts, is_rare, units))
    knots, masses = (
        sizes_to_offsets(array[order]).astype(float)
        for array in (num_words, num_words * (counts + 1))
    )
    bounds = sizes_to_offsets(np.bincount(units, num_words))
    rare_starts = bounds[1:] - np.bincount(units, num_words * is_rare).astype(np.int64)
    return WordTree(bounds[:-1], rare_starts, bounds[1:] - ~is_shared, knots, masses)


def _get_head_word_ids(head: VocabularyHead, head_rows: pa.Table) -> np.ndarray:
    word_ids = np.full(len(head.tokens) + 1, -1)
    ordered = head_rows.sort_by([("count", "descending"), ("token", "ascending")])
    word_ids[:-1] = ordered["number"].to_numpy()
    return word_ids


def assign_word_ids(
    vocabulary: Vocabulary,
    get_units: Callable[[Words], np.ndarray],
    is_shared: np.ndarray,
) -> tuple[WordTree, DataFrame, np.ndarray]:
    """Assign an id to every word and build the tree over those ids.

    Return the tree, the token counts with each word id as `number`, and an array that maps head
    ranks to word ids. Rank -1 maps to id -1.
    """

    def assign_units(tokens: pa.Array) -> Columns:
        return {"unit": get_units(tokens_to_words(tokens))}

    counts, head = vocabulary.counts, vocabulary.head
    min_head_count = int(head.counts.min(initial=vocabulary.total + 1))
    max_head_bytes = int(tokens_to_words(head.tokens).sizes.max(initial=0))
    is_rare = (
        (F.col("count") < min_head_count) | (F.length("token") > max_head_bytes)
    ).alias("is_rare")
    unit = apply_text_kernel(counts, assign_units, [F.col("token")], "unit int")[
        "unit"
    ].alias("unit")
    # Project the hash as a column so it is computed once per word, not in every sort comparison.
    hashed = counts.select(
        "token", "count", unit, is_rare, F.xxhash64("token").alias("hash")
    )
    ordered = hashed.orderBy("unit", "is_rare", F.desc("count"), "hash", "token").drop(
        "hash"
    )
    ordered = store(ordered.withColumn("id", F.monotonically_increasing_id()))

    partition_id = F.shiftright("id", _POSITION_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    # Each preceding unit reserves one extra id for out-of-vocabulary words.
    word_id = (
        F.lit(offsets.tolist())[partition_id]
        + F.col("id") % (1 << _POSITION_BITS)
        + F.col("unit")
    )
    columns = ["token", "count", word_id.alias("number")]
    histogram = (
        ordered.groupBy("unit", "is_rare", "count")
        .agg(F.count("*").alias("words"))
        .toArrow()
    )
    head_rows = ordered.filter(~F.col("is_rare")).select(columns).toArrow()
    return (
        _build_tree(histogram, is_shared),
        ordered.select(columns),
        _get_head_word_ids(head, head_rows),
    )
