"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

    P(token | history) = P(class | history) P(unit | class, history) P(token | unit, history)

Each frequent token has its own unit. Other tokens are bucketed into units by suffix, where each is
a leaf of a `word_tree`, so the vocabulary is unbounded while the weights have a fixed size.
Units of similar frequency form a class. Every level starts from the unigram distribution and adds
the weights of n-gram and skip-gram features hashed from whole words. As a backoff for words with
little training data, the previous unit is an extra feature for predicting the next class and unit.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial, reduce
from itertools import islice, pairwise
from math import gcd, log, log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    Columns,
    Results,
    apply_partition_kernel,
    apply_text_kernel,
    sanitize_text,
)
from footfall.llm.vocabulary import (
    VocabularyHead,
    Vocabulary,
    tokens_to_words,
    collect_short_tokens,
    count_vocabulary,
    tokenize_texts,
)
from footfall.llm.word_tree import (
    BranchDecisions,
    Nodes,
    WordTree,
    assign_word_ids,
    pick,
)
from footfall.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    strings_to_buffers,
    mix64,
    buffers_to_strings,
)
from footfall.session import settings as spark_settings
from footfall.workspace import store

_ENDING_BYTES = 3
_MINIBATCH_TOKENS = 2048
# Lower bound on unit mass, since a small vocabulary can leave units empty.
_LEAST_MASS = 1e-9
# Cap on the total feature contribution to a logit, so that odds fit in float32.
_MAX_LOGIT = 50.0
_CACHE_LINE = 64
# Softmax steps whose usage counts are updated together, before weights evict them from the cache.
_COUNTED_STEPS = 32
# Sampling first selects a chunk of up to this many outcomes, then an outcome within the chunk.
_RUN_OUTCOMES = 8
# Number of branch decisions for which one template's weights fit in the CPU cache.
_CACHED_FORKS = 10_000
# Weight updates are shuffled in blocks of this many rows.
_BLOCK_ROWS = 256
# Tree models have 2^_FORK_BITS weights per row, and each feature indexes a single weight.
_FORK_BITS = 5
# Training never reuses an earlier step's shuffle files, which Spark would otherwise keep until GC.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Scoring needs no sort, so allow a shuffled hash join if no vocabulary partition exceeds this size.
_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# Scoring broadcasts up to this fraction of `max_head_size` words, including the vocabulary head.
_LISTED_SHARE = 1 / 4
# Rare tokens are scored in batches of this size to amortize the work on shared tree nodes.
_RARE_BATCH_TOKENS = 50_000

_HEAD_SCORES = """n_tokens long, n_frequent long, log_counts double, log_head double,
    rare binary, histories binary"""
_RARE_TOKENS = "history binary, unit int, token binary"


@dataclass(frozen=True)
class MaxEntSettings:
    """Model hyperparameters.

    A template lists the backward offsets of a feature's words: (1,) is the bigram, (1, 2) the
    trigram and (2,) a skip-gram. Each template has 2^`hash_bits` rows of `classes` weights, and
    each class contains `classes` units.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    classes: int = 32
    hash_bits: int = 16
    epochs: int = 1
    learning_rate: float = 1.0
    max_head_size: int = 1 << 21


DEFAULT_SETTINGS = MaxEntSettings()


def _assign_word_groups(words: Words, singles: np.ndarray, count: int) -> np.ndarray:
    """Assign each word to one of `count` groups.

    Words whose hash is in `singles` get a dedicated group in the first half. All others are hashed
    by suffix into the second half.
    """
    groups = pd.Index(singles).get_indexer(words.hashes)
    unmatched = np.flatnonzero(groups < 0)
    sizes = np.minimum(words.sizes[unmatched], _ENDING_BYTES)
    suffix_hashes = mix64(words.packed(words.starts[unmatched + 1] - 1 - sizes, sizes))
    groups[unmatched] = count // 2 + (
        (suffix_hashes >> 32) * (count - count // 2) >> 32
    )
    return groups


def _assign_word_units(
    singles: np.ndarray, unit_of_group: np.ndarray, words: Words
) -> np.ndarray:
    return unit_of_group[_assign_word_groups(words, singles, len(unit_of_group))]


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, since random row access dominates the runtime."""
    buffer = np.empty(weights.size + _CACHE_LINE, np.float32)
    # Reusing the dtype object of an unpickled array would put `ufunc.at` on a much slower path.
    aligned = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE
    )
    aligned[:] = weights
    return aligned


def _exponentiate_weights(weights: np.ndarray) -> np.ndarray:
    factors = _aligned_copy(weights)
    return np.exp(factors, out=factors)


def _gather_with_prefetch(factors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather rows like `pick`, prefetching one weight per cache line so that the loads overlap."""
    flat_factors = factors.ravel()
    row_offsets = rows * factors.shape[1]
    for line_offset in range(0, factors.shape[1], _CACHE_LINE // factors.itemsize):
        pick(flat_factors[line_offset:], row_offsets)
    return pick(factors, rows)


def _downcast_weights(model: "UnitModel | WordModel") -> "UnitModel | WordModel":
    """Downcast the model's weights to float16 if lossless, which holds until the second epoch."""
    downcast = model.weights.astype(np.float16)
    return (
        replace(model, weights=downcast)
        if np.array_equal(downcast, model.weights)
        else model
    )


def _decompress(packed: bytes, size: int) -> object:
    value = pickle.loads(pa.decompress(packed, size, "zstd", asbytes=True))
    # Allocators retain memory freed by earlier steps, which the upcoming large arrays can't reuse.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return value


@dataclass(frozen=True)
class _CompressedPickle:
    """Wrapper that is compressed when pickled and unpickles as its `value`.

    Every executor stores broadcasts on disk, where uncompressed zeros would waste space.
    """

    value: object

    def __reduce__(self) -> tuple:
        pickled = pickle.dumps(self.value, pickle.HIGHEST_PROTOCOL)
        return _decompress, (pa.compress(pickled, "zstd", asbytes=True), len(pickled))


def _hash_histories(words: Words, settings: MaxEntSettings) -> np.ndarray:
    """Return the hashes of each token's preceding words, padded with a start-of-text sentinel."""
    histories = np.empty((len(words), max(map(max, settings.templates))), np.uint32)
    hashes = (words.hashes >> 32).astype(np.uint32)
    for lagged in histories.T:
        lagged[1:] = hashes[:-1]
        lagged[words.bounds[:-1]] = 1
        hashes = lagged
    return histories


@cache
def _distance_multipliers(depth: int) -> np.ndarray:
    return mix64(np.arange(1, depth + 1, dtype=np.uint64)[:, None]) | 1


def _hash_features(histories: np.ndarray, settings: MaxEntSettings) -> list[np.ndarray]:
    """Return the feature hash of each history, as one array per template."""
    terms = histories.T.astype(np.uint64, order="C")
    terms *= _distance_multipliers(len(terms))
    return [
        reduce(np.add, (terms[lag - 1] for lag in lags)) for lags in settings.templates
    ]


def _interleave_minibatches(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation of `count` tokens and the minibatch offsets within it.

    Minibatches are strided across the batch so that no single text dominates a step.
    """
    stride = -(-count // _MINIBATCH_TOKENS)
    minibatches = [np.arange(start, count, stride) for start in range(stride)]
    return np.concatenate(minibatches), sizes_to_offsets(list(map(len, minibatches)))


class SoftmaxChoices(NamedTuple):
    """Inputs and targets for one softmax per token.

    Attributes:
        tokens: Slice of the tokens in the minibatch.
        rows: Weight row indices for each template, followed by those for the previous unit.
        previous: Unit of the preceding token.
        within: Class that conditions the softmax. The softmax over classes uses one extra class
            index, given as a scalar.
        chosen: Observed outcome.
    """

    tokens: slice
    rows: np.ndarray
    previous: np.ndarray
    within: np.ndarray | int
    chosen: np.ndarray


@dataclass(frozen=True)
class UnitModel:
    """Predicts a token's class and unit.

    A unit's mass is the sum of its tokens' add-one smoothed counts, plus one if out-of-vocabulary
    tokens can map to it.
    """

    settings: MaxEntSettings
    singles: np.ndarray
    unit_of_group: np.ndarray
    masses: np.ndarray
    weights: np.ndarray

    @cached_property
    def factors(self) -> np.ndarray:
        """Exponentiated weights, precomputed so that a softmax needs only products."""
        return _exponentiate_weights(self.weights)

    @cached_property
    def priors(self) -> np.ndarray:
        """Prior unit probabilities for each class, with the class priors in the last row."""
        masses = np.maximum(self.masses.reshape(-1, self.settings.classes), _LEAST_MASS)
        masses = np.vstack([masses, masses.sum(axis=1)])
        return (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)

    @cached_property
    def _salts(self) -> np.ndarray:
        return np.arange(len(self.priors), dtype=np.uint64) * GOLDEN_RATIO_64

    @cached_property
    def _back_off(self) -> np.ndarray:
        """Backoff feature hash for each previous unit, with start-of-text as the last entry."""
        return mix64(np.arange(1, len(self.masses) + 2, dtype=np.uint64))

    @cached_property
    def _back_off_odds(self) -> np.ndarray:
        """Odds before template features are applied, indexed by previous unit and then class."""
        rows = self._back_off[:, None] + self._salts >> 64 - self.settings.hash_bits
        factors = self.factors[-1 << self.settings.hash_bits :]
        return _aligned_copy((factors[rows] * self.priors).reshape(rows.size, -1))

    def units(self, words: Words) -> np.ndarray:
        return _assign_word_units(self.singles, self.unit_of_group, words)

    def choices(
        self, words: Words, units: np.ndarray, order: np.ndarray, offsets: Iterable[int]
    ) -> Iterator[SoftmaxChoices]:
        """Yield two softmaxes per minibatch: one over classes, then one over the class's units.

        Tokens are permuted by `order` and split into minibatches at `offsets`.
        """
        templates = self.settings.templates
        n_classes = self.settings.classes
        prev_units = np.roll(units, 1)
        prev_units[words.bounds[:-1]] = len(self.masses)
        histories = pick(_hash_histories(words, self.settings), order)
        prev_units = pick(prev_units, order)
        units = pick(units, order)
        table_offsets = (
            np.arange(len(templates) + 1)[:, None] << self.settings.hash_bits
        )

        def get_weight_rows(
            features: np.ndarray, class_ids: np.ndarray | int
        ) -> np.ndarray:
            hashes = features + pick(self._salts, class_ids)
            hashes >>= 64 - self.settings.hash_bits
            rows = hashes.view(np.int64)
            rows += table_offsets
            return rows

        for batch in (slice(*bounds) for bounds in pairwise(offsets)):
            features, previous = (
                _hash_features(histories[batch], self.settings),
                prev_units[batch],
            )
            features = np.array([*features, pick(self._back_off, previous)])
            classes = units[batch] // n_classes
            yield SoftmaxChoices(
                batch,
                get_weight_rows(features, n_classes),
                previous,
                n_classes,
                classes,
            )
            targets = units[batch] - classes * n_classes
            yield SoftmaxChoices(
                batch, get_weight_rows(features, classes), previous, classes, targets
            )

    def log_probabilities(self, words: Words, units: np.ndarray) -> np.ndarray:
        """Return the natural log of P(unit | history) for each token."""
        probs = np.ones(len(units))
        ones = np.ones(self.settings.classes, np.float32)
        # Sort by previous unit for cache locality: tokens after the same unit share many rows.
        order = np.argsort(np.roll(units, 1).astype(np.uint16), kind="stable")
        offsets = range(0, len(units) + _MINIBATCH_TOKENS, _MINIBATCH_TOKENS)
        for choices in self.choices(words, units, order, offsets):
            odds = pick(
                self._back_off_odds,
                choices.previous * len(self.priors) + choices.within,
            )
            for rows in choices.rows[:-1]:
                odds *= _gather_with_prefetch(self.factors, rows)
            target_odds = pick(
                odds.ravel(), np.arange(0, odds.size, len(ones)) + choices.chosen
            )
            probs[choices.tokens] *= target_odds.astype(float) / (odds @ ones)
        probs[order] = np.log(probs)
        return probs


@dataclass(frozen=True)
class WordModel:
    """Predicts a word within its unit, using a hierarchical softmax over `tree`."""

    settings: MaxEntSettings
    tree: WordTree
    weights: np.ndarray

    @property
    def bits(self) -> int:
        """Hash width in bits. Each template has 2^`bits` weights."""
        return self.settings.hash_bits + _FORK_BITS

    def features(self, histories: np.ndarray) -> list[np.ndarray]:
        return [
            (hashes >> 32).astype(np.uint32)
            for hashes in _hash_features(histories, self.settings)
        ]

    def log_probabilities(
        self, histories: np.ndarray, levels: Iterable[BranchDecisions]
    ) -> np.ndarray:
        """Return the natural log probability of each token's branch decisions."""
        levels, tables = list(levels), self.weights.reshape(-1, 1 << self.bits)
        # Gather one template at a time, since the combined weights don't fit in the CPU cache.
        weights = [
            [pick(table, decisions.cells(features, self.bits)) for decisions in levels]
            for table, features in zip(tables, self.features(histories), strict=True)
        ]
        log_probs = np.zeros(len(histories))
        for decisions, *terms in zip(levels, *weights, strict=True):
            logits = _logits(decisions, (term.astype(np.float32) for term in terms))
            logits *= 1 - 2 * decisions.is_upper.view(np.int8)
            np.subtract.at(
                log_probs, decisions.tokens, np.log(1 + np.exp(logits)).astype(float)
            )
        return log_probs


def _logits(decisions: BranchDecisions, weights: Iterable[np.ndarray]) -> np.ndarray:
    return (decisions.priors + reduce(np.add, weights)).clip(-_MAX_LOGIT, _MAX_LOGIT)


@cache
def _prefix_sum_matrix(size: int, step: int) -> np.ndarray:
    """Return a matrix that sums the first 0, `step`, 2 * `step`, ... of `size` values."""
    return np.tri(size + 1, size, -1, np.float32)[::step].copy()


def _count_below_thresholds(
    prefix_sums: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the prefix sums below each column's threshold, excluding the last row."""
    is_below = (prefix_sums[:-1] < thresholds).view(np.uint8)
    return is_below.sum(axis=0, dtype=np.min_scalar_type(len(is_below))).astype(np.intp)


def _draw(odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample one outcome per row of `odds`. Only the sampled chunk needs a full prefix sum."""
    n_rows, n_outcomes = odds.shape
    chunk_size = gcd(n_outcomes, _RUN_OUTCOMES)
    row_idx = np.arange(n_rows)
    prefix_sums = _prefix_sum_matrix(n_outcomes, chunk_size) @ odds.T
    thresholds = prefix_sums[-1] * rng.random(n_rows, np.float32)
    chunks = _count_below_thresholds(prefix_sums[1:], thresholds)
    chunk_odds = pick(
        odds.reshape(-1, chunk_size), row_idx * (n_outcomes // chunk_size) + chunks
    )
    chunk_odds[:, 0] += pick(prefix_sums.ravel(), chunks * n_rows + row_idx)
    return chunks * chunk_size + _count_below_thresholds(
        _prefix_sum_matrix(chunk_size, 1)[1:] @ chunk_odds.T, thresholds
    )


def _damping(earlier: np.ndarray, current: np.ndarray, curvature: float) -> np.ndarray:
    """Compute the learning rate divisor from the usage counts before and after a minibatch.

    Step size decays with a weight's total usage and with the number of tokens updating it at once.
    """
    damping = current.copy()
    batch_penalty = damping - earlier
    batch_penalty *= curvature
    damping += 16
    return np.add(np.sqrt(damping, out=damping), batch_penalty, out=damping)


class _UnitDescent:
    """Stochastic gradient descent over one partition's texts, starting from `model`'s weights.

    The softmax gradient is the observed outcome minus the expected one. A single sample from the
    model is an unbiased estimate of the latter, so a step updates only two weights per row.
    """

    def __init__(self, model: UnitModel) -> None:
        self.model = model
        self.random = np.random.default_rng(0)
        self.factors = _exponentiate_weights(model.weights)
        self.uses = np.zeros(len(model.weights), np.float32)

    def _gains(self, rows: np.ndarray) -> np.ndarray:
        """Increment the usage counts of `rows` and return their multiplicative update factors."""
        prev_counts = pick(self.uses, rows)
        np.add.at(self.uses, rows.ravel(), np.float32(1))
        gains = _damping(prev_counts, pick(self.uses, rows), 1 / 8)
        return np.exp(self.model.settings.learning_rate / gains, out=gains)

    def _move(self, choices: SoftmaxChoices, gains: np.ndarray) -> None:
        flat_factors = self.factors.ravel()
        offsets = choices.rows * self.model.settings.classes
        odds = pick(self.model.priors, choices.within)
        # Templates never share rows, so update each row right after reading it, while it is cached.
        for rows, row_offsets, gain in zip(choices.rows, offsets, gains, strict=True):
            factors = _gather_with_prefetch(self.factors, rows)
            np.multiply.at(flat_factors, row_offsets + choices.chosen, gain)
            odds = np.multiply(factors, odds, out=factors)
        offsets += _draw(odds, self.random)
        np.multiply.at(flat_factors, offsets.ravel(), 1 / gains.ravel())

    def step(self, words: Words, units: np.ndarray) -> None:
        pending = self.model.choices(words, units, *_interleave_minibatches(len(units)))
        while steps := list(islice(pending, _COUNTED_STEPS)):
            gains = [self._gains(choices.rows) for choices in steps]
            for step in zip(steps, gains, strict=True):
                self._move(*step)

    def finish(self) -> Columns:
        """Return the weight deltas by block. Do not call `step` afterwards."""
        deltas = np.log(self.factors, out=self.factors)
        deltas -= self.model.weights
        return _pack_updates_by_block(deltas, self.uses)


class _WordDescent:
    """Stochastic gradient descent over one partition's branch decisions in the word tree.

    Weights are interleaved with their usage counts so that one memory fetch loads both.
    """

    def __init__(self, model: WordModel) -> None:
        self.model = model
        self.pairs = np.zeros((*model.weights.shape, 2), np.float32)
        self.pairs[..., 0] = model.weights

    def step(self, histories: np.ndarray, levels: Iterable[BranchDecisions]) -> None:
        """Apply one gradient update per tree level."""
        settings = self.model.settings
        bits = self.model.bits
        tables = self.pairs.reshape(-1, 1 << bits, 2)
        features = self.model.features(histories)
        curvature = len(tables) / 4
        for decisions in levels:
            indices = [decisions.cells(hashes, bits) for hashes in features]
            gathered = list(map(pick, tables, indices))
            probs = 1 / (
                1 + np.exp(-_logits(decisions, (pairs[:, 0] for pairs in gathered)))
            )
            errors = settings.learning_rate * (decisions.is_upper - probs)
            for table, idx, prev_pairs in zip(
                tables[::-1], indices[::-1], gathered[::-1], strict=True
            ):
                np.add.at(table[:, 1], idx, np.float32(1))
                # Process chunks in reverse so that weights are updated while still cached.
                for start in reversed(range(0, len(idx), _CACHED_FORKS)):
                    chunk = slice(start, start + _CACHED_FORKS)
                    damping = _damping(
                        prev_pairs[chunk, 1], pick(table, idx[chunk])[:, 1], curvature
                    )
                    np.add.at(table[:, 0], idx[chunk], errors[chunk] / damping)

    def finish(self) -> Columns:
        """Return the weight deltas by block. Do not call `step` afterwards."""
        self.pairs[..., 0] -= self.model.weights
        return _pack_updates_by_block(self.pairs[..., 0], self.pairs[..., 1])


def _pack_updates_by_block(deltas: np.ndarray, usage_counts: np.ndarray) -> Columns:
    """Serialize the deltas of used weights by block. `usage_counts` is per row or per weight.

    Counts are encoded with the smallest integer byte `width` that fits the block. Mostly used
    blocks are stored densely, which is faster than gathering and scattering their entries.
    """
    usage_counts = usage_counts.reshape(len(deltas) // _BLOCK_ROWS, -1)
    deltas = deltas.reshape(*usage_counts.shape, -1)
    columns = {name: [] for name in ("changes", "uses", "width", "is_used", "block")}
    for block, is_used in enumerate(usage_counts > 0):
        if n_used := np.count_nonzero(is_used):
            counts = usage_counts[block]
            block_deltas = deltas[block]
            if 2 * n_used > len(is_used):
                is_used[:] = True
            else:
                used_idx = np.flatnonzero(is_used)
                counts = pick(counts, used_idx)
                block_deltas = pick(block_deltas, used_idx)
            counts = counts.astype(np.uint32)
            counts = counts.astype(np.min_scalar_type(int(counts.max())))
            columns["changes"].append(block_deltas.astype(np.float16).tobytes())
            columns["uses"].append(counts.tobytes())
            columns["width"].append(counts.itemsize)
            columns["is_used"].append(np.packbits(is_used).tobytes())
            columns["block"].append(block)
    return columns


def _average_updates(batches: Batches) -> Results:
    """Compute the usage-weighted mean of the tasks' deltas, keeping one accumulator per block."""
    sums = {}
    for columns in batches:
        for row in zip(*map(pa.Array.to_pylist, columns), strict=True):
            delta_bytes, count_bytes, width, bitmap, block = row
            is_used = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
            counts = np.frombuffer(count_bytes, f"u{width}").astype(np.float32)
            deltas = (
                np.frombuffer(delta_bytes, np.float16)
                .astype(np.float32)
                .reshape(len(counts), -1)
            )
            deltas *= counts[:, None]
            n_cols = deltas.shape[1]
            if block not in sums:
                sums[block] = np.zeros((len(is_used), n_cols)), np.zeros(
                    (len(is_used), 1)
                )
            delta_sum, count_sum = sums[block]
            if len(counts) == len(is_used):
                delta_sum += deltas
                count_sum += counts[:, None]
                continue
            used_idx = np.flatnonzero(is_used)
            flat_idx = used_idx[:, None] * n_cols + np.arange(n_cols)
            np.add.at(delta_sum.ravel(), flat_idx.ravel(), deltas.ravel().astype(float))
            np.add.at(count_sum.ravel(), used_idx, counts.astype(float))
    means = [
        delta_sum / np.maximum(count_sum, 1) for delta_sum, count_sum in sums.values()
    ]
    yield {
        "block": list(sums),
        "change": [mean.astype(np.float16).tobytes() for mean in means],
    }


def _train_epoch(
    rows: DataFrame,
    train_fn: Callable[..., Results],
    models: Sequence[UnitModel | WordModel],
    *broadcast_args: object,
) -> list[UnitModel | WordModel]:
    """Run one epoch of iterative parameter mixing (McDonald, Hall and Mann, 2010).

    All `models` train in a single pass over `rows`, after which `train_fn` yields deltas for each.
    """
    broadcast = rows.sparkSession.sparkContext.broadcast(
        _CompressedPickle((*map(_downcast_weights, models), *broadcast_args))
    )
    n_models = len(models)

    def train_partition(batches: Batches) -> Results:
        for model_idx, columns in enumerate(train_fn(*broadcast.value, batches)):
            yield columns | {
                "block": [block * n_models + model_idx for block in columns["block"]]
            }

    schema = "changes binary, uses binary, width int, is_used binary, block int"
    deltas_df = apply_partition_kernel(rows, train_partition, schema)
    averaged_df = apply_partition_kernel(
        deltas_df.repartition("block"), _average_updates, "block int, change binary"
    )
    updated_models = [replace(model, weights=model.weights.copy()) for model in models]
    for block, delta_bytes in averaged_df.collect():
        weights = updated_models[block % n_models].weights
        blocks = weights.reshape(len(weights) // _BLOCK_ROWS, -1)
        blocks[block // n_models] += np.frombuffer(delta_bytes, np.float16)
    broadcast.destroy()
    for model in updated_models:
        limit = _MAX_LOGIT / (len(model.weights) >> model.settings.hash_bits)
        model.weights.clip(-limit, limit, out=model.weights)
    return updated_models


def _init_unit_model(vocabulary: Vocabulary, settings: MaxEntSettings) -> UnitModel:
    """Build an untrained model, numbering units by descending mass over the full vocabulary."""
    n_units = settings.classes**2
    singles = np.unique(tokens_to_words(vocabulary.head.tokens[: n_units // 2]).hashes)

    def sum_group_masses(batches: Batches) -> Results:
        masses = np.zeros(n_units, np.int64)
        for tokens, counts in batches:
            np.add.at(
                masses,
                _assign_word_groups(tokens_to_words(tokens), singles, n_units),
                counts.to_numpy() + 1,
            )
        yield {"group": np.arange(n_units), "mass": masses}

    masses = (np.arange(n_units) >= n_units // 2).astype(float)
    masses_df = apply_partition_kernel(
        vocabulary.counts, sum_group_masses, "group int, mass long"
    )
    for group, mass in masses_df.groupBy("group").agg(F.sum("mass")).collect():
        masses[group] += mass
    order = np.argsort(-masses, kind="stable")
    n_rows = (len(settings.templates) + 1) << settings.hash_bits
    weights = np.zeros((n_rows, settings.classes), np.float32)
    return UnitModel(settings, singles, np.argsort(order), masses[order], weights)


@dataclass(frozen=True)
class Lexicon:
    """Broadcast lookup from any word to its unit, and from `head` words to IDs (`numbers`)."""

    singles: np.ndarray
    unit_of_group: np.ndarray
    head: VocabularyHead
    numbers: np.ndarray

    @cached_property
    def _head_units(self) -> np.ndarray:
        return np.append(
            _assign_word_units(self.singles, self.unit_of_group, self.head.words), -1
        )

    @cached_property
    def log_counts(self) -> np.ndarray:
        """log10(count + 1), indexed by rank. Rank -1 maps to 0."""
        return np.log10(np.append(self.head.counts, 0) + 1)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, Words]:
        """Tokenize `texts` and return tokens, units, head ranks (-1 if rare) and rare tokens."""
        words = tokenize_texts(texts)
        ranks = self.head.ranks(words)
        units = self._head_units.take(ranks)
        rare_idx = np.flatnonzero(ranks < 0)
        rare = words.only(rare_idx)
        units[rare_idx] = _assign_word_units(self.singles, self.unit_of_group, rare)
        return words, units, ranks, rare


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `numbers` holds the `count` and word ID (`number`) of every `token`. The `rare` model scores
    branch decisions among a unit's rare words after a join with that table, while the `frequent`
    model runs map-side.
    """

    vocabulary: Vocabulary
    numbers: DataFrame
    lexicon: Lexicon
    units: UnitModel
    frequent: WordModel
    rare: WordModel


def _pack_rare_tokens(rare: Words, units: np.ndarray, histories: bytes) -> Columns:
    """Build one row per rare token, each with its fixed-width slice of `histories`."""
    offsets = np.arange(len(rare) + 1) * (len(histories) // max(len(rare), 1))
    return {
        "history": buffers_to_strings(histories, offsets),
        "unit": units,
        "token": rare.strings,
    }


def _looked_up(rare: DataFrame, numbers: DataFrame, *kept: str) -> DataFrame:
    """Join rare tokens to their word IDs. Out-of-vocabulary tokens get ID -1 and count 0."""
    joined_df = rare.join(numbers, "token", "left").fillna({"number": -1, "count": 0})
    return joined_df.select("history", "unit", "number", *kept)


def _rare_paths(
    tree: WordTree, packed: pa.Array, units: pa.Array, numbers: pa.Array
) -> tuple[np.ndarray, Iterator[BranchDecisions]]:
    histories = strings_to_buffers(packed)[0].view(np.uint32).reshape(len(packed), -1)
    return histories, tree.rare_forks(units.to_numpy(), numbers.to_numpy())


def _run_sgd(
    model: UnitModel, frequent: WordModel, lexicon: Lexicon, batches: Batches
) -> Results:
    unit_optimizer = _UnitDescent(model)
    word_optimizer = _WordDescent(frequent)
    for (texts,) in batches:
        words, units, ranks, _ = lexicon.read(texts)
        unit_optimizer.step(words, units)
        levels = frequent.tree.head_forks(units, lexicon.numbers.take(ranks))
        word_optimizer.step(_hash_histories(words, model.settings), levels)
    yield unit_optimizer.finish()
    del unit_optimizer
    yield word_optimizer.finish()


def _run_rare_sgd(model: WordModel, batches: Batches) -> Results:
    optimizer = _WordDescent(model)
    for columns in batches:
        optimizer.step(*_rare_paths(model.tree, *columns))
    yield optimizer.finish()


def _extract_rare_examples(
    texts_df: DataFrame, lexicon: Lexicon, settings: MaxEntSettings
) -> DataFrame:
    broadcast = texts_df.sparkSession.sparkContext.broadcast(_CompressedPickle(lexicon))

    def extract_rare_tokens(batches: Batches) -> Results:
        for (batch,) in batches:
            words, units, ranks, rare = broadcast.value.read(batch)
            rare_idx = np.flatnonzero(ranks < 0)
            yield _pack_rare_tokens(
                rare,
                units[rare_idx],
                pick(_hash_histories(words, settings), rare_idx).tobytes(),
            )

    return apply_partition_kernel(texts_df, extract_rare_tokens, _RARE_TOKENS)


def fit_language_model(
    documents: DataFrame,
    settings: MaxEntSettings = DEFAULT_SETTINGS,
    text: str = "text",
) -> LanguageModel:
    """Train a language model on every token in `documents`, which may be empty.

    A null text contributes only an end-of-text token. In each epoch, every task runs SGD on its
    partition from the same weights, and Spark averages the deltas. The weights, but not the counts,
    therefore depend slightly on how the input is partitioned.
    """
    if 1 << settings.hash_bits < _BLOCK_ROWS:
        raise ValueError("hash_bits must be at least 8")
    with spark_settings(documents.sparkSession, _FREE_SHUFFLES):
        return _fit(documents, settings, text)


def _fit(documents: DataFrame, settings: MaxEntSettings, text: str) -> LanguageModel:
    vocabulary = count_vocabulary(documents, settings.max_head_size, text)
    unit_model = _init_unit_model(vocabulary, settings)
    assign_units = partial(
        _assign_word_units, unit_model.singles, unit_model.unit_of_group
    )
    is_shared = np.argsort(unit_model.unit_of_group) >= len(unit_model.masses) // 2
    tree, word_ids_df, head_ids = assign_word_ids(vocabulary, assign_units, is_shared)
    lexicon = Lexicon(
        unit_model.singles, unit_model.unit_of_group, vocabulary.head, head_ids
    )
    shape = len(settings.templates) << settings.hash_bits, 1 << _FORK_BITS
    frequent_model = rare_model = WordModel(settings, tree, np.zeros(shape, np.float32))
    texts_df = documents.select(sanitize_text(text))
    rare_df = _looked_up(
        _extract_rare_examples(texts_df, lexicon, settings), word_ids_df
    )
    for _ in range(settings.epochs):
        unit_model, frequent_model = _train_epoch(
            texts_df, _run_sgd, [unit_model, frequent_model], lexicon
        )
        [rare_model] = _train_epoch(rare_df, _run_rare_sgd, [rare_model])
    return LanguageModel(
        vocabulary, word_ids_df, lexicon, unit_model, frequent_model, rare_model
    )


@dataclass(frozen=True)
class _Shortlist:
    """The most common rare words and their IDs (`numbers`), which are scored without a join."""

    words: VocabularyHead
    numbers: np.ndarray
    model: WordModel

    @cached_property
    def _nodes(self) -> Nodes:
        return self.model.tree.rare_nodes(
            self.words.counts.min(initial=np.iinfo(np.int64).max)
        )

    def log_probabilities(
        self, histories: np.ndarray, units: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        levels = self._nodes.walk(
            np.arange(len(ranks)), units, pick(self.numbers, ranks)
        )
        return self.model.log_probabilities(histories, levels)


def _build_shortlist(model: LanguageModel) -> _Shortlist:
    vocabulary = model.vocabulary
    rare_model = model.rare
    min_count = rare_model.tree.least_count(
        int(rare_model.settings.max_head_size * _LISTED_SHARE)
    )
    max_count = int(vocabulary.head.counts.min(initial=vocabulary.total + 1)) - 1
    words, rows = collect_short_tokens(
        model.numbers.where(F.col("count").between(min_count, max_count))
    )
    return _Shortlist(words, rows["number"].to_numpy(), _downcast_weights(rare_model))


def _score_head(
    lexicon: Lexicon,
    model: UnitModel,
    frequent: WordModel,
    shortlist: _Shortlist,
    texts: pa.Array,
) -> Columns:
    """Return each text's map-side partial scores and the `rare` tokens that still need a join."""
    words, units, ranks, rare = lexicon.read(texts)
    histories = _hash_histories(words, model.settings)
    levels = frequent.tree.head_forks(units, lexicon.numbers.take(ranks))
    log_probs = model.log_probabilities(words, units) + frequent.log_probabilities(
        histories, levels
    )
    log_counts = lexicon.log_counts.take(ranks)

    rare_idx = np.flatnonzero(ranks < 0)
    ranks = shortlist.words.ranks(rare)
    matched_idx = rare_idx[ranks >= 0]
    matched_ranks = ranks[ranks >= 0]
    unmatched = np.flatnonzero(ranks < 0)
    log_probs[matched_idx] += shortlist.log_probabilities(
        pick(histories, matched_idx), units[matched_idx], matched_ranks
    )
    log_counts[matched_idx] = np.log10(shortlist.words.counts[matched_ranks] + 1)
    rare = rare.only(unmatched)
    rare_histories = pick(histories, rare_idx[unmatched]).tobytes()
    return {
        "n_tokens": words.counts,
        "n_frequent": words.counts - rare.counts,
        "log_counts": np.add.reduceat(log_counts, words.bounds[:-1]),
        "log_head": np.add.reduceat(log_probs, words.bounds[:-1]) / log(10),
        "rare": buffers_to_strings(rare.data, rare.starts[rare.bounds]),
        "histories": buffers_to_strings(
            rare_histories, rare.bounds * histories[0].nbytes
        ),
    }


def _unpack_rare_tokens(
    units_of: Callable[[Words], np.ndarray], batches: Batches
) -> Results:
    """Explode the rare tokens from `_score_head`, tagging each with its text's row ID."""
    for tokens, histories, row_ids in batches:
        rare = tokens_to_words(tokens)
        columns = _pack_rare_tokens(
            rare, units_of(rare), strings_to_buffers(histories)[0].tobytes()
        )
        yield columns | {"row": row_ids.to_numpy().repeat(rare.counts)}


def _coalesce_batches(batches: Batches, rows: int) -> Batches:
    """Concatenate consecutive batches until they have at least `rows` rows or the input ends."""
    for first_batch in batches:
        buffered = [first_batch]
        while sum(len(batch[0]) for batch in buffered) < rows and (
            next_batch := next(batches, None)
        ):
            buffered.append(next_batch)
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffered, strict=True)]


def _rare_score(broadcast_model: Broadcast) -> Column:
    """Return a column with each rare token's log10 probability within its unit.

    The UDF takes plain columns rather than a struct, unlike `apply_text_kernel` and
    `apply_partition_kernel`. Spark recomputes the batch size after every row, which for a struct
    costs far more than sending a row this small.
    """

    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        model = broadcast_model.value
        for columns in _coalesce_batches(batches, _RARE_BATCH_TOKENS):
            yield pa.array(
                model.log_probabilities(*_rare_paths(model.tree, *columns)) / log(10)
            )

    return F.arrow_udf(score, "double")("history", "unit", "number")


def score_texts(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Return each row's `doc_id` and `score`, the log10 probability of its text under the model.

    `n_known` counts how many of its `n_tokens` were seen in training. `unigram_score` is the log10
    probability under an add-one smoothed unigram model, where unseen tokens have count 0. A null or
    empty text is a single end-of-text token. Rows are scored independently, even if they share an
    ID. Only the rarest tokens are shuffled.
    """
    vocabulary = model.vocabulary
    sc = documents.sparkSession.sparkContext
    shortlist = _build_shortlist(model)
    broadcast_args = (
        model.lexicon,
        _downcast_weights(model.units),
        _downcast_weights(model.frequent),
        shortlist,
    )
    broadcast = sc.broadcast(_CompressedPickle(broadcast_args))
    head_scores = apply_text_kernel(
        documents,
        lambda texts: _score_head(*broadcast.value, texts),
        [sanitize_text(text)],
        _HEAD_SCORES,
    )
    row_id = F.monotonically_increasing_id().alias("row")
    head_scores_df = store(
        documents.select("doc_id", head_scores.alias("part")).select(
            row_id, "doc_id", "part.*"
        )
    )

    unpack = partial(
        _unpack_rare_tokens,
        partial(_assign_word_units, model.units.singles, model.units.unit_of_group),
    )
    rare_df = apply_partition_kernel(
        head_scores_df.select("rare", "histories", "row"),
        unpack,
        f"{_RARE_TOKENS}, row long",
    )
    rare_df = _looked_up(rare_df, model.numbers, "count", "row")
    rare_scores_df = rare_df.groupBy("row").agg(
        F.count_if(F.col("count") > 0).alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        F.sum(_rare_score(sc.broadcast(_CompressedPickle(shortlist.model)))).alias(
            "log_rare"
        ),
    )
    with spark_settings(documents.sparkSession, _HASH_JOINS):
        rare_scores_df = store(rare_scores_df)
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    log_total = log10(vocabulary.total + vocabulary.size + 1)
    return head_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        (F.col("log_head") + F.zeroifnull("log_rare")).alias("score"),
    )
