"""Exact token counts for a corpus.

The full table stays in Spark, while the most frequent tokens (the head) are held in every task.
Texts are split on ASCII whitespace, A to Z are lowercased, and one `END` is appended per text.
"""

import gc
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import Batches, Results, apply_partition_kernel, sanitize_text
from footfall.llm.words import WHITE_SPACE, Words, wrap_strings
from footfall.workspace import store_with_metrics

# End-of-text token. This byte never occurs in valid UTF-8, so it can't collide with a word.
END = b"\xff"

_MAX_HEAD_BYTES = 32
# Up to this many bytes, words of equal length have no hash collisions.
_HASH_BYTES = 8
# Number of high hash bits that index the direct-mapped table of the most frequent words.
_SLOT_BITS = 17
# A task buffers per-batch token counts, then merges and flushes them at this size.
_MAX_BUFFER_BYTES = 24 << 20
_COUNTING_BATCH_BYTES = 2 << 20


def tokenize_texts(texts: pa.Array) -> Words:
    return Words.split(wrap_strings(texts, after=b" " + END), WHITE_SPACE)


def tokens_to_words(tokens: pa.Array) -> Words:
    return Words.split(tokens, WHITE_SPACE)


@dataclass(frozen=True)
class VocabularyHead:
    """The most frequent tokens and their counts, ordered by descending count."""

    tokens: pa.Array
    counts: np.ndarray

    @cached_property
    def words(self) -> Words:
        return tokens_to_words(self.tokens)

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """An index of distinct hashes, plus rank and size arrays that end in -1 for misses."""
        ranks = np.flatnonzero(~pd.Index(self.words.hashes).duplicated())
        hashes = self.words.hashes[ranks]
        sizes = self.words.sizes[ranks]
        return pd.Index(hashes), *(
            np.append(array, -1).astype(np.int32) for array in (ranks, sizes)
        )

    @cached_property
    def _by_slot(self) -> tuple[np.ndarray, np.ndarray]:
        """A direct-mapped table of each slot's most frequent hash and its index in `_by_hash`.

        Slots are keyed by the high hash bits. Empty slots hold a sentinel that no lookup matches.
        """
        hashes = self._by_hash[0].to_numpy()
        slots, first_indices = np.unique(hashes >> 64 - _SLOT_BITS, return_index=True)
        slot_hashes = ~np.arange(1 << _SLOT_BITS, dtype=np.uint64) << 64 - _SLOT_BITS
        indices = np.zeros(len(slot_hashes), np.int32)
        slot_hashes[slots], indices[slots] = hashes[first_indices], first_indices
        return slot_hashes, indices

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in `_by_hash`, or -1 if it is missing.

        Most lookups are served by `_by_slot`, which fits in the CPU cache.
        """
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
        slot_hashes, indices = (
            array.take(slots, mode="wrap") for array in self._by_slot
        )
        misses = np.flatnonzero(slot_hashes != hashes)
        indices[misses] = self._by_hash[0].get_indexer(hashes[misses])
        return indices.astype(np.intp)

    def ranks(self, words: Words) -> np.ndarray:
        """Return the rank of each word in the head, or -1 if it is missing.

        Words are looked up by hash. To rule out collisions, short words are verified by length and
        longer ones by comparing bytes.
        """
        _, ranks, sizes = self._by_hash
        indices = self._find(words.hashes)
        ranks = np.where(
            sizes.take(indices) == words.sizes, ranks.take(indices), np.int64(-1)
        )
        long_matches = np.flatnonzero((words.sizes > _HASH_BYTES) & (ranks >= 0))
        is_collision = pc.not_equal(
            self.words.spaced(ranks[long_matches]), words.spaced(long_matches)
        )
        ranks[long_matches[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return ranks


@dataclass(frozen=True)
class Vocabulary:
    """Token counts for a corpus with `size` distinct tokens and `total` occurrences.

    `counts` has one row per distinct `token`, with its `count`.
    """

    counts: DataFrame
    total: int
    size: int
    head: VocabularyHead


@cache
def _freeze_gc() -> None:
    """Freeze live objects so the worker's garbage collection after each task skips loaded modules."""
    gc.collect()
    gc.freeze()


def _count_tokens(batches: Batches) -> Results:
    def merge_counts(partial_counts: list[pa.Array]) -> dict:
        tokens, counts = pa.concat_arrays(partial_counts).flatten()
        tokens = tokens.dictionary_encode()
        sums = np.zeros(len(tokens.dictionary), np.int64)
        np.add.at(sums, tokens.indices.to_numpy(), counts.to_numpy())
        return {"token": tokens.dictionary, "count": sums}

    _freeze_gc()
    buffer = []
    for (texts,) in batches:
        buffer.append(tokenize_texts(texts).strings.value_counts())
        if sum(batch_counts.nbytes for batch_counts in buffer) >= _MAX_BUFFER_BYTES:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def collect_short_tokens(counts: DataFrame) -> tuple[VocabularyHead, pa.Table]:
    """Collect the short tokens in `counts` as a head, along with their rows in the same order.

    The rows are collected to the driver, so `counts` must be bounded in size.
    """
    rows = counts.where(F.length("token") <= _MAX_HEAD_BYTES).toArrow()
    rows = rows.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = rows["token"].combine_chunks().cast(pa.large_binary())
    return VocabularyHead(tokens, rows["count"].to_numpy()), rows


def count_vocabulary(
    documents: DataFrame, max_head_size: int = 1 << 21, text_col: str = "text"
) -> Vocabulary:
    """Count every token in the corpus.

    The head holds the short tokens with a relative frequency of at least `1 / max_head_size`, so it
    has at most `max_head_size` entries. It is only an optimization: other tokens are looked up with
    a join, and none of them is frequent enough to cause skew.
    """
    texts = documents.select(sanitize_text(text_col))
    partial_counts = apply_partition_kernel(
        texts, _count_tokens, "token binary, count long", _COUNTING_BATCH_BYTES
    )
    counts, totals = store_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        total=F.sum("count"),
        size=F.count("*"),
    )
    is_frequent = F.col("count") >= -(-totals["total"] // max_head_size)
    return Vocabulary(
        counts, head=collect_short_tokens(counts.where(is_frequent))[0], **totals
    )
