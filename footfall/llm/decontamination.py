"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

The patterns are the word n-grams of the benchmark items. Words are runs of ASCII letters, digits
and non-ASCII characters, with A to Z lowercased.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Columns,
    to_list_array,
    apply_text_kernel,
    to_struct_array,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.words import GOLDEN_RATIO_64, NOT_ALPHANUMERIC, Words
from footfall.workspace import store

_MAX_BLOCK_WORDS = 3
# The search is vectorized: each batch is split into lanes of this many words, one cursor per lane.
_LANE_WORDS = 256

_FINDINGS_SCHEMA = (
    "hit_spans array<struct<start long, end long>>, item_ids array<string>"
)


def _hash_ending_at(
    hashes: np.ndarray, last_indices: np.ndarray, size: int
) -> np.ndarray:
    """Hash the window of `size` words ending at each of `last_indices` (inclusive)."""
    combined = np.zeros(len(last_indices), np.uint64)
    for offset in range(size):
        combined = (combined ^ hashes[last_indices - offset]) * GOLDEN_RATIO_64
    return combined


class _PatternTables:
    """Wu-Manber lookup tables for the patterns of `size` words that begin at `starts`.

    `shifts` maps a block of words to a lower bound on its distance from the end of any pattern.
    Patterns are bucketed by their last block and sorted within each bucket by a hash of all their
    words, which avoids comparing against every pattern that shares a common suffix.
    """

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, size: int):
        self.size = size
        self.block = min(_MAX_BLOCK_WORDS, (size + 1) // 2)
        self.slot_bits = min(len(hashes), len(starts) * size).bit_length() + 3
        max_shift = size - self.block + 1
        self.shifts = np.full(1 << self.slot_bits, max_shift, np.min_scalar_type(size))
        last_indices = starts + size - 1
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(hashes, last_indices - shift)] = shift
        keys = self._keys(hashes, last_indices)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.firsts = starts[order]

    def _slots(self, hashes: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        return _hash_ending_at(hashes, last_indices, self.block) >> 64 - self.slot_bits

    def _keys(self, hashes: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        pattern_hashes = (
            _hash_ending_at(hashes, last_indices, self.size) >> self.slot_bits
        )
        return self._slots(hashes, last_indices) << 64 - self.slot_bits | pattern_hashes

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Scan for word indices with a zero shift, where a pattern may end."""
        cursors = np.arange(self.size - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidates = [cursors[:0]]
        while cursors.size:
            shifts = self.shifts[self._slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate's start index and the start indices of the patterns it may match."""
        ends = self._stops(hashes)
        ends = ends[words.owners[ends] == words.owners[ends - self.size + 1]]
        keys = self._keys(hashes, ends)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, "right")
        for end, low, high in np.column_stack([ends, lows, highs])[
            lows < highs
        ].tolist():
            yield end - self.size + 1, self.firsts[low:high]


class _BenchmarkIndex:
    """Search index over benchmark items.

    Each pattern size has its own tables, so short items don't reduce the shifts for longer ones.
    """

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        words = Words.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        short_sizes = np.unique(
            words.counts[(words.counts > 0) & (words.counts < window)]
        )
        patterns = {
            size: words.bounds[:-1][words.counts == size]
            for size in short_sizes.tolist()
        }
        patterns[window] = words.windows(window)
        hashes = words.hashes
        self.tables = [
            _PatternTables(hashes, starts, size) for size, starts in patterns.items()
        ]
        self.words = Words(words.data, words.starts, words.bounds)

    def _items_with(
        self, phrase: bytes, starts: np.ndarray, size: int
    ) -> set[str | None]:
        matches = [
            start
            for start in starts.tolist()
            if self.words.phrase(start, size) == phrase
        ]
        item_indices = np.searchsorted(self.words.bounds, matches, "right") - 1
        return {self.item_ids[i] for i in item_indices}

    def search(self, texts: pa.Array) -> Columns:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        hashes = words.hashes
        is_hit = np.zeros(len(words), bool)
        ids_by_phrase = {}
        phrases_by_row = defaultdict(set)
        for tables in self.tables:
            for start, pattern_starts in tables.candidates(words, hashes):
                phrase = words.phrase(start, tables.size)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(
                        phrase, pattern_starts, tables.size
                    )
                if ids_by_phrase[phrase]:
                    is_hit[start : start + tables.size] = True
                    phrases_by_row[words.owners[start]].add(phrase)
        item_ids = [[]] * len(texts)
        for row, phrases in phrases_by_row.items():
            item_ids[row] = list(set().union(*map(ids_by_phrase.get, phrases)) - {None})
        return {
            "n_words": words.counts,
            "hit_spans": _find_hit_spans(words, is_hit),
            "item_ids": item_ids,
        }


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive matched words in each text."""
    hits = np.flatnonzero(is_hit)
    # Adding the row index leaves a gap between texts, so a span never crosses a text boundary.
    gapped = hits + words.owners[hits]
    starts = hits[np.diff(gapped, prepend=-2) != 1]
    ends = hits[np.diff(gapped, append=-2) != 1]
    text_offsets = words.bounds[words.owners[starts]]
    spans = to_struct_array(start=starts - text_offsets, end=ends + 1 - text_offsets)
    return to_list_array(np.searchsorted(starts, words.bounds), spans)


def _search_benchmark_items(
    df: DataFrame, items: DataFrame, window: int, text_col: str
) -> Column:
    index = df.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window)
    )

    def search(texts: pa.Array) -> Columns:
        return index.value.search(texts)

    return apply_text_kernel(
        df, search, [sanitize_text(text_col)], f"n_words long, {_FINDINGS_SCHEMA}"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. `spans` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("end")), merge_span
    )["words"]


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A document is contaminated if at least `min_hit_percent` percent of its words, and at least one
    word, are covered by matches of `window` consecutive words from a benchmark item. An item
    shorter than `window` must match in full.

    About `max_index_bytes` of benchmark text are indexed and broadcast at a time. A larger
    benchmark is searched in chunks, with the same result.
    """

    window: int = 13
    min_hit_percent: int = 5
    max_index_bytes: int = 16 << 20


DEFAULT_RULE = ContaminationRule()


def _with_contamination_result(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    text_col: str,
    result_col: str,
) -> DataFrame:
    """Add all contamination results to the documents as a struct column named `result_col`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    chunk_cols = [
        temp_column_name() for _ in range(ceil((n_bytes or 1) / rule.max_index_bytes))
    ]
    df = documents
    for chunk_id, chunk_col in enumerate(chunk_cols):
        # Materialize between searches so a task holds only one index in memory at a time.
        df = store(df) if chunk_id else df
        in_chunk = F.pmod(F.xxhash64("item_id", "text"), len(chunk_cols)) == chunk_id
        df = df.withColumn(
            chunk_col,
            _search_benchmark_items(
                df, items.filter(in_chunk).distinct(), rule.window, text_col
            ),
        )

    spans, item_ids = (
        F.sort_array(F.concat(*(F.col(chunk_col)[field] for chunk_col in chunk_cols)))
        for field in ("hit_spans", "item_ids")
    )
    n_words = F.col(chunk_cols[0])["n_words"]
    n_hit = _count_covered_words(spans)
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        F.array_distinct(item_ids).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )
    return df.withColumn(result_col, result).drop(*chunk_cols)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark` (`item_id`, `text`).

    - `hit_spans`: zero-based, end-exclusive spans of matched words. Spans found by different
      benchmark chunks may overlap.
    - `n_words`, `n_hit`: the total word count and the number of words covered by those spans.
    - `item_ids`: the distinct ids of the matched items, sorted as strings.
    - `contaminated`: whether the document is contaminated according to `rule`.

    Documents are not shuffled. Null or empty text, on either side, has no words and matches
    nothing. Matches from an item with a null id count as hits but aren't listed in `item_ids`.
    """
    result_col = temp_column_name()
    result_df = _with_contamination_result(
        documents, benchmark, rule, text_col, result_col
    )
    return with_struct_fields(result_df, F.col(result_col)).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    result_col = temp_column_name()
    result_df = _with_contamination_result(
        documents, benchmark, rule, text_col, result_col
    )
    return result_df.filter(~F.col(result_col)["contaminated"]).drop(result_col)
