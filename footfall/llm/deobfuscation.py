"""Deobfuscate leetspeak, letter spacing and repeated letters with a noisy-channel model.

The candidate decodings of a text span form a lattice. The channel model scores how likely each
candidate is to be obfuscated as observed, a character model of the corpus scores the candidate
itself, and Viterbi decoding maximizes the product. Unobfuscated words skip the search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby, pairwise, product
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    Columns,
    Results,
    apply_partition_kernel,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
}
# Visible or invisible separators inserted within a word. The mask can also replace a vowel.
MASK = "*"
_JOINERS = (
    ".,-_/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    + MASK
)
SEPARATORS = " \t\n\v\f\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}" + _JOINERS

# Channel model log probabilities.
_SUBSTITUTION_LOG_PROB = -1.5
_REPETITION_LOG_PROB = -3.0
_SPACING_LOG_PROB = -0.7
# Unlike a gap between single characters, a gap between longer fragments nearly always ends a word.
_SPLIT_LOG_PROB = -6.0
_MASKED_VOWEL_LOG_PROB = -3.0
_LITERAL_SEPARATOR_LOG_PROB = -2.0
_LITERAL_SYMBOL_LOG_PROB = -5.0

# The character model uses 5-bit symbols: a word boundary, a-z, and five buckets for other letters.
_ORDER, _SYMBOL_BITS, _BOUNDARY = 4, 5, 0
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_UNICODE_PLANE_SIZE = 1 << 16

# Bit flags for character roles. `_SUFFIX` marks leetspeak that isn't trailing punctuation.
_LETTER = 1
_LEET = 2
_SUFFIX = 4
_SPACER = 8
_JOINER = 16


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if character.isalpha() else _BOUNDARY


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build symbol and role lookups by code point. The last entry covers all higher code points."""
    symbols = np.array(
        [_char_to_symbol(chr(code)) for code in range(_UNICODE_PLANE_SIZE)], np.uint8
    )
    roles = np.where(symbols == _BOUNDARY, 0, _LETTER).astype(np.uint8)
    chars_by_role = {
        _LEET: LEET_SUBSTITUTIONS,
        _SUFFIX: set(LEET_SUBSTITUTIONS) - set("!|"),
        _SPACER: SEPARATORS,
        _JOINER: _JOINERS,
    }
    for role, characters in chars_by_role.items():
        roles[[ord(character) for character in characters]] |= role
    return symbols, roles


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize full-width, circled and other variant letters with NFKC, then lowercase."""
    return [normalize("NFKC", text).lower() for text in texts.to_pylist()]


def _to_code_points(texts: list[str]) -> np.ndarray:
    """Concatenate the texts as code points, with a NUL (not a spacer) before and after each."""
    return np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le"), "<u4")


def _shift_flags(flags: np.ndarray, offset: int) -> np.ndarray:
    """Return `flags[i + offset]` for each index `i`, or zero where that is beyond either end."""
    padding = np.zeros(abs(offset), flags.dtype)
    if offset > 0:
        return np.concatenate([flags, padding])[offset:]
    return np.concatenate([padding, flags])[: len(flags)]


def _find_runs(flags: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of true flags. The first and last flag must be false."""
    return (np.flatnonzero(np.diff(flags)) + 1).reshape(-1, 2)


def _runs_to_indices(runs: np.ndarray) -> np.ndarray:
    """Expand (start, end) runs into the indices they cover."""
    lengths = runs[:, 1] - runs[:, 0]
    return np.repeat(runs[:, 1] - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def _is_letter_spacing(gaps: np.ndarray, is_isolated: np.ndarray) -> np.ndarray:
    """Flag gaps of any length within a sequence of three or more isolated characters."""
    is_link = is_isolated[gaps[:, 0] - 1] & is_isolated[gaps[:, 1]]
    has_next_link = (
        is_link
        & _shift_flags(is_link, 1)
        & (_shift_flags(gaps[:, 0], 1) == gaps[:, 1] + 1)
    )
    return has_next_link | _shift_flags(has_next_link, -1)


def _window_scores(windows: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Return the log probability of each column of symbols in `windows`."""
    contexts = np.zeros(windows.shape[1], np.int32)
    scores = np.zeros(windows.shape[1])
    for symbols in windows:
        ngrams = contexts << _SYMBOL_BITS | symbols
        scores += log_probs.take(ngrams) * (ngrams != _BOUNDARY)
        contexts = (ngrams & _NUM_CONTEXTS - 1) * (symbols != _BOUNDARY)
    return scores


def _find_unlikely_gaps(
    symbols: np.ndarray, gaps: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return the `gaps` between two fragments whose removal improves the text's score.

    N-grams can span a short fragment and reach the next gap, so each candidate is scored both with
    and without that neighbouring gap.
    """
    gaps = gaps[
        (symbols[gaps[:, 0] - 1] != _BOUNDARY) & (symbols[gaps[:, 1]] != _BOUNDARY)
    ]
    gapless = np.delete(symbols, _runs_to_indices(gaps))
    join_indices = gaps[:, 1] - np.diff(gaps).cumsum()
    lags = np.arange(1 - _ORDER, 0)[:, None]
    leads = np.arange(_ORDER - 1)[:, None]
    left_contexts = symbols.take(gaps[:, 0] + lags, mode="clip"), gapless.take(
        join_indices + lags, mode="clip"
    )
    right_contexts = symbols.take(gaps[:, 1] + leads, mode="clip"), gapless.take(
        join_indices + leads, mode="clip"
    )
    is_unlikely = np.zeros(len(gaps), bool)
    for left, right in product(left_contexts, right_contexts):
        is_new = (left is left_contexts[0]) | (left != left_contexts[0]).any(axis=0)
        is_new &= (right is right_contexts[0]) | (right != right_contexts[0]).any(
            axis=0
        )
        joined = np.vstack([left, right]).compress(is_new, axis=1)
        split = np.insert(joined, len(left), _BOUNDARY, axis=0)
        is_unlikely[is_new] |= _window_scores(
            joined, log_probs
        ) + _SPLIT_LOG_PROB > _window_scores(split, log_probs)
    return gaps[is_unlikely]


def _find_unlikely_double_letters(
    code_points: np.ndarray, repeat_indices: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return the `repeat_indices` where dropping the second of two equal letters raises the score.

    A letter affects only the few n-grams that contain it, so no search is needed.
    """
    radius = _ORDER - 1
    context = code_points.take(
        np.arange(-radius, radius + 1)[:, None] + repeat_indices, mode="clip"
    )
    windows = _build_code_point_tables()[0].take(context, mode="clip")
    collapsed = np.delete(windows, radius, axis=0)
    return repeat_indices[
        _window_scores(collapsed, log_probs) + _REPETITION_LOG_PROB
        > _window_scores(windows, log_probs)
    ]


def _decode_leet_symbols(
    code_points: np.ndarray, is_letter: np.ndarray, is_leet: np.ndarray
) -> np.ndarray:
    """Map code points to symbols, using the first substitution for leet runs next to a letter."""
    symbols = _build_code_point_tables()[0].take(code_points, mode="clip")
    runs = _find_runs(is_leet)
    indices = _runs_to_indices(runs[is_letter[runs[:, 0] - 1] | is_letter[runs[:, 1]]])
    for character, letters in LEET_SUBSTITUTIONS.items():
        symbols[indices[code_points[indices] == ord(character)]] = _char_to_symbol(
            letters[0]
        )
    return symbols


def _find_suspect_spans(
    code_points: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of possibly obfuscated spans and of the gaps between their fragments.

    A span is suspect if it has leetspeak next to a letter, a tripled letter, a double letter or gap
    that is unlikely under `log_probs`, punctuation between letters, or three consecutive isolated
    characters.
    """
    roles = _build_code_point_tables()[1].take(code_points, mode="clip")
    is_letter, is_leet, is_suffix, is_spacer, is_joiner = (
        roles & role != 0 for role in (_LETTER, _LEET, _SUFFIX, _SPACER, _JOINER)
    )
    in_word = is_letter | is_leet
    prev_in_word = _shift_flags(in_word, -1)
    next_in_word = _shift_flags(in_word, 1)
    is_inner_gap = is_joiner & prev_in_word & next_in_word
    gaps = _find_runs(is_spacer)
    is_inner_gap[
        _runs_to_indices(
            gaps[_is_letter_spacing(gaps, in_word & ~prev_in_word & ~next_in_word)]
        )
    ] = True
    symbols = _decode_leet_symbols(
        code_points, is_letter, is_suffix | is_leet & _shift_flags(is_letter, 1)
    )
    splits = _find_unlikely_gaps(symbols, gaps[~is_inner_gap[gaps[:, 0]]], log_probs)
    is_inner_gap[_runs_to_indices(splits)] = True
    is_doubled = is_letter & (code_points == _shift_flags(code_points, 1))
    is_suspect = (
        is_inner_gap
        | is_doubled & _shift_flags(is_doubled, 1)
        | is_letter & (_shift_flags(is_leet, -1) | _shift_flags(is_suffix, 1))
    )
    is_suspect[
        _find_unlikely_double_letters(
            code_points, np.flatnonzero(is_doubled) + 1, log_probs
        )
    ] = True
    spans = _find_runs(in_word | is_inner_gap)
    suspect_spans = spans[
        np.unique(np.searchsorted(spans[:, 1], np.flatnonzero(is_suspect)))
    ]
    # Skip spans with no letters, which are numbers or dates.
    return (
        suspect_spans[np.logical_or.reduceat(is_letter, suspect_spans.ravel())[::2]],
        splits,
    )


class DecodingCandidate(NamedTuple):
    text: str
    log_probability: float


def get_decoding_candidates(character: str, count: int) -> list[DecodingCandidate]:
    """Return the lattice edges for a run of `count` equal characters, with the literal first."""
    literal = character * count
    if character in SEPARATORS:
        vowels = [
            DecodingCandidate(vowel, _MASKED_VOWEL_LOG_PROB)
            for vowel in "aeiou"
            if character == MASK
        ]
        return [
            DecodingCandidate(literal, _LITERAL_SEPARATOR_LOG_PROB),
            DecodingCandidate("", _SPACING_LOG_PROB),
            *vowels,
        ]
    if character not in LEET_SUBSTITUTIONS:
        collapsed = [
            DecodingCandidate(character * length, _REPETITION_LOG_PROB)
            for length in (1, 2)
            if length < count
        ]
        return [DecodingCandidate(literal, 0.0), *collapsed]
    substitutions = [
        DecodingCandidate(
            letter * length,
            _SUBSTITUTION_LOG_PROB + _REPETITION_LOG_PROB * (length < count),
        )
        for letter in LEET_SUBSTITUTIONS[character]
        for length in (1, 2)[:count]
    ]
    return [DecodingCandidate(literal, _LITERAL_SYMBOL_LOG_PROB), *substitutions]


@lru_cache(maxsize=1024)
def _build_edges(character: str, count: int) -> list[tuple[str, float, bytes]]:
    return [
        (*edge, bytes(map(_char_to_symbol, edge.text)))
        for edge in get_decoding_candidates(character, count)
    ]


def _build_lattice(
    segments: tuple[str, ...],
) -> Iterator[list[tuple[str, float, bytes]]]:
    """Yield the edges for each step over alternating fragments and gaps, then a final boundary."""
    for i, segment in enumerate(segments):
        if i % 2:
            yield [(segment, 0.0, bytes([_BOUNDARY])), ("", _SPLIT_LOG_PROB, b"")]
        else:
            yield from (
                _build_edges(character, len(list(run)))
                for character, run in groupby(segment)
            )
    yield _build_edges("\0", 1)


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model: each symbol's log probability given the prior three in its word."""

    log_probabilities: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts using Witten-Bell interpolation across all orders."""
        probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
        for order in range(1, _ORDER + 1):
            freqs = counts.reshape(-1, _NUM_SYMBOLS ** (order - 1), _NUM_SYMBOLS).sum(
                axis=0
            )
            n_types = np.maximum(np.count_nonzero(freqs, axis=1, keepdims=True), 1)
            backoff_probs = np.tile(probs, (len(freqs) // len(probs), 1))
            probs = (freqs + n_types * backoff_probs) / (
                freqs.sum(axis=1, keepdims=True) + n_types
            )
        return cls(np.log(probs).ravel().astype(np.float32))

    def decode(self, *segments: str) -> str:
        """Return the most likely decoding of a lowercase span between two word boundaries.

        Pass the span as a single segment, or as fragments alternating with the gaps between them.
        """
        log_probs = memoryview(self.log_probabilities)
        # Viterbi state per context: the best score and its path as a linked list of backpointers.
        states = {_BOUNDARY: (0.0, None)}
        for edges in _build_lattice(segments):
            next_states = {}
            for text, channel_score, symbols in edges:
                for context, (score, path) in states.items():
                    score += channel_score
                    for symbol in symbols:
                        if ngram := context << _SYMBOL_BITS | symbol:
                            score += log_probs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else _BOUNDARY
                    if context not in next_states or score > next_states[context][0]:
                        next_states[context] = (score, (text, path))
            states = next_states
        parts, (_, path) = [], states[_BOUNDARY][1]
        while path:
            text, path = path
            parts.append(text)
        return "".join(reversed(parts))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Normalize and lowercase the texts, replacing each suspect span with its best decoding."""
        normalized = _normalize_texts(texts)
        decode = cache(self.decode)
        offsets = np.cumsum([1, *(len(text) + 1 for text in normalized)])
        spans, splits = _find_suspect_spans(
            _to_code_points(normalized), self.log_probabilities
        )
        rows = np.searchsorted(offsets, spans[:, 0], "right") - 1
        split_ranges = np.searchsorted(splits.ravel(), spans)
        split_bounds = (
            (splits - offsets[np.searchsorted(offsets, splits, "right") - 1])
            .ravel()
            .tolist()
        )
        span_records = np.column_stack(
            [rows, spans - offsets[rows, None], split_ranges]
        ).tolist()
        for row, row_spans in groupby(span_records, key=lambda record: record[0]):
            text, parts, cursor = normalized[row], [], 0
            for _, start, end, first, last in row_spans:
                segments = (
                    text[low:high]
                    for low, high in pairwise([start, *split_bounds[first:last], end])
                )
                parts += [text[cursor:start], decode(*segments)]
                cursor = end
            normalized[row] = "".join([*parts, text[cursor:]])
        return pa.array(normalized, pa.string())


def _count_ngrams(batches: Batches) -> Results:
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for (texts,) in batches:
        code_points = _to_code_points(_normalize_texts(texts))
        symbols = _build_code_point_tables()[0].take(code_points, mode="clip")
        ngrams = symbols.astype(np.int32)
        prev_symbols = _shift_flags(symbols, -1)
        in_word = prev_symbols != _BOUNDARY
        for lag in range(1, _ORDER):
            ngrams |= prev_symbols.astype(np.int32) << lag * _SYMBOL_BITS
            prev_symbols = _shift_flags(prev_symbols, -1) * in_word
        np.add.at(counts, ngrams, 1)
    # Skip n-gram 0, since consecutive word boundaries don't count as an observation.
    observed = np.flatnonzero(counts[1:]) + 1
    yield {"gram": observed, "count": counts[observed]}


def fit_character_model(documents: DataFrame, text_col: str = "text") -> CharacterModel:
    """Fit a character 4-gram model. There are at most 2^20 distinct 4-grams for any corpus."""
    partial_counts = apply_partition_kernel(
        documents.select(sanitize_text(text_col)), _count_ngrams, "gram int, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel.from_counts(counts)


def restore_text(
    documents: DataFrame, model: CharacterModel, text_col: str = "text"
) -> DataFrame:
    """Add a `restored` column with the lowercased, deobfuscated text (empty for null input)."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def restore(texts: pa.Array) -> Columns:
        return {"restored": broadcast_model.value.restore(texts)}

    restored = apply_text_kernel(
        documents, restore, [sanitize_text(text_col)], "restored string"
    )
    return with_struct_fields(documents, restored)
