"""Quality filtering with count-based rules and a conditional random field (CRF) for boilerplate.

The CRF is a linear chain over a document's lines, so ambiguous lines take the label of their
neighbours. Lines are split on line feeds and words on ASCII whitespace.
"""

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from footfall.llm.batches import (
    Columns,
    to_list_array,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.fitting import sample_labelled_documents, minimize
from footfall.llm.words import (
    WHITE_SPACE,
    Words,
    sizes_to_offsets,
    mix64,
    offsets_to_group_ids,
    rolling_hashes,
)

# Label for content lines. Boilerplate lines are labelled 0.
CONTENT_LABEL = 1
REPEAT_WINDOW = 5

# Byte categories counted per line. A non-ASCII character is one letter plus continuation bytes.
_BYTE_KINDS = {
    "other": b"",
    "letter": ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".?",
    "pause": b",;:",
    "exclamation": b"!",
    "space": b" ",
    "continuation": bytes(range(0x80, 0xC0)),
}
_KIND = {name: index for index, name in enumerate(_BYTE_KINDS)}
_KIND_OF_BYTE = bytes(
    next(
        (_KIND[name] for name, members in _BYTE_KINDS.items() if byte in members),
        _KIND["other"],
    )
    for byte in range(256)
)
_RATIO_BYTE_KINDS = (
    "other",
    "capital",
    "digit",
    "symbol",
    "stop",
    "pause",
    "exclamation",
)

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "starts_with_capital",
    "ends_with_stop",
    "is_duplicate",
    "repeated_window_share",
    "repeated_word_share",
    *(f"{kind}_share" for kind in _RATIO_BYTE_KINDS),
)

# Lines per training chain, and the maximum number of consecutive lines sampled per document.
_CHAIN_LINES = 32
_RUN_LINES = 4

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


def _in_repeated_window(word_codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Flag the words covered by an n-gram that occurs more than once in the same text."""
    keys = texts << 32 | word_codes
    end_text_ids = texts[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(texts[: len(end_text_ids)] == end_text_ids)
    hashes = rolling_hashes(mix64(keys.view(np.uint64)), REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    pairs = starts[order[np.stack([hash_matches, hash_matches + 1])]]
    for offset in range(REPEAT_WINDOW):
        pairs = pairs[:, keys[pairs[0] + offset] == keys[pairs[1] + offset]]
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[pairs + offset] = True
    return is_repeated


class _LineStats:
    """Statistics for each non-blank line in a batch of texts."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        line_offsets = sizes_to_offsets(line_lists.value_lengths().to_numpy())
        words = Words.split(lines, WHITE_SPACE, lower=False)
        line_text_ids = offsets_to_group_ids(line_offsets)
        nonblank = np.flatnonzero(words.counts)
        self.texts = line_text_ids[nonblank]
        self.bounds = np.searchsorted(nonblank, line_offsets)
        self.numbers = nonblank - line_offsets[self.texts]
        self.words = words.counts[nonblank]

        word_offsets = sizes_to_offsets(self.words)
        byte_offsets = words.starts[word_offsets]
        kinds = np.frombuffer(words.data.translate(_KIND_OF_BYTE), np.uint8)
        bins = offsets_to_group_ids(byte_offsets) * len(_KIND) + kinds
        self.kinds = np.bincount(bins, minlength=len(nonblank) * len(_KIND)).reshape(
            -1, len(_KIND)
        )
        self.characters = self.kinds[:, : _KIND["space"]].sum(axis=1)
        self.first_kind = kinds[byte_offsets[:-1]]
        self.last_kind = kinds[byte_offsets[1:] - 2]

        line_keys = (
            self.texts << 32 | lines.dictionary_encode().indices.to_numpy()[nonblank]
        )
        self.is_duplicate = np.ones(len(nonblank), bool)
        self.is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
        word_codes = words.codes()
        in_repeated_ngram = _in_repeated_window(word_codes, line_text_ids[words.owners])
        self.in_windows = np.diff(sizes_to_offsets(in_repeated_ngram)[word_offsets])
        repeats_previous = np.diff(words.owners << 32 | word_codes, prepend=-1) == 0
        self.repeats = np.diff(sizes_to_offsets(repeats_previous)[word_offsets])

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line integer counts for each text."""
        return np.diff(sizes_to_offsets(counts)[self.bounds])

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per line and columns in `FEATURES` order."""
        ratios = (
            self.kinds[:, [_KIND[kind] for kind in _RATIO_BYTE_KINDS]]
            / self.characters[:, None]
        )
        return np.column_stack(
            [
                np.ones(len(self.words)),
                np.log10(self.words),
                np.log10(self.characters / self.words),
                self.first_kind == _KIND["capital"],
                self.last_kind == _KIND["stop"],
                self.is_duplicate,
                self.in_windows / self.words,
                self.repeats / self.words,
                np.sqrt(ratios),
            ]
        )


@dataclass(frozen=True)
class LineModel:
    """A linear-chain CRF. A label sequence's score sums the dot product of `weights` and
    `FEATURES` for each content line, plus `transitions[a, b]` wherever label `b` follows `a`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def best_labels(self, content_scores: list[float]) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties favour content."""
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions.tolist()
        )
        best_boilerplate = 0.0
        best_content = 0.0
        backpointers = []
        for line, score in enumerate(content_scores):
            if line:
                boilerplate_paths = (
                    best_boilerplate + stay_boilerplate,
                    best_content + to_boilerplate,
                )
                content_paths = (
                    best_boilerplate + to_content,
                    best_content + stay_content,
                )
                backpointers.append(
                    (
                        boilerplate_paths[1] >= boilerplate_paths[0],
                        content_paths[1] >= content_paths[0],
                    )
                )
                best_boilerplate = max(boilerplate_paths)
                best_content = max(content_paths)
            best_content += score
        labels = [int(best_content >= best_boilerplate)] if content_scores else []
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def chain_loss(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log likelihood of `labels[line, chain]` and its gradient.

    Uses the forward-backward algorithm. `parameters` holds the feature weights followed by the
    four transition scores.
    """
    scores = features @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    offsets = np.maximum(scores, 0)
    emissions = np.exp(np.stack([-offsets, scores - offsets], axis=-1))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.ones((*labels.shape, 1))
    for line in range(len(labels)):
        if line:
            forward[line] *= forward[line - 1] @ exp_transitions
        scales[line] = forward[line] @ np.ones((2, 1))
        forward[line] /= scales[line]
    expected_transitions = np.zeros((2, 2))
    for line in range(len(labels) - 1, 0, -1):
        weighted_backward = emissions[line] * backward[line] / scales[line]
        backward[line - 1] = weighted_backward @ exp_transitions.T
        expected_transitions += (
            forward[line - 1].T @ weighted_backward * exp_transitions
        )
    observed_transitions = np.bincount(
        (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
    )
    observed_score = (scores * labels).sum() + observed_transitions @ parameters[-4:]
    errors = forward[..., CONTENT_LABEL] * backward[..., CONTENT_LABEL] - labels
    gradient = [
        np.tensordot(errors, features, 2),
        expected_transitions.ravel() - observed_transitions,
    ]
    return np.log(scales).sum() + offsets.sum() - observed_score, np.concatenate(
        gradient
    )


def _sample_training_runs(texts: pa.Array, draws: pa.Array) -> Columns:
    """Extract features for a short run of lines at a random position in each text."""
    stats = _LineStats(texts)
    n_positions = np.maximum(np.diff(stats.bounds) - _RUN_LINES + 1, 1)
    starts = stats.bounds[:-1] + draws.to_numpy() % n_positions
    run_positions = np.arange(len(stats.texts)) - starts[stats.texts]
    is_sampled = (run_positions >= 0) & (run_positions < _RUN_LINES)
    offsets = sizes_to_offsets(stats.totals(is_sampled) * len(FEATURES))
    return {"features": to_list_array(offsets, stats.features()[is_sampled].ravel())}


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 10_000,
    text: str = "text",
) -> LineModel:
    """Fit the line CRF from the document-level `labels`, where 1 means good quality.

    A short run of lines is sampled from each of up to `max_examples` labelled documents and
    inherits the document's label. The runs are concatenated in random order to create transitions
    between content and boilerplate, which a single document's label cannot provide. If either
    class is missing from the sample, the model labels every line as content.
    """
    sample = sample_labelled_documents(documents, labels, label, max_examples, text)
    runs = apply_text_kernel(
        sample,
        _sample_training_runs,
        [sample.text, sample.draw],
        "features array<double>",
    )
    table = (
        sample.select("draw", "label", runs["features"].alias("run"))
        .toArrow()
        .sort_by("draw")
    )
    features = pc.list_flatten(table["run"]).to_numpy().reshape(-1, len(FEATURES))
    run_lengths = pc.list_value_length(table["run"]).to_numpy() // len(FEATURES)
    line_labels = np.repeat(table["label"].to_numpy(), run_lengths)
    if len(np.unique(line_labels)) < 2:
        return LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    # Pad the last chain by wrapping around to the first lines.
    n_chains = -(-len(line_labels) // _CHAIN_LINES)
    indices = np.resize(np.arange(len(line_labels)), (n_chains, _CHAIN_LINES)).T.copy()
    features, line_labels = features[indices], line_labels[indices]
    fitted = minimize(
        lambda params: chain_loss(params, features, line_labels),
        len(FEATURES) + 4,
        ridge=0.1,
    )
    return LineModel(fitted[:-4], fitted[-4:].reshape(2, 2))


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


DEFAULT_THRESHOLDS = QualityThresholds()


def _compute_quality_result(
    documents: DataFrame, model: LineModel, thresholds: QualityThresholds, text: str
) -> Column:
    def assess_batch(texts: pa.Array) -> Columns:
        stats = _LineStats(texts)
        scores = (stats.features() @ model.weights).tolist()
        labels = [
            model.best_labels(scores[start:end])
            for start, end in pairwise(stats.bounds)
        ]
        is_content = np.concatenate(labels) == CONTENT_LABEL
        n_words = stats.totals(stats.words)
        n_repeated = stats.totals(stats.in_windows)
        n_chars = stats.totals(stats.characters)
        content_share = stats.totals(stats.characters * is_content) / np.maximum(
            n_chars, 1
        )
        failed = (n_words < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * n_words
        )
        return {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": stats.totals(stats.kinds[:, _KIND["symbol"]]),
            "n_dup_lines": stats.totals(stats.is_duplicate),
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (content_share >= thresholds.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": to_list_array(
                sizes_to_offsets(~is_content)[stats.bounds], stats.numbers[~is_content]
            ),
        }

    return apply_text_kernel(
        documents, assess_batch, [sanitize_text(text)], _QUALITY_SCHEMA
    )


def assess_quality(
    documents: DataFrame,
    model: LineModel,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics, line labels and a `kept` flag, without a shuffle.

    - `n_words`, `word_chars`: number of words and of code points in those words.
    - `n_symbols`: number of characters from the set `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in 5-grams that occur more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `boilerplate_lines`: zero-based indices of the boilerplate lines.
    - `content_share`: fraction of `word_chars` in content lines.
    - `kept`: whether the count-based rules pass and `content_share` meets its threshold.

    Null or empty text gets zero for every metric and is not kept.
    """
    return with_struct_fields(
        documents, _compute_quality_result(documents, model, thresholds, text)
    )


def drop_low_quality(
    documents: DataFrame,
    model: LineModel,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, unchanged."""
    return documents.filter(
        _compute_quality_result(documents, model, thresholds, text)["kept"]
    )
