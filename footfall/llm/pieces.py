"""SentencePiece segmentation sampling for subword regularization, with lossless decoding.

Segmentations are sampled by forward filtering and backward sampling (Kudo, 2018), with probability
proportional to the product of their piece probabilities, each raised to the power `alpha`.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import exp, log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.batches import (
    Columns,
    to_list_array,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.words import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    strings_to_buffers,
    mix64,
    offsets_to_group_ids,
    buffers_to_strings,
    wrap_strings,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Runs up to this length are vectorized together, with one array step per byte. Longer runs would
# have few others to share those steps with, so they use a scalar loop. Both give the same sample.
LOCKSTEP_BYTES = 2048

_SPACE_MARK = "▁"
_NONE = -1
# Low enough that byte fallback is used only when no piece covers a character.
_BYTE_WEIGHT = -1000.0
# Larger batches reuse more lattices across repeated words.
_BATCH_BYTES = 2 << 20


def _starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with bytes and log probabilities by id, and id lookups for pieces and bytes."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model with byte fallback, by default from the `TOKENIZER_DIR` directory.

        Unigram scores are already log probabilities. BPE scores are only ranks, so they are
        converted to probabilities using Zipf's law.
        """
        path = path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
        sp = SentencePieceProcessor(model_file=path)
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(sp.is_byte(byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text"
            )
        all_ids = list(range(sp.get_piece_size()))
        type_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        text_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in type_checks], axis=0)
        ).tolist()
        text_bytes = [
            piece.replace(_SPACE_MARK, " ").encode()
            for piece in sp.id_to_piece(text_ids)
        ]
        surfaces = dict(zip(text_ids, text_bytes, strict=True))
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        scores = np.array(sp.get_score(all_ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(text_ids) + 1)
            scores[text_ids] = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            surfaces=[surfaces.get(piece_id, b"") for piece_id in all_ids],
            log_probabilities=scores,
            ids=dict(zip(text_bytes, text_ids, strict=True)),
            byte_ids=np.array(byte_ids, np.int32),
            prefix=(
                b" " if sp.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
            ),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(surface) for surface in self.surfaces])

    @cached_property
    def spellings(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    @cached_property
    def shorter(self) -> np.ndarray:
        """Suffix links from each piece to the longest piece that is a proper suffix of it.

        Following them from the longest piece ending at a position visits all pieces ending there.
        """
        suffix_links = np.full(len(self.surfaces), _NONE)
        for surface, piece_id in self.ids.items():
            if len(surface) > 1:
                suffixes = (surface[start:] for start in range(1, len(surface)))
                suffix_ids = (
                    self.ids[suffix] for suffix in suffixes if suffix in self.ids
                )
                suffix_links[piece_id] = next(suffix_ids, self.byte_ids[surface[-1]])
        return suffix_links

    @cached_property
    def spanned(self) -> np.ndarray:
        """Mask of the byte pairs that occur in any piece, indexed as big-endian 16-bit integers."""
        pair_mask = np.zeros(1 << 16, bool)
        pair_mask[
            [left << 8 | right for piece in self.ids for left, right in pairwise(piece)]
        ] = True
        return pair_mask

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The child table, indexed by `256 * node + byte` (0 if none), and each node's piece id."""
        prefixes = sorted(
            {piece[:size] for piece in self.ids for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros(256 * len(nodes), np.min_scalar_type(len(nodes)))
        edges = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        children[edges] = np.arange(1, len(nodes))
        return children, np.array([self.ids.get(prefix, _NONE) for prefix in prefixes])


class _Lattices:
    """Forward-filtered segmentation lattices for a batch of byte runs.

    Each run has a start node and one node after each byte. `ends` holds each run's final node.
    """

    def __init__(self, model: PieceModel, runs: pa.Array, alpha: float):
        data, offsets = strings_to_buffers(runs)
        self.model = model
        self.weights = alpha * model.log_probabilities
        self.weights[model.byte_ids] = _BYTE_WEIGHT
        self.ends = offsets[1:] + np.arange(len(runs))
        self.longest = np.insert(
            self._longest_pieces(data, offsets), offsets[:-1], _NONE
        )
        self.forward = np.zeros(len(self.longest))
        starts = self.ends - np.diff(offsets) + 1
        is_long = np.diff(offsets) > LOCKSTEP_BYTES
        for start, end in zip(starts[is_long], self.ends[is_long], strict=True):
            self._sum_paths_along(range(start, end + 1))
        nodes = starts[~is_long]
        ends = self.ends[~is_long]
        while nodes.size:
            self._sum_paths(nodes)
            active = np.flatnonzero(nodes < ends)
            nodes, ends = nodes[active] + 1, ends[active]

    def _longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each byte by walking the trie from each character."""
        children, node_pieces = self.model.trie
        longest = self.model.byte_ids[data].astype(np.int64)
        continues_run = np.ones(len(data) + 1, bool)
        continues_run[offsets] = False
        positions = np.flatnonzero(_starts_character(data))
        nodes = np.zeros(len(positions), np.int64)
        while positions.size:
            nodes = children[256 * nodes + data[positions]].astype(np.int64)
            pieces = node_pieces[nodes]
            matched = np.flatnonzero(pieces != _NONE)
            longest[positions[matched]] = pieces[matched]
            active = np.flatnonzero((nodes != 0) & continues_run[positions + 1])
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest

    def _through(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the log total weight of the paths to each node that end with the given piece."""
        return self.forward[nodes - self.model.sizes[pieces]] + self.weights[pieces]

    def _sum_paths(self, nodes: np.ndarray) -> None:
        pieces = self.longest[nodes]
        self.forward[nodes] = self._through(nodes, pieces)
        while (active := np.flatnonzero(self.model.shorter[pieces] != _NONE)).size:
            nodes = nodes[active]
            pieces = self.model.shorter[pieces[active]]
            self.forward[nodes] = np.logaddexp(
                self.forward[nodes], self._through(nodes, pieces)
            )

    def _sum_paths_along(self, nodes: range) -> None:
        tables = (
            self.forward,
            self.longest,
            self.weights,
            self.model.sizes,
            self.model.shorter,
        )
        forward, longest, weights, sizes, suffix_links = map(memoryview, tables)
        for node in nodes:
            piece, scores = longest[node], []
            while piece != _NONE:
                scores.append(forward[node - sizes[piece]] + weights[piece])
                piece = suffix_links[piece]
            max_score = max(scores)
            forward[node] = max_score + log(
                sum(exp(score - max_score) for score in scores)
            )

    def last_pieces(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample each node's incoming piece in proportion to path weight, given uniform draws."""
        sampled = self.longest[nodes]
        pieces = sampled.copy()
        pending = np.arange(len(nodes))
        while pending.size:
            draws = draws - np.exp(self._through(nodes, pieces) - self.forward[nodes])
            pieces = self.model.shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NONE))
            pending, nodes = pending[active], nodes[active]
            pieces, draws = pieces[active], draws[active]
            sampled[pending] = pieces
        return sampled


def _find_run_bounds(
    model: PieceModel, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Find the offsets that no piece can span, which split a lattice into independent runs."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _draw_uniform(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (mix64(keys + positions.view(np.uint64) * GOLDEN_RATIO_64) >> 11).view(
        np.int64
    ) * 2.0**-53


def _backtrack(sizes: list[int]) -> list[int]:
    """Return the positions visited from end to start, stepping back by the size at each one."""
    path, position = [], len(sizes) - 1
    while position >= 0:
        path.append(position)
        position -= sizes[position]
    return path


def _sample_segmentations(
    model: PieceModel, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    """Forward-filter each distinct run once, then backward-sample all occurrences together."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), b"", wrap_strings(texts, before=model.prefix)
    )
    data, text_offsets = strings_to_buffers(prefixed)
    run_offsets = _find_run_bounds(model, data, text_offsets)
    runs = buffers_to_strings(data, run_offsets).dictionary_encode()
    lattices = _Lattices(model, runs.dictionary, alpha)
    # Each draw hashes the row's seed and the position in its text, so batching doesn't affect it.
    keys = seeds.view(np.uint64) - text_offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64
    keys = keys[offsets_to_group_ids(np.searchsorted(run_offsets, text_offsets))]
    cursors = run_offsets[1:]
    nodes = lattices.ends[runs.indices.to_numpy()]
    piece_by_start = np.full(len(data), _NONE, np.int32)
    is_long = np.diff(run_offsets) > LOCKSTEP_BYTES
    for run in np.flatnonzero(is_long):
        positions = np.arange(run_offsets[run], cursors[run]) + 1
        pieces = lattices.last_pieces(
            positions - cursors[run] + nodes[run], _draw_uniform(keys[run], positions)
        )
        path = _backtrack(model.sizes[pieces].tolist())
        piece_by_start[positions[path] - model.sizes[pieces[path]]] = pieces[path]
    cursors = cursors[~is_long]
    nodes = nodes[~is_long]
    keys = keys[~is_long]
    while cursors.size:
        pieces = lattices.last_pieces(nodes, _draw_uniform(keys, cursors))
        sizes = model.sizes[pieces]
        cursors, nodes = cursors - sizes, nodes - sizes
        piece_by_start[cursors] = pieces
        active = np.flatnonzero(lattices.longest[nodes] != _NONE)
        cursors = cursors[active]
        nodes = nodes[active]
        keys = keys[active]
    starts = np.flatnonzero(piece_by_start != _NONE)
    return to_list_array(np.searchsorted(starts, text_offsets), piece_by_start[starts])


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(model.surfaces)))
    data, offsets = strings_to_buffers(
        model.spellings.take(pc.if_else(in_vocab, ids, None))
    )
    text_bytes = buffers_to_strings(
        data, offsets[sizes_to_offsets(id_lists.value_lengths().to_numpy())]
    ).to_pylist()
    return pa.array(
        [
            text.removeprefix(model.prefix).decode(errors="replace")
            for text in text_bytes
        ]
    )


def sample_pieces(
    documents: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add a `piece_ids` column with a sampled segmentation of the text, without a shuffle.

    With `alpha=0`, all segmentations are equally likely; larger values favour the most probable
    one. Sampling depends only on the text, `key` (null is a valid key) and `seed`, so duplicate
    rows and task retries give the same result. Use a different seed for each epoch.

    Text is not normalized, special token names are treated as plain text, and out-of-vocabulary
    characters use byte fallback. Null or empty text yields no pieces. If `verify` is set, the ids
    are decoded in the same pass and a `lossless` column reports whether the text round-trips.
    """
    if not 0 <= alpha <= 20:
        raise ValueError("alpha must be between 0 and 20")
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> Columns:
        columns = {
            "piece_ids": _sample_segmentations(
                model_bc.value, texts, seeds.to_numpy(), alpha
            )
        }
        if verify:
            columns["lossless"] = pc.equal(
                _decode(model_bc.value, columns["piece_ids"]), texts
            )
        return columns

    inputs = [
        sanitize_text(text),
        F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("string")),
    ]
    schema = "piece_ids array<int>" + (", lossless boolean" if verify else "")
    return with_struct_fields(
        documents,
        apply_text_kernel(documents, sample_batch, inputs, schema, _BATCH_BYTES),
    )


def decode_pieces(
    rows: DataFrame, model: PieceModel, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` column. Sampled ids reproduce the original text exactly.

    A null list decodes to an empty string. Null, special and out-of-vocabulary ids are skipped.
    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    model_bc = rows.sparkSession.sparkContext.broadcast(model)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"decoded": _decode(model_bc.value, id_lists)}

    ids = F.coalesce(F.col(piece_ids), F.array())
    return with_struct_fields(
        rows, apply_text_kernel(rows, decode_batch, [ids], "decoded string")
    )
