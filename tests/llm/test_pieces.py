"""Tests for segmentation sampling (against exhaustive enumeration) and round-trip decoding."""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from footfall.llm import pieces, queries
from footfall.llm.pieces import (
    DEFAULT_MODEL_FILE,
    PieceModel,
    decode_pieces,
    sample_pieces,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


def segmentations(model: PieceModel, remaining: bytes) -> Iterator[tuple[int, ...]]:
    if not remaining:
        yield ()
    for size in range(1, len(remaining) + 1):
        if remaining[:size] in model.ids:
            for tail in segmentations(model, remaining[size:]):
                yield model.ids[remaining[:size]], *tail


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("thé  in", 0.15), ("other", 0.5)]
)
def test_samples_follow_exact_distribution(spark, model, text, alpha):
    n_samples = 20_000
    all_segmentations = list(segmentations(model, f" {text}".encode()))
    weights = np.exp(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in all_segmentations]
    )
    sampled_df = sample_pieces(
        documents(spark, enumerate([text] * n_samples)), model, alpha
    )
    observed = Counter(tuple(ids) for *_, ids in collect_rows(sampled_df))
    assert len(observed) > 3 and set(observed) <= set(all_segmentations)
    for ids, expected in zip(
        all_segmentations, n_samples * weights / weights.sum(), strict=True
    ):
        assert abs(observed[ids] - expected) <= 4.5 * expected**0.5 + 2


def test_sample_depends_only_on_text_key_and_seed(spark, model):
    rows = [(key, generate_prose(key % 3)) for key in range(9)]

    def collect_samples(df, **options) -> dict[int, list[int]]:
        return {
            key: ids
            for key, _, ids in collect_rows(sample_pieces(df, model, **options))
        }

    baseline = collect_samples(documents(spark, rows).coalesce(1))
    assert baseline == collect_samples(documents(spark, rows[::-1]).repartition(3))
    assert baseline[0] != baseline[3]
    assert baseline != collect_samples(documents(spark, rows).coalesce(1), seed=1)


def test_long_run_has_no_forced_piece_boundary(spark, model):
    rows = enumerate(["a" * 3 * pieces.LOCKSTEP_BYTES] * 60)
    sampled = collect_rows(sample_pieces(documents(spark, rows), model, alpha=0.0))
    boundaries = [set(model.sizes[ids].cumsum()[:-1]) for *_, ids in sampled]
    assert not set.intersection(*boundaries)


def test_sequential_and_vectorized_sampling_match(model, monkeypatch):
    texts = pa.array(
        [generate_prose(1, 500), "ab" * 900, " " * 700, "é😀\x00" * 50, ""]
    )
    seeds = np.arange(len(texts))
    vectorized = pieces._sample_segmentations(model, texts, seeds, 0.2)
    monkeypatch.setattr(pieces, "LOCKSTEP_BYTES", 0)
    assert pieces._sample_segmentations(model, texts, seeds, 0.2) == vectorized


def test_edge_case_texts_round_trip(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two  spaces "),
        (2, "é" * 5000),
        (3, " " * 5000),
        (4, "▁a▁▁ ▁"),
    ]
    source_df = documents(spark, rows, "piece_ids", "decoded").coalesce(2)
    result = collect_rows(decode_pieces(sample_pieces(source_df, model), model))
    assert_rows_equal(
        [(row[0], row[3]) for row in result], [(key, text or "") for key, text in rows]
    )
    assert all(bool(text) == bool(ids) for _, text, ids, _ in result)

    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    reference = SentencePieceProcessor(model_file=str(path))
    assert all(reference.decode(ids) == text for _, text, ids, _ in result if text)
    assert not any(
        reference.is_byte(next(ids for key, _, ids, _ in result if key == 2))
    )


def test_decoding_skips_special_and_invalid_ids(spark, model):
    word_id = model.ids[b" word"]
    lead_byte_id = int(model.byte_ids[0xC3])
    df = make_df(
        spark,
        [(None,), ([1, word_id, None, -5, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    decoded_df = decode_pieces(df, model, "ids").select("decoded")
    assert_rows_equal(decoded_df, [("",), ("word",), ("�",)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert collect_rows(queries.sample_verified_pieces(documents(spark, rows))) == [
        (1, [], 0, True)
    ] * len(rows)


def test_sample_corpus_encoding_is_lossless(spark, sample_dir):
    counts_df = queries.document_pieces(spark, sample_dir).groupBy("lossless").count()
    assert [lossless for lossless, _ in collect_rows(counts_df)] == [True]
