"""Test quality counts against plain Python, and the line model against brute force and labels."""

import random
from collections import Counter
from itertools import pairwise, product
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.quality import (
    LineModel,
    chain_loss,
    drop_low_quality,
    fit_line_model,
    assess_quality,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    spaced_words,
    read_table_rows,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = spaced_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(5)}
    chars = "".join(words)
    n_symbols = sum(map(chars.count, "#*$%&|<>"))
    counts = (len(words), len(chars), n_symbols, len(lines) - len(set(lines)))
    return (
        doc_id,
        *counts,
        len(repeated),
        len(words) < 10 or 5 * len(repeated) > len(words),
    )


def generate_menu_text(seed: int, n_words: int = 30) -> str:
    return generate_prose(seed, n_words).replace(".", "").replace(" ", " | ")


def labelling_score(scores, transitions, labels) -> float:
    return np.dot(scores, labels) + sum(transitions[pair] for pair in pairwise(labels))


@pytest.fixture(scope="module")
def model(spark) -> LineModel:
    rows = [
        (seed, generate_prose(seed) if seed % 3 else generate_menu_text(seed))
        for seed in range(150)
    ]
    labels_df = make_df(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(150)], LABEL_SCHEMA
    )
    return fit_line_model(documents(spark, rows), labels_df)


def test_viterbi_finds_highest_scoring_labelling():
    rng = np.random.default_rng(0)
    for n_lines in [*range(8)] * 20:
        scores, transitions = rng.normal(size=n_lines), rng.normal(size=(2, 2))
        all_labellings = product((0, 1), repeat=n_lines)
        best = max(
            all_labellings,
            key=lambda labels: labelling_score(scores, transitions, labels),
        )
        assert LineModel(np.zeros(0), transitions).best_labels(scores.tolist()) == list(
            best
        )
    assert LineModel(np.zeros(0), np.zeros((2, 2))).best_labels([0.0] * 3) == [1, 1, 1]


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5, 1, 3))
    labels = rng.integers(2, size=(5, 1))
    weights = rng.normal(size=7)

    def brute_force_loss(parameters) -> float:
        potentials = (features[:, 0] @ parameters[:3], parameters[3:].reshape(2, 2))
        all_scores = [
            labelling_score(*potentials, labels) for labels in product((0, 1), repeat=5)
        ]
        return np.logaddexp.reduce(all_scores) - labelling_score(
            *potentials, labels[:, 0]
        )

    numerical_gradient = [
        (brute_force_loss(weights + step) - brute_force_loss(weights - step)) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    loss, gradient = chain_loss(weights, features, labels)
    assert [loss, *gradient] == pytest.approx(
        [brute_force_loss(weights), *numerical_gradient], abs=1e-6
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark, model):
    rng = random.Random(0)
    parts = ["a ", "A ", "a ", "é<|> ", "\n", "\r\n", "a a\n"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(parts, k=n % 40))) for n in range(300)
    ]
    quality_df = assess_quality(documents(spark, rows, "kept", "n_words"), model)
    assert_rows_equal(
        quality_df.select(*COUNT_COLUMNS, "base_failed"),
        [reference_counts(*row) for row in rows],
    )


def test_filters_documents_by_content_share(spark, model):
    content = generate_prose(500, 80).replace("\n", " ")
    boilerplate = generate_menu_text(501, 25).replace("\n", " | ")
    mostly_boilerplate = "\n".join([generate_menu_text(502, 200), content])
    df = documents(
        spark,
        [(1, f"{boilerplate}\n\n{content}"), (2, mostly_boilerplate), (3, None)],
        "kept",
    )
    quality_by_id = {row.doc_id: row for row in assess_quality(df, model).collect()}
    assert quality_by_id[1].boilerplate_lines == [0]
    assert (
        quality_by_id[1].content_share
        == len(content.replace(" ", "")) / quality_by_id[1].word_chars
    )
    assert 0 < quality_by_id[2].content_share < 0.5 and not quality_by_id[2].base_failed
    assert collect_rows(drop_low_quality(df, model).select("doc_id", "kept")) == [
        (1, "clash")
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_prose(1)), (None, generate_prose(2))]]
)
def test_all_lines_are_content_when_a_label_class_is_missing(spark, rows):
    labels_df = make_df(spark, [(1, 1), (1, None), (None, 0)], LABEL_SCHEMA)
    source_df = documents(spark, rows, "label", "quality")
    filtered_df = drop_low_quality(source_df, fit_line_model(source_df, labels_df))
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[1]]
    )


def test_report_has_exact_counts_and_matches_held_out_labels(spark, sample_dir):
    report_df = queries.document_quality(spark, sample_dir)
    rows = collect_rows(report_df.select(*COUNT_COLUMNS, "base_failed", "kept"))
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        [row[:-1] for row in rows], [reference_counts(*row) for row in texts]
    )
    predictions = {row[0]: row[-1] for row in rows}
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        fmean(
            predictions[id_] == label
            for id_, label in labels
            if crc32(b"%d" % id_) % 5 == 0
        )
        > 0.95
    )
