"""Tests for the language model: exact counts, normalized probabilities, and held-out likelihood."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import maxent, queries
from footfall.llm.maxent import MaxEntSettings, fit_language_model, score_texts
from footfall.llm.vocabulary import VocabularyHead, tokens_to_words, tokenize_texts
from footfall.llm.word_tree import WordTree
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    spaced_words,
    read_table_rows,
)


def unigram_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*spaced_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    results = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = sum(log10((count + 1) / total) for count in token_counts)
        results.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return results


@pytest.mark.parametrize("max_head_size", [1, 1000])
def test_counts_are_exact_for_any_head_size(spark, max_head_size):
    train_rows = [*EDGE_CASE_ROWS[:9], (1, generate_prose(2))]
    rows = [*EDGE_CASE_ROWS, (2, "unseen THE Café </s> unseen")]
    settings = MaxEntSettings(classes=8, hash_bits=10, max_head_size=max_head_size)
    model = fit_language_model(documents(spark, train_rows, "token", "count"), settings)
    assert len(model.vocabulary.head.tokens) < min(max_head_size, model.vocabulary.size)
    scored = collect_rows(
        score_texts(documents(spark, rows, "row", "score", "part"), model)
    )
    assert_rows_equal([row[:4] for row in scored], unigram_scores(train_rows, rows))
    assert all(-np.inf < row[4] < 0 for row in scored)


def test_skip_feature_outperforms_bigram_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    topics = [rng.randrange(6) for _ in range(6000)]
    rows = list(enumerate(f"open{topic} filler close{topic}" for topic in topics))
    train_df = documents(spark, rows[100:]).repartition(2)
    held_out = pa.array([text for _, text in rows[:100]])

    def get_last_word_probabilities(templates: tuple, texts: pa.Array) -> np.ndarray:
        words = tokenize_texts(texts)
        model = models[templates]
        scores = model.log_probabilities(words, model.units(words))
        return np.exp(scores[words.bounds[:-1] + 2])

    bigram, with_skip = ((1,),), ((1,), (2,))
    models = {
        templates: fit_language_model(
            train_df, MaxEntSettings(templates, 8, 12, epochs=2)
        ).units
        for templates in (bigram, with_skip)
    }
    assert get_last_word_probabilities(bigram, held_out).mean() < 0.2
    assert get_last_word_probabilities(with_skip, held_out).mean() > 0.7

    words = tokenize_texts(pa.array(["open1 filler any"] * 64))
    units = models[with_skip].units(words)
    units[2::4] = np.arange(64)
    total = np.exp(models[with_skip].log_probabilities(words, units)[2::4]).sum()
    assert total == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("max_head_size", [1, 100, 1 << 21])
def test_words_with_same_suffix_have_distinct_contexts(spark, max_head_size):
    topics = random.Random(0).choices(range(24), [4] * 12 + [1] * 12, k=6000)
    train_df = documents(
        spark, enumerate(f"open{topic}ing close{topic}ing" for topic in topics)
    )
    settings = MaxEntSettings(
        classes=2, hash_bits=10, epochs=2, max_head_size=max_head_size
    )
    model = fit_language_model(train_df.repartition(2), settings)
    pairs = [
        f"open{first}ing close{second}ing"
        for first in range(24)
        for second in range(24)
    ]
    scored_df = score_texts(documents(spark, enumerate(pairs)), model).select(
        "doc_id", "score"
    )
    scores = np.array(sorted(collect_rows(scored_df)))[:, 1].reshape(24, 24)
    swap_penalties = scores.diagonal() + scores.diagonal()[:, None] - scores - scores.T
    assert swap_penalties[~np.eye(24, dtype=bool)].min() > 0.5

    tree = model.rare.tree
    all_word_ids = [row[0] for row in collect_rows(model.numbers.select("number"))]
    assert len(set(all_word_ids)) == model.vocabulary.size
    for unit in np.flatnonzero(tree.ends > tree.firsts):
        word_ids = np.arange(tree.firsts[unit], tree.ends[unit])
        units = np.full(len(word_ids), unit)
        is_rare = word_ids >= tree.borders[unit]
        histories = np.ones((len(word_ids), 2), np.uint32)
        levels = tree.head_forks(units, np.where(is_rare, -1, word_ids))
        log_probs = model.frequent.log_probabilities(histories, levels)
        levels = tree.rare_forks(units[is_rare], word_ids[is_rare])
        log_probs[is_rare] += model.rare.log_probabilities(histories[is_rare], levels)
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_model_returns_unigram_probabilities(spark):
    df = documents(spark, [(seed, generate_prose(seed)) for seed in range(20)])
    model = fit_language_model(
        df, MaxEntSettings(classes=2, hash_bits=8, epochs=0, max_head_size=50)
    )
    # Unseen words have a pseudocount of one in each of the two shared units.
    smoothed_total = model.vocabulary.total + model.vocabulary.size
    scored_df = score_texts(df.union(documents(spark, [(-1, "the unseen")])), model)
    for _, n_tokens, _, baseline, score in collect_rows(scored_df):
        assert score == pytest.approx(
            baseline + n_tokens * log10((smoothed_total + 1) / (smoothed_total + 2)),
            abs=1e-4,
        )


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), MaxEntSettings(hash_bits=8))
    assert collect_rows(score_texts(documents(spark, []), model)) == []
    [row] = collect_rows(score_texts(documents(spark, [(1, "a word")]), model))
    assert row[:4] == (1, 3, 0, 0.0) and -np.inf < row[4] < 0


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {doc_id for doc_id, _ in texts if crc32(b"%d" % doc_id) % 7 == 2}
    scores = unigram_scores([row for row in texts if row[0] not in held_out_ids], texts)
    total = sum(
        n_tokens for doc_id, n_tokens, *_ in scores if doc_id not in held_out_ids
    )
    rows = collect_rows(queries.document_likelihood(spark, sample_dir))
    expected = [
        (id_, id_ in held_out_ids, *counts, total, baseline)
        for id_, *counts, baseline in scores
    ]
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert (
        np.mean(
            [
                score > baseline
                for id_, *_, baseline, score in rows
                if id_ in held_out_ids
            ]
        )
        > 0.9
    )


def test_tree_nodes_are_computed_once_regardless_of_token_count(monkeypatch):
    def below_spy(tree, word_ids):
        lookup_sizes.append(np.size(word_ids))
        return original_below(tree, word_ids)

    lookup_sizes, original_below = [], WordTree._below
    monkeypatch.setattr(WordTree, "_below", below_spy)
    tree = WordTree(*map(np.array, ([0], [0], [16], [0.0, 16.0], [0.0, 32.0])))
    word_ids = np.arange(4000) % 16
    decoded_ids = np.zeros(4000, int)
    for level in tree.rare_forks(np.zeros_like(word_ids), word_ids):
        decoded_ids[level.tokens] = 2 * decoded_ids[level.tokens] + level.is_upper
    assert (decoded_ids == word_ids).all()
    assert sum(lookup_sizes) == 2 + 15


def test_frequent_word_nodes_are_cached_across_batches(monkeypatch):
    def below_spy(tree, word_ids):
        lookup_sizes.append(np.size(word_ids))
        return original_below(tree, word_ids)

    def decode_paths(word_ids: np.ndarray) -> np.ndarray:
        decoded_ids = np.zeros_like(word_ids)
        for level in tree.head_forks(np.zeros_like(word_ids), word_ids):
            decoded_ids[level.tokens] = 2 * decoded_ids[level.tokens] + level.is_upper
        return decoded_ids

    lookup_sizes = []
    original_below = WordTree._below
    word_ids = np.arange(4000) % 16
    tree = WordTree(*map(np.array, ([0], [16], [16], [0.0, 16.0], [0.0, 32.0])))
    assert (decode_paths(word_ids[:3]) == word_ids[:3]).all()
    monkeypatch.setattr(WordTree, "_below", below_spy)
    assert (decode_paths(word_ids) == word_ids).all()
    # Only the unit's start, frequent/rare boundary and end are looked up.
    assert sum(lookup_sizes) == 3


def test_units_and_frequent_words_are_trained_in_single_pass(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    df = documents(spark, [(seed, generate_prose(seed)) for seed in range(5)]).coalesce(
        1
    )
    settings = MaxEntSettings(classes=2, hash_bits=8, max_head_size=50)
    fit_language_model(df.withColumn("text", F.udf(count_read)("text")), settings)
    # The other two passes count the tokens and extract the rare ones.
    assert read_count.value == 3 * 5


def test_rare_word_stays_rare_on_hash_collision_with_frequent_word():
    head = VocabularyHead(
        pa.array([b"short", b"ninebytes"], pa.large_binary()), np.array([2, 1])
    )
    words = tokens_to_words(pa.array([b"short shorts ninebytes ninebytez ninebyte"]))
    words.hashes[:] = tokens_to_words(head.tokens).hashes[[0, 0, 1, 1, 1]]
    assert head.ranks(words).tolist() == [0, -1, 1, -1, -1]


@pytest.mark.parametrize("epochs", [1, 2])
def test_join_is_limited_to_rarest_words_without_changing_scores(
    spark, monkeypatch, epochs
):
    def lookup_spy(rare_df, *args):
        joined_tokens.append(
            {bytes(token) for (token,) in rare_df.select("token").collect()}
        )
        return original_lookup(rare_df, *args)

    common_words, singletons = (
        [f"{prefix}{i}ing" for i in range(30)] for prefix in ("common", "once")
    )
    words = [word for i, word in enumerate(common_words) for _ in range(2 + i % 5)]
    words += [*singletons, *["x" * 40] * 6, *["the"] * 3000]
    random.Random(0).shuffle(words)
    train_rows = [(i, " ".join(words[i::20])) for i in range(20)]
    rows = [*train_rows, (20, "the unseen common3ing"), (21, None)]
    settings = MaxEntSettings(classes=2, hash_bits=8, epochs=epochs, max_head_size=200)
    model = fit_language_model(documents(spark, train_rows).coalesce(2), settings)
    assert len(model.vocabulary.head.tokens) == 2

    joined_tokens = []
    original_lookup = maxent._looked_up
    monkeypatch.setattr(maxent, "_looked_up", lookup_spy)
    scored = sorted(collect_rows(score_texts(documents(spark, rows), model)))
    assert joined_tokens.pop() == {
        word.encode() for word in [*singletons, "x" * 40, "unseen"]
    }
    assert_rows_equal([row[:4] for row in scored], unigram_scores(train_rows, rows))

    monkeypatch.setattr(maxent, "_LISTED_SHARE", 0)
    scored_via_join = sorted(collect_rows(score_texts(documents(spark, rows), model)))
    assert joined_tokens.pop() > {word.encode() for word in common_words}
    assert np.array(scored) == pytest.approx(np.array(scored_via_join), rel=1e-9)


@pytest.mark.parametrize("size", [1, 2, 7, 12, 32])
def test_draw_matches_inverse_cdf_sampling(size):
    weights = np.random.default_rng(1).integers(0, 9, (3000, size)).astype(np.float32)
    cumulative_weights = weights.cumsum(axis=1)
    thresholds = cumulative_weights[:, -1] * np.random.default_rng(2).random(
        len(weights), np.float32
    )
    expected = (cumulative_weights < thresholds[:, None]).sum(axis=1)
    assert (maxent._draw(weights, np.random.default_rng(2)) == expected).all()


@pytest.mark.parametrize("uses_per_row", [1, 4])
def test_average_updates_weights_by_usage_for_dense_and_sparse_blocks(uses_per_row):
    rng = np.random.default_rng(0)
    updates = rng.integers(-8, 9, (4, 512, 4)).astype(np.float32)
    usage_counts = rng.integers(1, 400, (4, 512, uses_per_row)).astype(np.float32)
    usage_counts *= (
        rng.random(usage_counts.shape) < np.array([0, 0.1, 0.4, 0.8])[:, None, None]
    )
    tasks = (
        maxent._pack_updates_by_block(*task)
        for task in zip(updates, usage_counts, strict=True)
    )
    [averaged] = maxent._average_updates(
        [pa.array(column) for column in task.values()] for task in tasks
    )
    expected = (updates * usage_counts).sum(axis=0, dtype=float) / np.maximum(
        usage_counts.sum(axis=0), 1
    )
    assert averaged["block"] == [0, 1]
    means = np.frombuffer(b"".join(averaged["change"]), np.float16)
    assert (means == expected.astype(np.float16).ravel()).all()


def test_frequent_word_lookup_handles_hash_slot_collisions():
    tokens = pa.array([b"word%d" % i for i in range(60_000)], pa.large_binary())
    head = VocabularyHead(tokens[:50_000], np.ones(50_000, int))
    assert head.ranks(tokens_to_words(tokens)).tolist() == [
        *range(50_000),
        *[-1] * 10_000,
    ]
