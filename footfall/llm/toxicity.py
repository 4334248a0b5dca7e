"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Each text is restored by `deobfuscation`, then scored by a logistic regression on the presence of
words and stems. Unlike term frequency, presence isn't diluted by text length.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    Columns,
    Results,
    to_list_array,
    apply_partition_kernel,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.deobfuscation import CharacterModel, fit_character_model, restore_text
from footfall.llm.fitting import sample_labelled_documents, minimize
from footfall.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    sizes_to_offsets,
    mix64,
    offsets_to_group_ids,
)
from footfall.workspace import store_with_metrics

# Byte lengths of the word prefixes used as stems, which generalize to unseen word forms.
STEM_BYTES = (4, 5, 6, 7, 8)

# A term is selected as a feature if it is at least this many times as common in toxic examples as
# in clean ones, and the difference is significant in a G-test at p = 0.001.
_MIN_RATIO = 4.0
_MIN_G_STATISTIC = 10.83
# Smooth each term's strength with this many pseudo-examples at the overall class distribution.
_PRIOR_EXAMPLES = 10
# Scaling inputs down regularizes the many per-feature weights more than the two shared ones.
_FEATURE_SCALE = 0.1
_RIDGE = 0.1
_COUNTING_BATCH_BYTES = 4 << 20


def _hash_terms(restored: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, each word's row in the term hash matrix, and that matrix.

    A row holds the hashes of a distinct word and its stems. If the word is too short for a stem,
    the hash of the whole word is used instead.
    """
    words = Words.split(restored, NOT_ALPHANUMERIC)
    codes, hashes = pd.factorize(words.hashes)
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    starts = words.starts[word_indices]
    sizes = words.sizes[word_indices]
    prefixes = words.packed(starts, sizes)
    stems = [
        np.where(sizes < size, hashes, mix64(prefixes << 64 - 8 * size))
        for size in STEM_BYTES
    ]
    return words.owners, codes, np.column_stack([hashes, *stems]).view(np.int64)


def _distinct_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, term id) pairs ordered by text, skipping negative term ids."""
    keys = np.sort((text_ids[:, None] << 32 | term_ids)[term_ids >= 0])
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def _find_present_features(
    restored: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature index) pairs for the features present in each text."""
    text_ids, codes, term_hashes = _hash_terms(restored)
    feature_ids = (
        pd.Index(features).get_indexer(term_hashes.ravel()).reshape(term_hashes.shape)
    )
    matched_words = np.flatnonzero((feature_ids >= 0).any(axis=1)[codes])
    return _distinct_pairs(text_ids[matched_words], feature_ids[codes[matched_words]])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_design_matrix(
    rows: np.ndarray, feature_ids: np.ndarray, strengths: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse design matrix for `num_texts` texts as (rows, columns, values).

    There is one column per feature, then one for the text's maximum feature strength, which lets a
    single clear insult flag a text, and finally one for the intercept.
    """
    all_rows = np.arange(num_texts)
    max_strengths = np.zeros(num_texts)
    np.maximum.at(max_strengths, rows, strengths[feature_ids])
    return (
        np.concatenate([rows, all_rows, all_rows]),
        np.concatenate(
            [feature_ids, np.repeat([len(strengths), len(strengths) + 1], num_texts)]
        ),
        np.concatenate(
            [strengths[feature_ids] * _FEATURE_SCALE, max_strengths, np.ones(num_texts)]
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over the term hashes in `features`.

    `strengths` and `weights` determine how much each term raises the log odds.
    """

    characters: CharacterModel
    features: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        feature_pairs = _find_present_features(
            self.characters.restore(texts), self.features
        )
        rows, columns, values = _build_design_matrix(
            *feature_pairs, self.strengths, len(texts)
        )
        return _sigmoid(np.bincount(rows, self.weights[columns] * values))


def _count_terms(batches: Batches) -> Results:
    for restored, labels in batches:
        text_ids, codes, term_hashes = _hash_terms(restored)
        term_ids, unique_terms = pd.factorize(term_hashes.ravel())
        rows, present_ids = _distinct_pairs(
            text_ids, term_ids.reshape(term_hashes.shape)[codes]
        )
        counts = np.bincount(
            2 * present_ids + labels.to_numpy()[rows], minlength=2 * len(unique_terms)
        )
        yield {"term": unique_terms, "clean": counts[::2], "toxic": counts[1::2]}


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> pa.Table:
    """Select the terms most significantly associated with toxicity, as `term` and `strength`."""
    schema = "term long, clean int, toxic int"
    counts = apply_partition_kernel(
        examples, _count_terms, schema, _COUNTING_BATCH_BYTES
    ).groupBy("term")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = (F.col("toxic") + F.col("clean")) / max(num_toxic + num_clean, 1)

    def g_component(observed: Column, total: int) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (rate * total))
        ).otherwise(0.0)

    g_statistic = g_component(F.col("toxic"), num_toxic) + g_component(
        F.col("clean"), num_clean
    )
    meets_min_ratio = F.col("toxic") * num_clean >= _MIN_RATIO * num_toxic * F.col(
        "clean"
    )
    significant_terms = counts.where(
        meets_min_ratio & (g_statistic >= _MIN_G_STATISTIC)
    )
    prior = _PRIOR_EXAMPLES / max(num_toxic + num_clean, 1)
    lift = (F.col("toxic") / max(num_toxic, 1) + prior) / (
        F.col("clean") / max(num_clean, 1) + prior
    )
    top_terms = significant_terms.orderBy(-g_statistic, "term").limit(max_features)
    return top_terms.select("term", F.log(lift).alias("strength")).toArrow()


def _fit_regression(
    examples: DataFrame, features: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Fit the weights for the columns of `_build_design_matrix`.

    Examples with the same features and label are aggregated first.
    """

    def extract_features(restored: pa.Array) -> Columns:
        rows, feature_ids = _find_present_features(restored, features)
        return {
            "present": to_list_array(
                np.searchsorted(rows, np.arange(len(restored) + 1)), feature_ids
            )
        }

    extracted = apply_text_kernel(
        examples, extract_features, [F.col("restored")], "present array<int>"
    )
    example_counts = examples.groupBy(
        extracted["present"].alias("present"), "label"
    ).count()
    table = example_counts.orderBy("present", "label").toArrow()
    # Add one clean example without features so the bias is negative when there is nothing to learn.
    labels = np.append(table["label"], 0)
    counts = np.append(table["count"], 1)
    feature_ids = pc.list_flatten(table["present"]).to_numpy()
    example_ids = offsets_to_group_ids(
        sizes_to_offsets(pc.list_value_length(table["present"]).to_numpy())
    )
    rows, columns, values = _build_design_matrix(
        example_ids, feature_ids, strengths, len(labels)
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns] * values)
        errors = counts * (_sigmoid(logits) - labels)
        gradient = np.bincount(columns, errors[rows] * values)
        return counts @ (np.logaddexp(0, logits) - labels * logits), gradient

    return minimize(loss_and_gradient, len(features) + 2, _RIDGE)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 50_000,
    max_features: int = 20_000,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a character model on all `documents` and a classifier on up to `max_examples` of them.

    `labels` has a `doc_id` and a `label_col` column that is 1 for toxic and 0 for clean; rows with
    other values are ignored. With no labelled examples, the model classifies every text as clean.
    """
    char_model = fit_character_model(documents, text_col)
    sample = restore_text(
        sample_labelled_documents(documents, labels, label_col, max_examples, text_col),
        char_model,
    )
    examples, totals = store_with_metrics(
        sample.select("restored", "label"),
        toxic=F.sum("label"),
        clean=F.sum(1 - F.col("label")),
    )
    selected = _select_features(
        examples, totals["toxic"], totals["clean"], max_features
    )
    features, strengths = (column.to_numpy() for column in selected.columns)
    weights = _fit_regression(examples, features, strengths)
    return ToxicityModel(char_model, features, strengths, weights)


def _predict_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float, text_col: str
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.scores(texts)
        return {"score": scores, "is_toxic": scores >= threshold}

    return apply_text_kernel(
        documents,
        predict_batch,
        [sanitize_text(text_col)],
        "score double, is_toxic boolean",
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (the probability that the text is toxic) and `is_toxic` (`score >= threshold`).

    The score depends only on the text and needs no shuffle. A null or empty text gets the same
    score as any other text with no matching features.
    """
    return with_struct_fields(
        documents, _predict_toxicity(documents, model, threshold, text_col)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.where(
        ~_predict_toxicity(documents, model, threshold, text_col)["is_toxic"]
    )
