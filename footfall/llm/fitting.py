"""Shared training utilities for the small classifiers: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import sanitize_text

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    text_col: str = "text",
) -> DataFrame:
    """Sample up to `max_examples` ids by hash and return `text`, `label` and a pseudorandom `draw`.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels is labelled 1, and an
    id with several texts uses the one that sorts first. The limit makes it safe to broadcast the
    sampled ids, so only the sampled texts are shuffled.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", sanitize_text(text_col).alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return examples.agg(F.min("text").alias("text")).select(
        "text", "label", F.xxhash64("doc_id").alias("draw")
    )


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    else:
        direction /= max(np.linalg.norm(direction), 1.0)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    ridge: float,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize a convex loss plus an L2 penalty with L-BFGS and return the weights.

    `loss_fn` takes a vector of length `n_weights` and returns the loss value and its gradient.
    """

    def regularized_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss_fn(weights)
        return value + ridge * (weights @ weights) / 2, gradient + ridge * weights

    weights, history = np.zeros(n_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = regularized_loss(weights)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * max(value, 1.0):
            break
        next_value, next_gradient = regularized_loss(weights + step)
        while next_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            next_value, next_gradient = regularized_loss(weights + step)
        history.append((step, next_gradient - gradient))
        weights, value, gradient = weights + step, next_value, next_gradient
    return weights
