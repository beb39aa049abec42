"""Gradient updates for skip-gram with negative sampling, on one word block and one context block.

Each observed pair has loss ``softplus(-s)``, where s is the dot product of its two vectors. Every word-context
pair also contributes ``softplus(s)`` times the product of its ``noise`` weights. This second term, summed over all
pairs in the two blocks, is estimated from negative samples shared by all vectors in a block.
"""

from dataclasses import dataclass

import numpy as np

_NEGATIVE_SAMPLES = 128
# Small enough for the working arrays to fit in the CPU cache.
_ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class EmbeddingBlock:
    """A block of embeddings with their noise weights and accumulated squared gradients (``travelled``)."""

    vectors: np.ndarray
    noise: np.ndarray
    travelled: np.ndarray


def apply_adagrad_step(
    block: EmbeddingBlock,
    fixed_block: EmbeddingBlock,
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
    learning_rate: float,
    rng: np.random.Generator,
) -> float:
    """Apply one AdaGrad step to ``block`` in place and return the total loss before the update.

    ``pairs`` holds each pair's ``block`` row, ``fixed_block`` row and count, sorted by ``block`` row.
    """
    gradient, loss = gradient_and_loss(
        block, fixed_block, pairs, *_sample_negatives(fixed_block.noise, rng)
    )
    block.travelled[:] += np.square(gradient).mean(axis=1)
    block.vectors[:] -= learning_rate * gradient / np.sqrt(block.travelled)[:, None]
    return loss


def gradient_and_loss(
    block: EmbeddingBlock,
    fixed_block: EmbeddingBlock,
    pairs: tuple[np.ndarray, ...],
    negatives: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the gradient for ``block`` and the loss, estimating the noise term from the weighted ``negatives``."""
    gradient = np.empty_like(block.vectors)
    loss = 0.0
    negative_vectors = fixed_block.vectors[negatives]
    for start in range(0, len(gradient), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        losses, derivatives = _softplus(block.vectors[rows] @ negative_vectors.T)
        gradient[rows] = block.noise[rows, None] * (
            derivatives @ (weights[:, None] * negative_vectors)
        )
        loss += block.noise[rows] @ losses @ weights
    for start in range(0, len(pairs[0]), _ROWS_AT_ONCE):
        rows, fixed_rows, counts = (
            values[start : start + _ROWS_AT_ONCE] for values in pairs
        )
        positive_vectors = fixed_block.vectors.take(fixed_rows, 0)
        is_row_start = np.diff(rows, prepend=-1) != 0
        losses, derivatives = _softplus(
            -np.vecdot(block.vectors.take(rows, 0), positive_vectors)
        )
        coefficients = np.zeros((np.count_nonzero(is_row_start), len(rows)))
        coefficients[np.cumsum(is_row_start) - 1, np.arange(len(rows))] = (
            counts * derivatives
        )
        gradient[rows[is_row_start]] -= coefficients @ positive_vectors
        loss += counts @ losses
    return gradient, float(loss)


def _sample_negatives(
    noise: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a stratified sample proportional to ``noise`` and return its row indices and sample weights."""
    cumulative_noise = np.cumsum(noise)
    quantiles = (
        np.arange(_NEGATIVE_SAMPLES) + rng.random(_NEGATIVE_SAMPLES)
    ) / _NEGATIVE_SAMPLES
    rows, counts = np.unique_counts(
        np.searchsorted(cumulative_noise, quantiles * cumulative_noise[-1])
    )
    return rows, counts * cumulative_noise[-1] / _NEGATIVE_SAMPLES


def _softplus(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``ln(1 + exp(s))`` and its derivative."""
    values = np.maximum(scores, 0) + np.log1p(np.exp(-np.abs(scores)))
    return values, np.exp(scores - values)
