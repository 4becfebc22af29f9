"""A small byte-level convolutional network for binary text classification.

Each text is split into chunks that overlap by ``FILTER_WIDTH - 1`` bytes, so every convolution
window fits within a chunk. Each filter is max-pooled per chunk. The maximum across chunks captures
whether a pattern occurs anywhere, and the mean captures how much of the text contains it. One
hidden layer maps these features and the text length to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from boardpulse.llm.batches import lengths_to_offsets, concat_ranges

FILTERS = 32
FILTER_WIDTH = 4
CHUNK_STRIDE = 64
HIDDEN_UNITS = 32
# This byte never occurs in valid UTF-8.
PADDING = b"\xff"
# The activations for this many chunks fit in the CPU cache.
TILE_CHUNKS = 48

Weights = dict[str, np.ndarray]


@dataclass(frozen=True, eq=False)
class Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text gets one chunk of padding."""

    data: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    shares: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Chunks:
        lengths = np.array([max(len(text), 1) for text in texts], np.int64)
        counts = -(-lengths // CHUNK_STRIDE)
        widths = counts * CHUNK_STRIDE + FILTER_WIDTH - 1
        padded = b"".join(
            text.ljust(width, PADDING) for text, width in zip(texts, widths.tolist())
        )
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE
        windows = sliding_window_view(
            np.frombuffer(padded, np.uint8), CHUNK_STRIDE + FILTER_WIDTH - 1
        )
        fractions = (
            np.minimum(lengths[text_idx] - starts, CHUNK_STRIDE) / lengths[text_idx]
        )
        data = windows[lengths_to_offsets(widths)[text_idx] + starts]
        return cls(
            data, text_idx, lengths_to_offsets(counts)[:-1], fractions[:, None], lengths
        )


def init_weights(rng: np.random.Generator) -> Weights:
    """Return initial weights that predict a probability of 0.5 for every text."""
    num_features = 2 * FILTERS + 1
    return {
        "filters": rng.normal(0, 0.1, (FILTER_WIDTH, 256, FILTERS)).astype(np.float32),
        "hidden": rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


def _max_pool(
    filters: np.ndarray, chunks: np.ndarray, argmax: np.ndarray | None
) -> np.ndarray:
    """Return each filter's max activation per chunk, writing its position to ``argmax`` if given.

    Bytes are one-hot inputs, so the convolution is a sum of one table row per byte.
    """
    pooled = np.empty((len(chunks), FILTERS), filters.dtype)
    positions = np.arange(CHUNK_STRIDE, dtype=np.uint8)[:, None, None]
    for start in range(0, len(chunks), TILE_CHUNKS):
        tile = slice(start, start + TILE_CHUNKS)
        by_position = chunks[tile].T.astype(np.intp, order="C")
        activations = filters[0].take(by_position[:CHUNK_STRIDE], axis=0)
        for tap in range(1, FILTER_WIDTH):
            activations += filters[tap].take(
                by_position[tap : tap + CHUNK_STRIDE], axis=0
            )
        pooled[tile] = activations.max(axis=0)
        if argmax is not None:
            argmax[tile] = ((activations == pooled[tile]) * positions).max(axis=0)
    return pooled


def _build_features(chunks: Chunks, pooled: np.ndarray) -> np.ndarray:
    global_max = np.maximum.reduceat(pooled, chunks.firsts)
    weighted_mean = np.add.reduceat(pooled * chunks.shares, chunks.firsts)
    inverse_length = CHUNK_STRIDE / (CHUNK_STRIDE + chunks.text_lengths)
    return np.column_stack([global_max, weighted_mean, inverse_length])


def _forward_head(
    weights: Weights, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
    logits = hidden @ weights["output"] + weights["output_bias"]
    return hidden, (1 + np.tanh(logits / 2)) / 2


def predict(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text, without truncating it."""
    chunks = Chunks.of(texts)
    return _forward_head(
        weights,
        _build_features(chunks, _max_pool(weights["filters"], chunks.data, None)),
    )[1]


def compute_gradients(
    weights: Weights, texts: Sequence[bytes], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    chunks = Chunks.of(texts)
    argmax = np.empty((len(chunks.data), FILTERS), np.intp)
    pooled = _max_pool(weights["filters"], chunks.data, argmax)
    features = _build_features(chunks, pooled)
    hidden, probabilities = _forward_head(weights, features)

    grad_logits = (probabilities - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    grad_max, grad_mean, _ = np.hsplit(grad_hidden @ weights["hidden"].T, [FILTERS, -1])
    is_max = pooled == features[chunks.owners, :FILTERS]
    tie_counts = np.add.reduceat(is_max, chunks.firsts, dtype=np.int64)
    grad_pooled = is_max * (grad_max / tie_counts)[chunks.owners]
    grad_pooled += grad_mean[chunks.owners] * chunks.shares
    grad_filters = []
    for tap in range(FILTER_WIDTH):
        input_bytes = np.take_along_axis(chunks.data, argmax + tap, axis=1).astype(
            np.intp
        )
        flat_indices = (input_bytes * FILTERS + np.arange(FILTERS)).ravel()
        grad_filters.append(
            np.bincount(flat_indices, grad_pooled.ravel(), 256 * FILTERS)
        )
    return {
        "filters": np.reshape(grad_filters, weights["filters"].shape),
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int = 600,
    batch_per_class: int = 8,
    lr: float = 0.01,
    seed: int = 0,
) -> Weights:
    """Train with Adam on class-balanced batches, then correct the output bias for the class prior.

    If either class has no examples, the model predicts the smoothed rate of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    class_rows = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
    targets = np.repeat([0.0, 1.0], batch_per_class)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1) if all(map(len, class_rows)) else ():
        batch = [
            texts[row]
            for rows in class_rows
            for row in rng.choice(rows, batch_per_class)
        ]
        step_size = (
            lr * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, batch, targets).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    weights["output_bias"] += np.log(
        (len(class_rows[1]) + 1) / (len(class_rows[0]) + 1)
    )
    return weights
