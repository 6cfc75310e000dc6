"""A small convolutional text classifier in NumPy.

A word's vector is the sum of two embeddings, looked up by the hashes of the word and of its stem.
Filters of several widths are convolved over the whole text, their activations are max-pooled, and
a logistic output unit turns the result into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.support.arrays import GOLDEN_RATIO_64, hash_spans, mix64
from tallyhouse.llm.support.batches import chunk_slices
from tallyhouse.llm.support.words import WordSpans, alphanumeric

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
STEM_BYTES = 6
# With max pooling, one hash collision with an indicative word would cause a misclassification, so
# hashes are long and only those seen in training get an embedding.
KEY_BITS = 40
MIN_CONTEXTS = 3
WINDOWS_AT_ONCE = 1 << 16
COUNTING_PASSES = 4

STEPS = 400
TEXTS_PER_CLASS = 12
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.2
WEIGHT_DECAY = 1e-3
# Priors: the fraction of words that are indicative, and the share of their occurrences in class 1.
INDICATIVE_KEY_SHARE = 1e-4
INDICATIVE_KEY_PURITY = 0.95

_SPARE_BITS, _RANGE_BITS = 64 - KEY_BITS, 4
_PAD_WIDTH = max(WIDTHS) - 1
_FILTER_MASK = (
    np.arange(max(WIDTHS) * DIMENSIONS)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)


class EncodedTexts(NamedTuple):
    """The embedding rows of each position's word and stem, and the start offset of each text.

    Every text is preceded by padding, so no filter spans two texts and every text has at least one
    position.
    """

    rows: np.ndarray
    first: np.ndarray


@dataclass
class TextCnn:
    """The trained network. The last embedding is zero and is used for padding and unknown words."""

    keys: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each text."""
        rows, offsets = self.encode(texts)
        pooled = np.zeros((len(self.weights), len(texts)), np.float32)
        for start in range(0, offsets[-1], WINDOWS_AT_ONCE):
            end = min(start + WINDOWS_AT_ONCE, offsets[-1])
            activations = (
                self.filters @ self._windows(rows[:, start : end + _PAD_WIDTH]).T
            )
            batch = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            maxima = np.maximum.reduceat(
                activations, np.maximum(offsets[batch] - start, 0), axis=1
            )
            pooled[:, batch] = np.maximum(
                pooled[:, batch], maxima + self.filter_biases[:, None]
            )
        return _sigmoid((self.weights @ pooled + self.bias).astype(np.float64))

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Convert texts to padded sequences of embedding row indices."""
        words = alphanumeric(texts)
        rows = np.stack(
            [self.keys.get_indexer(keys) for keys in _hash_words_and_stems(words)]
        )
        padded = np.insert(rows, np.repeat(words.first, _PAD_WIDTH), -1, axis=1)
        return EncodedTexts(
            padded, words.first + _PAD_WIDTH * np.arange(len(words.first))
        )

    def gradients(
        self, encoded: EncodedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients of `layers`, the affected embedding rows and their gradients.
        """
        rows, offsets = encoded
        windows = self._windows(rows)
        activations = self.filters @ windows.T + self.filter_biases[:, None]
        argmax = np.stack(
            [a + activations[:, a:b].argmax(1) for a, b in zip(offsets, offsets[1:])]
        )
        pooled = np.maximum(np.take_along_axis(activations.T, argmax, 0), 0)
        logit_grads = (_sigmoid(pooled @ self.weights + self.bias) - labels) / len(
            labels
        )
        activation_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        layer_grads = [
            np.einsum("tf,tfw->fw", activation_grads, windows[argmax]) * _FILTER_MASK,
            activation_grads.sum(0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]
        active_rows = rows[:, argmax[..., None] + np.arange(max(WIDTHS))].ravel()
        position_grads = (activation_grads[..., None] * self.filters).reshape(
            -1, DIMENSIONS
        )
        in_vocab = active_rows >= 0
        return (
            layer_grads,
            active_rows[in_vocab],
            np.tile(position_grads, (len(rows), 1))[in_vocab],
        )

    @property
    def layers(self) -> list[np.ndarray]:
        """All trainable parameters except the embeddings."""
        return [self.filters, self.filter_biases, self.weights, self.bias]

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(indices, axis=0) for indices in rows)
        windows = sliding_window_view(vectors.ravel(), self.filters.shape[1])[
            ::DIMENSIONS
        ]
        return np.ascontiguousarray(windows)


def train(texts: pa.Array, labels: np.ndarray, prior: float, seed: int = 0) -> TextCnn:
    """Fit a network to boolean labels. `prior` is the fraction of class 1 at inference time.

    Without examples of both classes, the network predicts the prior for every text.
    """
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(~labels), np.flatnonzero(labels)]
    if all(map(len, class_indices)):
        network = _init_network(*_build_vocabulary(texts, labels), rng)
        _run_gradient_descent(network, texts, class_indices, rng)
    else:
        network = _init_network(np.empty(0, np.uint64), np.empty(0), rng)
        network.bias[:] = 0
    network.bias += np.log(prior / (1 - prior))
    return network


def _run_gradient_descent(
    network: TextCnn,
    texts: pa.Array,
    class_indices: list[np.ndarray],
    rng: np.random.Generator,
) -> None:
    """Train the network in place on class-balanced mini-batches.

    The layers use Adam. The embeddings use plain SGD, so those of rare words change little.
    """
    labels = np.repeat([0.0, 1.0], TEXTS_PER_CLASS)
    moments = [np.zeros((2, *layer.shape)) for layer in network.layers]
    for step in range(1, STEPS + 1):
        batch = np.concatenate(
            [rng.choice(indices, TEXTS_PER_CLASS) for indices in class_indices]
        )
        layer_grads, rows, row_grads = network.gradients(
            network.encode(texts.take(batch)), labels
        )
        lr_scale = 1 - step / (STEPS + 1)
        np.subtract.at(network.embeddings, rows, lr_scale * EMBEDDING_RATE * row_grads)
        for layer, grad, (exp_avg, exp_avg_sq) in zip(
            network.layers, layer_grads, moments
        ):
            grad = grad + WEIGHT_DECAY * layer
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
            layer -= lr_scale * LEARNING_RATE * exp_avg / (1 - 0.9**step) / denom


def _init_network(
    keys: np.ndarray, key_scores: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize a network whose first embedding dimension and filters detect indicative words.

    Max pooling backpropagates to only one window per filter. With random initialization that
    window rarely contains the few relevant words, and the network overfits instead.
    """
    embeddings = rng.normal(0, 0.01, (len(keys) + 1, DIMENSIONS))
    embeddings[:-1, 0], embeddings[-1] = key_scores, 0
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    filters[:, ::DIMENSIONS] += 0.5
    n_filters = len(filters)
    layers = (
        filters * _FILTER_MASK,
        np.zeros(n_filters),
        np.full(n_filters, 0.2),
        np.array([-1]),
    )
    return TextCnn(
        pd.Index(keys), *[param.astype(np.float32) for param in (embeddings, *layers)]
    )


def _build_vocabulary(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys frequent enough to embed, and the probability that each indicates class 1.

    A key is counted once per distinct word trigram centered on it, so duplicated passages count
    only once.
    """
    keys = []
    counts = []
    totals = np.zeros(2, np.int64)
    for triples in _iter_key_contexts(texts, labels):
        codes, unique_keys = pd.factorize(triples >> _SPARE_BITS)
        bins = 2 * codes + (triples & 1).astype(np.int64)
        class_counts = np.bincount(bins, minlength=2 * len(unique_keys)).reshape(-1, 2)
        is_frequent = class_counts.sum(1) >= MIN_CONTEXTS
        keys.append(unique_keys[is_frequent])
        counts.append(class_counts[is_frequent])
        totals += class_counts.sum(0)

    base_rates = (totals + 1) / (totals.sum() + 2)
    indicative_rates = (1 - INDICATIVE_KEY_PURITY) * base_rates + [
        0,
        INDICATIVE_KEY_PURITY,
    ]
    log_likelihood_ratio = np.concatenate(counts) @ np.log(
        indicative_rates / base_rates
    )
    return np.concatenate(keys), _sigmoid(
        log_likelihood_ratio + np.log(INDICATIVE_KEY_SHARE)
    )


def _iter_key_contexts(texts: pa.Array, labels: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distinct (key, context, label) triples as packed integers, one key range at a time.

    The triples take more memory than the texts, so each pass over the texts collects only a few
    ranges.
    """
    for range_ids in np.split(
        np.arange(1 << _RANGE_BITS, dtype=np.uint64), COUNTING_PASSES
    ):
        buckets = {range_id: [] for range_id in range_ids}
        for chunk in chunk_slices(texts):
            words = alphanumeric(texts[chunk])
            keys = _hash_words_and_stems(words)
            context = mix64(
                (np.roll(keys[0], 1) * GOLDEN_RATIO_64 + keys[0]) * GOLDEN_RATIO_64
                + np.roll(keys[0], -1)
            )
            keys <<= _SPARE_BITS
            keys |= context >> (KEY_BITS + 1) << 1 | labels[chunk][words.texts]
            for range_id, bucket in buckets.items():
                bucket.append(np.sort(keys[keys >> (64 - _RANGE_BITS) == range_id]))
        for range_id in range_ids:
            yield pd.unique(np.concatenate(buckets.pop(range_id)))


def _hash_words_and_stems(words: WordSpans) -> np.ndarray:
    """Return the hash keys of the words (row 0) and of their stems (row 1)."""
    stems = hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    return np.stack([words.hashes(), ~stems]) >> (64 - KEY_BITS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
