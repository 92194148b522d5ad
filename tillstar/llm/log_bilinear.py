"""A log-bilinear language model (Mnih and Teh, 2012) with a class-factored softmax.

The context embeddings, each projected by a position-specific matrix, are summed to predict a vector
for the next unit. Its dot product with an output embedding adjusts the unigram log-probability,
first of a class and then of a unit within that class. Training uses noise-contrastive estimation
(NCE), which needs no normalising constants. Scoring computes both constants exactly, with two small
matrix products per token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import offsets, run_bounds

END = 0
"""The end-of-text unit, also used to pad the context at the start of a text."""

_SCORING_BATCH_SIZE = 4096
_NOISE_TABLE_SIZE = 2**20


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Attributes:
        classes: Number of output classes, and also the number of units per class.
        noise_samples: Number of NCE noise samples per token.
        noise_sharing: Number of tokens that share the same noise samples, so that they can be
            scored with one matrix product.
    """

    context: int = 2
    dimensions: int = 16
    classes: int = 64
    noise_samples: int = 8
    noise_sharing: int = 32
    batch: int = 2048
    learning_rate: float = 0.1


class _Weights(NamedTuple):
    """Views into a flat parameter vector. Each output matrix stores biases in its last column."""

    inputs: np.ndarray
    mixing: np.ndarray
    class_outputs: np.ndarray
    unit_outputs: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """Unit u belongs to class `u // settings.classes` and has unigram probability `priors[u]`."""

    settings: ModelSettings
    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, settings: ModelSettings, priors: np.ndarray) -> LogBilinear:
        """Initialise a model that predicts exactly the unigram probabilities."""
        n_weights = sum(math.prod(shape) for shape in _weight_shapes(settings))
        model = cls(settings, priors, np.zeros(n_weights, np.float32))
        inputs, mixing, _, _ = model._parts(model.weights)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        mixing[:] = (
            np.tile(np.eye(settings.dimensions), (settings.context, 1))
            / settings.context
        )
        return model

    def contexts(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each unit's context window, most recent first. `bounds` holds the text offsets."""
        columns = [units]
        for _ in range(self.settings.context):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][bounds[:-1]] = END
        return np.column_stack(columns[1:])

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each unit given its context."""
        width = self.settings.classes
        weights = self._parts(self.weights.copy())
        weights.unit_outputs[:, -1] += np.log(self.priors)
        weights.class_outputs[:, -1] += np.log(
            self.priors.reshape(width, width).sum(axis=1)
        )
        classes, positions = np.divmod(units, width)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        log_probs = np.empty(len(units))
        for start, end in pairwise(run_bounds(classes[order])):
            unit_outputs = weights.unit_outputs[classes[order[start]] * width :][:width]
            for batch_start in range(start, end, _SCORING_BATCH_SIZE):
                batch = order[batch_start : min(batch_start + _SCORING_BATCH_SIZE, end)]
                _, predicted = _predict(weights, contexts.take(batch, axis=0))
                class_log_probs = _gather_log_probs(
                    weights.class_outputs @ predicted.T, classes[batch]
                )
                log_probs[batch] = class_log_probs + _gather_log_probs(
                    unit_outputs @ predicted.T, positions[batch]
                )
        return log_probs

    def _parts(self, flat: np.ndarray) -> _Weights:
        shapes = _weight_shapes(self.settings)
        parts = np.split(flat, offsets([math.prod(shape) for shape in shapes])[1:-1])
        return _Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


class Trainer:
    """Trains a copy of a model's weights with AdaGrad on the NCE loss."""

    def __init__(self, model: LogBilinear, seed: int):
        # An array deserialised in a task has its own dtype object, which makes `np.add.at` slow.
        self.weights = model.weights.astype(np.float32)
        self.tokens = 0
        self._settings = model.settings
        self._random = np.random.default_rng(seed)
        self._gradient, self._squares = np.zeros_like(self.weights), np.ones_like(
            self.weights
        )
        self._weights, self._gradients = model._parts(self.weights), model._parts(
            self._gradient
        )
        quantiles = (np.arange(_NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE
        self._noise = np.searchsorted(np.cumsum(model.priors), quantiles).astype(
            np.int32
        )

    def learn(self, contexts: np.ndarray, units: np.ndarray) -> None:
        """Run one pass over the shuffled tokens, repeating a few to pad the last noise group."""
        group_size = self._settings.noise_sharing
        order = np.resize(
            self._random.permutation(len(units)),
            -(-len(units) // group_size) * group_size,
        )
        for start in range(0, len(order), self._settings.batch):
            batch = order[start : start + self._settings.batch]
            self._step(contexts.take(batch, axis=0), units.take(batch))
        self.tokens += len(units)

    def _step(self, contexts: np.ndarray, units: np.ndarray) -> None:
        settings = self._settings
        weights = self._weights
        gradients = self._gradients
        self._gradient[:] = 0
        inputs, predicted = _predict(weights, contexts)
        noise_shape = len(units) // settings.noise_sharing, settings.noise_samples
        noise = self._noise.take(
            self._random.integers(_NOISE_TABLE_SIZE, size=noise_shape)
        )
        classes = units // settings.classes, noise // settings.classes
        predicted_grad = _accumulate_nce_gradient(
            predicted, weights.unit_outputs, gradients.unit_outputs, units, noise
        )
        predicted_grad += _accumulate_nce_gradient(
            predicted, weights.class_outputs, gradients.class_outputs, *classes
        )
        gradients.mixing[:] = inputs.T @ predicted_grad[:, :-1]
        _scatter_add_rows(
            gradients.inputs, contexts, predicted_grad[:, :-1] @ weights.mixing.T
        )
        self._squares += self._gradient**2
        self.weights -= settings.learning_rate * self._gradient / np.sqrt(self._squares)


def _weight_shapes(settings: ModelSettings) -> list[tuple[int, int]]:
    n_units = settings.classes**2
    dim = settings.dimensions
    output_shapes = (settings.classes, dim + 1), (n_units, dim + 1)
    return [(n_units, dim), (settings.context * dim, dim), *output_shapes]


def _predict(weights: _Weights, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated context embeddings and the predicted vectors.

    Each predicted vector ends with a constant 1 for the bias term.
    """
    inputs = weights.inputs.take(contexts, axis=0).reshape(len(contexts), -1)
    predicted = np.ones((len(contexts), weights.mixing.shape[1] + 1), np.float32)
    np.matmul(inputs, weights.mixing, out=predicted[:, :-1])
    return inputs, predicted


def _gather_log_probs(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax of each column at its target index. Overwrites `logits`."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _accumulate_nce_gradient(
    predicted: np.ndarray,
    outputs: np.ndarray,
    gradient: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
) -> np.ndarray:
    """Add the NCE gradient for `outputs` to `gradient`, and return the gradient for `predicted`.

    Noise is sampled from the same unigram distribution that the model adjusts, so the unigram terms
    cancel. The log-odds that a unit is a target rather than noise reduce to the model's score minus
    the log of the number of noise samples.
    """

    def target_probability(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(noise.shape[1])))

    target_vectors = outputs.take(targets, axis=0)
    noise_vectors = outputs.take(noise, axis=0)
    grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
    target_error = (
        target_probability(np.einsum("ij,ij->i", predicted, target_vectors)) - 1
    )[:, None]
    noise_error = target_probability(grouped @ noise_vectors.swapaxes(1, 2))
    _scatter_add_rows(gradient, targets, target_error * predicted)
    _scatter_add_rows(gradient, noise, noise_error.swapaxes(1, 2) @ grouped)
    return target_error * target_vectors + (noise_error @ noise_vectors).reshape(
        predicted.shape
    )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    indices = _flat_indices(*table.shape).take(rows, axis=0)
    np.add.at(table.ravel(), indices.ravel(), values.ravel())


@cache
def _flat_indices(height: int, width: int) -> np.ndarray:
    return np.arange(height * width).reshape(height, width)
