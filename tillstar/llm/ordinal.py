"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features, with an L1 penalty.

A single weight vector scores each example. The probability that its level exceeds k is
sigmoid(score - thresholds[k]), with thresholds in ascending order. Weights are constrained to be
non-negative, so adding benign features to an example cannot offset those that raise its level.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_ACTIVE_SET_PASSES = 8
_NEW_FEATURES_PER_PASS = 512
_OPTIMISER_STEPS = 150
_BLOCK_SIZE = 2**19


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        # Process in blocks, since the temporary arrays use several times the memory of the entries.
        sums = np.zeros(self.shape[1])
        for start in range(0, len(self.rows), _BLOCK_SIZE):
            rows, columns, values = (
                array[start : start + _BLOCK_SIZE] for array in self[:3]
            )
            sums += np.bincount(columns, values * vector.take(rows), len(sums))
        return sums

    def only(self, columns: np.ndarray) -> SparseRows:
        column_map = np.full(self.shape[1], -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        mask = (column_map >= 0)[self.columns]
        shape = self.shape[0], len(columns)
        return SparseRows(
            self.rows[mask], column_map[self.columns[mask]], self.values[mask], shape
        )


def level_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each level for each score."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return np.diff(_sigmoid(edges - scores[:, None]), axis=1)


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood.

    Observed levels must be consecutive integers from 0. The solution is sparse, so each pass fits
    only an active set: features with nonzero weights, plus those with the most negative gradients.
    """
    cdf = np.cumsum(np.bincount(levels, sample_weight))[:-1] / sample_weight.sum()
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(features.shape[1])
    scores = np.zeros(len(levels))
    for _ in range(_ACTIVE_SET_PASSES if len(thresholds) else 0):
        _, score_grad, _ = _loss_and_gradients(
            scores, thresholds, levels, sample_weight
        )
        neg_grad = np.where(weights == 0, -features.transposed_times(score_grad), 0)
        candidates = np.flatnonzero(neg_grad > 1.05 * penalty)
        if not len(candidates):
            break
        active = np.union1d(
            np.flatnonzero(weights),
            candidates[np.argsort(-neg_grad[candidates])[:_NEW_FEATURES_PER_PASS]],
        )
        active_features = features.only(active)
        initial_params = weights[active], thresholds
        weights[active], thresholds = _refit(
            active_features, *initial_params, levels, sample_weight, penalty
        )
        scores = active_features.times(weights[active])
    return weights, thresholds


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _loss_and_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    levels: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and thresholds.

    For numerical stability at extreme scores, a level's probability is factored into three terms:
    P(y <= level), P(y >= level), and a term that depends only on the gap between its thresholds.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    widths = np.diff(edges)
    level_totals = np.bincount(levels, sample_weight)
    if (widths <= 0).any():
        return np.inf, np.zeros_like(scores), np.zeros_like(thresholds)
    above_logits = scores - edges[levels + 1]
    below_logits = edges[levels] - scores
    loss = sample_weight @ (
        np.logaddexp(0, above_logits) + np.logaddexp(0, below_logits)
    )
    loss -= level_totals @ np.log1p(-np.exp(-widths))
    above_grad = sample_weight * _sigmoid(above_logits)
    below_grad = sample_weight * _sigmoid(below_logits)
    width_term = level_totals * np.exp(-widths) / -np.expm1(-widths)
    upper_term, lower_term = (
        np.bincount(levels, grad) + width_term for grad in (above_grad, below_grad)
    )
    return loss, above_grad - below_grad, lower_term[1:] - upper_term[:-1]


def _refit(
    features: SparseRows,
    weights: np.ndarray,
    thresholds: np.ndarray,
    levels: np.ndarray,
    sample_weight: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.times(params[: len(weights)])
        loss, score_grad, threshold_grad = _loss_and_gradients(
            scores, params[len(weights) :], levels, sample_weight
        )
        return loss, np.concatenate(
            [features.transposed_times(score_grad), threshold_grad]
        )

    sum_squares = features._replace(values=features.values**2).transposed_times(
        sample_weight
    )
    curvatures = np.concatenate(
        [sum_squares, np.full(len(thresholds), sample_weight.sum())]
    )
    penalties = np.concatenate(
        [np.full(len(weights), penalty), np.zeros(len(thresholds))]
    )
    initial_params = np.concatenate([weights, thresholds])
    return np.split(
        _minimise(objective, initial_params, penalties, 1 / curvatures), [len(weights)]
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    penalties: np.ndarray,
    step_sizes: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, adapting `step_sizes` by backtracking."""
    prev_params, momentum_steps = params, 0
    for _ in range(_OPTIMISER_STEPS):
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
        loss, gradient = objective(lookahead)
        if np.isinf(loss):
            momentum_steps = 0
            continue
        step_sizes = step_sizes * 1.2
        while True:
            candidate = lookahead - step_sizes * (gradient + penalties)
            candidate[(penalties > 0) & (candidate < 0)] = 0
            delta = candidate - lookahead
            if (
                objective(candidate)[0]
                <= loss + delta @ (gradient + delta / (2 * step_sizes)) + 1e-9
            ):
                break
            step_sizes = step_sizes / 2
        momentum_steps = (
            momentum_steps + 1 if delta @ ((candidate - params) / step_sizes) > 0 else 0
        )
        prev_params, params = params, candidate
    return params
