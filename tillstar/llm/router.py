"""Learn a partition of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut.
A softmax classifier then generalises that partitioning to vectors outside the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import log_softmax, offsets

_GRAPH_NEIGHBOURS = 10
_GRAPH_BLOCK_SIZE = 256
_SMOOTHING_STEPS = 30
_TRAINING_STEPS = 400
_TRAINING_BATCH_SIZE = 512


@dataclass(frozen=True)
class Router:
    """Scores each partition by how likely it is to contain a vector's nearest neighbours."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Router:
        """Fit a router with `2**depth` partitions."""
        centre = np.median(sample, axis=0)
        if not depth:
            return cls(centre, np.zeros((len(centre), 1)), np.zeros(1))
        rng = np.random.default_rng(0)
        centred = sample - centre
        scale = np.median(np.linalg.norm(centred, axis=1)) / np.sqrt(len(centre)) or 1.0
        points = np.clip(centred / scale, -1e3, 1e3).astype(np.float32)
        graph = build_knn_graph(points, min(_GRAPH_NEIGHBOURS, len(points) - 1))
        partition_ids = partition_graph(graph, points, depth, rng)
        labels = np.column_stack([partition_ids, partition_ids[graph]])
        weights = _fit_softmax_regression(points, labels, 2**depth, rng)
        return cls(centre, weights[:-1] / scale, weights[-1])

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.weights + self.biases

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's `k` nearest neighbours, excluding the point itself."""
    half_squared_norms = (points**2).sum(axis=1) / 2
    blocks = []
    for start in range(0, len(points), _GRAPH_BLOCK_SIZE):
        distances = (
            half_squared_norms - points[start : start + _GRAPH_BLOCK_SIZE] @ points.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(blocks)


def partition_graph(
    graph: np.ndarray, points: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Label each node with a partition, using `depth` levels of recursive spectral bisection.

    Repeated averaging over neighbours leaves the lowest-frequency component, so splitting at its
    median cuts few edges. Starting from a random projection gives a split a classifier can learn.
    """
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate(
        [targets, sources]
    )
    labels = np.zeros(len(graph), np.int64)
    for _ in range(depth):
        same_partition = labels[sources] == labels[targets]
        sources = sources[same_partition]
        targets = targets[same_partition]
        degrees = np.bincount(sources, minlength=len(labels))
        sizes = np.bincount(labels)
        values = points @ rng.normal(size=points.shape[1])
        for _ in range(_SMOOTHING_STEPS):
            values = (values + np.bincount(sources, values[targets], len(labels))) / (
                1 + degrees
            )
        ranks = np.empty(len(labels), np.int64)
        ranks[np.lexsort([values, labels])] = np.arange(len(labels))
        labels = 2 * labels + (2 * (ranks - offsets(sizes)[labels]) >= sizes[labels])
    return labels


def _fit_softmax_regression(
    points: np.ndarray, labels: np.ndarray, num_classes: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit weights that predict each point's label distribution. The last row holds the biases."""
    inputs = np.column_stack([points, np.ones(len(points), np.float32)])
    weights = np.zeros((inputs.shape[1], num_classes), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=_TRAINING_BATCH_SIZE)
        errors = np.exp(log_softmax(inputs[batch] @ weights))
        for column in labels[batch].T:
            errors[np.arange(len(batch)), column] -= 1 / labels.shape[1]
        gradient = inputs[batch].T @ errors
        squared_gradient_sum += gradient**2
        weights -= 0.1 * gradient / np.sqrt(squared_gradient_sum)
    return weights.astype(np.float64)
