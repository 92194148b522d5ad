"""NumPy idioms for runs, ranges and rolling hashes, used on the batches inside tasks."""

from __future__ import annotations

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The `offsets` of the runs of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]) + 1, bool)
    begins[[0, -1]] = True
    for column in columns:
        begins[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element, the index of the part that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A mask of the positions that lie in any of the spans."""
    starts, ends = merge_spans(starts, ends)
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans in any order, as ascending spans that do not touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int, spanned: int = 1) -> np.ndarray:
    """Hash every `width` consecutive items, given the hashes of every `spanned` of them."""
    while spanned < width:
        step = min(spanned, width - spanned)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        spanned += step
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    spanned = 1
    while spanned < width:
        step = min(spanned, width - spanned)
        values = np.minimum(values[:-step], values[step:])
        spanned += step
    return values


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Turn each row of scores into log-probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
