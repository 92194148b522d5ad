"""Group suffixes that share a long common prefix using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths come from a breadth-first search over suffix intervals (Beller,
Gog, Ohlebusch and Schnattinger, 2013). It finds them in increasing order, so it can stop at a
threshold and its cost does not grow with repeat length. The text is treated as circular and needs
no sentinel.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text, sorted by at least the first `depth` bytes.

    This is sufficient for backward search of patterns of up to `depth` bytes.
    """
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_bytes = 1
    position_bits = len(text).bit_length()
    positions = np.arange(len(text), dtype=np.uint64)
    while True:
        # Each sort key packs as many consecutive block ranks as fit alongside the position.
        num_blocks = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for block in range(1, max(num_blocks, 2)):
            keys <<= rank_bits
            keys |= np.roll(ranks, -block * sorted_bytes)
        sorted_bytes *= max(num_blocks, 2)
        if num_blocks >= 2:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & (2**position_bits - 1)).view(np.int64)
            keys = keys >> position_bits
        else:
            keys = keys[order := np.argsort(keys)]
        if sorted_bytes >= depth:
            return order
        dense_ranks = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        ranks[order[0]], ranks[order[1:]] = 0, dense_ranks
        rank_bits = max(int(dense_ranks[-1:].sum()).bit_length(), 1)


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at `limit`.

    At step n, each interval contains the suffixes that share an n-byte prefix. Extending that
    prefix backward yields intervals whose end positions, if still unset, have an LCP of n.
    """
    extender = _BackwardExtender(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    starts, ends = np.array([[0], [len(bwt)]])
    for length in range(limit):
        starts, ends = extender.extend(starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == limit)
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


def assign_prefix_groups(text: np.ndarray, length: int) -> np.ndarray:
    """Assign the same group id to positions in a circular text whose next `length` bytes match."""
    order = build_suffix_array(text, length)
    groups = np.empty(len(text), np.int32)
    groups[order] = np.cumsum(
        build_lcp_array(text[order - 1], length) < length, dtype=np.int32
    )
    return groups


class _BackwardExtender:
    """Finds the suffix intervals of all one-byte left extensions.

    A wavelet matrix splits an interval by the bits of the bytes preceding its suffixes. Its last
    level is a stable sort by those bytes, so a position there is the rank of the extended suffix
    (the LF mapping).
    """

    def __init__(self, bwt: np.ndarray):
        is_present = np.bincount(bwt, minlength=256) > 0
        symbols = (np.cumsum(is_present) - 1).astype(np.uint8)[bwt]
        self._runs = np.cumsum(symbols != np.roll(symbols, 1), dtype=np.int32)
        self._longer = np.empty(len(symbols), np.int32)
        self._longer[np.argsort(symbols, kind="stable")] = np.arange(
            len(symbols), dtype=np.int32
        )
        num_levels = int(is_present.sum() - 1).bit_length()
        self._zeros_before = np.zeros((num_levels, len(symbols) + 1), np.int32)
        for bit, zeros_before in enumerate(self._zeros_before):
            is_zero = symbols & (1 << bit) == 0
            np.cumsum(is_zero, dtype=np.int32, out=zeros_before[1:])
            symbols = np.concatenate(
                [symbols.compress(is_zero), symbols.compress(~is_zero)]
            )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Most intervals lie within a single BWT run and can be LF-mapped without splitting.
        is_uniform = self._runs.take(starts) == self._runs.take(ends - 1)
        uniform = np.flatnonzero(is_uniform)
        mixed = np.flatnonzero(~is_uniform)
        mapped_starts = self._longer.take(starts.take(uniform))
        split = np.stack([starts.take(mixed), ends.take(mixed)])
        for zeros_before in self._zeros_before if len(mixed) else ():
            zeros = zeros_before.take(split)
            split = np.hstack([zeros, split - zeros + zeros_before[-1]])
            split = split.compress(split[0] < split[1], axis=1)
        mapped_ends = mapped_starts + (ends - starts).take(uniform)
        return np.concatenate([mapped_starts, split[0]]), np.concatenate(
            [mapped_ends, split[1]]
        )
