"""The few steps that run as NumPy inside a task, each on a piece of data of bounded size."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions travel with their tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_overlaps(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Count the baskets that each twin set on the left shares with each on the right.

    Both sides hold the same baskets, one row each, with arrays of their `sets` and those sets'
    `sizes`. This is a sparse matrix product, and its result is sorted by both sets.
    """
    left, right = left.sort_values("basket"), right.sort_values("basket")
    sets, rows = np.unique(_flatten(left["sets"]), return_inverse=True)
    others, first, columns = np.unique(
        _flatten(right["sets"]), return_index=True, return_inverse=True
    )

    heights, widths = (side["sets"].map(len).to_numpy() for side in (left, right))
    partners = np.repeat(widths, heights)
    shift = np.repeat(np.cumsum(widths), heights) - np.cumsum(partners)
    partner = np.arange(partners.sum()) + np.repeat(shift, partners)
    meetings = np.repeat(rows << 32, partners) | columns[partner]

    cells, baskets = np.unique(meetings, return_counts=True)
    row, column = cells >> 32, cells & (2**32 - 1)
    overlaps = {
        "twin_set": sets[row],
        "other_set": others[column],
        "other_size": _flatten(right["sizes"])[first][column],
        "baskets": baskets,
    }
    return pd.DataFrame(overlaps, copy=False)


def top_overlaps(overlaps: pd.DataFrame, size: int) -> pd.DataFrame:
    """Of `count_overlaps`, each twin set's `size` rows with the most baskets, lower sets first."""
    sets = overlaps["twin_set"].to_numpy()
    row = np.cumsum(np.append(False, sets[1:] != sets[:-1]))
    best_first = np.argsort((row << 32) - overlaps["baskets"].to_numpy(), kind="stable")
    is_leading = np.ones(len(row), bool)
    is_leading[size:] = row[size:] != row[:-size]
    return overlaps.iloc[best_first[is_leading]]


def find_local_roots(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """For each `node`, the `leader` of lowest `rank` that these edges connect it to.

    Ranks are a hash of the node and the `seed`, so all tasks agree on them.
    """
    nodes, ends = np.unique(edges[["node", "other"]].to_numpy(), return_inverse=True)
    ranks = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
        np.int64
    )
    by_rank = np.argsort(ranks)
    nodes = nodes[by_rank]
    ranks = ranks[by_rank]
    ends = np.argsort(by_rank)[ends.reshape(-1, 2)]

    parent = np.arange(len(nodes))
    while len(ends):
        np.minimum.at(parent, ends.max(axis=1), ends.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        ends = parent[ends]
        ends = ends[ends[:, 0] != ends[:, 1]]
    return pd.DataFrame({"node": nodes, "leader": nodes[parent], "rank": ranks[parent]})


def _flatten(arrays: pd.Series) -> np.ndarray:
    return np.concatenate(arrays.to_numpy())
