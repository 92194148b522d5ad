"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration finds the components within every partition, then merges each node into the
lowest-ranked node it is connected to in any partition. Ranks are re-randomised each time, so the
graph shrinks by a constant factor per iteration regardless of topology: even a long chain takes
only O(log n) iterations. It shrinks much faster as the edges fit into fewer partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, min_by

from tillstar.functions.kernels import find_local_roots
from tillstar.operators.lookup import lookup_join
from tillstar.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`node`, `other`) edges with a representative node as `component`.

    Node ids are `bigint`. Nodes with only self-loops are omitted.
    """
    roots_by_iteration: list[DataFrame] = []
    while True:
        edges, metrics = materialize_with_metrics(
            _deduplicate_edges(edges), count=count("*")
        )
        if not metrics["count"]:
            break
        roots = materialize(_find_local_components(edges, seed=len(roots_by_iteration)))
        roots_by_iteration.append(roots)
        endpoint_lookups = {
            "node": roots,
            "other": roots.toDF("other", "other_component"),
        }
        edges = lookup_join(edges, endpoint_lookups).selectExpr(
            "component AS node", "other_component AS other"
        )

    labels = (
        roots_by_iteration.pop()
        if roots_by_iteration
        else edges.toDF("node", "component")
    )
    for roots in reversed(roots_by_iteration):
        merged = lookup_join(
            roots, {"component": labels.toDF("component", "merged_into")}
        )
        labels = materialize(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoint_exprs = ["least(node, other) AS node", "greatest(node, other) AS other"]
    return edges.where("node != other").selectExpr(*endpoint_exprs).distinct()


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `component` after one iteration. Each task loads one file split."""

    def find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if edge_batches := list(batches):
            yield find_local_roots(pd.concat(edge_batches), seed)

    return (
        edges.mapInPandas(
            find_partition_roots, "node bigint, leader bigint, rank bigint"
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("component"))
    )
