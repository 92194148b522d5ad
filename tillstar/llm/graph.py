"""The lowest node of each connected component, with built-in functions only.

In each pass every node takes its lowest neighbour as its parent, and every edge moves to the
parents of its ends (Liu and Tarjan, 2019). Paths halve from pass to pass until only stars remain.
No pass adds an edge, and none gathers the neighbours of a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, lit

from tillstar.llm.staging import staged, stage_with_metrics
from tillstar.operators.lookup import lookup_join


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of two-column edges to the `lowest` that it reaches, if it is not that one.

    Nodes may be of any type that sorts.
    """
    moved = edges.toDF("one", "other").withColumn("changed", lit(True))
    while True:
        edges, measured = stage_with_metrics(
            moved.filter("one != other")
            .selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS lowest", "changed"
            )
            .groupBy("node", "lowest")
            .agg(bool_or("changed").alias("changed")),
            changed=count_if("changed"),
        )
        edges = edges.drop("changed")
        if not measured["changed"]:
            return edges
        parents = staged(edges.groupBy("node").agg(F.min("lowest").alias("parent")))
        ends = lookup_join(
            edges, {"node": parents, "lowest": parents.toDF("lowest", "next")}
        )
        moved = ends.selectExpr(
            "if(lowest = parent, node, parent) AS one",
            "coalesce(next, lowest) AS other",
            "lowest != parent OR next IS NOT NULL AS changed",
        )
