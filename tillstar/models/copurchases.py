"""Market basket analysis: association rules, frequent itemsets and co-purchase PageRank."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tillstar.operators.baskets import Baskets, symmetrize_pairs
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import (
    get_broadcast_threshold,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tillstar.operators.numbering import number_rows
from tillstar.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_table

_DAMPING = 0.85
_HOPS_PER_CHECKPOINT = 4
_SCORE_BYTES = 16


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return find_top_associations(
        Baskets.of(read_table(spark, data_dir, "fact_sales")), size=5
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least five baskets, as candidates for bundles."""
    return find_frequent_itemsets(
        Baskets.of(read_table(spark, data_dir, "fact_sales")), min_baskets=5
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the co-purchase graph."""
    return page_rank(Baskets.of(read_table(spark, data_dir, "fact_sales")), steps=20)


def find_top_associations(baskets: Baskets, size: int) -> DataFrame:
    """Return each product's top `size` co-purchased products with `confidence` and `lift`."""
    supports = materialize(baskets.supports())
    support_lookups = {
        "product_id": supports,
        "other_id": supports.toDF("other_id", "other_support"),
    }
    return lookup_join(
        materialize(baskets.top_companions(size)), support_lookups
    ).selectExpr(
        "product_id",
        "place",
        "other_id",
        "baskets",
        "baskets / support AS confidence",
        f"(baskets / support) / (other_support / {baskets.count}) AS lift",
    )


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets.

    Uses Apriori: itemsets grow by one product per level, in ascending order of product support.
    An itemset is a candidate only if all its subsets are frequent, and only candidates are matched
    against the baskets, once each.
    """
    pair_occurrences = baskets.holding(materialize(baskets.frequent_pairs(min_baskets)))
    occurrences = materialize(
        pair_occurrences.selectExpr("basket", "array(product_id, other_id) AS items")
    )
    lines = occurrences.selectExpr("basket", "items[1] AS added").distinct()
    levels: list[DataFrame] = []
    for size in count(2):
        frequent_itemsets, metrics = materialize_with_metrics(
            occurrences.groupBy("items").count().filter(col("count") >= min_baskets),
            sets=F.count("*"),
        )
        levels.append(frequent_itemsets)
        # A frequent itemset at the next level needs `size + 1` frequent subsets at this level.
        if metrics["sets"] <= size:
            break
        candidates = lookup_join(
            occurrences,
            {"items": _generate_candidates(frequent_itemsets.select("items"), size)},
            "inner",
        )
        matches = candidates.join(lines, ["basket", "added"], "left_semi")
        occurrences = materialize(
            matches.selectExpr("basket", "array_append(items, added) AS items")
        )
    return union_all(levels).selectExpr(
        "sort_array(items) AS product_ids",
        "size(items) AS set_size",
        "count AS baskets",
    )


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Return the (`items`, `added`) extensions whose proper subsets are all frequent."""
    prefix_expr = f"slice(items, 1, {size - 1}) AS prefix"
    extensions = frequent_itemsets.selectExpr(
        prefix_expr, f"items[{size - 1}] AS added"
    )
    candidates = lookup_join(
        frequent_itemsets.selectExpr("items", prefix_expr),
        {"prefix": extensions},
        "inner",
    )
    # Dropping either of the last two products gives a joined itemset, already known to be frequent.
    subsets = materialize(candidates).selectExpr(
        "items",
        "added",
        "explode(transform(prefix, x -> array_append(array_remove(items, x), added))) AS subset",
    )
    frequent_subsets = lookup_join(
        subsets, {"subset": frequent_itemsets.toDF("subset")}, "left_semi"
    )
    valid_candidates = (
        frequent_subsets.groupBy("items", "added")
        .count()
        .filter(col("count") == size - 1)
    )
    return materialize(valid_candidates.drop("count"))


def page_rank(baskets: Baskets, steps: int) -> DataFrame:
    """Compute PageRank over products, weighting each edge by the number of shared baskets."""
    pairs = materialize(symmetrize_pairs(baskets.small_pairs()))
    products, _, metrics = number_rows(
        _compute_degrees(baskets, pairs), "node", 0, count=F.count("*")
    )
    uniform_score = 1 / max(metrics["count"], 1)
    score_bytes = _SCORE_BYTES * (metrics["count"] + baskets.large_count)
    broadcast_scores = score_bytes <= get_broadcast_threshold(pairs.sparkSession)
    propagators = [
        _make_score_propagator(edges, broadcast_scores)
        for edges in _build_transition_edges(products, pairs, baskets.large)
    ]

    scores = products.select("node", lit(uniform_score).alias("score"))
    for step in range(1, steps + 1):
        for propagate_scores in propagators:
            scores = propagate_scores(scores)
        scores = scores.withColumn(
            "score", (1 - _DAMPING) * uniform_score + _DAMPING * col("score")
        )
        if step * len(propagators) % _HOPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return products.join(scores, "node").select("product_id", "neighbours", "score")


def _compute_degrees(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return the degree (`neighbours`) and weighted degree (`weight`) of each connected product."""
    contributions = [
        pairs.selectExpr("product_id", "int(in_large = 0) AS met", "in_small AS weight")
    ]
    if baskets.large is not None:
        basket_weights = baskets.large.groupBy("basket").agg(
            (F.count("*") - 1).alias("weight")
        )
        product_weights = lookup_join(baskets.large, {"basket": basket_weights})
        neighbour_counts = baskets.twins.neighbour_counts()
        contributions.append(
            product_weights.selectExpr("product_id", "0 AS met", "weight")
        )
        contributions.append(
            neighbour_counts.selectExpr(
                "product_id", "neighbours AS met", "0 AS weight"
            )
        )
    return (
        union_all(contributions)
        .groupBy("product_id")
        .agg(F.sum("met").alias("neighbours"), F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )


def _build_transition_edges(
    products: DataFrame, pairs: DataFrame, large_baskets: DataFrame | None
) -> list[DataFrame]:
    """Build the edges for each hop of an iteration: the score `share` from `node` to `target`.

    Small baskets give direct edges and need one hop. Each large basket becomes a hub node instead:
    the first hop sums its products' contributions, and the second sends that sum to each product.
    A negative self-loop cancels each product's own contribution.
    """
    targets = products.selectExpr("product_id AS other_id", "node AS target")
    direct_edges = lookup_join(
        pairs, {"product_id": products, "other_id": targets}
    ).selectExpr("node", "target", "in_small / weight AS share")
    if large_baskets is None:
        return [direct_edges]
    hub_members = lookup_join(
        large_baskets, {"product_id": products}, "inner"
    ).selectExpr("*", "-1 - basket AS hub")
    to_hubs = hub_members.selectExpr("node", "hub AS target", "1 / weight AS share")
    correction_edges = to_hubs.groupBy("node", col("node").alias("target")).agg(
        (-F.sum("share")).alias("share")
    )
    from_hubs = hub_members.selectExpr("hub AS node", "node AS target", "1D AS share")
    identity_edges = products.selectExpr("node", "node AS target", "1D AS share")
    return [
        union_all([direct_edges, to_hubs, correction_edges]),
        union_all([from_hubs, identity_edges]),
    ]


def _make_score_propagator(
    edges: DataFrame, broadcast_scores: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that propagates scores along `edges`. Hot keys are detected only once."""
    edges = materialize(edges)
    hot_keys = {} if broadcast_scores else find_hot_keys(edges, ["node"])["node"]

    def propagate_scores(scores: DataFrame) -> DataFrame:
        scores = broadcast(scores) if broadcast_scores else scores
        return (
            salted_join(edges, scores, "node", hot_keys, "inner")
            .groupBy(col("target").alias("node"))
            .agg(expr("sum(score * share) AS score"))
        )

    return propagate_scores
