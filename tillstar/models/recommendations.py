"""Recommend products bought by customers with similar purchase histories.

Label propagation on the bipartite purchase graph clusters customers and products: each customer
takes the dominant label among their products, and each product the dominant label among its
buyers. The model is one label per customer and one count per cluster and product, so it is never
larger than the purchase data, and no product-product or customer-customer pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    lit,
    struct,
)

from tillstar.functions.measures import is_valid_id, last_sale_date
from tillstar.models.customers import HORIZON_DAYS
from tillstar.operators.frames import top_per_group
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordered import look_back, rows_before
from tillstar.scratch import materialize
from tillstar.sources.tables import read_table

_PURCHASE_KEYS = ["customer_id", "product_id"]
_RANKS_PER_ROW = 4096


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 90 days for evaluation."""
    facts = read_table(spark, data_dir, "fact_sales")
    cutoff = date_sub(last_sale_date(facts), HORIZON_DAYS)
    return recommend(facts.filter(col("sale_date") <= cutoff))


def recommend(facts: DataFrame, top_n: int = 10, iterations: int = 2) -> DataFrame:
    """Return each customer's `top_n` unpurchased products, ranked by buyers in their cluster.

    More `iterations` give fewer, broader clusters. If a cluster has too few products, globally
    popular ones fill the list with negative scores, so a list is short only if the customer has
    bought nearly every product.
    """
    facts = facts.filter(is_valid_id("customer_id") & is_valid_id("product_id"))
    purchases = materialize(
        facts.groupBy(_PURCHASE_KEYS).agg(count_distinct("sale_date").alias("days"))
    )
    clusters = _cluster_customers(purchases, iterations)
    cluster_recs = materialize(
        _select_top_unpurchased(
            _get_group_candidates(purchases, clusters, clusters, top_n),
            purchases,
            top_n,
        )
    )
    global_cluster = clusters.withColumn("taste", lit(0))
    fallback_customers = global_cluster.join(
        cluster_recs.filter(col("place") == top_n), "customer_id", "left_anti"
    )
    fallback_recs = _get_group_candidates(
        purchases, global_cluster, fallback_customers, top_n
    ).withColumn("score", col("score") - 1)
    candidates = (
        cluster_recs.drop("place").unionByName(fallback_recs).groupBy(_PURCHASE_KEYS)
    )
    return _select_top_unpurchased(
        candidates.agg(F.max("score").alias("score")), purchases, top_n
    )


def _cluster_customers(purchases: DataFrame, iterations: int) -> DataFrame:
    """Assign each customer a `taste` label, downweighting hub nodes so clusters do not merge."""
    degrees = {
        key: materialize(purchases.groupBy(key).agg(count("*").alias(name)))
        for key, name in zip(_PURCHASE_KEYS, ["products", "buyers"])
    }
    # Integer weights keep the sums independent of row order.
    weight_expr = (
        "ceil(1e9 * greatest(days, 1) / sqrt(products) / sqrt(buyers)) AS weight"
    )
    edges = materialize(
        lookup_join(purchases, degrees).selectExpr(*_PURCHASE_KEYS, weight_expr)
    )

    def select_dominant_label(labelled_edges: DataFrame, key: str) -> DataFrame:
        label_weights = labelled_edges.groupBy(key, "taste").agg(
            F.sum("weight").alias("weight")
        )
        dominant_label = F.max(struct("weight", "taste"))["taste"].alias("taste")
        return materialize(label_weights.groupBy(key).agg(dominant_label))

    customer_labels = select_dominant_label(
        edges.withColumn("taste", col("product_id")), "customer_id"
    )
    for _ in range(iterations):
        product_labels = select_dominant_label(
            lookup_join(edges, {"customer_id": customer_labels}), "product_id"
        )
        customer_labels = select_dominant_label(
            lookup_join(edges, {"product_id": product_labels}), "customer_id"
        )
    return customer_labels


def _get_group_candidates(
    purchases: DataFrame, clusters: DataFrame, target_customers: DataFrame, top_n: int
) -> DataFrame:
    """Return enough top products from each target customer's cluster to include `top_n` new ones."""
    buyers = lookup_join(purchases, {"customer_id": clusters}).groupBy(
        "taste", "product_id"
    )
    buyers = buyers.agg((-count("*")).alias("fewer_buyers"))
    ranked_products = materialize(
        look_back(buyers, ["taste"], ["fewer_buyers", "product_id"], rank=rows_before())
    )
    rank_ranges = (
        purchases.groupBy("customer_id")
        .agg((count("*") + top_n - 1).alias("last"))
        .join(target_customers, "customer_id")
        .selectExpr("*", f"explode(sequence(0, last, {_RANKS_PER_ROW})) AS first")
        .repartition("customer_id", "first")
    )
    range_expr = f"sequence(first, least(first + {_RANKS_PER_ROW} - 1, last))"
    ranks = materialize(rank_ranges).selectExpr(
        "customer_id", "taste", f"explode({range_expr}) AS rank"
    )
    return lookup_join(ranks, {("taste", "rank"): ranked_products}, "inner").selectExpr(
        *_PURCHASE_KEYS, "1 / (rank + 2) AS score"
    )


def _select_top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    unpurchased = candidates.join(purchases, _PURCHASE_KEYS, "left_anti")
    top_products = top_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("customer_id", "place", "product_id", "score")
