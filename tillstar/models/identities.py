"""Identity resolution: group the customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillstar.functions.text import normalise_join_key
from tillstar.operators.components import connected_components
from tillstar.operators.lookup import lookup_join
from tillstar.scratch import materialize
from tillstar.sources.tables import read_table

_IDENTITY_COLUMNS = ("first_name", "last_name", "postal_code")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by transitive matches on email address, or on name and postal code."""
    return cluster_identities(read_table(spark, data_dir, "dim_customer"))


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Return one row per account, with its `cluster_id` and `cluster_size`.

    All accounts with the same email are first collapsed into a single node. Nodes that share a
    name and postal code get an edge to the lowest node id among them, so edges never outnumber
    accounts. The cluster id is the lowest customer id in the cluster.
    """
    accounts = customers.select(
        "customer_id",
        *[
            normalise_join_key(name).alias(name)
            for name in ("email", *_IDENTITY_COLUMNS)
        ],
    )
    accounts_by_email = accounts.dropna(subset="email").groupBy("email")
    canonical_ids = accounts_by_email.agg(F.min("customer_id").alias("owner"))
    nodes = materialize(
        lookup_join(accounts, {"email": canonical_ids}).select(
            "customer_id",
            *_IDENTITY_COLUMNS,
            coalesce("owner", "customer_id").alias("node"),
        )
    )
    matchable_nodes = nodes.dropna(subset=list(_IDENTITY_COLUMNS))
    edges = lookup_join(
        matchable_nodes,
        {
            _IDENTITY_COLUMNS: matchable_nodes.groupBy(*_IDENTITY_COLUMNS).agg(
                F.min("node").alias("other")
            )
        },
    )
    labelled_accounts = materialize(
        lookup_join(nodes, {"node": connected_components(edges)}).select(
            "customer_id", coalesce("component", "node").alias("component")
        )
    )
    clusters = labelled_accounts.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(labelled_accounts, {"component": clusters}).drop("component")
