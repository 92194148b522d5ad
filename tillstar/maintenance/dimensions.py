"""Repair side effects of exact-name, last-write-wins upserts: duplicate stores and lost history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillstar.functions.text import normalise_name
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordered import SortedRanges, previous, sum_before
from tillstar.operators.records import extract_dimension_rows
from tillstar.plans.star import open_star
from tillstar.schema import CUSTOMER, MESSAGE_ORDER, STORE
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources.tables import FACTS, STAR_TABLES, read_table
from tillstar.sources.warehouse import Table, open_target, save

_STORES = STAR_TABLES[STORE.table]
CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_id": "bigint",
        "version": "bigint",
        **CUSTOMER.attributes,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "records": "bigint",
    },
)


def merge_store_name_variants(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate stores whose names differ only in case or whitespace, keeping the lowest id.

    The surviving stores and the remapped facts are committed together. Returns one row per original
    store, with its survivor id and the number of facts referencing it before and after the merge.
    """
    warehouse = open_star(spark, data_dir, target).warehouse
    stores_df = warehouse.read(_STORES)
    facts_df = warehouse.read(FACTS)
    resolved_df = materialize(with_survivor_ids(stores_df))
    id_mapping_df = resolved_df.filter("survivor_id != store_id").select(
        "store_id", "survivor_id"
    )
    remapped_facts_df = lookup_join(facts_df, {"store_id": id_mapping_df}).withColumn(
        "store_id", coalesce("survivor_id", "store_id")
    )
    survivors_df = resolved_df.filter("survivor_id = store_id")
    warehouse.replace_all({_STORES: survivors_df, FACTS: remapped_facts_df})
    warehouse.commit()

    report_df = resolved_df.select("store_id", "plain_name", "survivor_id")
    for count_col, df in {
        "facts_before": facts_df,
        "facts_after": warehouse.read(FACTS),
    }.items():
        counts_df = df.groupBy("store_id").agg(count("*").alias(count_col))
        report_df = report_df.join(counts_df, "store_id", "left").withColumn(
            count_col, zeroifnull(count_col)
        )
    return report_df


def with_survivor_ids(stores: DataFrame) -> DataFrame:
    """Add the normalised name as `plain_name` and the lowest id with that name as `survivor_id`.

    A store whose normalised name is empty is its own survivor.
    """
    normalised_df = stores.withColumn("plain_name", normalise_name("name"))
    stores_by_name = normalised_df.filter("plain_name != ''").groupBy("plain_name")
    survivor_ids_df = stores_by_name.agg(F.min("store_id").alias("survivor_id"))
    return lookup_join(normalised_df, {"plain_name": survivor_ids_df}).withColumn(
        "survivor_id", coalesce("survivor_id", "store_id")
    )


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every customer version in the messages with its validity period (SCD Type 2)."""
    messages_df = read_table(spark, data_dir, "sale_messages")
    warehouse = open_target(spark, target)
    with scratch_scope():
        return save(
            build_customer_versions(messages_df), CUSTOMER_HISTORY, warehouse.root
        )


def build_customer_versions(messages: DataFrame) -> DataFrame:
    """Return one row per run of a customer's records with equal attributes, in message order."""
    customer_records_df = extract_dimension_rows(messages, CUSTOMER).select(
        "customer_id", *MESSAGE_ORDER, struct(*CUSTOMER.attributes).alias("attributes")
    )
    change_flag = expr("int(attributes IS DISTINCT FROM attributes_before)")
    versioned_df = (
        SortedRanges.of(
            materialize(customer_records_df), ["customer_id"], list(MESSAGE_ORDER)
        )
        .look_back(["customer_id"], attributes_before=previous(col("attributes")))
        .look_back(["customer_id"], version_before=sum_before(change_flag))
        .rows.withColumn("own_version", col("version_before") + change_flag)
    )
    # A record that starts a version is also emitted for the previous one, to set its `valid_to`.
    is_own_version = col("version") == col("own_version")
    return (
        versioned_df.withColumn(
            "version", explode(sequence("version_before", "own_version"))
        )
        .filter("version > 0")
        .groupBy("customer_id", "version")
        .agg(
            any_value(when(is_own_version, col("attributes")), ignoreNulls=True).alias(
                "attributes"
            ),
            F.min(when(is_own_version, col("msg_ts"))).alias("valid_from"),
            F.min(when(~is_own_version, col("msg_ts"))).alias("valid_to"),
            count_if(is_own_version).alias("records"),
        )
        .select(
            "customer_id",
            "version",
            "attributes.*",
            "valid_from",
            "valid_to",
            "records",
        )
    )
