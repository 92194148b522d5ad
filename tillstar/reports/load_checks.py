"""Load validation reports for existing or newly written star schema tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from tillstar.functions.measures import count_rows_and_keys, merged_totals, sale_totals
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import lookup_join
from tillstar.schema import (
    CUSTOMER,
    FACT_TABLE,
    NAMED_DIMENSIONS,
    PRIMARY_KEYS,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
)
from tillstar.sources.tables import read_star, read_tables

CONTROL_VALUES = {
    CUSTOMER.table: "age",
    SELLER.table: "length(country)",
    PRODUCT.table: "price",
    STORE.table: "length(country)",
    SUPPLIER.table: "length(country)",
    FACT_TABLE: "total_price",
}
_ENRICHMENT_COLUMNS = {
    CUSTOMER: ["country"],
    SELLER: ["country"],
    PRODUCT: ["price", "color"],
    STORE: ["name", "phone"],
    SUPPLIER: ["name", "contact"],
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, ordered by table name."""
    return union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in sorted(tables)
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct key count and control total to reconcile loads."""
    return union_all(
        count_rows_and_keys(
            tables[name], PRIMARY_KEYS[name], control_total=F.expr(expr)
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, expr in CONTROL_VALUES.items()
    )


def count_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows in excess of one per value (`surplus_rows`) for each primary and natural key."""
    counts = {
        (name, key): count_rows_and_keys(tables[name], key)
        for name, key in PRIMARY_KEYS.items()
    }
    for dimension in NAMED_DIMENSIONS:
        counts[dimension.table, dimension.key] = tables[dimension.table].selectExpr(
            "count(*) AS row_count", f"count(DISTINCT {dimension.key}) AS key_count"
        )
    return union_all(
        key_counts.selectExpr(
            f"'{name}' AS table_name",
            f"'{key}' AS column_name",
            "row_count - key_count AS surplus_rows",
        )
        for (name, key), key_counts in counts.items()
    )


def enrich_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join selected dimension attributes onto the facts, with nulls for unmatched keys."""
    lookups = {
        dimension.id: tables[dimension.table].selectExpr(
            dimension.id,
            *[f"{column} AS {dimension.fields[column]}" for column in columns],
        )
        for dimension, columns in _ENRICHMENT_COLUMNS.items()
    }
    facts = tables[FACT_TABLE]
    lookup_cols = [name for table in lookups.values() for name in table.columns[1:]]
    return (
        lookup_join(facts, lookups)
        .selectExpr(*facts.columns, *lookup_cols)
        .drop(STORE.id, SUPPLIER.id)
    )


def top_countries(facts: DataFrame, customers: DataFrame, size: int = 10) -> DataFrame:
    """Return the top customer countries by revenue, excluding facts with no matching customer.

    Facts are pre-aggregated per customer so that high-volume accounts do not skew the join.
    The unpartitioned window runs after the limit, so it ranks at most `size` rows.
    """
    sort_order = [desc("revenue"), asc_nulls_last("country")]
    return (
        facts.groupBy("customer_id")
        .agg(*sale_totals())
        .join(customers, "customer_id")
        .groupBy("country")
        .agg(*merged_totals())
        .orderBy(*sort_order)
        .limit(size)
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
        .select("place", "country", "sales", "revenue")
    )


def star_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six star schema tables."""
    return row_counts(read_star(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten customer countries with the highest revenue."""
    return top_countries(*read_tables(spark, data_dir, "fact_sales", "dim_customer"))
