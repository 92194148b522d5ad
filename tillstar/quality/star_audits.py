"""Star schema audits for issues hidden by unenforced foreign keys and by the upsert rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillstar.functions.measures import money_sum
from tillstar.functions.text import normalise_name
from tillstar.operators.edit_distance import find_similar_pairs
from tillstar.operators.frames import stack_cases, union_all
from tillstar.operators.lookup import lookup_join
from tillstar.operators.records import (
    is_written,
    parse_typed_records,
    extract_dimension_rows,
    filter_for_table,
)
from tillstar.reports.load_checks import count_duplicate_keys
from tillstar.schema import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    MESSAGE_ORDER,
    NON_NEGATIVE_COLUMNS,
    NOT_NULL_COLUMNS,
    PRODUCT,
)
from tillstar.scratch import materialize
from tillstar.sources.tables import read_star, read_table, read_tables

# The frequent-items sketch has an error below 3.5 / capacity of the row count, so this many
# counters per 1 / share keep the error below a fifth of the requested share.
_COUNTERS_PER_SHARE = 20
# Cap the partition count: each task builds one sketch, and a single task merges them all.
_MAX_SKETCHES = 8192


def star_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each star schema constraint, since Parquet does not enforce them."""
    return count_constraint_violations(read_star(spark, data_dir))


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, column and `rule`, with 0 `violations` if the check passes.

    The `key` rule counts each null and each duplicate after a value's first occurrence.
    """
    checks = [
        count_duplicate_keys(tables).selectExpr(
            "table_name", "column_name", "'key' AS rule", "surplus_rows AS violations"
        )
    ]
    rules = [
        ("not_null", "IS NULL", NOT_NULL_COLUMNS),
        ("not_negative", "< 0", NON_NEGATIVE_COLUMNS),
    ]
    for name, table in tables.items():
        count_exprs = ", ".join(
            f"('{name}', '{column}', '{rule}', count_if({column} {violation_predicate}))"
            for rule, violation_predicate, columns in rules
            for column in columns
            if column in table.columns
        )
        checks.append(
            table.selectExpr(f"inline(array({count_exprs}))").toDF(*checks[0].columns)
        )
    return union_all(checks)


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact foreign keys with no matching dimension row, which inner joins would drop."""
    return find_orphan_keys(read_star(spark, data_dir))


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dimension and orphan key, aggregating facts before the anti-join."""
    kind = "CASE WHEN key_id IS NULL THEN 'null' WHEN key_id = 0 THEN 'absent' ELSE 'unknown' END"
    metrics = {
        "facts": count("*"),
        "revenue": F.sum("total_price"),
        "first_date": F.min("sale_date"),
        "last_date": F.max("sale_date"),
    }
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    unmatched = union_all(
        tables[FACT_TABLE]
        .groupBy(dimension.id)
        .agg(*aggregates)
        .join(tables[dimension.table], dimension.id, "left_anti")
        .selectExpr(
            f"'{dimension.name}' AS dimension", f"{dimension.id} AS key_id", *metrics
        )
        for dimension in DIMENSIONS
    )
    return unmatched.selectExpr("dimension", "key_id", f"{kind} AS kind", *metrics)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that appear in at least `share` of the facts, such as catch-all accounts."""
    return find_hot_dimension_keys(read_table(spark, data_dir, "fact_sales"), share)


def find_hot_dimension_keys(facts: DataFrame, share: float) -> DataFrame:
    """Return one row per dimension and hot key, with its estimated fact count.

    There are no false negatives. Counts come from a fixed-size sketch and may be overestimated by
    up to a fifth of `share`, so keys just below the threshold may also be reported.
    """
    top_k = int(2 / share)
    capacity = int(_COUNTERS_PER_SHARE / share)
    sketches = ", ".join(
        f"'{d.name}', approx_top_k({d.id}, {top_k}, {capacity})" for d in DIMENSIONS
    )
    return (
        facts.coalesce(_MAX_SKETCHES)
        .selectExpr("count(*) AS total_facts", f"map({sketches}) AS sketches")
        .selectExpr("total_facts", "explode(sketches) AS (dimension, items)")
        .selectExpr(
            "dimension", "inline(items) AS (key_id, estimated_facts)", "total_facts"
        )
        .filter(f"key_id IS NOT NULL AND estimated_facts >= {share} * total_facts")
    )


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier pairs in the same country whose normalised names are within edit distance 2."""
    return find_supplier_typos(read_table(spark, data_dir, "dim_supplier"))


def find_supplier_typos(suppliers: DataFrame) -> DataFrame:
    """Return one row per pair, lower id first, with both stored names and their edit `distance`."""
    suppliers = suppliers.select(
        "supplier_id", "name", "country", normalise_name("name").alias("text")
    )
    suppliers = suppliers.filter("country != '' AND text != ''")
    distinct_names = suppliers.select("country", "text").distinct()
    duplicate_names = suppliers.groupBy("country", "text").count().filter("count > 1")
    exact_matches = duplicate_names.selectExpr(
        "country", "text", "text AS other_text", "0 AS distance"
    )
    supplier_lookup = suppliers.selectExpr(
        "country", "text", "struct(supplier_id, name) AS one"
    )
    return (
        find_similar_pairs(distinct_names, "country")
        .unionByName(exact_matches)
        .join(supplier_lookup, ["country", "text"])
        .join(
            supplier_lookup.toDF("country", "other_text", "other"),
            ["country", "other_text"],
        )
        .filter("distance > 0 OR one < other")
        .selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "distance"
        )
        .selectExpr(
            "one.supplier_id",
            "other.supplier_id AS other_id",
            "one.name",
            "other.name AS other_name",
            "distance",
        )
    )


def product_frozen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored product attributes that changed at the source but are never updated by upserts."""
    return find_stale_attributes(
        *read_tables(spark, data_dir, "sale_messages", "dim_product")
    )


def find_stale_attributes(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product and frozen attribute that differs from the latest valid record."""
    latest = max_by(struct(*PRODUCT.frozen), struct(*MESSAGE_ORDER)).alias("sent")
    source_products = (
        extract_dimension_rows(messages, PRODUCT).groupBy("product_id").agg(latest)
    )
    comparisons = {
        name: {
            "stored_value": col(name).cast("string"),
            "sent_value": col(f"sent.{name}").cast("string"),
        }
        for name in PRODUCT.frozen
    }
    return (
        products.join(source_products, "product_id")
        .select("product_id", stack_cases("attribute", comparisons))
        .filter("stored_value IS DISTINCT FROM sent_value")
    )


def revenue_by_country_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by customer country at the time of sale with revenue by latest country."""
    return compute_reattributed_revenue(read_table(spark, data_dir, "sale_messages"))


def compute_reattributed_revenue(messages: DataFrame) -> DataFrame:
    """Return each country's revenue under both attributions and the sales reattributed in and out.

    The customer dimension stores only the latest country (SCD Type 1), so reports attribute
    historical sales to that country.
    """
    records = parse_typed_records(messages, [CUSTOMER.table, FACT_TABLE])
    is_sale = expr(is_written(FACT_TABLE))
    country_history = materialize(
        filter_for_table(records, CUSTOMER.table)
        .groupBy("sale_customer_id", col("customer_country").alias("sold"))
        .agg(
            F.max(struct(*MESSAGE_ORDER)).alias("last_seen"),
            count_if(is_sale).alias("sales"),
            F.sum(when(is_sale, col("sale_total_price"))).alias("revenue"),
        )
    )
    latest = country_history.groupBy("sale_customer_id").agg(
        max_by("sold", "last_seen").alias("latest")
    )
    attributions = {True: {"country": col("sold")}, False: {"country": col("latest")}}
    reattributed_sales = when(col("sold") != col("latest"), col("sales")).alias("moved")
    as_sold = col("as_sold")
    return (
        lookup_join(country_history.filter("sales > 0"), {"sale_customer_id": latest})
        .select("revenue", reattributed_sales, stack_cases("as_sold", attributions))
        .groupBy("country")
        .agg(
            money_sum(when(as_sold, col("revenue"))).alias("revenue_as_sold"),
            money_sum(when(~as_sold, col("revenue"))).alias("revenue_latest"),
            zeroifnull(F.sum(when(~as_sold, col("moved")))).alias("sales_moved_in"),
            zeroifnull(F.sum(when(as_sold, col("moved")))).alias("sales_moved_out"),
        )
    )
