"""Sales rollups by time and dimension, using exact aggregates and mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    try_divide,
    when,
    year,
)

from tillstar.functions.measures import (
    TOTALS,
    is_valid_id,
    merged_totals,
    as_money,
    sale_totals,
)
from tillstar.operators.lookup import lookup_join
from tillstar.sources.tables import read_table, read_tables
from tillstar.sources.warehouse import Table, save

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    {"sale_month": "date", "country": "string", "sales": "bigint", "sketch": "binary"},
)

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_SKETCH_BITS = 14
_PERCENTILES = (50, 90, 99)
# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales with month-over-month and year-over-year revenue ratios."""
    return compute_monthly_trend(read_table(spark, data_dir, "fact_sales"))


def compute_monthly_trend(facts: DataFrame) -> DataFrame:
    """Return one row per calendar month from the first sale to the last.

    Months without sales are zero-filled. The unpartitioned windows see only one row per month.
    """
    month_window = Window.orderBy("sale_month")
    gap_end = coalesce(
        add_months(lead("sale_month").over(month_window), -1), "sale_month"
    )
    monthly_totals = (
        facts.groupBy(trunc("sale_date", "month").alias("sale_month"), "customer_id")
        .agg(*sale_totals())
        .groupBy("sale_month")
        .agg(*merged_totals(), count_if(is_valid_id("customer_id")).alias("customers"))
        .withColumn("gap_end", gap_end)
        .selectExpr(
            "*",
            "posexplode(sequence(sale_month, gap_end, INTERVAL 1 MONTH)) AS (later, month)",
        )
        .selectExpr(
            "month AS sale_month",
            *[
                f"if(later = 0, {m}, 0) AS {m}"
                for m in ("sales", "units", "revenue", "customers")
            ],
        )
    )
    revenue = col("revenue").cast("double")
    return monthly_totals.withColumns(
        {
            "revenue": as_money("revenue"),
            "month_ratio": try_divide(revenue, lag(revenue, 1).over(month_window)),
            "year_ratio": try_divide(revenue, lag(revenue, 12).over(month_window)),
        }
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by year, customer country and product category, for all eight grouping sets."""
    return build_sales_cube(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer", "dim_product")
    )


def build_sales_cube(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per non-empty cube cell. A missing dimension row gives a null grouping key.

    `rolled_up` is a bitmask of the rolled-up columns: 4 for year, 2 for country and 1 for category.
    """
    group_cols = ["sale_year", "country", "category"]
    all_years, all_categories = (
        grouping(name) == 1 for name in ("sale_year", "category")
    )
    distinct_customers = (
        when(all_years & all_categories, F.sum("new_buyers"))
        .when(all_years, F.sum("new_in_category"))
        .when(all_categories, F.sum("new_in_year"))
        .otherwise(F.sum("buyers"))
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return (
        _aggregate_base_cuboid(facts, customers, products)
        .cube(*group_cols)
        .agg(grouping_id, *merged_totals(), distinct_customers.alias("customers"))
        .select("rolled_up", *group_cols, *TOTALS, "customers")
    )


def _aggregate_base_cuboid(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by year, country and category, with additive distinct customer counts.

    Each customer has one country and is flagged as new in exactly one cell per year, per category
    and overall. Each window partition holds at most one row per year and category.
    """

    def lag_year(*partition_cols: str) -> Column:
        return lag("sale_year").over(
            Window.partitionBy(*partition_cols).orderBy("sale_year")
        )

    flags = {
        "buyers": lit(True),
        "new_buyers": lag_year("customer_id").isNull(),
        "new_in_year": ~lag_year("customer_id").eqNullSafe(col("sale_year")),
        "new_in_category": lag_year("customer_id", "category").isNull(),
    }
    counts = [
        count_if(is_valid_id("customer_id") & col(name)).alias(name) for name in flags
    ]
    return (
        lookup_join(facts, {"product_id": products.select("product_id", "category")})
        .groupBy("customer_id", year("sale_date").alias("sale_year"), "category")
        .agg(*sale_totals())
        .withColumns(flags)
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .groupBy("sale_year", "country", "category")
        .agg(*merged_totals(), *counts)
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers by month and store country, with subtotals and a grand total.

    Writes one HyperLogLog sketch per month and country. All totals come from merging these
    sketches, and other rollups can be computed from them later without rescanning the fact table.
    """
    facts, stores = read_tables(spark, data_dir, "fact_sales", "dim_store")
    sales = facts.filter(is_valid_id("customer_id"))
    sketches = (
        lookup_join(sales, {"store_id": stores.select("store_id", "country")})
        .groupBy(trunc("sale_date", "month").alias("sale_month"), "country")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    level_names = lit(["month_country", "month", "country", "all"])
    return (
        save(sketches, CUSTOMER_SKETCHES, target)
        .cube("sale_month", "country")
        .agg(
            level_names[F.grouping_id().cast("int")].alias("level"),
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "sale_month", "country", "sales", "customers")
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale totals per category and year."""
    facts, products = read_tables(spark, data_dir, "fact_sales", "dim_product")
    probabilities = [percent / 100 for percent in _PERCENTILES]
    estimates = percentile_approx("total_price", probabilities, _QUANTILE_ACCURACY)
    estimates_by_percentile = map_from_arrays(lit(list(_PERCENTILES)), "estimates")
    return (
        lookup_join(facts, {"product_id": products.select("product_id", "category")})
        .groupBy("category", year("sale_date").alias("sale_year"))
        .agg(count("*").alias("sales"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("category", "sale_year", "percent", "sales", "estimate")
    )
