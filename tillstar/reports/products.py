"""Product reports: rankings, stock cover, price outliers and shelf life."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    lit,
    when,
    zeroifnull,
)

from tillstar.functions.measures import (
    is_valid_id,
    last_sale_date,
    as_money,
    sale_totals,
)
from tillstar.operators.frames import stack_cases, top_per_group
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordered import look_back, rows_before, sum_before
from tillstar.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_table, read_tables

_RECENT_DAYS = 28
_OUTLIER_FACTOR = 3


def top_products_by_category(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Report the top products by revenue in each category, breaking ties by lowest product id."""
    return find_best_sellers(
        *read_tables(spark, data_dir, "fact_sales", "dim_product"), size
    )


def find_best_sellers(facts: DataFrame, products: DataFrame, size: int) -> DataFrame:
    """Return up to `size` rows per category, ranked by `place`. Null and "" count as categories."""
    product_sales = (
        facts.groupBy("product_id").agg(*sale_totals()).join(products, "product_id")
    )
    return top_per_group(
        product_sales, ["category"], [desc("revenue"), "product_id"], size
    ).select(
        "category",
        "place",
        "product_id",
        "name",
        "brand",
        "rating",
        "sales",
        "units",
        "revenue",
    )


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products."""
    return compute_abc_classes(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def compute_abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rank, cumulative revenue and ABC class of every product, including unsold ones.

    The class is A if higher-ranked products earn under 80% of revenue, B if under 95%, otherwise C.
    """
    product_sales = facts.groupBy("product_id").agg(*sale_totals())
    product_revenue, metrics = materialize_with_metrics(
        products.join(product_sales, "product_id", "left").select(
            "product_id", as_money("revenue").alias("revenue")
        ),
        total=F.sum("revenue"),
    )
    ranked = look_back(
        product_revenue.withColumn("lower", -col("revenue")),
        keys=[],
        order=["lower", "product_id"],
        ahead=rows_before(),
        before=sum_before(col("revenue")),
    )
    prior_scaled = as_money("before") * 100
    total = lit(metrics["total"])
    revenue_class = (
        when(prior_scaled < total * 80, "A")
        .when(prior_scaled < total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (col("ahead") + 1).alias("place"),
        "revenue",
        as_money(as_money("before") + col("revenue")).alias("cumulative_revenue"),
        revenue_class.alias("revenue_class"),
    )


def product_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's days of stock cover from its sales rate over the last four weeks."""
    return compute_stock_cover(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def compute_stock_cover(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's stock cover as of the latest sale date.

    `expires_first` flags stock that will expire before it sells out at the recent sales rate.
    """
    as_of_date = last_sale_date(facts)
    recent_sales = facts.filter(col("sale_date") > date_sub(as_of_date, _RECENT_DAYS))
    stock_days = f"{_RECENT_DAYS}L * stock_quantity"
    return (
        products.join(
            recent_sales.groupBy("product_id").agg(*sale_totals()), "product_id", "left"
        )
        .withColumns(
            {
                "units_28d": zeroifnull("units"),
                "days_to_expiry": datediff("expiry_date", as_of_date),
            }
        )
        .selectExpr(
            "product_id",
            "stock_quantity",
            "units_28d",
            f"try_divide({stock_days}, units_28d) AS cover_days",
            "days_to_expiry",
            f"""(stock_quantity > 0
                 AND {stock_days} > CAST(units_28d AS decimal(20)) * days_to_expiry
                ) IS TRUE AS expires_first""",
        )
    )


def sales_outside_shelf_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, per store, the sales dated before their product's release or after its expiry."""
    return find_shelf_life_breaches(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def find_shelf_life_breaches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per store id and `problem`. A sale can fail both checks; null dates pass."""
    product_dates = products.select("product_id", "release_date", "expiry_date")
    checks = {
        "before_release": {"days_outside": datediff("release_date", "sale_date")},
        "after_expiry": {"days_outside": datediff("sale_date", "expiry_date")},
    }
    return (
        lookup_join(facts, {"product_id": product_dates}, "inner")
        .filter("sale_date < release_date OR sale_date > expiry_date")
        .select("store_id", "product_id", "total_price", stack_cases("problem", checks))
        .filter("days_outside > 0")
        .groupBy("store_id", "problem")
        .agg(
            count("*").alias("sales"),
            count_distinct("product_id").alias("products"),
            F.sum("total_price").alias("revenue"),
            F.max("days_outside").alias("max_days_outside"),
        )
    )


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales whose unit price is over three times the product's median, or under a third."""
    return find_price_outliers(read_table(spark, data_dir, "fact_sales"))


def find_price_outliers(facts: DataFrame) -> DataFrame:
    """Return one row per outlier sale, with its rounded unit price and `direction` (high or low).

    Most outliers are caused by misplaced decimal points or totals that were parsed as zero.
    """
    # Round half away from zero in integer cents, which is several times faster than decimal division.
    half_cents = "bigint(total_price * 200)"
    unit_cents = (
        f"({half_cents} + if(total_price < 0, -quantity, quantity)) div (2L * quantity)"
    )
    sales = facts.filter(is_valid_id("product_id") & (col("quantity") > 0)).selectExpr(
        "sale_id", "product_id", f"{unit_cents} AS unit_price"
    )
    direction = f"""CASE WHEN unit_price > {_OUTLIER_FACTOR} * median_price THEN 'high'
                         WHEN {_OUTLIER_FACTOR} * unit_price < median_price THEN 'low' END"""
    prices = [
        f"CAST({p} * 0.01 AS decimal(12,2)) AS {p}"
        for p in ("unit_price", "median_price")
    ]
    return (
        lookup_join(sales, {"product_id": _compute_median_prices(sales)}, "inner")
        .selectExpr("sale_id", "product_id", *prices, f"{direction} AS direction")
        .filter("direction IS NOT NULL")
    )


def _compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute the exact lower median unit price of each product from a price histogram."""
    histogram = materialize(sales.groupBy("product_id", "unit_price").count())
    totals = histogram.groupBy("product_id").agg(F.sum("count").alias("total"))
    cumulative = look_back(
        histogram, ["product_id"], ["unit_price"], below=sum_before(col("count"))
    )
    return materialize(
        lookup_join(cumulative, {"product_id": totals}, "inner")
        .filter("2 * below < total AND total <= 2 * (below + count)")
        .selectExpr("product_id", "unit_price AS median_price")
    )
