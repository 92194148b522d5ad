"""Performance reports for stores, suppliers and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    trunc,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillstar.functions.measures import (
    is_valid_id,
    merged_totals,
    as_money,
    money_sum,
    sale_totals,
)
from tillstar.operators.ordered import rank_descending
from tillstar.sources.tables import read_table, read_tables


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every store's sales and its rank by revenue within its country; ties share a rank."""
    return rank_stores(*read_tables(spark, data_dir, "fact_sales", "dim_store"))


def rank_stores(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank every store, including those with no sales. Facts for unknown stores are excluded."""
    store_sales = (
        facts.groupBy("store_id", "customer_id")
        .agg(*sale_totals())
        .groupBy("store_id")
        .agg(*merged_totals(), count_if(is_valid_id("customer_id")).alias("customers"))
    )
    report = stores.join(store_sales, "store_id", "left").select(
        "store_id",
        "name",
        "city",
        "country",
        zeroifnull("sales").alias("sales"),
        as_money("revenue").alias("revenue"),
        zeroifnull("customers").alias("customers"),
        (col("revenue").cast("double") / col("sales")).alias("average_sale"),
    )
    return rank_descending(report, ["country"], "revenue", "country_rank")


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each store's daily revenue with trailing 7-day, 28-day and year-to-date totals."""
    return compute_rolling_revenue(read_table(spark, data_dir, "fact_sales"))


def compute_rolling_revenue(facts: DataFrame) -> DataFrame:
    """Return rolling revenue per store id and day with a sale. Windows span calendar days.

    Facts are pre-aggregated per day so that hot keys such as the web store do not skew the windows.
    """
    store_window = Window.partitionBy("store_id").orderBy("day")
    windows = {
        "revenue_7d": store_window.rangeBetween(-6, 0),
        "revenue_28d": store_window.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("store_id", "year").orderBy("day"),
    }
    return (
        facts.filter("store_id IS NOT NULL")
        .groupBy("store_id", "sale_date")
        .agg(*sale_totals())
        .withColumns({"day": unix_date("sale_date"), "year": year("sale_date")})
        .select(
            "store_id",
            "sale_date",
            "revenue",
            *[
                as_money(F.sum("revenue").over(window)).alias(name)
                for name, window in windows.items()
            ],
        )
    )


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every supplier's sales, product count, mean rating and cross-border revenue."""
    table_names = ("fact_sales", "dim_supplier", "dim_product", "dim_store")
    return build_supplier_scorecards(*read_tables(spark, data_dir, *table_names))


def build_supplier_scorecards(
    facts: DataFrame, suppliers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per supplier, including those with no sales.

    A sale is cross-border only if the store and supplier countries are both known and differ.
    Facts are pre-aggregated per product and per store before those dimensions are joined.
    """
    rated_sales = F.sum(when(col("rating").isNotNull(), col("sales")))
    weighted_rating_sum = F.sum(col("rating") * col("sales")).cast("double")
    supplier_sales = (
        facts.groupBy("supplier_id", "product_id")
        .agg(*sale_totals())
        .join(
            products.selectExpr("product_id", "rating", "true AS is_known"),
            "product_id",
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            *merged_totals(),
            count("is_known").alias("products"),
            (weighted_rating_sum / rated_sales).alias("average_rating"),
        )
    )
    store_countries = stores.filter("country != ''").selectExpr(
        "store_id", "country AS market"
    )
    cross_border_revenue = (
        facts.groupBy("supplier_id", "store_id")
        .agg(*sale_totals())
        .join(store_countries, "store_id")
        .join(suppliers.filter("country != ''"), "supplier_id")
        .filter("market != country")
        .groupBy("supplier_id")
        .agg(money_sum("revenue").alias("revenue_abroad"))
    )
    return (
        suppliers.join(supplier_sales, "supplier_id", "left")
        .join(cross_border_revenue, "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            "country",
            zeroifnull("sales").alias("sales"),
            zeroifnull("units").alias("units"),
            as_money("revenue").alias("revenue"),
            zeroifnull("products").alias("products"),
            as_money("revenue_abroad").alias("revenue_abroad"),
            "average_rating",
        )
    )


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue in each quarter and include their previous quarter's rank."""
    return rank_sellers_by_quarter(
        *read_tables(spark, data_dir, "fact_sales", "dim_seller")
    )


def rank_sellers_by_quarter(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per known seller and quarter with a sale. Revenue ties share a rank."""
    quarterly_sales = (
        facts.groupBy(trunc("sale_date", "quarter").alias("sale_quarter"), "seller_id")
        .agg(*sale_totals())
        .join(sellers, "seller_id")
        .select("sale_quarter", "seller_id", "last_name", "country", "sales", "revenue")
    )
    ranked = rank_descending(
        quarterly_sales, ["sale_quarter"], "revenue", "revenue_rank"
    )
    seller_window = Window.partitionBy("seller_id").orderBy("sale_quarter")
    is_consecutive = lag("sale_quarter").over(seller_window) == add_months(
        "sale_quarter", -3
    )
    return ranked.withColumn(
        "previous_rank", when(is_consecutive, lag("revenue_rank").over(seller_window))
    )
