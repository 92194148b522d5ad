"""Customer reports: RFM scores, cohort retention, repeat purchases and category mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    months_between,
    row_number,
    trunc,
    when,
)

from tillstar.functions.measures import (
    is_valid_id,
    last_sale_date,
    merged_totals,
    money_sum,
    sale_totals,
)
from tillstar.operators.frames import join_null_safe, stack_cases
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordered import look_back, sum_before
from tillstar.schema import MONEY
from tillstar.scratch import materialize_with_metrics
from tillstar.sources.tables import read_table, read_tables

_NUM_SCORE_BUCKETS = 5


def compute_customer_activity(facts: DataFrame) -> DataFrame:
    """Return days since the last sale, distinct purchase days and revenue per customer id."""
    return facts.groupBy("customer_id").agg(
        datediff(last_sale_date(facts), F.max("sale_date")).alias("recency_days"),
        count_distinct("sale_date").alias("purchase_days"),
        F.sum("total_price").alias("revenue"),
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with a purchase from 1 to 5 on recency, frequency and spend (RFM)."""
    return compute_rfm_scores(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer")
    )


def compute_rfm_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the RFM measures and quintile scores for each known customer with a sale.

    A score is 1 plus one point for each full 20% of customers with a strictly worse value. Scores
    are monotonic, so four exact thresholds per measure define them. The thresholds are computed
    from a histogram of the values, which avoids sorting the customers.
    """
    activity, metrics = materialize_with_metrics(
        compute_customer_activity(facts).join(customers, "customer_id", "left_semi"),
        count=count("*"),
    )
    measures = {
        "recency_score": (-col("recency_days")).cast(MONEY),
        "frequency_score": col("purchase_days").cast(MONEY),
        "spend_score": col("revenue"),
    }
    values = activity.select(
        stack_cases("score", {name: {"merit": m} for name, m in measures.items()})
    )
    histogram = values.groupBy("score", "merit").count()
    quintile = expr(f"{_NUM_SCORE_BUCKETS} * worse div {metrics['count'] or 1}")
    lower_bounds = [
        F.min(when(quintile >= i, col("merit"))) for i in range(1, _NUM_SCORE_BUCKETS)
    ]
    thresholds = dict(
        look_back(histogram, ["score"], ["merit"], worse=sum_before(col("count")))
        .groupBy("score")
        .agg(array_compact(array(*lower_bounds)))
        .collect()
    )
    return activity.withColumns(
        {
            name: sum(
                (
                    (measure >= cutoff).cast("int")
                    for cutoff in thresholds.get(name, [])
                ),
                lit(1),
            )
            for name, measure in measures.items()
        }
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by month of first purchase."""
    return compute_monthly_cohorts(read_table(spark, data_dir, "fact_sales"))


def compute_monthly_cohorts(facts: DataFrame) -> DataFrame:
    """Return active customers, cohort size, retention and revenue per cohort and month with a sale.

    Partitions of both windows contain at most one row per calendar month.
    """
    monthly_sales = (
        facts.filter(is_valid_id("customer_id"))
        .groupBy("customer_id", trunc("sale_date", "month").alias("month"))
        .agg(*sale_totals())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_sales.groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between consecutive purchases of each product by the same customer."""
    return compute_purchase_gaps(read_table(spark, data_dir, "fact_sales"))


def compute_purchase_gaps(facts: DataFrame) -> DataFrame:
    """Return the gap count, mean, median and maximum for each product repurchased on a later day.

    The exact median comes from a histogram of gap lengths. Both the histogram and each customer's
    distinct purchase dates are bounded by the date range, regardless of the product's sales volume.
    """
    purchase_window = Window.partitionBy("customer_id", "product_id").orderBy(
        "sale_date"
    )
    histogram = (
        facts.filter(is_valid_id("customer_id") & is_valid_id("product_id"))
        .select("customer_id", "product_id", "sale_date")
        .distinct()
        .select(
            "product_id",
            datediff("sale_date", lag("sale_date").over(purchase_window)).alias("days"),
            (row_number().over(purchase_window) == 2).alias("is_first_gap"),
        )
        .filter("days IS NOT NULL")
        .groupBy("product_id", "days")
        .agg(count("*").alias("gaps"), count_if("is_first_gap").alias("customers"))
    )
    product_window = Window.partitionBy("product_id")
    excess = 2 * F.sum("gaps").over(product_window.orderBy("days")) - F.sum(
        "gaps"
    ).over(product_window)
    lower_median = F.min(when(col("excess") >= 0, col("days")))
    upper_median = F.min(when(col("excess") > 0, col("days")))
    return (
        histogram.withColumn("excess", excess)
        .groupBy("product_id")
        .agg(
            F.sum("customers").alias("repeat_customers"),
            F.sum("gaps").alias("gaps"),
            (F.sum(col("days") * col("gaps")) / F.sum("gaps")).alias("mean_days"),
            ((lower_median + upper_median) / 2).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def pet_type_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category sales share by pet type; `lift` above 1 means it exceeds the overall share."""
    return compute_category_mix(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer", "dim_product")
    )


def compute_category_mix(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per pet type and category, using facts with a known customer and product."""
    category_mix, metrics = materialize_with_metrics(
        lookup_join(
            facts, {"product_id": products.select("product_id", "category")}, "inner"
        )
        .groupBy("customer_id", "category")
        .agg(*sale_totals())
        .join(customers, "customer_id")
        .groupBy("pet_type", "category")
        .agg(*merged_totals(), count("*").alias("customers"))
        .drop("units"),
        all_sales=F.sum("sales"),
    )
    with_totals = category_mix
    for group_col in ("pet_type", "category"):
        totals = category_mix.groupBy(group_col).agg(
            F.sum("sales").alias(f"{group_col}_sales")
        )
        with_totals = join_null_safe(with_totals, totals, [group_col])
    share = col("sales") / col("pet_type_sales")
    baseline_share = col("category_sales") / lit(metrics["all_sales"])
    return with_totals.select(
        "pet_type",
        "category",
        "sales",
        "customers",
        "revenue",
        share.alias("sales_share"),
        (share / baseline_share).alias("lift"),
    )
