"""Customer models: RFM segmentation and repeat purchase prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat,
    count_if,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillstar.functions.measures import is_valid_id, last_sale_date
from tillstar.reports.customers import compute_customer_activity
from tillstar.scratch import materialize_with_metrics
from tillstar.sources.tables import read_table

HORIZON_DAYS = 90

_SEED = 7
_RFM_COLUMNS = ("recency_days", "purchase_days", "revenue")
_LOOKBACK_DAYS = (90, 360)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers by k-means on standardised log recency, frequency and spend (RFM)."""
    return segment_customers(read_table(spark, data_dir, "fact_sales"), segments)


def segment_customers(facts: DataFrame, segments: int) -> DataFrame:
    """Return the RFM measures and a zero-based `segment` for each customer with purchases."""
    log_features = {name: log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS}
    customers, stats = materialize_with_metrics(
        compute_customer_activity(facts).filter(is_valid_id("customer_id")),
        **{f"mean_{name}": avg(value) for name, value in log_features.items()},
        **{f"spread_{name}": stddev_pop(value) for name, value in log_features.items()},
    )
    scaled_features = [
        (value - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name, value in log_features.items()
        if stats[f"spread_{name}"]
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    customer_features = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=segments, seed=_SEED, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(customer_features).transform(customer_features).drop("features")


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases as of 90 days before the last sale, alongside actual outcomes."""
    return predict_returns(read_table(spark, data_dir, "fact_sales"))


def predict_returns(facts: DataFrame) -> DataFrame:
    """Return the repurchase `probability` and `returned` label per customer known at the cutoff.

    The logistic regression is trained on a snapshot taken another 90 days earlier, so no sales
    after the cutoff leak into its features or labels.
    """
    age = col("age")
    histories, metrics = materialize_with_metrics(
        facts.filter(is_valid_id("customer_id"))
        .select(
            "customer_id", datediff(last_sale_date(facts), "sale_date").alias("age")
        )
        .distinct()
        .groupBy("customer_id")
        .agg(
            _aggregate_purchase_history(age - HORIZON_DAYS).alias("at_cutoff"),
            _aggregate_purchase_history(age - 2 * HORIZON_DAYS).alias("earlier"),
        ),
        returns=expr("count_if(earlier.returned)"),
        examples=F.count("earlier"),
    )
    customers = _with_features(histories, "at_cutoff")
    if 0 < metrics["returns"] < metrics["examples"]:
        training_data = _with_features(histories, "earlier").select(
            array_to_vector("features").alias("features"),
            expr("double(returned) AS label"),
        )
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)
        terms = [
            col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
        ]
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # Too little history to train on both classes: use a heuristic that is 0.5 at one horizon.
        probability = HORIZON_DAYS / (HORIZON_DAYS + col("recency_days"))
    return customers.select(
        "customer_id", "recency_days", "returned", probability.alias("probability")
    )


def _aggregate_purchase_history(days_before_cutoff: Column) -> Column:
    """Aggregate purchase days into features and a label; null if no purchase by the cutoff."""
    recency = F.min(when(days_before_cutoff >= 0, days_before_cutoff))
    purchase_day_counts = [
        count_if(days_before_cutoff.between(0, days - 1)) for days in _LOOKBACK_DAYS
    ]
    history = struct(
        recency.alias("recency_days"),
        array(*[log1p(count) for count in purchase_day_counts]).alias("activity"),
        bool_or(days_before_cutoff.between(-HORIZON_DAYS, -1)).alias("returned"),
    )
    return when(recency.isNotNull(), history)


def _with_features(histories: DataFrame, snapshot_col: str) -> DataFrame:
    recency_features = array(col("recency_days") / HORIZON_DAYS, log1p("recency_days"))
    return (
        histories.filter(col(snapshot_col).isNotNull())
        .select("customer_id", f"{snapshot_col}.*")
        .withColumn("features", concat(recency_features, "activity"))
    )
