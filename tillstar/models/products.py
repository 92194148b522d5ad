"""Product models: demand forecasting per category and imputation of missing categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    datediff,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    upper,
    when,
)

from tillstar.functions.measures import last_sale_date
from tillstar.operators.lookup import lookup_join
from tillstar.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_table, read_tables

FORECAST_DAYS = 28

# Exponential decay factors, applied per week of age.
_LEVEL_DECAY = 0.6
_WEEKDAY_DECAY = 0.98

_HOLDOUT_MODULUS = 5
_SMOOTHING = 0.5


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily units for the last four weeks using only earlier sales."""
    return forecast_demand(*read_tables(spark, data_dir, "fact_sales", "dim_product"))


def forecast_demand(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the actual and forecast units for each category and held-out day.

    The forecast is an exponentially weighted mean of weekly units, allocated to weekdays by
    their long-run shares. Days without sales count as zeros, because the weights are normalised
    over all weeks since the category's first sale.
    """
    categories = products.filter("category != ''").select("product_id", "category")
    cutoff = date_sub(last_sale_date(facts), FORECAST_DAYS)
    age, units = col("age"), col("units")
    age_weeks = when(age >= 0, floor(age / 7))
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", "weekday")

    def sum_weighted_units(decay: float) -> Column:
        return F.sum(units * F.pow(lit(decay), age_weeks))

    daily_sales = materialize(
        lookup_join(facts, {"product_id": categories}, "inner")
        .groupBy("category", datediff(cutoff, "sale_date").alias("age"))
        .agg(F.sum("quantity").alias("units"))
    )
    forecast_spine = (
        daily_sales.filter(age >= 0)
        .select("category")
        .distinct()
        .selectExpr(
            "category", f"explode(sequence(-{FORECAST_DAYS}, -1)) AS age", "0L AS units"
        )
    )
    history_weeks = (F.max(age).over(category_window) + 1) / 7
    total_weight = (1 - F.pow(lit(_LEVEL_DECAY), history_weeks)) / (1 - _LEVEL_DECAY)
    weekly_units = sum_weighted_units(_LEVEL_DECAY).over(category_window) / total_weight
    long_run_units = sum_weighted_units(_WEEKDAY_DECAY)
    weekday_share = try_divide(
        long_run_units.over(weekday_window), long_run_units.over(category_window)
    )
    return (
        daily_sales.unionByName(forecast_spine)
        .groupBy("category", "age")
        .agg(F.sum(units).alias("units"))
        .withColumn("weekday", pmod(age, 7))
        .select(
            "category",
            date_sub(cutoff, age).alias("sale_date"),
            units.alias("actual_units"),
            when(
                total_weight > 0, greatest(weekly_units * weekday_share, lit(0.0))
            ).alias("forecast_units"),
        )
        .filter((col("sale_date") > cutoff) & col("forecast_units").isNotNull())
    )


def fill_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorised product from its name and description."""
    return propose_categories(read_table(spark, data_dir, "dim_product"))


def propose_categories(products: DataFrame) -> DataFrame:
    """Return the `predicted_category` for each unlabelled or held-out product.

    Labelled products whose id is divisible by 5 are held out of training and also scored, so
    the result can be used to evaluate prediction accuracy.
    """
    role_expr = f"""CASE WHEN coalesce(category, '') = '' THEN 'unlabelled'
                    WHEN product_id % {_HOLDOUT_MODULUS} = 0 THEN 'held_out' END"""
    products = products.selectExpr("*", f"{role_expr} AS role")
    scoring_data = products.filter("role IS NOT NULL")
    return predict_categories(products.filter("role IS NULL"), scoring_data).select(
        "product_id", "role", "category", "predicted_category"
    )


def predict_categories(training_data: DataFrame, scoring_data: DataFrame) -> DataFrame:
    """Add `predicted_category` using naive Bayes on the distinct words in name and description.

    The model is a table of word counts joined to the words being scored, so neither the vocabulary
    nor the categories need to fit in memory. A product is scored only for categories it shares a
    word with, falling back to the most common category if there are none.
    """
    word_counts = materialize(
        training_data.select("category", explode(_words()).alias("word"))
        .groupBy("word", "category")
        .count()
    )
    vocab_size = word_counts.select("word").distinct().count()
    unseen_word_prob = _SMOOTHING / (
        F.sum(size(_words())) + _SMOOTHING * (vocab_size + 1)
    )
    class_stats, metrics = materialize_with_metrics(
        training_data.groupBy("category").agg(
            count("*").alias("products"),
            _fixed_point_log(unseen_word_prob).alias("per_word"),
        ),
        usual=F.min(struct(-col("products"), "category"))["category"],
    )
    words = scoring_data.select("product_id", _words().alias("words")).select(
        "product_id",
        size("words").alias("length"),
        explode_outer("words").alias("word"),
    )
    score = (
        col("evidence")
        + col("length") * col("per_word")
        + _fixed_point_log(col("products"))
    )
    predictions = (
        lookup_join(words, {"word": word_counts}, "inner")
        .groupBy("product_id", "length", "category")
        .agg(F.sum(_fixed_point_log(1 + col("count") / _SMOOTHING)).alias("evidence"))
        .join(class_stats, "category")
        .groupBy("product_id")
        .agg(F.min(struct(-score, "category"))["category"].alias("predicted_category"))
    )
    fallback_category = lit(metrics["usual"]).cast("string")
    return scoring_data.join(predictions, "product_id", "left").withColumn(
        "predicted_category", coalesce("predicted_category", fallback_category)
    )


def _words() -> Column:
    """Extract a product's distinct words, uppercasing name words to make them separate features."""
    text = concat_ws(" ", upper("name"), lower("description"))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths, so that sums do not depend on row order."""
    return floor(log(value) * 1e6)
