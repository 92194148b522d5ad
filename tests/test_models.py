"""Tests for model accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    run_duckdb_query,
    make_fact,
    collect_sorted_rows,
    side_by_side,
    make_table_df,
)
from tillstar.catalog import JOBS
from tillstar.models.customers import (
    customer_segments,
    predict_returns,
    segment_customers,
)
from tillstar.models.identities import customer_identity_clusters
from tillstar.models.products import forecast_demand, propose_categories
from tillstar.models.recommendations import product_recommendations
from tillstar.sources.tables import read_table, read_tables


def days_before_last_sale(data_dir, days):
    ((last_sale_date,),) = collect_sorted_rows(
        run_duckdb_query(data_dir, "SELECT max(sale_date) FROM fact_sales")
    )
    return last_sale_date - timedelta(days)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_identity_clusters_match_transitive_closure(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = run_duckdb_query(
        data_dir,
        """WITH RECURSIVE accounts AS (
               SELECT customer_id AS id,
                      nullif(trim(lower(COLUMNS('email|st_name|postal_code')), ' '), '')
               FROM dim_customer),
           links AS (
               SELECT a.id, b.id AS other FROM accounts a, accounts b
               WHERE a.email = b.email OR a.first_name = b.first_name
                   AND a.last_name = b.last_name AND a.postal_code = b.postal_code),
           reach AS (
               SELECT id AS origin, id FROM accounts
               UNION SELECT origin, other FROM reach JOIN links USING (id))
           SELECT origin, min(id), count(*) FROM reach GROUP BY origin""",
    )
    assert collect_sorted_rows(
        customer_identity_clusters(spark, data_dir)
    ) == collect_sorted_rows(expected)


def test_segments_are_compact_and_customers_map_to_nearest_centroid(spark, sample_dir):
    customers = customer_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "purchase_days", "revenue"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = customers["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_identical_customers_share_one_segment(spark):
    facts = make_table_df(
        spark, "fact_sales", [make_fact(n, customer_id=n) for n in range(1, 8)]
    )
    assert collect_sorted_rows(segment_customers(facts, 5), "segment") == [(0,)] * 7


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_return_model_meets_recency_and_base_rate_baselines_without_leakage(
    spark, sample_dir
):
    facts = read_table(spark, sample_dir, "fact_sales")
    customers = predict_returns(facts).toPandas().sort_values("customer_id")
    returned = customers["returned"]
    probability = customers["probability"]
    recency_auc = compute_roc_auc(-customers["recency_days"], returned)
    assert compute_roc_auc(probability, returned) >= recency_auc - 0.02
    assert ((probability - returned) ** 2).mean() < returned.var(ddof=0)

    is_training = col("sale_date") <= days_before_last_sale(sample_dir, 90)
    masked_facts = facts.withColumn(
        "customer_id", when(is_training, col("customer_id"))
    )
    masked_predictions = (
        predict_returns(masked_facts).toPandas().sort_values("customer_id")
    )
    assert list(masked_predictions["probability"]) == pytest.approx(list(probability))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    cutoff = days_before_last_sale(data_dir, 90)
    sales = run_duckdb_query(
        data_dir, "FROM fact_sales WHERE customer_id <> 0 AND product_id <> 0"
    )
    training = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, day in collect_sorted_rows(
        sales, "customer_id", "product_id", "sale_date"
    ):
        (training if day <= cutoff else held_out)[customer].add(product)
    buyer_counts = Counter(
        product for products in training.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *entry in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(entry)
    assert recommendations.keys() <= training.keys()

    hits = baseline_hits = 0
    for customer, products in training.items():
        candidates = [product for product in popular if product not in products]
        ranks, recommended, scores = (
            [entry[n] for entry in recommendations[customer]] for n in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(recommended) & set(candidates)) == len(recommended)
        assert scores == sorted(scores, reverse=True)
        hits += not held_out[customer].isdisjoint(recommended)
        baseline_hits += not held_out[customer].isdisjoint(candidates[:10])
    # With ten products or fewer, both the model and the baseline recommend every candidate.
    assert hits >= (1.2 if len(popular) > 10 else 1) * baseline_hits


def test_forecast_meets_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    facts, products = read_tables(spark, sample_dir, "fact_sales", "dim_product")
    cutoff = days_before_last_sale(sample_dir, 28)
    last_week = run_duckdb_query(
        sample_dir,
        f"""SELECT category, isodow(sale_date), sum(quantity)::BIGINT
            FROM fact_sales JOIN dim_product USING (product_id)
            WHERE DATE '{cutoff}' - sale_date BETWEEN 0 AND 6 GROUP BY ALL""",
    )
    baseline = Counter(
        {
            (category, weekday): units
            for category, weekday, units in collect_sorted_rows(last_week)
        }
    )
    rows = collect_sorted_rows(forecast_demand(facts, products))
    assert set(Counter(category for category, *_ in rows).values()) == {28}
    error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    assert error <= sum(
        abs(baseline[category, day.isoweekday()] - units)
        for category, day, units, _ in rows
    )

    perturbed_quantity = when(col("sale_date") > cutoff, 1000).otherwise(
        col("quantity")
    )
    perturbed_rows = collect_sorted_rows(
        forecast_demand(facts.withColumn("quantity", perturbed_quantity), products)
    )
    assert [row[-1] for row in perturbed_rows] == pytest.approx(
        [row[-1] for row in rows]
    )


def test_constant_weekly_seasonality_is_forecast_exactly(spark):
    days = [date(2025, 1, 6) + timedelta(n) for n in range(98)]
    facts = [make_fact(n, sale_date=day, quantity=n % 7) for n, day in enumerate(days)]
    products = make_table_df(
        spark, "dim_product", [{"product_id": 1, "category": "Food"}]
    )
    forecast = forecast_demand(
        make_table_df(spark, "fact_sales", facts), products
    ).toPandas()
    assert len(forecast) == 28 and np.allclose(
        forecast["forecast_units"], forecast["actual_units"]
    )


def test_predicts_held_out_product_categories_without_leakage(spark, sample_dir):
    products = read_table(spark, sample_dir, "dim_product")
    predictions = propose_categories(products)
    held_out = collect_sorted_rows(
        predictions.where("role = 'held_out'"), "category", "predicted_category"
    )
    assert (
        len(held_out) >= 50
        and np.mean([actual == predicted for actual, predicted in held_out]) >= 0.75
    )

    masked_products = products.withColumn(
        "category", expr("if(product_id % 5 = 0, 'x', category)")
    )
    columns = "product_id", "predicted_category"
    assert collect_sorted_rows(
        propose_categories(masked_products), *columns
    ) == collect_sorted_rows(predictions, *columns)


# Invariants that every output row of each model must satisfy for any input.
VALIDITY_CONDITIONS = {
    "customer_segments": "segment BETWEEN 0 AND 4",
    "customer_return_model": "probability BETWEEN 0 AND 1",
    "customer_identity_clusters": "cluster_id <= customer_id AND cluster_size > 0",
    "product_recommendations": "abs(score) < 1e300",
    "category_demand_forecast": "forecast_units BETWEEN 0 AND 1e300",
    "fill_product_categories": "predicted_category != ''",
}


@pytest.fixture(scope="module")
def soundness_of(request, spark, awkward_dir, empty_dir):
    def evaluate_validity(name, data):
        result = JOBS[name](spark, {"awkward": awkward_dir, "empty": empty_dir}[data])
        return set(collect_sorted_rows(result.selectExpr(VALIDITY_CONDITIONS[name])))

    with side_by_side(request, evaluate_validity) as wait_for_result:
        yield wait_for_result


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", VALIDITY_CONDITIONS)
def test_models_handle_edge_cases_and_empty_tables(soundness_of, name, data):
    assert soundness_of(name, data) == ({(True,)} if data == "awkward" else set())
