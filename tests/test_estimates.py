"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query, collect_sorted_rows
from tillstar.quality.star_audits import approx_hot_keys, find_hot_dimension_keys
from tillstar.reports.rollups import approx_distinct_customers, approx_sale_quantiles
from tillstar.schema import DIMENSIONS


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_error_bounds(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT ['month_country', 'month', 'country', 'all'][grouping(month, country) + 1],
                  month, country, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM fact_sales)
           LEFT JOIN dim_store USING (store_id)
           WHERE customer_id <> 0 GROUP BY CUBE (month, country) HAVING count(*) > 0""",
    )
    estimated = collect_sorted_rows(approx_distinct_customers(spark, data_dir))
    for (*group, estimate), (*exact_group, count) in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert group == exact_group and estimate == pytest.approx(
            count, rel=0.04, abs=2
        )


def test_approx_sale_quantiles_within_error_bounds(spark, data_dir):
    groups = run_duckdb_query(
        data_dir,
        """SELECT category, year(sale_date), list(total_price ORDER BY total_price)
           FROM fact_sales LEFT JOIN dim_product USING (product_id) GROUP BY ALL""",
    )
    totals_by_group = {
        (category, year): totals
        for category, year, totals in collect_sorted_rows(groups)
    }
    estimated = collect_sorted_rows(approx_sale_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (*key, p) for key in totals_by_group for p in (50, 90, 99)
    ]
    for category, year, percentile, sale_count, estimate in estimated:
        totals = totals_by_group[category, year]
        assert sale_count == len(totals) and estimate in totals
        assert (
            bisect_left(totals, estimate) <= (percentile + 0.5) / 100 * sale_count + 1
        )
        assert (
            bisect_right(totals, estimate) >= (percentile - 0.5) / 100 * sale_count - 1
        )


def test_approx_hot_keys_within_error_bounds(spark, data_dir):
    shares_query = " UNION ALL ".join(
        f"SELECT '{d.name}', {d.id}, count(*) / sum(count(*)) OVER () FROM fact_sales GROUP BY 2"
        for d in DIMENSIONS
    )
    exact = collect_sorted_rows(run_duckdb_query(data_dir, shares_query))
    exact_shares = {(d, key): share for d, key, share in exact if key is not None}
    estimated = {
        (d, key): n / total
        for d, key, n, total in collect_sorted_rows(approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, share in exact_shares.items() if share >= 0.01
    } <= estimated.keys()
    assert estimated == pytest.approx(
        {key: exact_shares[key] for key in estimated}, abs=0.002
    )


def test_detects_hot_key_at_threshold_when_cardinality_exceeds_sketch_size(spark):
    id_exprs = [f"if(id < 3000, -1, id) AS {dimension.id}" for dimension in DIMENSIONS]
    hot_keys = find_hot_dimension_keys(
        spark.range(300_000).selectExpr(*id_exprs), share=0.01
    )
    assert collect_sorted_rows(hot_keys, "key_id") == [(-1,)] * len(DIMENSIONS)
