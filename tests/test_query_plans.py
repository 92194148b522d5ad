"""Tests that inspect physical plans for performance problems that small datasets would hide."""

import re

from tests.support import get_physical_plan
from tillstar.quality.topic_audits import topic_offset_audit
from tillstar.reports.load_checks import revenue_by_country, star_table_counts
from tillstar.reports.products import product_stock_cover, top_products_by_category


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_table_counts_scan_no_columns(spark, sample_dir):
    assert (
        get_scanned_columns(get_physical_plan(star_table_counts(spark, sample_dir)))
        == [[]] * 6
    )


def test_country_report_prunes_columns_and_does_not_force_broadcast(
    cluster, sample_dir
):
    plan = get_physical_plan(revenue_by_country(cluster, sample_dir))
    assert get_scanned_columns(plan) == [
        ["customer_id", "total_price"],
        ["customer_id", "country"],
    ]
    assert "TakeOrderedAndProject" in plan and "Broadcast" not in plan


def test_offset_audit_does_not_scan_message_values(spark, sample_dir):
    (columns,) = get_scanned_columns(
        get_physical_plan(topic_offset_audit(spark, sample_dir))
    )
    assert "msg_value" not in columns


def test_stock_report_pushes_down_sale_date_filter(spark, sample_dir):
    assert "GreaterThan(sale_date," in get_physical_plan(
        product_stock_cover(spark, sample_dir)
    )


def test_top_products_applies_partial_limit_before_shuffle(cluster, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_products_by_category(cluster, sample_dir)
    )
