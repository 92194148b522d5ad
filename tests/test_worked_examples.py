"""Tests for reports and audits on small synthetic inputs with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    START,
    make_dimension_row,
    make_fact,
    message,
    record,
    collect_sorted_rows,
    side_by_side,
    write_data_folder,
)
from tillstar.catalog import JOBS
from tillstar.schema import CUSTOMER, PRODUCT, RECORD_FIELDS, SELLER, STORE, SUPPLIER

EXAMPLES = {}


def example(build):
    """Register the input tables and expected rows from `build` for the job of the same name."""
    EXAMPLES[build.__name__] = build()
    return build


def date_at_day(day_offset):
    return date(2025, 1, 1) + timedelta(day_offset)


def timestamp_at_minute(minute_offset):
    return START + timedelta(minutes=minute_offset)


def facts(columns, *rows):
    """Build fact rows from tuples of values for `columns` followed by the total price."""
    return [
        make_fact(
            sale_id, **dict(zip(columns.split(), values)), total_price=Decimal(total)
        )
        for sale_id, (*values, total) in enumerate(rows, 1)
    ]


def members(dimension, columns, *rows):
    """Build dimension rows from tuples of values for `columns`, with sequential IDs from 1."""
    column_names = columns.split()
    return [
        make_dimension_row(dimension, n, **dict(zip(column_names, row)))
        for n, row in enumerate(rows, 1)
    ]


def messages(*payloads):
    return [message(offset, payload) for offset, payload in enumerate(payloads)]


def make_export_rows(*rows):
    return [
        {"source_file": filename, "row_no": n, **fields}
        for n, (filename, fields) in enumerate(rows, 1)
    ]


@example
def sink_routing_counts():
    sale_messages = messages(
        "no JSON",
        record(),
        record(id="+1", sale_customer_id="x", store_name=" ", product_weight="1000"),
        record(id="2", sale_date="", sale_seller_id="2", supplier_name=""),
        record(id="0", sale_quantity="-1", sale_product_id="0", product_price="NaN"),
    )
    return {"sale_messages": sale_messages}, [
        ("dim_customer", 1, 1, 0, 3, 1),
        ("dim_product", 1, 1, 1, 2, 1),
        ("dim_seller", 1, 0, 0, 4, 2),
        ("dim_store", 1, 0, 0, 4, 2),
        ("dim_supplier", 1, 1, 0, 3, 1),
        ("fact_sales", 1, 1, 1, 2, 1),
    ]


@example
def dimension_key_conflicts():
    rows = make_export_rows(
        ("a", record(seller_email=None, store_name="", store_city="x")),
        (
            "a",
            record(
                seller_email="",
                store_name="",
                sale_product_id=" 1 ",
                product_price="3.50",
            ),
        ),
        ("b", record(seller_email="", sale_customer_id="2", customer_age="9")),
    )
    return {"export_rows": rows}, [("product", "1", 3, 2, 2)]


@example
def export_column_profile():
    id_values = [None, "", "", "", "b", "b", "B", "B", " 🐾🐾"]
    all_null_profiles = [
        (name, 9, 0, 0, 0, None, None, 0) for name in RECORD_FIELDS if name != "id"
    ]
    rows = make_export_rows(*[("a", {"id": value}) for value in id_values])
    return {"export_rows": rows}, sorted(
        [*all_null_profiles, ("id", 1, 3, 1, 4, 3, "B", 2)]
    )


@example
def message_schema_drift():
    full_record = record(_source_file=None, _timestamp=1)
    sale_messages = messages(
        full_record,
        "[]",
        {**full_record, "ID": {"x": 1}},
        record(_source_file="a", ID=None),
    )
    sale_messages.append(message(9, full_record, minute=24 * 60))
    return {"sale_messages": sale_messages}, [
        (START.date(), "ID", "unexpected", 2, 3, timestamp_at_minute(2)),
        (START.date(), "_timestamp", "missing", 1, 3, timestamp_at_minute(3)),
    ]


@example
def topic_offset_audit():
    minute_by_offset = {3: 10, 4: 10, 7: 8, 8: 9.5, 9: 11}
    sale_messages = [
        message(offset, None, minute, key="k")
        for offset, minute in minute_by_offset.items()
    ]
    return {"sale_messages": [*sale_messages, message(5, "", 0, partition=1)]}, [
        (0, 5, 3, 9, 2, 0, 2, 120_000),
        (1, 1, 5, 5, 0, 1, 0, 0),
    ]


@example
def source_file_summary():
    sale_messages = messages(
        record(_source_file="a", sale_total_price="1.005"),
        record(_source_file="a", sale_date="x"),
        {"_source_file": "a"},
        record(_source_file="", id="0"),
        '{"_source_file": "a"',
        record(_source_file=None),
    )
    return {"sale_messages": sale_messages}, [
        ("", 1, 1, 0, 0, timestamp_at_minute(3), timestamp_at_minute(3)),
        ("a", 3, 2, 1, Decimal("1.01"), timestamp_at_minute(0), timestamp_at_minute(2)),
        (None, 2, 1, 1, 3.5, timestamp_at_minute(4), timestamp_at_minute(5)),
    ]


@example
def orphan_fact_keys():
    rows = (
        (1, date_at_day(0), 1),
        (0, date_at_day(1), 2),
        (None, date_at_day(2), 4),
        (9, date_at_day(5), 8),
        (9, date_at_day(3), 8),
    )
    fact_rows = facts("store_id sale_date", *rows)
    dimension_tables = {
        d.table: members(d, "", ())
        for d in (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
    }
    return {"fact_sales": fact_rows, **dimension_tables}, [
        ("store", 0, "absent", 1, 2, date_at_day(1), date_at_day(1)),
        ("store", 9, "unknown", 2, 16, date_at_day(3), date_at_day(5)),
        ("store", None, "null", 1, 4, date_at_day(2), date_at_day(2)),
    ]


@example
def revenue_by_country_as_sold():
    sale_messages = messages(
        record(customer_country="North", sale_total_price="1"),
        record(customer_country=None, sale_total_price="2"),
        record(customer_country="", sale_date="no sale"),
        record(customer_country="South", sale_customer_id="0"),
    )
    return {"sale_messages": sale_messages}, [("", 2, 3, 1, 0), ("North", 1, 0, 0, 1)]


@example
def product_frozen_attributes():
    sale_messages = messages(
        record(product_material="earlier"),
        record(
            product_color="",
            product_reviews="x",
            product_release_date="2/30/2025",
            product_expiry_date="",
        ),
        record(product_size="invalid", product_rating="100"),
        record(sale_product_id="2", product_color="not stored"),
    )
    product_rows = members(PRODUCT, "color reviews expiry_date", (None, None, None))
    return {"sale_messages": sale_messages, "dim_product": product_rows}, [
        (1, "color", None, ""),
        (1, "release_date", "2025-01-02", "2025-02-28"),
        (1, "reviews", None, "0"),
    ]


@example
def customer_history():
    def make_history_row(version, age, *history_fields):
        return (
            1,
            version,
            *list(make_dimension_row(CUSTOMER, 1, age=age).values())[1:],
            *history_fields,
        )

    age_updates = {0: ("30", 0), 1: (" 30.9", 1), 3: ("30", 5), 2: ("31", 5)}
    sale_messages = [
        message(offset, record(customer_age=age), minute)
        for offset, (age, minute) in age_updates.items()
    ]
    return {"sale_messages": sale_messages}, [
        make_history_row(1, 30, timestamp_at_minute(0), timestamp_at_minute(5), 2),
        make_history_row(2, 31, timestamp_at_minute(5), timestamp_at_minute(5), 1),
        make_history_row(3, 30, timestamp_at_minute(5), None, 1),
    ]


@example
def backfill_preview():
    rows = make_export_rows(
        ("a", record()), ("a", record()), ("a", record(sale_customer_id="3"))
    )
    existing_tables = {
        "dim_customer": members(CUSTOMER, "age", (2,), (2,)),
        "dim_seller": members(SELLER, "email", (None,)),
        "dim_store": [make_dimension_row(STORE, 70)],
        "dim_supplier": members(SUPPLIER, "", ()),
        "fact_sales": facts("store_id", (70, "3.50"), (70, "3.51")),
    }
    return {"export_rows": rows, **existing_tables}, [
        ("dim_customer", 1, 0, 1, 1),
        ("dim_product", 0, 0, 0, 1),
        ("dim_seller", 0, 1, 0, 0),
        ("dim_store", 1, 0, 0, 0),
        ("dim_supplier", 1, 0, 0, 0),
        ("fact_sales", 1, 0, 1, 2),
    ]


@example
def customer_value_scores():
    fact_rows = facts(
        "customer_id sale_date",
        *[(1, date_at_day(0), 5), (1, date_at_day(0), 5), (2, date_at_day(0), 10)],
        *[(3, date_at_day(1), 1), (3, date_at_day(4), 1), (None, date_at_day(9), 50)],
    )
    return {
        "fact_sales": fact_rows,
        "dim_customer": members(CUSTOMER, "", (), (), (), ()),
    }, [
        (1, 9, 1, 10, 1, 1, 2),
        (2, 9, 1, 10, 1, 1, 2),
        (3, 5, 2, 2, 4, 4, 1),
    ]


@example
def cohort_retention():
    fact_rows = facts(
        "customer_id sale_date",
        *[
            (1, date_at_day(31), 4),
            (1, date_at_day(40), 4),
            (1, date_at_day(-1), 1),
            (2, date_at_day(-31), 2),
        ],
        *[(3, date_at_day(0), 16), (0, date_at_day(0), 50), (None, date_at_day(0), 50)],
    )
    return {"fact_sales": fact_rows}, [
        (date(2024, 12, 1), 0, 2, 2, 1.0, 3),
        (date(2024, 12, 1), 2, 1, 2, 0.5, 8),
        (date(2025, 1, 1), 0, 1, 1, 1.0, 16),
    ]


@example
def repeat_purchase_gaps():
    purchase_days = {1: [0, 0, 1, 3], 2: [0, 5, 17], 3: [4, 4], 0: [0, 90]}
    rows = [
        (customer_id, date_at_day(n), 1)
        for customer_id, days in purchase_days.items()
        for n in days
    ]
    return {"fact_sales": facts("customer_id sale_date", *rows)}, [
        (1, 2, 4, 5.0, 3.5, 12)
    ]


@example
def pet_type_category_mix():
    tables = {
        "dim_customer": members(CUSTOMER, "pet_type", ("",), (None,)),
        "dim_product": members(PRODUCT, "category", ("Food",), (None,)),
        "fact_sales": facts(
            "customer_id product_id",
            (1, 1, 1),
            (1, 2, 2),
            (2, 1, 4),
            (2, 1, 4),
            (9, 1, 50),
        ),
    }
    return tables, [
        ("", "Food", 1, 1, 1, 0.5, pytest.approx(2 / 3)),
        ("", None, 1, 1, 2, 0.5, 2.0),
        (None, "Food", 2, 1, 8, 1.0, pytest.approx(4 / 3)),
    ]


@example
def sale_price_outliers():
    prices = [
        (1, "0.99"),
        (1, "1"),
        (1, "3"),
        (1, "5"),
        (1, "9"),
        (2, "18.01"),
        (0, "500"),
    ]
    return {"fact_sales": facts("quantity", *prices)}, [
        (1, 1, Decimal("0.99"), 3, "low"),
        (6, 1, Decimal("9.01"), 3, "high"),
    ]


@example
def monthly_revenue_trend():
    rows = (
        (1, date(2024, 1, 31), 4),
        (0, date_at_day(-1), 8),
        (1, date_at_day(0), 1),
        (1, date_at_day(9), 1),
    )
    fact_rows = facts("customer_id sale_date", *rows)
    months_without_sales = [
        (date(2024, month, 1), 0, 0, 0, 0, None, None) for month in range(3, 12)
    ]
    return {"fact_sales": fact_rows}, [
        (date(2024, 1, 1), 1, 2, 4, 1, None, None),
        (date(2024, 2, 1), 0, 0, 0, 0, 0.0, None),
        *months_without_sales,
        (date(2024, 12, 1), 1, 2, 8, 0, None, None),
        (date(2025, 1, 1), 2, 4, 2, 1, 0.25, 0.5),
    ]


@example
def top_products_by_category():
    rows = [("", "n", "b")] * 11 + [(None, "n", "b")] * 2
    product_rows = members(PRODUCT, "category name brand", *rows)
    fact_rows = facts("product_id", *[(n, 5) for n in range(1, 13)], (11, 1), (99, 50))
    return {"fact_sales": fact_rows, "dim_product": product_rows}, [
        ("", 1, 11, "n", "b", 3.5, 2, 4, 6),
        *[("", n + 1, n, "n", "b", 3.5, 1, 2, 5) for n in range(1, 10)],
        (None, 1, 12, "n", "b", 3.5, 1, 2, 5),
    ]


@example
def store_performance():
    rows = ("a", "", "x"), ("b", "", "x"), ("c", "", "x"), ("d", None, "x")
    store_rows = members(STORE, "name country city", *rows)
    fact_rows = facts(
        "store_id customer_id", (1, 1, 2), (1, 1, 3), (2, 0, 5), (None, 1, 50)
    )
    return {"fact_sales": fact_rows, "dim_store": store_rows}, [
        (1, "a", "x", "", 2, 5, 1, 2.5, 1),
        (2, "b", "x", "", 1, 5, 0, 5.0, 1),
        (3, "c", "x", "", 0, 0, 0, None, 3),
        (4, "d", "x", None, 0, 0, 0, None, 1),
    ]


@example
def supplier_performance():
    tables = {
        "dim_supplier": members(SUPPLIER, "name country", ("a", "North"), ("b", None)),
        "dim_store": members(
            STORE, "name country", ("a", "North"), ("b", "north"), ("c", "")
        ),
        "dim_product": members(
            PRODUCT, "rating", (Decimal(2),), (Decimal(5),), (None,)
        ),
        "fact_sales": facts(
            "store_id product_id",
            (1, 1, 1),
            (2, 1, 2),
            (3, 2, 4),
            (9, 3, 8),
            (2, 9, 16),
        ),
    }
    return tables, [
        (1, "a", "North", 5, 10, 31, 3, 18, 3.0),
        (2, "b", None, 0, 0, 0, 0, 0, None),
    ]


@example
def seller_ranking():
    q1_start, q2_start, q4_start = (date(2025, month, 1) for month in (1, 4, 10))
    fact_rows = facts(
        "seller_id sale_date",
        *[
            (1, date_at_day(89), 2),
            (1, q1_start, 3),
            (2, q1_start, 5),
            (3, q1_start, 1),
            (9, q1_start, 50),
        ],
        *[(3, q2_start, 1), (3, q4_start, 1)],
    )
    seller_rows = members(SELLER, "last_name country", *[("n", None)] * 3)
    return {"fact_sales": fact_rows, "dim_seller": seller_rows}, [
        (q1_start, 1, "n", None, 2, 5, 1, None),
        (q1_start, 2, "n", None, 1, 5, 1, None),
        (q1_start, 3, "n", None, 1, 1, 3, None),
        (q2_start, 3, "n", None, 1, 1, 1, 3),
        (q4_start, 3, "n", None, 1, 1, 1, None),
    ]


@example
def revenue_cube():
    tables = {
        "dim_customer": members(CUSTOMER, "country", (None,)),
        "dim_product": members(PRODUCT, "category", ("",)),
        "fact_sales": facts("customer_id product_id", (1, 1, 1), (0, 1, 2), (1, 9, 4)),
    }
    by_category = [(0, "", 2, 4, 3, 1), (0, None, 1, 2, 4, 1), (1, None, 3, 6, 7, 1)]
    return tables, [
        (
            base_grouping_id + category_bit,
            None if base_grouping_id >= 4 else 2025,
            None,
            *values,
        )
        for base_grouping_id in (0, 2, 4, 6)
        for category_bit, *values in by_category
    ]


@example
def store_rolling_revenue():
    fact_rows = facts(
        "store_id sale_date",
        *[
            (9, date_at_day(-1), 1),
            (9, date_at_day(5), 2),
            (9, date_at_day(6), 4),
            (9, date_at_day(26), 8),
            (9, date_at_day(27), 16),
        ],
        (None, date_at_day(5), 50),
    )
    return {"fact_sales": fact_rows}, [
        (9, date_at_day(-1), 1, 1, 1, 1),
        (9, date_at_day(5), 2, 3, 3, 2),
        (9, date_at_day(6), 4, 6, 7, 6),
        (9, date_at_day(26), 8, 8, 15, 14),
        (9, date_at_day(27), 16, 24, 30, 30),
    ]


@example
def product_revenue_pareto():
    fact_rows = facts("product_id", (1, 5), (2, 40), (3, 40), (4, 15), (9, 50))
    return {"fact_sales": fact_rows, "dim_product": members(PRODUCT, "", *[()] * 5)}, [
        (1, 4, 5, 100, "C"),
        (2, 1, 40, 40, "A"),
        (3, 2, 40, 80, "A"),
        (4, 3, 15, 95, "B"),
        (5, 5, 0, 100, "C"),
    ]


@example
def product_stock_cover():
    product_rows = members(
        PRODUCT,
        "stock_quantity expiry_date",
        *[
            (1, date_at_day(14)),
            (1, date_at_day(13)),
            (None, date_at_day(-2)),
            (5, None),
        ],
    )
    rows = (
        (1, date_at_day(-27), 1),
        (1, date_at_day(-28), 1),
        (2, date_at_day(0), 1),
        (3, date_at_day(0), 1),
    )
    fact_rows = facts("product_id sale_date", *rows)
    return {"fact_sales": fact_rows, "dim_product": product_rows}, [
        (1, 1, 2, 14.0, 14, False),
        (2, 1, 2, 14.0, 13, True),
        (3, None, 2, None, -2, False),
        (4, 5, 0, None, None, False),
    ]


@example
def sales_outside_shelf_life():
    rows = (
        (date_at_day(0), date_at_day(0)),
        (date_at_day(5), date_at_day(-3)),
        (None, None),
    )
    product_rows = members(PRODUCT, "release_date expiry_date", *rows)
    fact_rows = facts(
        "product_id store_id sale_date",
        *[
            (1, 1, date_at_day(0), 50),
            (3, 1, date_at_day(0), 50),
            (1, 1, date_at_day(-1), 1),
        ],
        *[(1, None, date_at_day(1), 2), (2, None, date_at_day(0), 4)],
    )
    return {"fact_sales": fact_rows, "dim_product": product_rows}, [
        (1, "before_release", 1, 1, 1, 1),
        (None, "after_expiry", 2, 2, 6, 3),
        (None, "before_release", 1, 1, 4, 5),
    ]


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(name):
        return collect_sorted_rows(
            JOBS[name](spark, write_data_folder(base_dir / name, **EXAMPLES[name][0]))
        )

    with side_by_side(request, run_job) as wait_for_result:
        yield wait_for_result


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(result_of, name):
    assert result_of(name) == EXAMPLES[name][1]
