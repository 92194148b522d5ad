"""Tests for the output and idempotency of maintenance jobs."""

import gzip
import re
from datetime import date

import pytest

from tests.support import (
    make_dimension_row,
    make_fact,
    message,
    get_physical_plan,
    record,
    collect_sorted_rows,
    write_data_folder,
)
from tillstar.maintenance.daily_summary import refresh_daily_summary
from tillstar.maintenance.dimensions import merge_store_name_variants
from tillstar.maintenance.placeholders import (
    PLACEHOLDER_IDS,
    add_placeholder_dimension_rows,
)
from tillstar.maintenance.wide_export import export_wide_sales, build_wide_records
from tillstar.plans.deliveries import upsert_dim_product
from tillstar.plans.end_to_end import load_exports
from tillstar.schema import DIMENSIONS, PRODUCT, RECORD_FIELDS, STORE
from tillstar.sources.exports import CsvFolder
from tillstar.sources.tables import read_star, read_table
from tillstar.sources.warehouse import Warehouse


def read_fact_rows(spark, target, *columns):
    return collect_sorted_rows(read_table(spark, target, "fact_sales"), *columns)


@pytest.fixture
def archive_dir(tmp_path):
    """Write a dataset with three identical archived sales, one loaded before its store existed."""
    return write_data_folder(
        tmp_path / "data",
        export_rows=[{"source_file": "a", "row_no": n, **record()} for n in (1, 2, 3)],
        dim_store=[make_dimension_row(STORE, 7)],
        fact_sales=[
            make_fact(1, store_id=None),
            make_fact(2, quantity=9, store_id=None),
            make_fact(3, quantity=9),
        ],
    )


def test_store_merge_writes_deduplicated_stores_and_remapped_facts(
    spark, tmp_path, target
):
    names = {5: "Paws  & Fins", 3: " paws\t& fins", 8: " ", 9: "  "}
    data_dir = write_data_folder(
        tmp_path / "data",
        dim_store=[
            make_dimension_row(STORE, key, name=name) for key, name in names.items()
        ],
        fact_sales=[
            make_fact(n, store_id=store_id)
            for n, store_id in enumerate([5, 3, 9, 77, None])
        ],
    )
    merge_store_name_variants(spark, data_dir, target)
    stores = collect_sorted_rows(
        read_table(spark, target, "dim_store"), "store_id", "name"
    )
    assert stores == [(key, names[key]) for key in (3, 8, 9)]
    assert read_fact_rows(spark, target, "store_id") == [
        (3,),
        (3,),
        (9,),
        (77,),
        (None,),
    ]


@pytest.fixture
def two_months_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data",
        fact_sales=[
            make_fact(1),
            make_fact(2),
            make_fact(3, sale_date=date(2024, 2, 29)),
        ],
        sale_messages=[message(0, record()), message(1, record(sale_date="1/1/2020"))],
    )


def test_daily_summary_refresh_is_idempotent(spark, two_months_dir, target):
    for _ in range(2):
        summary = refresh_daily_summary(spark, two_months_dir, target)
        actions = collect_sorted_rows(summary, "action", "sales")
        assert actions == [("inserted", 1), ("unchanged", 1), ("updated", 3)]


def test_export_round_trip_preserves_records(spark, tmp_path, target):
    tables = {
        dimension.table: [make_dimension_row(dimension, 1)] for dimension in DIMENSIONS
    }
    tables[PRODUCT.table].append(
        make_dimension_row(PRODUCT, 2, description=' "a",\\\n\n🐾 ', brand="")
    )
    data_dir = write_data_folder(
        tmp_path / "data",
        **tables,
        fact_sales=[make_fact(1), make_fact(2), make_fact(3, product_id=2)]
    )
    export_wide_sales(spark, data_dir, str(tmp_path / "csv"))
    load_exports(spark, CsvFolder(str(tmp_path / "csv")), target)
    original, reloaded = (
        build_wide_records(read_star(spark, folder)) for folder in (data_dir, target)
    )
    assert collect_sorted_rows(reloaded, *RECORD_FIELDS) == collect_sorted_rows(
        original, *RECORD_FIELDS
    )


def test_export_writes_compressed_csv_with_header(spark, tmp_path):
    tables = {
        dimension.table: [make_dimension_row(dimension, 1)] for dimension in DIMENSIONS
    }
    facts = [make_fact(sale_id) for sale_id in range(1, 201)]
    data_dir = write_data_folder(tmp_path / "data", **tables, fact_sales=facts)
    assert export_wide_sales(spark, data_dir, str(tmp_path / "csv")).count() == 200
    (output_file,) = (tmp_path / "csv").glob("MOCK_DATA*")
    text = gzip.decompress(output_file.read_bytes()).decode()
    assert text.splitlines()[0].split(",") == ["sale_id", *RECORD_FIELDS]
    assert 4 * output_file.stat().st_size < len(text)


def test_export_joins_widest_dimension_after_last_shuffle(cluster, tmp_path):
    tables = {
        dimension.table: [make_dimension_row(dimension, 1)] for dimension in DIMENSIONS
    }
    tables[PRODUCT.table] = [make_dimension_row(PRODUCT, 1, description="long " * 200)]
    data_dir = write_data_folder(tmp_path / "data", **tables, fact_sales=[make_fact(1)])
    plan = get_physical_plan(build_wide_records(read_star(cluster, data_dir)))
    assert re.findall(r"Left keys \[1\]: \[(\w+)#", plan)[-1] == "product_id"


def test_placeholders_have_unique_names_are_added_once_and_can_be_upserted(
    spark, tmp_path, target
):
    data_dir = write_data_folder(
        tmp_path / "data",
        dim_store=[make_dimension_row(STORE, 1, name="(unknown) 0")],
        fact_sales=[make_fact(1, store_id=None), make_fact(2)],
        sale_messages=[message(0, record(product_color="red"))],
    )
    add_placeholder_dimension_rows(spark, data_dir, target)
    rerun_report = add_placeholder_dimension_rows(spark, target, target)
    assert (
        collect_sorted_rows(
            rerun_report, "placeholders", "facts_changed", "joined_facts"
        )
        == [(0, 0, 2)] * 5
    )
    assert Warehouse(spark, target).read(PLACEHOLDER_IDS).count() == 5
    stores = collect_sorted_rows(
        read_table(spark, target, "dim_store"), "store_id", "name"
    )
    assert stores == [(0, "(unknown) 0?"), (1, "(unknown) 0")]
    products = upsert_dim_product(spark, data_dir, target)
    assert collect_sorted_rows(products, "name", "color") == [("PRODUCT_NAME", "red")]
