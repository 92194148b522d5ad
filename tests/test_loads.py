"""Tests for the output and idempotency of batch loads."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    make_dimension_row,
    make_fact,
    message,
    record,
    collect_sorted_rows,
    make_table_df,
    write_data_folder,
)
from tillstar.maintenance.daily_summary import refresh_daily_summary
from tillstar.operators.frames import union_all
from tillstar.operators.parsing import parse_messages
from tillstar.operators.records import parse_typed_records
from tillstar.operators.upsert import fold, to_dimension_rows
from tillstar.plans.backfill import (
    REJECTED_ROWS,
    backfill_star_from_rows,
    strict_file_load,
)
from tillstar.plans.deliveries import (
    append_fact_sales,
    apply_delivery,
    incremental_star_load,
    recover_dropped_sales,
    upsert_dim_store,
)
from tillstar.plans.intake import constraint_quarantine, parse_sale_messages
from tillstar.plans.staging import ConstraintError, stage_records
from tillstar.plans.star import DuplicateKeyError, Star, open_star
from tillstar.quality.star_audits import star_constraint_check
from tillstar.schema import PRODUCT, STORE
from tillstar.scratch import materialize
from tillstar.sources.tables import (
    DEAD_LETTERS,
    FILE_SALES,
    QUARANTINE,
    REJECTIONS,
    read_table,
)
from tillstar.sources.warehouse import Warehouse


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data",
        dim_store=[make_dimension_row(STORE, 40, name="Old")],
        fact_sales=[make_fact(900, store_id=40)],
        sale_messages=[
            message(0, record(id="10", store_name="Old", store_city="Moved")),
            message(1, record(id="11", store_name="New")),
            message(2, record(id="11", store_name="New")),
            message(3, record(id="12", store_name="new", sale_quantity="-1")),
            message(4, record(["customer_age"], id="13", store_name="Old")),
            message(5, record(["sale_quantity"], id="14")),
        ],
    )


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_fold_is_associative_commutative_and_idempotent(spark):
    messages = [
        message(n, record(product_price=str(n), product_color=f"c{n}"))
        for n in range(1, 10)
    ]
    records = parse_typed_records(
        make_table_df(spark, "sale_messages", messages), [PRODUCT.table]
    )
    updates = materialize(to_dimension_rows(records, PRODUCT))
    partials = [
        fold(updates.filter(f"price % 4 = {bucket}"), PRODUCT)
        for bucket in (0, 1, 2, 3, 1)
    ]
    random.Random(1).shuffle(partials)
    merged = fold(
        union_all([fold(union_all(partials[:2]), PRODUCT), *partials[2:]]), PRODUCT
    )
    assert collect_sorted_rows(merged) == collect_sorted_rows(fold(updates, PRODUCT))
    assert collect_sorted_rows(merged, "price", "color") == [(9, "c1")]


def test_incremental_load_is_idempotent_and_does_not_modify_input(
    spark, data_dir, target
):
    input_snapshot = snapshot_files(data_dir)
    report = collect_sorted_rows(incremental_star_load(spark, data_dir, target))
    assert ("dim_store", 1, 2, 1, 0, 3) in report and (
        "fact_sales",
        1,
        3,
        0,
        1,
        4,
    ) in report

    star = Star(Warehouse(spark, target))
    ids = dict(collect_sorted_rows(star.table("dim_store"), "name", "store_id"))
    assert ids["Old"] == 40 < min(ids["New"], ids["new"]) and ids["New"] != ids["new"]
    facts = collect_sorted_rows(star.table("fact_sales"), "source_sale_id", "store_id")
    assert facts == [(1, 40), (10, 40), (11, ids["New"]), (11, ids["New"])]
    assert collect_sorted_rows(star.warehouse.read(DEAD_LETTERS), "msg_offset") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        star.warehouse.read(QUARANTINE), "msg_offset", "raw_value"
    ) == [(3, "-1")]

    target_snapshot = snapshot_files(target)
    noop_report = [
        (name, rows_after, 0, 0, 0, rows_after) for name, *_, rows_after in report
    ]
    assert (
        collect_sorted_rows(incremental_star_load(spark, data_dir, target))
        == noop_report
    )
    assert (
        snapshot_files(target) == target_snapshot
        and snapshot_files(data_dir) == input_snapshot
    )


def test_upsert_preserves_surrogate_keys_and_ignores_stale_updates(
    spark, data_dir, tmp_path, target
):
    ids = dict(
        collect_sorted_rows(
            upsert_dim_store(spark, data_dir, target), "name", "store_id"
        )
    )
    next_batch = [
        message(10, record(store_name="New", store_city="Newer")),
        message(11, record(store_name="Old", store_city="Stale"), minute=-5),
        message(12, record(store_name="Third", store_city="")),
    ]
    upsert_dim_store(
        spark, write_data_folder(tmp_path / "later", sale_messages=next_batch), target
    )
    stores = collect_sorted_rows(
        read_table(spark, target, "dim_store"), "name", "store_id", "city"
    )
    assert stores[:2] == [("New", ids["New"], "Newer"), ("Old", 40, "Moved")]
    assert stores[2][0] == "Third" and stores[2][1] > max(ids.values())


def test_fact_append_and_recovery_are_idempotent_and_assign_unique_ids(
    spark, data_dir, target
):
    appended = append_fact_sales(spark, data_dir, target)
    assert collect_sorted_rows(appended, "source_sale_id", "store_id") == [
        (10, 40),
        (11, None),
        (11, None),
    ]
    recovered = recover_dropped_sales(spark, data_dir, target)
    assert collect_sorted_rows(recovered, "source_sale_id", "store_id") == [(13, 40)]
    for job in (append_fact_sales, recover_dropped_sales):
        assert job(spark, data_dir, target).isEmpty()
    ids = collect_sorted_rows(read_table(spark, target, "fact_sales"), "sale_id")
    assert len(set(ids)) == len(ids) == 5 and min(ids) == (900,)


def test_overlapping_deliveries_apply_each_message_once(spark, tmp_path, target):
    def write_delivery(*offsets):
        invalid_values = {1: "no JSON", 2: record(sale_quantity="-1")}
        messages = [
            message(n, invalid_values.get(n, record(id=n + 1, store_name=n)))
            for n in offsets
        ]
        return write_data_folder(tmp_path / str(len(offsets)), sale_messages=messages)

    first_dir = write_delivery(0, 1, 2, 64)
    second_dir = write_delivery(0, 1, 2, 3, 63, 64)
    append_fact_sales(spark, first_dir, target)
    refresh_daily_summary(spark, first_dir, target)
    report = collect_sorted_rows(incremental_star_load(spark, second_dir, target))
    assert ("fact_sales", 2, 2, 0, 0, 4) in report and (
        "dim_store",
        0,
        5,
        0,
        0,
        5,
    ) in report
    assert collect_sorted_rows(
        refresh_daily_summary(spark, second_dir, target), "sales"
    ) == [(4,)]
    warehouse = Warehouse(spark, target)
    assert [warehouse.read(table).count() for table in (DEAD_LETTERS, QUARANTINE)] == [
        1,
        1,
    ]


@pytest.mark.parametrize("job", [incremental_star_load, backfill_star_from_rows])
def test_failed_strict_load_leaves_star_tables_unchanged(spark, tmp_path, target, job):
    data_dir = write_data_folder(
        tmp_path / "data",
        fact_sales=[make_fact(900)],
        sale_messages=[message(0, record()), message(1, record(sale_quantity="-1"))],
        export_rows=[
            make_export_row("a", 1),
            make_export_row("a", 2, sale_quantity="-1"),
        ],
    )
    open_star(spark, data_dir, target).warehouse.commit()
    with pytest.raises(ConstraintError, match="'fact_sales': 1"):
        job(spark, data_dir, target, strict=True)
    star = Star(Warehouse(spark, target))
    assert collect_sorted_rows(star.table("fact_sales"), "sale_id") == [(900,)]
    assert star.table("dim_store").isEmpty()
    assert collect_sorted_rows(star.warehouse.read(REJECTIONS), "rule") == [
        ("quantity_negative",)
    ]


def test_rejected_delivery_does_not_mark_messages_as_loaded(spark, empty_dir, target):
    message_rows = [message(0, record()), message(1, record(sale_quantity="-1"))]
    star = open_star(spark, empty_dir, target)
    messages = make_table_df(spark, "sale_messages", message_rows)
    with pytest.raises(ConstraintError):
        apply_delivery(star, messages, ["fact_sales"], strict=True)
    apply_delivery(star, messages, ["fact_sales"])
    assert read_table(spark, target, "fact_sales").count() == 1


def test_staging_counts_unparseable_dates(spark):
    dates = {
        "product_release_date": "soon",
        "product_expiry_date": " ",
        "sale_date": "2/30/2025",
    }
    messages = [
        message(0, record(**dates)),
        message(1, record(**dates, sale_product_id=None)),
    ]
    parsed = parse_messages(make_table_df(spark, "sale_messages", messages))
    counts = stage_records(parsed, ["fact_sales", "dim_product"]).counts
    assert counts.unreadable_dates == dict(zip(dates, [1, 0, 0])) and counts.facts == 2


def test_duplicate_key_is_reported_and_blocks_commit(spark, tmp_path, target):
    facts = [make_fact(1), make_fact(1, quantity=-1), make_fact(2, sale_date=None)]
    data_dir = write_data_folder(tmp_path / "data", fact_sales=facts)
    assert collect_sorted_rows(
        star_constraint_check(spark, data_dir).filter("violations > 0")
    ) == [
        ("fact_sales", "quantity", "not_negative", 1),
        ("fact_sales", "sale_date", "not_null", 1),
        ("fact_sales", "sale_id", "key", 1),
    ]
    with pytest.raises(DuplicateKeyError, match="sale_id"):
        incremental_star_load(spark, data_dir, target)
    assert Warehouse(spark, target).version == 0


def test_strict_mode_fails_after_writing_quarantine(spark, data_dir, empty_dir, target):
    with pytest.raises(ConstraintError, match="quantity_negative"):
        constraint_quarantine(spark, data_dir, target, strict=True)
    assert Warehouse(spark, target).read(QUARANTINE).count() == 1
    assert constraint_quarantine(spark, empty_dir, strict=True).isEmpty()


def test_parsing_logs_accepted_and_dropped_counts(spark, data_dir, caplog):
    with caplog.at_level("INFO", "tillstar"):
        parse_sale_messages(spark, data_dir)
    assert "Accepted 4 messages and dropped 2" in caplog.text


def make_export_row(source_file, row_no, **overrides):
    return {"source_file": source_file, "row_no": row_no, **record(**overrides)}


def test_backfill_overwrites_star_tables_and_orders_files_lexicographically(
    spark, data_dir, tmp_path, target
):
    append_fact_sales(spark, data_dir, target)
    rows = [
        make_export_row("(9)", 1, product_price="2", product_color="blue"),
        make_export_row("(10)", 10, product_color="green", sale_date=""),
        make_export_row("(10)", 9, product_price="1", product_color="red"),
    ]
    archive_dir = write_data_folder(tmp_path / "archive", export_rows=rows)
    facts = backfill_star_from_rows(spark, archive_dir, target)
    assert (
        collect_sorted_rows(facts, "product_price", "product_color") == [(2, "red")] * 2
    )
    assert len(set(collect_sorted_rows(facts, "sale_id"))) == 2
    quarantine = Warehouse(spark, target).read(QUARANTINE)
    assert collect_sorted_rows(quarantine, "source_file", "row_no", "rule") == [
        ("(10)", 10, "date_missing")
    ]


def test_one_invalid_row_rejects_entire_file(spark, tmp_path, target):
    rows = [
        make_export_row("good", 1),
        make_export_row("bad", 1),
        make_export_row("bad", 2, product_weight="1000"),
    ]
    strict_file_load(
        spark, write_data_folder(tmp_path / "data", export_rows=rows), target
    )
    warehouse = Warehouse(spark, target)
    sales = collect_sorted_rows(
        warehouse.read(FILE_SALES), "source_file", "sale_date", "total_price"
    )
    assert sales == [("good", date(2025, 1, 2), Decimal("3.50"))]
    rejected = collect_sorted_rows(
        warehouse.read(REJECTED_ROWS), "source_file", "row_no", "rule"
    )
    assert rejected == [("bad", 2, "weight_range")]


def test_valid_files_are_appended_and_corrected_file_loads_on_retry(
    spark, tmp_path, target
):
    first_batch = [
        make_export_row("a", 1, id="1"),
        make_export_row("b", 1, sale_date=""),
    ]
    second_batch = [make_export_row("b", 1, id="2"), make_export_row("c", 1, id="3")]
    for batch_no, rows in enumerate([first_batch, second_batch, second_batch]):
        strict_file_load(
            spark, write_data_folder(tmp_path / str(batch_no), export_rows=rows), target
        )
    assert collect_sorted_rows(
        read_table(spark, target, "fact_sales"), "source_sale_id"
    ) == [(1,), (2,), (3,)]
    assert Warehouse(spark, target).read(REJECTED_ROWS).isEmpty()
