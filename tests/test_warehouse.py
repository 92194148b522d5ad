"""Tests for atomic commits across Parquet tables and for scratch tables."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import make_df, collect_sorted_rows
from tillstar.scratch import materialize, create_scratch_folder, scratch_scope
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import MAX_SMALL_FOLDERS, Table, Warehouse

COLUMNS = {"key": "string", "n": "bigint"}
EVENTS = Table("events", COLUMNS)
TOTALS = Table(
    "totals", COLUMNS, merge=lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
)


def make_single_row_df(spark, key, n):
    return make_df(spark, [(key, n)], **COLUMNS)


@pytest.fixture
def warehouse(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.create(EVENTS, TOTALS)
    warehouse.commit()
    return warehouse


def test_commit_is_atomic_across_tables(spark, warehouse, target):
    for table in (EVENTS, TOTALS):
        warehouse.append(table, make_single_row_df(spark, "a", 1))
    old_snapshot = Warehouse(spark, target)
    warehouse.commit(reason="test")
    new_snapshot = Warehouse(spark, target)
    for table in (EVENTS, TOTALS):
        assert (
            collect_sorted_rows(old_snapshot.read(table)),
            collect_sorted_rows(new_snapshot.read(table)),
        ) == ([], [("a", 1)])
    assert collect_sorted_rows(new_snapshot.log({"reason": "string"})) == [
        (1, None),
        (2, "test"),
    ]


def test_concurrent_writer_fails_on_commit_conflict(spark, warehouse, target):
    concurrent_writer = Warehouse(spark, target)
    concurrent_writer.append(EVENTS, make_single_row_df(spark, "rival", 1))
    warehouse.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()
    assert Warehouse(spark, target).read(EVENTS).isEmpty()


def test_compacts_small_appends_without_rewriting_external_data(
    spark, warehouse, tmp_path
):
    external_path = str(tmp_path / "stored")
    make_single_row_df(spark, "a", 100).write.parquet(external_path)
    warehouse.adopt(TOTALS, [external_path])
    for _ in range(MAX_SMALL_FOLDERS):
        warehouse.append(TOTALS, make_single_row_df(spark, "a", 1))
    warehouse.commit()
    assert collect_sorted_rows(warehouse.read(TOTALS)) == [
        ("a", 100 + MAX_SMALL_FOLDERS)
    ]
    assert len(warehouse.paths(TOTALS)) == 2 and warehouse.paths(TOTALS)[0].endswith(
        external_path
    )
    assert collect_sorted_rows(spark.read.parquet(external_path)) == [("a", 100)]


def test_compacts_only_folders_in_same_tier(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillstar.sources.warehouse.MAX_SMALL_FOLDERS", 2)
    folder_counts = []
    for n in range(4):
        warehouse.append(EVENTS, make_single_row_df(spark, "a", n))
        folder_counts.append(len(warehouse.paths(EVENTS)))
    assert folder_counts == [1, 1, 2, 1] and warehouse.read(EVENTS).count() == 4


def test_compacts_large_folders_only_for_merge_on_read_tables(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillstar.sources.warehouse.SMALL_FOLDER_BYTES", 0)
    monkeypatch.setattr("tillstar.sources.warehouse.MAX_FOLDERS_TO_MERGE", 3)
    for table in (EVENTS, TOTALS) * 3:
        warehouse.append(table, make_single_row_df(spark, "a", 1))
    assert (len(warehouse.paths(EVENTS)), len(warehouse.paths(TOTALS))) == (3, 1)
    assert collect_sorted_rows(warehouse.read(TOTALS)) == [("a", 3)]


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse, target):
    warehouse.replace(EVENTS, make_single_row_df(spark, "a", 1))
    warehouse.commit()
    (original_path,) = warehouse.paths(EVENTS)
    warehouse.replace(EVENTS, warehouse.read(EVENTS).withColumn("n", lit(2)))
    warehouse.commit()
    warehouse.append(EVENTS, make_single_row_df(spark, "under way", 3))
    assert (
        Warehouse(spark, target).superseded_folders() == [original_path]
        and Path(original_path).exists()
    )


@pytest.mark.parametrize("keys_in_filter", [1, 2])
def test_read_filters_by_matching_keys(spark, warehouse, monkeypatch, keys_in_filter):
    monkeypatch.setattr("tillstar.sources.warehouse.MAX_KEYS_IN_FILTER", keys_in_filter)
    for key in "aba":
        warehouse.append(TOTALS, make_single_row_df(spark, key, 1))
    keys_df = make_df(spark, [("a",), ("c",)], key="string")
    assert collect_sorted_rows(warehouse.read(TOTALS, matching=keys_df)) == [("a", 2)]


def test_reading_unknown_table_raises_lookup_error(spark, target):
    with pytest.raises(LookupError, match="holds no table events"):
        Warehouse(spark, target).read(EVENTS)


def test_scratch_scope_cleans_up_only_its_own_folders_across_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scratch_uri,) = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "test")]
        )
        assert Path(urlparse(scratch_uri).path).exists()
    assert not Path(urlparse(scratch_uri).path).exists() and unscoped_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed
