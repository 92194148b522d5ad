"""Merge a batch of messages into an existing star schema, either all tables or one at a time.

Each job writes the new state to the warehouse at `target`, or to scratch storage if none is given.
Existing tables are never modified in place: dimensions are rewritten, and the fact table consists
of the existing files plus the appended ones. Loads are idempotent: batches may overlap in any way,
and each message is loaded into each table only once. Reports compare against the state of the
target immediately before the run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tillstar.functions.measures import money_sum
from tillstar.functions.text import sql_string_array
from tillstar.operators.frames import filter_without_pushdown, union_all
from tillstar.operators.parsing import parse_csv_records, parse_messages
from tillstar.operators.upsert import describe_changes
from tillstar.plans.ledger import InputBatch
from tillstar.plans.star import Star, open_star
from tillstar.reports.load_checks import CONTROL_VALUES
from tillstar.schema import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    PRODUCT,
    SALE_FIELDS,
    SELLER,
    STAR_TABLE_NAMES,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources.exports import Exports, csv_records
from tillstar.sources.tables import DEAD_LETTERS, read_table

log = logging.getLogger(__name__)

_RECOVERED = "recovered_sales"


class LoadResult(NamedTuple):
    """Quarantined record counts per table and the range of ids assigned in one run."""

    quarantined: dict[str, int]
    ids: range


def apply_delivery(
    star: Star,
    rows: DataFrame,
    tables: Collection[str] = STAR_TABLE_NAMES,
    *,
    parse: Callable[[DataFrame], DataFrame] = parse_messages,
    supersede: bool = False,
    strict: bool = False,
) -> LoadResult:
    """Load each of `tables` with its unprocessed messages using `Star.load`, then commit.

    When all star tables are loaded, key uniqueness is validated before the commit.
    """
    first_id = star.first_new_id(tables)
    quarantined = {}
    with scratch_scope():
        batch = InputBatch(star.warehouse, rows)
        pending_loads = list(batch.unloaded([*tables, DEAD_LETTERS.name]))
        if not pending_loads:
            log.info("This delivery holds nothing new")
            return LoadResult({}, range(0))
        # Load facts last, since they look up surrogate keys by name in the updated dimensions.
        for consumers, pending_df in sorted(
            pending_loads, key=lambda pair: FACT_TABLE in pair[0]
        ):
            counts = star.load(
                parse(pending_df),
                [table for table in tables if table in consumers],
                rewrite_dimensions=True,
                keep_dropped=DEAD_LETTERS.name in consumers,
                supersede=supersede,
                strict=strict,
                further_writes=[partial(batch.note_loaded, consumers)],
            )
            quarantined |= counts.quarantined
        if set(tables) == set(STAR_TABLE_NAMES):
            star.verify_keys()
    star.warehouse.commit(**vars(counts))
    return LoadResult(quarantined, range(first_id, star.next_id))


def apply_exports(star: Star, exports: Exports, strict: bool = False) -> LoadResult:
    """Load unprocessed CSV export records, treating them as newer than all existing rows."""
    with scratch_scope():
        records = materialize(
            csv_records(exports.read(star.spark)).filter("row_no > 0")
        )
        return apply_delivery(
            star, records, parse=parse_csv_records, supersede=True, strict=strict
        )


def incremental_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the messages into the existing star schema and report the changes per table.

    With `strict`, a constraint violation fails the run and leaves the star schema unchanged.
    """
    star = open_star(spark, data_dir, target)
    before = star.tables()
    result = apply_delivery(
        star, read_table(spark, data_dir, "sale_messages"), strict=strict
    )
    return union_all(
        summarize_table_changes(name, before[name], after).selectExpr(
            "table_name",
            "rows_before",
            "rows_after - rows_before AS inserted",
            "updated",
            f"{result.quarantined.get(name, 0)}L AS quarantined",
            "rows_after",
        )
        for name, after in star.tables().items()
    )


def summarize_table_changes(
    name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return a one-row comparison of two table snapshots. Facts are counted, not diffed."""
    if name == FACT_TABLE:
        before_expr = f"{before.count()}L"
        updated_expr = "0L"
    else:
        after = describe_changes(
            before, after, next(d for d in DIMENSIONS if d.table == name)
        )
        before_expr = "count_if(action != 'inserted')"
        updated_expr = "count_if(action = 'updated')"
    return after.select(
        lit(name).alias("table_name"),
        expr(before_expr).alias("rows_before"),
        expr(updated_expr).alias("updated"),
        count("*").alias("rows_after"),
        money_sum(expr(CONTROL_VALUES[name])).alias("control_total"),
    )


def upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, target: str | None = None
) -> DataFrame:
    """Upsert the messages into one dimension and return its rows with an `action` column."""
    star = open_star(spark, data_dir, target)
    existing_df = star.table(dimension.table)
    apply_delivery(
        star, read_table(spark, data_dir, "sale_messages"), [dimension.table]
    )
    changes = describe_changes(existing_df, star.table(dimension.table), dimension)
    if dimension.keyed_by_name:
        return changes.select(
            "name", dimension.id, "stored_id", *dimension.refreshed, "action"
        )
    return changes.drop("stored_id")


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert customers by id, keeping the latest record."""
    return upsert_dimension(spark, data_dir, CUSTOMER, target)


def upsert_dim_seller(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert sellers by id, keeping the latest record."""
    return upsert_dimension(spark, data_dir, SELLER, target)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert products by id; eight columns take the latest value and six are insert-only."""
    return upsert_dimension(spark, data_dir, PRODUCT, target)


def upsert_dim_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert stores by name; existing names keep their ids and new names get higher ones."""
    return upsert_dimension(spark, data_dir, STORE, target)


def upsert_dim_supplier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert suppliers by name; existing names keep their ids and new names get higher ones."""
    return upsert_dimension(spark, data_dir, SUPPLIER, target)


def append_fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append valid sales from the messages to the fact table and return the new rows.

    Dimensions are not updated, so an unknown store or supplier results in a null foreign key.
    """
    star = open_star(spark, data_dir, target)
    messages = read_table(spark, data_dir, "sale_messages")
    return _get_facts_in_id_range(
        star, apply_delivery(star, messages, [FACT_TABLE]).ids
    )


def recover_dropped_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append sales that a regular load drops only because a dimension key is missing.

    These messages are too incomplete to overwrite a dimension row, but their revenue is valid.
    Dimensions and sales accepted by a regular load are unaffected. Returns the new fact rows.
    """
    star = open_star(spark, data_dir, target)
    batch = InputBatch(star.warehouse, read_table(spark, data_dir, "sale_messages"))
    first_id = star.first_new_id([FACT_TABLE])
    for consumers, messages in batch.unloaded([_RECOVERED]):
        has_sale = f"NOT arrays_overlap(missing_keys, {sql_string_array(SALE_FIELDS.values())})"
        sales = filter_without_pushdown(
            parse_messages(messages), f"NOT accepted AND {has_sale}"
        )
        counts = star.load(sales.withColumn("accepted", lit(True)), [FACT_TABLE])
        batch.note_loaded(consumers)
        star.warehouse.commit(**vars(counts))
    return _get_facts_in_id_range(star, range(first_id, star.next_id))


def _get_facts_in_id_range(star: Star, id_range: range) -> DataFrame:
    return star.table(FACT_TABLE).filter(
        col("sale_id").between(id_range.start, id_range.stop - 1)
    )
