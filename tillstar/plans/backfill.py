"""Load archived CSV rows, which are already split into fields, in file order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tillstar.functions.measures import as_money
from tillstar.operators.lookup import lookup_join
from tillstar.operators.numbering import number_rows
from tillstar.operators.records import (
    CONSTRAINED_TABLES,
    is_quarantined,
    is_written,
    cast_records,
    select_valid_sales,
)
from tillstar.plans.ledger import InputBatch
from tillstar.plans.staging import find_rule_violations
from tillstar.plans.star import Star
from tillstar.reports.load_checks import enrich_facts
from tillstar.schema import (
    FACT_TABLE,
    FILE_ORDER,
    MONEY,
    NAME_FIELDS,
    PRODUCT,
    RECORD_FIELDS,
    STAR_TABLE_NAMES,
)
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sources.tables import (
    FACTS,
    FILE_SALES,
    QUARANTINE,
    STAR_TABLES,
    read_table,
)
from tillstar.sources.warehouse import Table, Warehouse, open_target

FILE_VERDICTS = Table(
    "file_verdicts",
    {
        "source_file": "string",
        "records": "bigint",
        "bad_records": "bigint",
        "first_bad_row": "bigint",
        "loaded": "boolean",
        "facts": "bigint",
        "revenue": MONEY,
    },
)
REJECTED_ROWS = Table("refused_rows", QUARANTINE.columns)

_PRODUCT_STRING_FIELDS = [
    name for name in PRODUCT.fields.values() if RECORD_FIELDS[name] == "string"
]


def backfill(rows: DataFrame, warehouse: Warehouse, strict: bool = False) -> Star:
    """Rebuild the star schema from archived rows, committing only after its keys are verified.

    With `strict`, a constraint violation fails the run and leaves the existing tables unchanged.
    """
    star = Star(warehouse)
    star.create()
    mark_loaded = partial(InputBatch(warehouse, rows).note_loaded, STAR_TABLE_NAMES)
    counts = star.load(
        rows, rewrite_dimensions=True, strict=strict, further_writes=[mark_loaded]
    )
    star.verify_keys()
    warehouse.commit(**vars(counts))
    return star


def backfill_star_from_rows(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the entire star schema from archived rows and return the enriched facts."""
    star = backfill(
        read_table(spark, data_dir, "export_rows"), open_target(spark, target), strict
    )
    return enrich_facts(star.tables())


def strict_file_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each archived file's sales atomically and return a validation result per file.

    A file with any constraint violation is rejected entirely, and its invalid rows are stored with
    their reasons until the file is revalidated. Sales from the other files are appended to the
    target's fact table unless already loaded. All changes become visible in a single commit.
    Dimensions are not updated, so `file_sales` stores each sale with its file and name fields.
    """
    star = Star(warehouse := open_target(spark, target))
    warehouse.ensure(*STAR_TABLES.values(), FILE_SALES, FILE_VERDICTS, REJECTED_ROWS)
    rows = cast_records(read_table(spark, data_dir, "export_rows"), CONSTRAINED_TABLES)
    first_id = star.first_new_id([FACT_TABLE])
    records, star.next_id, _ = number_rows(
        rows.drop(*_PRODUCT_STRING_FIELDS), "sale_id", first_id
    )
    file_results = materialize(_build_file_verdicts(records))

    def upsert_by_file(table: Table, rows: DataFrame) -> DataFrame:
        validated_files = {"source_file": file_results.select("source_file")}
        unchanged_rows = lookup_join(
            warehouse.read(table), validated_files, "left_anti"
        )
        return unchanged_rows.unionByName(rows)

    updates = {
        FILE_VERDICTS: file_results,
        REJECTED_ROWS: find_rule_violations(records),
    }
    warehouse.replace_all(
        {table: upsert_by_file(table, rows) for table, rows in updates.items()}
    )
    rejected_files = file_results.filter("NOT loaded").select("source_file")
    batch = InputBatch(
        warehouse, lookup_join(records, {"source_file": rejected_files}, "left_anti")
    )
    for table_group, new_records in batch.unloaded([FACT_TABLE]):
        sales = select_valid_sales(new_records, "sale_id", *FILE_ORDER, *NAME_FIELDS)
        writes = [
            partial(warehouse.append, FACTS, star.with_name_ids(sales)),
            partial(warehouse.append, FILE_SALES, sales),
            partial(batch.note_loaded, table_group),
        ]
        run_concurrently(spark, writes)
    warehouse.commit()
    return file_results


def _build_file_verdicts(records: DataFrame) -> DataFrame:
    is_invalid = expr(is_quarantined(*CONSTRAINED_TABLES))
    is_sale = expr(is_written(FACT_TABLE))
    is_file_valid = count_if(is_invalid) == 0
    return records.groupBy("source_file").agg(
        count("*").alias("records"),
        count_if(is_invalid).alias("bad_records"),
        F.min(when(is_invalid, col("row_no"))).alias("first_bad_row"),
        is_file_valid.alias("loaded"),
        when(is_file_valid, count_if(is_sale)).otherwise(0).alias("facts"),
        as_money(
            when(is_file_valid, F.sum(when(is_sale, col("sale_total_price"))))
        ).alias("revenue"),
    )
