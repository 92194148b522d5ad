"""Definitions and readers for the raw input tables and the star schema.

A data directory stores each table as `<name>.parquet`, either a file or a folder of files. The
root of a loaded warehouse is also a valid data directory, so every report can run on either.
"""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.records import VIOLATION_COLUMNS
from tillstar.operators.upsert import PROVENANCE, fold, tracked_columns
from tillstar.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    FILE_ORDER,
    RAW_COLUMNS,
    STAR_COLUMNS,
    STAR_TABLE_NAMES,
    Columns,
    to_ddl,
)
from tillstar.sources import files
from tillstar.sources.warehouse import Table, Warehouse

TABLE_COLUMNS = {**RAW_COLUMNS, **STAR_COLUMNS}

FACTS = Table(FACT_TABLE, FACT_COLUMNS)
STAR_TABLES = {
    **{
        d.table: Table(d.table, tracked_columns(d), partial(fold, dimension=d))
        for d in DIMENSIONS
    },
    FACT_TABLE: FACTS,
}
DEAD_LETTERS = Table(
    "dead_letters",
    {
        **PROVENANCE,
        "reason": "string",
        "missing_keys": "array<string>",
        "msg_key": "string",
        "msg_value": "string",
    },
)
QUARANTINE = Table("quarantine", {**PROVENANCE, **VIOLATION_COLUMNS})
REJECTIONS = Table("refusals", QUARANTINE.columns)
"""The rule violations from the most recently rejected strict load."""

LOADED_RECORDS = Table(
    "loaded_records",
    {"consumer": "string", "source": "string", "word": "bigint", "bits": "bigint"},
    sort_by=("word",),
)
"""Bitmaps of the messages and CSV records that batch loads have processed for each table."""

FILE_SALES = Table(
    "file_sales",
    {
        **FILE_ORDER,
        "source_sale_id": "bigint",
        "sale_date": "date",
        "customer_id": "bigint",
        "seller_id": "bigint",
        "product_id": "bigint",
        "store_name": "string",
        "supplier_name": "string",
        "quantity": "int",
        "total_price": FACT_COLUMNS["total_price"],
    },
)
"""Sales loaded directly from files, with store and supplier names instead of surrogate keys."""

BATCH_BYTES = 256 * 2**30
"""The approximate micro-batch size limit for a file stream that is processing a backlog."""


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def get_star_table_paths(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return the Parquet file or folder paths of each star schema table in a data directory."""
    warehouse, paths = Warehouse(spark, data_dir), {}
    for name, table in STAR_TABLES.items():
        if not _is_in_warehouse(spark, data_dir, name):
            paths[name] = [table_path(data_dir, name)]
        elif table in warehouse:
            paths[name] = warehouse.paths(table)
    return paths


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables. Warehouse tables are all read as of the same commit."""
    warehouse_tables = [
        name for name in names if _is_in_warehouse(spark, data_dir, name)
    ]
    warehouse = Warehouse(spark, data_dir) if warehouse_tables else None
    return [
        (
            warehouse.read(STAR_TABLES[name]).selectExpr(*TABLE_COLUMNS[name])
            if name in warehouse_tables
            else spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
                table_path(data_dir, name)
            )
        )
        for name in names
    ]


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six star schema tables, keyed by table name."""
    return dict(zip(STAR_TABLE_NAMES, read_tables(spark, data_dir, *STAR_TABLE_NAMES)))


def get_batch_limit_options(batch_files: int | None) -> dict[str, int]:
    """Return file stream options that limit a micro-batch by file count if set, else by size."""
    if batch_files:
        return {"maxFilesPerTrigger": batch_files}
    return {"maxBytesPerTrigger": BATCH_BYTES}


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, batch_files: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a folder."""
    reader = spark.readStream.schema(to_ddl(columns)).options(
        **get_batch_limit_options(batch_files)
    )
    if files.is_file(spark, path):
        # File streams only accept folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_in_warehouse(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in STAR_TABLES and not files.exists(spark, table_path(data_dir, name))
