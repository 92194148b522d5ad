"""Report unparseable dates and their effect on a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.functions.cells import trim_padding
from tillstar.operators.frames import stack_cases
from tillstar.operators.lookup import lookup_join
from tillstar.operators.records import (
    CONSTRAINED_TABLES,
    DATE_FIELDS,
    is_invalid_date,
    is_written,
    parse_typed_records,
)
from tillstar.schema import MESSAGE_ID, MESSAGE_ORDER, PRODUCT
from tillstar.scratch import materialize
from tillstar.sources.tables import read_tables
from tillstar.sources.warehouse import Table, save

DATE_WARNINGS = Table(
    "date_warnings",
    {
        **MESSAGE_ID,
        "field": "string",
        "date_text": "string",
        "product_id": "bigint",
        "effect": "string",
    },
)


def load_date_warnings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report every date in the messages that a load would coerce to null, with its effect."""
    messages, products = read_tables(spark, data_dir, "sale_messages", PRODUCT.table)
    return save(find_date_warnings(messages, products), DATE_WARNINGS, target)


def find_date_warnings(messages: DataFrame, existing_products: DataFrame) -> DataFrame:
    """Return one row per accepted message and non-blank, unparseable date, with its `effect`.

    `sale_quarantined` means that the sale is not loaded. `null_kept` means that the record inserts
    a new product, whose dates later records cannot update. Otherwise the effect is `none`.
    """
    position = f"struct({', '.join(MESSAGE_ORDER)})"
    records = materialize(
        parse_typed_records(messages, CONSTRAINED_TABLES).selectExpr(
            f"{position} AS position",
            "id",
            "sale_product_id AS product_id",
            f"{is_written(PRODUCT.table)} AS is_product",
            *[
                f"if({is_invalid_date(f)}, {trim_padding(f'raw_{f}')}, NULL) AS {f}"
                for f in DATE_FIELDS
            ],
        )
    )
    new_products = (
        records.filter("is_product")
        .groupBy("product_id")
        .agg(F.min("position").alias("introduction"))
        .join(existing_products, "product_id", "left_anti")
    )
    unpivoted_dates = stack_cases(
        "field", {name: {"date_text": col(name)} for name in DATE_FIELDS}
    )
    warnings = records.select("position", "id", "product_id", unpivoted_dates).filter(
        "date_text IS NOT NULL"
    )
    effect = """CASE WHEN field = 'sale_date' THEN if(id != 0, 'sale_quarantined', 'none')
                     WHEN position = introduction THEN 'null_kept' ELSE 'none' END"""
    return lookup_join(warnings, {"product_id": new_products}).selectExpr(
        "position.*", "field", "date_text", "product_id", f"{effect} AS effect"
    )
