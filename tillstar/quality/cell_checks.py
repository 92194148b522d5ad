"""Preview type casts on archived rows. Each cell is cast regardless of its column group's id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.cells import as_type, is_blank
from tillstar.schema import FILE_ORDER, RECORD_FIELDS
from tillstar.sources.tables import read_table

_ID_FIELDS = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")
_INTEGER_FIELDS = (
    "customer_age",
    "product_quantity",
    "product_reviews",
    "sale_quantity",
)
_DATE_FIELDS = ("sale_date", "product_release_date", "product_expiry_date")
_AMOUNT_FIELDS = (
    "product_price",
    "product_weight",
    "product_rating",
    "sale_total_price",
)


def _cast_exprs(columns: Iterable[str]) -> list[str]:
    return [f"{as_type(name, RECORD_FIELDS[name])} AS {name}" for name in columns]


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the id and integer columns without raising errors or producing nulls."""
    return parse_integer_cells(read_table(spark, data_dir, "export_rows"))


def parse_integer_cells(rows: DataFrame) -> DataFrame:
    """Parse the eight id and integer columns using `as_integer`."""
    return rows.selectExpr(*FILE_ORDER, *_cast_exprs(_ID_FIELDS + _INTEGER_FIELDS))


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round amounts to the star schema's decimal types; `out_of_range` counts overflows per row."""
    return parse_amount_cells(read_table(spark, data_dir, "export_rows"))


def parse_amount_cells(rows: DataFrame) -> DataFrame:
    """Parse the four amount columns using `as_decimal` and count out-of-range values per row."""
    typed_df = rows.selectExpr(*FILE_ORDER, *_cast_exprs(_AMOUNT_FIELDS))
    null_count = " + ".join(f"int({name} IS NULL)" for name in _AMOUNT_FIELDS)
    return typed_df.selectExpr("*", f"{null_count} AS out_of_range")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's dates; `unreadable` counts the non-blank values that fail to parse."""
    return parse_date_cells(read_table(spark, data_dir, "export_rows"))


def parse_date_cells(rows: DataFrame) -> DataFrame:
    """Parse the three date columns using `as_date` and count invalid values per row."""
    blank_count = " + ".join(f"int({is_blank(name)})" for name in _DATE_FIELDS)
    null_count = " + ".join(f"int({name} IS NULL)" for name in _DATE_FIELDS)
    return rows.selectExpr(
        *FILE_ORDER, f"{blank_count} AS blank", *_cast_exprs(_DATE_FIELDS)
    ).selectExpr(*FILE_ORDER, *_DATE_FIELDS, f"{null_count} - blank AS unreadable")
