"""Shared aggregates and predicates for fact table jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, shiftright, when

from tillstar.schema import MONEY

TOTALS = {"sales": "bigint", "units": "bigint", "revenue": MONEY}
"""Output schema of `sale_totals` and `merged_totals`."""


def as_money(amount: Column | str) -> Column:
    """Cast an amount to the `MONEY` type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return as_money(F.sum(amount))


def sale_totals() -> list[Column]:
    """Aggregate facts to `sales`, `units` and `revenue`. Spark prunes unused aggregates."""
    return [
        count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    ]


def merged_totals() -> list[Column]:
    """Roll up `sale_totals` computed at a finer grain."""
    return [
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    ]


def observed_count_if(condition: Column) -> Column:
    """Count matching rows in observed metrics, where `count_if` would copy every row twice."""
    return count(when(condition, 1))


def is_valid_id(id_column: str) -> Column:
    """Check that an id is neither null nor 0."""
    return col(id_column) != 0


def count_rows_and_keys(
    rows: DataFrame, id_column: str, **amounts: Column
) -> DataFrame:
    """Return one row with `row_count`, the exact distinct `key_count`, and sums of `amounts`.

    Ids are assigned in contiguous ranges, so they are shuffled as 64-bit bitmaps, one bit per id.
    """
    id_bitmap = expr(f"bit_or(shiftleft(1L, int({id_column} & 63))) AS present")
    bitmaps_df = rows.groupBy(shiftright(id_column, 6)).agg(
        count("*").alias("rows"),
        id_bitmap,
        *[F.sum(a).alias(name) for name, a in amounts.items()],
    )
    return bitmaps_df.agg(
        expr("zeroifnull(sum(rows)) AS row_count"),
        expr("zeroifnull(sum(bit_count(present))) AS key_count"),
        *[money_sum(name).alias(name) for name in amounts],
    )


def last_sale_date(facts_df: DataFrame) -> Column:
    """Return the latest sale date as a literal so filters on it push down to the Parquet scan."""
    return lit(facts_df.agg(F.max("sale_date").cast("string")).first()[0]).cast("date")
