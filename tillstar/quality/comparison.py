"""Compare two star schemas by content, since surrogate ids differ between loads."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tillstar.operators.frames import union_all
from tillstar.operators.lookup import lookup_join
from tillstar.plans.backfill import backfill
from tillstar.schema import (
    DIMENSIONS,
    FACT_TABLE,
    NAME_FIELDS,
    NAMED_DIMENSIONS,
    SALE_FIELDS,
)
from tillstar.sources.tables import read_star, read_table
from tillstar.sources.warehouse import open_target


def backfill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the star schema rows that a full backfill would keep, change, remove and add."""
    rebuilt_star = backfill(
        read_table(spark, data_dir, "export_rows"), open_target(spark, None)
    )
    return compare_stars(read_star(spark, data_dir), rebuilt_star.tables())


def compare_stars(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Count `unchanged`, `changed`, `removed` and `added` rows per table between `old` and `new`.

    Dimension rows are matched on their natural key. Facts are matched on all their values, using
    store and supplier names instead of ids. Duplicate facts are matched one-to-one.
    """
    counts = {
        d.table: _compare_tables(old[d.table], new[d.table], [d.key], d.attributes)
        for d in DIMENSIONS
    }
    fact_keys = [*SALE_FIELDS, *NAME_FIELDS]
    counts[FACT_TABLE] = _compare_tables(
        _join_dimension_names(old), _join_dimension_names(new), fact_keys
    )
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in counts.items()
    )


def _join_dimension_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    name_lookups = {
        d.id: tables[d.table].selectExpr(d.id, f"name AS {d.key_field}")
        for d in NAMED_DIMENSIONS
    }
    return lookup_join(tables[FACT_TABLE], name_lookups)


def _compare_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    attributes: Collection[str] = (),
) -> DataFrame:
    values = struct(*attributes) if attributes else lit(0)
    matched_count = "least(olds, news)"
    return (
        old_df.withColumn("is_old", lit(True))
        .unionByName(new_df.withColumn("is_old", lit(False)))
        .groupBy(*keys)
        .agg(
            count_if("is_old").alias("olds"),
            count_if(~col("is_old")).alias("news"),
            (F.min(values) == F.max(values)).alias("alike"),
        )
        .selectExpr(
            f"zeroifnull(sum(if(alike, {matched_count}, 0))) AS unchanged",
            f"zeroifnull(sum(if(alike, 0, {matched_count}))) AS changed",
            f"zeroifnull(sum(olds - {matched_count})) AS removed",
            f"zeroifnull(sum(news - {matched_count})) AS added",
        )
    )
