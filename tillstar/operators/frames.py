"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from tillstar.schema import Columns


def empty_frame(spark: SparkSession, schema: Columns) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Select exactly the columns in `schema`, cast to their declared types."""
    return rows.selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in schema.items()])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by `keys` across all shuffle partitions, ahead of a fan-out step.

    Adaptive query execution coalesces partitions by input size, which would otherwise leave such
    a step with too few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def filter_without_pushdown(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Catalyst pushes an ordinary filter below the projection that defines its columns, so they are
    evaluated twice. Exploding an array of zero or one elements is not pushed down.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    return rows.select("*", explode(when(predicate, array(lit(0)))).alias("_")).drop(
        "_"
    )


def stack_cases(
    label_column: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a generator that unpivots `cases` into one row each, with the key in `label_column`."""
    structs = [
        struct(
            lit(case).alias(label_column),
            *[value.alias(name) for name, value in columns.items()],
        )
        for case, columns in cases.items()
    ]
    return inline(array(*structs))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles
    at most `limit` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)
