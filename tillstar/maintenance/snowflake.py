"""Losslessly normalise repeated dimension values into the lookup tables of a snowflake schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstar.maintenance.facts import VerificationError
from tillstar.operators.frames import conform_to_schema, stack_cases, union_all
from tillstar.operators.lookup import lookup_join
from tillstar.schema import DIMENSIONS, Dimension
from tillstar.session import run_concurrently
from tillstar.sources.tables import read_tables
from tillstar.sources.warehouse import Table, open_target

PARENTS = {
    "country": None,
    "city": "country",
    "pet_type": None,
    "pet_breed": "pet_type",
    "category": None,
    "brand": None,
}
"""Columns to normalise into lookup tables, each mapped to its parent column, if any."""

_LOOKUP_COLUMNS = {"entry_id": "bigint", "value": "string"}
LOOKUPS = {
    name: Table(
        f"lookup_{name}",
        {**_LOOKUP_COLUMNS, "parent_id": "bigint"} if parent else _LOOKUP_COLUMNS,
    )
    for name, parent in PARENTS.items()
}
SNOWFLAKE_DIMENSIONS = {
    dimension: Table(
        f"snowflake_{dimension.name}",
        dict(
            (f"{name}_id", "bigint") if name in PARENTS else (name, sql_type)
            for name, sql_type in dimension.columns.items()
        ),
    )
    for dimension in DIMENSIONS
}


def normalize_to_snowflake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write six lookup tables and five dimensions referencing them, and return the lookup entries.

    An entry's id is a hash of its value and its parent's value, so it is stable across runs and
    can be assigned without a join. Nothing is committed unless denormalising the written tables
    reproduces the source dimensions exactly, which also rules out hash collisions.
    """
    source_dims = dict(
        zip(DIMENSIONS, read_tables(spark, data_dir, *[d.table for d in DIMENSIONS]))
    )
    dims_with_ids = {
        d: df.selectExpr("*", *map(_entry_id_expr, _get_normalized_columns(d)))
        for d, df in source_dims.items()
    }
    warehouse = open_target(spark, target)
    warehouse.replace_all(
        {SNOWFLAKE_DIMENSIONS[dimension]: df for dimension, df in dims_with_ids.items()}
        | {
            table: _build_lookup_entries(dims_with_ids, name)
            for name, table in LOOKUPS.items()
        }
    )
    written_dims = {
        d: warehouse.read(table) for d, table in SNOWFLAKE_DIMENSIONS.items()
    }
    lookups = {name: warehouse.read(table) for name, table in LOOKUPS.items()}
    checks = [
        partial(
            _has_differences,
            source_dims[d],
            denormalize_dimension(written_dims[d], d, lookups),
        )
        for d in DIMENSIONS
    ]
    if any(run_concurrently(spark, checks)):
        raise VerificationError(
            "the snowflake does not join back to the stored dimensions"
        )
    warehouse.commit()

    foreign_keys = union_all(
        df.select(
            stack_cases(
                "lookup",
                {c: {"entry_id": col(f"{c}_id")} for c in _get_normalized_columns(d)},
            )
        )
        for d, df in written_dims.items()
    )
    member_counts = foreign_keys.groupBy("lookup", "entry_id").agg(
        count("*").alias("members")
    )
    entries = union_all(_denormalize_lookup(lookups, name) for name in LOOKUPS)
    entries_with_counts = entries.join(member_counts, ["lookup", "entry_id"])
    return entries_with_counts.select(
        "lookup", "value", "parent_value", "entry_id", "members"
    )


def denormalize_dimension(
    rows: DataFrame, dimension: Dimension, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Join a snowflake dimension to its lookup tables to restore its star schema columns."""
    lookups_by_key = {
        f"{name}_id": lookups[name].selectExpr(
            f"entry_id AS {name}_id", f"value AS {name}"
        )
        for name in _get_normalized_columns(dimension)
    }
    return conform_to_schema(lookup_join(rows, lookups_by_key), dimension.columns)


def _get_normalized_columns(dimension: Dimension) -> list[str]:
    return [name for name in PARENTS if name in dimension.columns]


def _entry_id_expr(name: str) -> str:
    # JSON distinguishes a null parent from an empty one and delimits the two values unambiguously.
    json_expr = f"to_json(array({name}, {PARENTS[name] or 'NULL'}))"
    return f"if({name} IS NULL, NULL, xxhash64({json_expr})) AS {name}_id"


def _build_lookup_entries(
    dims_with_ids: Mapping[Dimension, DataFrame], name: str
) -> DataFrame:
    parent_exprs = [f"{PARENTS[name]}_id AS parent_id"] if PARENTS[name] else []
    return (
        union_all(
            df.selectExpr(f"{name}_id AS entry_id", f"{name} AS value", *parent_exprs)
            for dimension, df in dims_with_ids.items()
            if name in dimension.columns
        )
        .filter("value IS NOT NULL")
        .distinct()
    )


def _denormalize_lookup(lookups: Mapping[str, DataFrame], name: str) -> DataFrame:
    entries = lookups[name].withColumn("lookup", lit(name))
    if not PARENTS[name]:
        return entries.withColumn("parent_value", lit(None).cast("string"))
    parents = lookups[PARENTS[name]].toDF("parent_id", "parent_value")
    return lookup_join(entries, {"parent_id": parents}).drop("parent_id")


def _has_differences(rows: DataFrame, others: DataFrame) -> bool:
    signed_rows = rows.withColumn("sign", lit(1)).unionByName(
        others.withColumn("sign", lit(-1))
    )
    count_diffs = signed_rows.groupBy(*rows.columns).agg(F.sum("sign").alias("balance"))
    return not count_diffs.filter("balance != 0").isEmpty()
