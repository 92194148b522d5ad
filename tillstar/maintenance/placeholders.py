"""Add placeholder dimension rows for orphaned facts, so that report joins never drop a sale."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, expr, isnull, lit

from tillstar.functions.measures import money_sum, sale_totals
from tillstar.maintenance.facts import VerificationError
from tillstar.operators.frames import conform_to_schema, union_all
from tillstar.operators.upsert import MAX_POSITION, tracked_columns
from tillstar.plans.star import open_star
from tillstar.schema import DIMENSIONS, FACT_TABLE, NOT_NULL_COLUMNS, Dimension
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sources.tables import FACTS, STAR_TABLES
from tillstar.sources.warehouse import Table

PLACEHOLDER_IDS = Table("placeholder_ids", {"dimension": "string", "id": "bigint"})
"""The ids of dimension rows that were originally inserted as placeholders."""

UNKNOWN = "(unknown)"


def add_placeholder_dimension_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fill null foreign keys with 0, and add a placeholder for each id missing from a dimension.

    A placeholder is named "(unknown)" and its other attributes are null; a later record with the
    same id overwrites it entirely. Changes are committed only if every fact then joins to exactly
    one row of each dimension. Returns one row per dimension, with the number of placeholders added
    and facts changed, and the totals after the join.
    """
    star = open_star(spark, data_dir, target)
    warehouse = star.warehouse
    facts_df = star.table(FACT_TABLE)
    filled_facts_df = facts_df.fillna(0, [d.id for d in DIMENSIONS])
    anti_join_jobs = [
        partial(_find_unmatched_ids, filled_facts_df, star.table(d.table), d)
        for d in DIMENSIONS
    ]
    unmatched_ids = dict(zip(DIMENSIONS, run_concurrently(spark, anti_join_jobs)))

    updated_tables = {FACTS: filled_facts_df}
    for dimension, ids_df in unmatched_ids.items():
        existing_df = warehouse.read(table := STAR_TABLES[dimension.table])
        updated_tables[table] = existing_df.unionByName(
            _build_placeholders(ids_df, existing_df, dimension)
        )
    warehouse.replace_all(updated_tables)
    warehouse.ensure(PLACEHOLDER_IDS)
    placeholder_id_dfs = [
        ids_df.toDF("id").withColumn("dimension", lit(d.name))
        for d, ids_df in unmatched_ids.items()
    ]
    warehouse.append(PLACEHOLDER_IDS, union_all(placeholder_id_dfs))
    star.note_foreign_ids([d.table for d in DIMENSIONS])

    null_count_exprs = [count_if(isnull(d.id)) for d in DIMENSIONS]
    fact_count, *null_counts = facts_df.select(count("*"), *null_count_exprs).first()
    report_df = materialize(
        union_all(
            _build_join_report(
                star.table(FACT_TABLE),
                star.table(d.table),
                unmatched_ids[d],
                d,
                changed_count,
            )
            for d, changed_count in zip(DIMENSIONS, null_counts)
        )
    )
    if not report_df.filter(
        f"repeated_ids > 0 OR joined_facts != {fact_count}"
    ).isEmpty():
        raise VerificationError(
            "some facts do not join exactly one row of each dimension"
        )
    warehouse.commit()
    return report_df.drop("repeated_ids")


def _find_unmatched_ids(
    facts: DataFrame, rows: DataFrame, dimension: Dimension
) -> DataFrame:
    return materialize(
        facts.select(dimension.id).distinct().join(rows, dimension.id, "left_anti")
    )


def _build_placeholders(
    ids_df: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    name = lit(UNKNOWN)
    if dimension.keyed_by_name:
        # The name is the natural key, so it must be unique and must not collide with a real name.
        name = concat(name, lit(" "), col(dimension.id).cast("string"))
        while (
            not ids_df.select(name.alias("name"))
            .join(existing_df, "name", "left_semi")
            .isEmpty()
        ):
            name = concat(name, lit("?"))
    default_values = {
        column: name if column in NOT_NULL_COLUMNS else lit(None)
        for column in tracked_columns(dimension)
        if column != dimension.id
    }
    placeholders_df = ids_df.withColumns(
        {**default_values, "first_seen": expr(MAX_POSITION)}
    )
    return conform_to_schema(placeholders_df, tracked_columns(dimension))


def _build_join_report(
    facts: DataFrame,
    rows: DataFrame,
    added_ids_df: DataFrame,
    dimension: Dimension,
    changed_count: int,
) -> DataFrame:
    """Build the report row for one dimension. Facts are pre-aggregated by id to avoid join skew."""
    totals_by_id_df = (
        rows.groupBy(dimension.id)
        .count()
        .join(facts.groupBy(dimension.id).agg(*sale_totals()), dimension.id, "left")
        .join(added_ids_df.withColumn("is_added", lit(True)), dimension.id, "left")
    )
    return totals_by_id_df.select(
        lit(dimension.name).alias("dimension"),
        count("is_added").alias("placeholders"),
        expr("zeroifnull(sum(count)) AS rows_after"),
        expr(f"{changed_count}L AS facts_changed"),
        expr("zeroifnull(sum(sales) FILTER (WHERE is_added)) AS placeholder_facts"),
        expr("zeroifnull(sum(sales * count)) AS joined_facts"),
        money_sum("revenue").alias("joined_revenue"),
        expr("count_if(count > 1) AS repeated_ids"),
    )
