"""Dimension upserts implemented as an aggregation.

Every incoming dimension row carries its record's source position. Rows are merged per key, taking
mutable (`refreshed`) attributes from the latest position and immutable (`frozen`) ones from the
earliest. The merge is associative and commutative, so map-side aggregation mitigates key skew, and
the result does not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tillstar.operators.lookup import lookup_join
from tillstar.operators.records import filter_for_table
from tillstar.schema import FILE_ORDER, MESSAGE_ORDER, Dimension, to_ddl

PROVENANCE = {**MESSAGE_ORDER, **FILE_ORDER}
"""The columns of a source position. Those that do not apply are null, and nulls sort first:
rows without a position sort before archived rows, which sort before all messages."""

POSITION_TYPE = f"struct<{to_ddl(PROVENANCE)}>"

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31'"
MAX_POSITION = f"struct({_MAX_TIMESTAMP}, NULL, NULL, NULL, NULL)"
"""Sentinel `first_seen` position for a row whose first record has not arrived yet."""


def provenance_exprs(records: DataFrame) -> list[str]:
    """Return SQL expressions for all position columns, using null for any that `records` lacks."""
    input_columns = records.columns
    return [
        n if n in input_columns else f"CAST(NULL AS {t}) AS {n}"
        for n, t in PROVENANCE.items()
    ]


def tracked_columns(dimension: Dimension) -> dict[str, str]:
    """Return the dimension's schema plus the position columns needed by later upserts."""
    position_columns = (
        ["last_seen", "first_seen"] if dimension.frozen else ["last_seen"]
    )
    return {**dimension.columns, **dict.fromkeys(position_columns, POSITION_TYPE)}


def to_dimension_rows(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension row per typed record that is valid for the dimension.

    For a dimension keyed by name, `records` needs a `record_no` greater than all existing ids,
    which serves as the candidate surrogate id for the record's name.
    """
    position = f"struct({', '.join(provenance_exprs(records))})"
    source_exprs = {
        dimension.id: "record_no",
        "last_seen": position,
        "first_seen": position,
        **dimension.fields,
    }
    columns = [
        f"{source_exprs[column]} AS {column}" for column in tracked_columns(dimension)
    ]
    return filter_for_table(records, dimension.table).selectExpr(*columns)


def clear_positions(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Clear the source positions of merged rows so that any other record counts as newer."""
    positions = {"last_seen": lit(None).cast(POSITION_TYPE)}
    if dimension.frozen:
        is_placeholder = expr(f"first_seen.msg_ts = {_MAX_TIMESTAMP}")
        positions["first_seen"] = when(is_placeholder, col("first_seen"))
    return rows.withColumns(positions)


def fold(rows: DataFrame, dimension: Dimension, *counters: str) -> DataFrame:
    """Merge incoming or previously merged rows into one row per key, summing any `counters`.

    Each name keeps its lowest candidate id. Later candidates are higher, so ids are stable.
    """
    struct_fields = {"max": ["last_seen", *dimension.refreshed]}
    if dimension.frozen:
        struct_fields["min"] = ["first_seen", *dimension.frozen]
    scalar_aggs = dict.fromkeys(counters, "sum")
    if dimension.keyed_by_name:
        scalar_aggs[dimension.id] = "min"
    struct_exprs = [
        f"struct({', '.join(columns)}) AS _{agg}"
        for agg, columns in struct_fields.items()
    ]
    aggregations = {**scalar_aggs, **{f"_{agg}": agg for agg in struct_fields}}
    return (
        rows.selectExpr(dimension.key, *scalar_aggs, *struct_exprs)
        .groupBy(dimension.key)
        .agg(*[expr(f"{agg}({name}) AS {name}") for name, agg in aggregations.items()])
        .selectExpr(
            dimension.key, *scalar_aggs, *[f"_{agg}.*" for agg in struct_fields]
        )
    )


def get_ids_by_name(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Return exactly one id per non-empty name, with the name aliased to its record field."""
    return (
        table.filter(col(dimension.key) != "")
        .groupBy(col(dimension.key).alias(dimension.key_field))
        .agg(F.min(dimension.id).alias(dimension.id))
    )


def with_surrogate_ids(
    rows: DataFrame, tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate id by exact name match; null for empty or unknown names."""
    return lookup_join(
        rows, {d.key_field: get_ids_by_name(table, d) for d, table in tables.items()}
    )


def describe_changes(
    before: DataFrame, after: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each row of `after` with its `stored_id` in `before` and change type in `action`."""
    attributes = struct(*dimension.attributes)
    stored = before.select(
        col(dimension.id).alias("stored_id"), attributes.alias("_stored")
    )
    action = (
        when(col("stored_id").isNull(), "inserted")
        .when(attributes == col("_stored"), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(stored, col(dimension.id) == col("stored_id"), "left")
    return joined.select(*dimension.columns, "stored_id", action.alias("action"))
