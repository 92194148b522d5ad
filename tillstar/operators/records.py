"""Cast raw string fields to typed sale records and route them to the star schema's tables.

Each table evaluates an accepted record independently. The table's *filter* skips records that have
no key for it, and any remaining record that violates one of its *rules* is quarantined. All of
this is done with projections, so it works for both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.functions.cells import as_type, is_blank
from tillstar.operators.frames import filter_without_pushdown
from tillstar.operators.parsing import parse_messages
from tillstar.schema import (
    DIMENSIONS,
    FACT_TABLE,
    GROUP_IDS,
    MESSAGE_ORDER,
    PRODUCT,
    RECORD_FIELDS,
    SALE_FIELDS,
    STAR_TABLE_NAMES,
    TABLE_FIELDS,
    Columns,
    Dimension,
)

TABLE_FILTERS = {
    **{
        d.table: f"{d.key_field} != {repr('') if d.keyed_by_name else 0}"
        for d in DIMENSIONS
    },
    FACT_TABLE: "id != 0",
}
"""For each table, the SQL predicate that selects the accepted records relevant to it."""


@dataclass(frozen=True)
class Rule:
    """A table constraint, violated when the typed `field` matches the `broken_if` predicate."""

    name: str
    table: str
    field: str
    broken_if: str

    @property
    def broken(self) -> str:
        return (
            f"({TABLE_FILTERS[self.table]} AND ({self.field} {self.broken_if}) IS TRUE)"
        )


RULES = (
    Rule("date_missing", FACT_TABLE, "sale_date", "IS NULL"),
    Rule("quantity_negative", FACT_TABLE, "sale_quantity", "< 0"),
    Rule("total_range", FACT_TABLE, "sale_total_price", "IS NULL"),
    Rule("total_negative", FACT_TABLE, "sale_total_price", "< 0"),
    Rule("price_range", PRODUCT.table, "product_price", "IS NULL"),
    Rule("weight_range", PRODUCT.table, "product_weight", "IS NULL"),
    Rule("rating_range", PRODUCT.table, "product_rating", "IS NULL"),
)
CONSTRAINED_TABLES = tuple(dict.fromkeys(rule.table for rule in RULES))
DATE_FIELDS = tuple(
    name for name, sql_type in RECORD_FIELDS.items() if sql_type == "date"
)
VIOLATION_COLUMNS = dict.fromkeys(("rule", "target_table", "raw_value"), "string")


def cast_cells(raw_df: DataFrame, schema: Columns, *extra_columns: str) -> DataFrame:
    """Replace the raw record fields with the typed fields in `schema`. Other columns pass through.

    A group with a null id is absent: its numeric fields are 0 and its strings and dates are null.
    Input without an `accepted` column, such as archived rows, is treated as accepted.
    """
    cast_exprs = []
    for name, sql_type in schema.items():
        cast_expr = as_type(name, sql_type)
        if name in GROUP_IDS:
            default = "NULL" if sql_type in ("string", "date") else "0"
            cast_expr = f"if({GROUP_IDS[name]} IS NULL, CAST({default} AS {sql_type}), {cast_expr})"
        cast_exprs.append(f"{cast_expr} AS {name}")
    passthrough = [
        name for name in raw_df.columns if name not in (*RECORD_FIELDS, "accepted")
    ]
    accepted_expr = "accepted" if "accepted" in raw_df.columns else "true"
    # The lambda excludes this projection from whole-stage codegen, which would put all the casts in
    # one method too large for the JVM to compile. Compiled separately, it gets many small methods.
    accepted_expr = f"exists(array({accepted_expr}), verdict -> verdict) AS accepted"
    return raw_df.selectExpr(*passthrough, accepted_expr, *cast_exprs, *extra_columns)


def cast_records(
    raw_df: DataFrame, tables: Collection[str] = STAR_TABLE_NAMES
) -> DataFrame:
    """Cast the fields used by `tables`, keeping raw dates and validated values as `raw_<field>`."""
    schema = {
        name: RECORD_FIELDS[name] for table in tables for name in TABLE_FIELDS[table]
    }
    raw_exprs = {rule.field: rule.field for rule in RULES if rule.table in tables}
    for name in schema.keys() & GROUP_IDS.keys() & {*DATE_FIELDS}:
        raw_exprs[name] = f"if({GROUP_IDS[name]} IS NULL, NULL, {name})"
    return cast_cells(
        raw_df,
        schema,
        *[f"{raw_exprs[name]} AS raw_{name}" for name in sorted(raw_exprs)],
    )


def is_invalid_date(date_field: str) -> str:
    """Return a SQL predicate for accepted records whose date is non-blank but unparseable."""
    return (
        f"(accepted AND {date_field} IS NULL AND NOT {is_blank(f'raw_{date_field}')})"
    )


def violations(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per typed record and violated `rule`, with `target_table` and `raw_value`."""
    rule_structs = ", ".join(
        f"({rule.broken} AS broken, '{rule.name}' AS rule, '{rule.table}' AS target_table, "
        f"raw_{rule.field} AS raw_value)"
        for rule in RULES
        if f"raw_{rule.field}" in records.columns
    )
    rule_results = filter_without_pushdown(records, "accepted").selectExpr(
        *extra_columns, f"inline(array({rule_structs}))"
    )
    return rule_results.filter("broken").drop("broken")


def parse_typed_records(
    messages: DataFrame,
    tables: Collection[str] = STAR_TABLE_NAMES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Parse messages and cast the fields used by `tables`, returning one row per message."""
    return cast_records(parse_messages(messages, extra_keys), tables)


def is_quarantined(*tables: str) -> str:
    """Return a SQL predicate for typed records that violate a constraint on any of `tables`."""
    violation_exprs = [rule.broken for rule in RULES if rule.table in tables]
    return f"(accepted AND ({' OR '.join(violation_exprs) or 'false'}))"


def is_written(table: str) -> str:
    """Return a SQL predicate for typed records that pass the filter and constraints of `table`."""
    return f"(accepted AND {TABLE_FILTERS[table]} AND NOT {is_quarantined(table)})"


def filter_for_table(records: DataFrame, table: str) -> DataFrame:
    """Return the typed records that are valid for `table`."""
    return filter_without_pushdown(records, is_written(table))


def select_valid_sales(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select valid sales from typed records, using the fact table's column names."""
    sale_exprs = [f"{name} AS {column}" for column, name in SALE_FIELDS.items()]
    return filter_for_table(records, FACT_TABLE).selectExpr(*extra_columns, *sale_exprs)


def extract_sales(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract valid sales from messages, using the fact table's column names."""
    return select_valid_sales(
        parse_typed_records(messages, [FACT_TABLE]), *extra_columns
    )


def extract_dimension_rows(messages: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract valid rows from messages, with the dimension's column names and the message order."""
    records = filter_for_table(
        parse_typed_records(messages, [dimension.table]), dimension.table
    )
    columns = [f"{name} AS {column}" for column, name in dimension.fields.items()]
    return records.selectExpr(*MESSAGE_ORDER, *columns)
