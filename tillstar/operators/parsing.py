"""Parse JSON messages and CSV records into the raw string fields of a sale record.

Both parsers return one string column per record field, matching the format of archived rows, plus
two validation columns: `accepted` and `missing_keys` (null if a message is not a JSON object).
Only rejected records keep their raw text in `msg_value`. Parsing never drops or fails on a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.functions.csv_syntax import split_cells
from tillstar.functions.text import sql_string_array
from tillstar.schema import FILE_ORDER, GROUP_IDS, RECORD_FIELDS, to_ddl

_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"?|[-0-9][-+.0-9eE]*+|[^-"0-9]++'

REQUIRED_KEYS = [
    name
    for name, sql_type in RECORD_FIELDS.items()
    if sql_type != "date" and name not in GROUP_IDS.values()
]
"""Required record keys. Keys in an optional group are required only if the group is present."""


def parse_messages(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Parse each `msg_value` into string fields and validation columns.

    The value must start with a strict JSON object. A key with a null value counts as present, and
    duplicate keys take the last value. `extra_keys` are additional keys to extract; they are null
    if the message is malformed.
    """
    parsed = _with_json_cells(messages, [*RECORD_FIELDS, *extra_keys])
    # A null field may be a JSON null or a missing key. Listing the keys requires a second parse,
    # so do it only for the few messages with a null required field.
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_KEYS)
    missing_keys = f"""CASE WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN NULL
                       WHEN {all_non_null} THEN array()
                       ELSE {_missing_keys_expr("json_object_keys(msg_value)")} END"""
    extra_exprs = [
        f"if({_CORRUPT_RECORD_COLUMN} IS NULL, `{key}`, NULL) AS `{key}`"
        for key in extra_keys
    ]
    passthrough = [name for name in messages.columns if name != "msg_value"]
    return parsed.selectExpr(
        *passthrough,
        *RECORD_FIELDS,
        *extra_exprs,
        *_validation_exprs(missing_keys, "msg_value"),
    )


def with_json_keys(messages: DataFrame) -> DataFrame:
    """Add the top-level `keys` of each `msg_value`; null unless it is a strict JSON object."""
    keys_expr = f"if({_CORRUPT_RECORD_COLUMN} IS NULL, json_object_keys(msg_value), NULL) AS keys"
    return _with_json_cells(messages, ["id"]).selectExpr(*messages.columns, keys_expr)


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse and validate the output of `csv_records`, using each file's own header.

    Columns absent from the header count as missing keys; short records are padded with nulls.
    """
    field_exprs = [
        f"get(cells, int(array_position(field_names, '{name}')) - 1) AS {name}"
        for name in RECORD_FIELDS
    ]
    parsed = (
        records.filter("row_no > 0")
        .withColumn("cells", split_cells(col("record")))
        .selectExpr(*FILE_ORDER, "field_names", "record", *field_exprs)
    )
    validation_columns = _validation_exprs(_missing_keys_expr("field_names"), "record")
    return parsed.selectExpr(
        *FILE_ORDER, "id AS msg_key", *RECORD_FIELDS, *validation_columns
    )


def _with_json_cells(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse `msg_value` inside a generator, so Catalyst never repeats the parse in a filter."""
    schema = to_ddl(dict.fromkeys([*keys, _CORRUPT_RECORD_COLUMN], "string"))
    options = ", ".join(
        f"'{name}', '{setting}'" for name, setting in _STRICT_JSON.items()
    )

    def from_json_expr(json_expr: str) -> str:
        return f"from_json({json_expr}, '{schema}', map({options}))"

    # Spark renders a numeric literal that overflows a double as a quoted "Infinity". Reparse the
    # affected messages with those literals replaced by strings.
    field_refs = ", ".join(f"cells.`{key}`" for key in keys)
    has_overflow = (
        f"""arrays_overlap(array('"Infinity"', '"-Infinity"'), array({field_refs}))"""
    )
    is_infinite = "token RLIKE '^[-0-9]++[.eE]' AND abs(try_cast(token AS double)) = double('inf')"
    tokens = f"regexp_extract_all(msg_value, r'{_JSON_TOKEN}', 0)"
    quoted_token = """concat('"', double(token), '"')"""
    sanitized_tokens = (
        f"transform({tokens}, token -> if({is_infinite}, {quoted_token}, token))"
    )
    reparse_expr = from_json_expr(f"array_join({sanitized_tokens}, '')")
    parse_expr = f"transform(array({from_json_expr('msg_value')}), cells -> if({has_overflow}, {reparse_expr}, cells))"
    return messages.selectExpr("*", f"inline({parse_expr})")


def _missing_keys_expr(keys_expr: str) -> str:
    """Return SQL for the required keys absent from the array `keys_expr`, in code point order."""

    def required_keys_expr(group_id: str | None) -> str:
        return sql_string_array(
            name for name in REQUIRED_KEYS if GROUP_IDS.get(name) == group_id
        )

    group_exprs = [
        f"if({group_id} IS NULL, array(), {required_keys_expr(group_id)})"
        for group_id in dict.fromkeys(GROUP_IDS.values())
    ]
    return f"sort_array(array_except(concat({required_keys_expr(None)}, {', '.join(group_exprs)}), {keys_expr}))"


def _validation_exprs(missing_keys: str, raw_column: str) -> list[str]:
    """Return SQL expressions for the validation columns.

    They do not reference each other, so Catalyst can collapse them into the cast projection.
    """
    is_accepted = f"array_size({missing_keys}) <=> 0"
    return [
        f"{is_accepted} AS accepted",
        f"{missing_keys} AS missing_keys",
        f"if({is_accepted}, NULL, {raw_column}) AS msg_value",
    ]
