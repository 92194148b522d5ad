"""From CSV records to keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.functions.csv_syntax import split_cells
from tillstar.schema import SENT_AT_KEY, SOURCE_FILE_KEY

# A map refuses repeated keys, so a header that repeats a name keeps the last cell of that name.
_FIELD_MAP_SQL = """
    if(size(array_distinct(field_names)) = size(field_names),
       map_from_arrays(field_names, field_values),
       map_from_entries(transform(array_distinct(field_names), name -> (
           name, element_at(field_values, -int(array_position(reverse(field_names), name)))))))
"""


def encode_messages(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Turn the output of `csv_records` into messages, each stamped with its `sent_micros`.

    `field_values` has a cell for each of the `field_names`: null where a record is short, and
    without its surplus cells. `msg_value` is the JSON object of these, nulls included, plus the
    file name and the epoch time. `msg_key` is the `id` cell, null if empty. Files without that
    column have `clock_key` set and are keyed by the time.
    """
    stamp = "sent_micros * 0.000001"
    provenance = (
        f"named_struct('{SOURCE_FILE_KEY}', source_file, '{SENT_AT_KEY}', {stamp})"
    )
    open_fields = f"trim(TRAILING '}}' FROM to_json({_FIELD_MAP_SQL}))"
    id_cell = "nullif(get(field_values, id_index), '')"
    padding = "array_repeat(CAST(NULL AS string), size(field_names) - size(cells))"
    return (
        records.filter("row_no > 0")
        .select("*", split_cells(col("record")).alias("cells"))
        .selectExpr(
            "*",
            f"slice(concat(cells, {padding}), 1, size(field_names)) AS field_values",
            "int(array_position(field_names, 'id')) - 1 AS id_index",
        )
        .selectExpr(
            "source_file",
            "row_no",
            "sent_micros",
            *extra_columns,
            f"if(id_index < 0, string({stamp}), {id_cell}) AS msg_key",
            "id_index < 0 AS clock_key",
            "field_names",
            "field_values",
            f"concat({open_fields}, ',', substring(to_json({provenance}), 2)) AS msg_value",
        )
    )
