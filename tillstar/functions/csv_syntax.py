"""Column expressions for parsing CSV records and cells.

Spark's CSV reader needs one schema for all files and cannot distinguish an empty cell from a
missing one. Exports have varying headers and that distinction matters, so they are read as text
and parsed here. The patterns use possessive quantifiers to keep matching linear in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# A quote opens a quoted section only at the start of a cell; elsewhere it is a literal character.
_QUOTED_PATTERN = r'"(?<![^,\n]")[^"]*+"?(?:"[^"]*+"?)*+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\n]++|{_QUOTED_PATTERN}|")++'


def split_records(text: Column) -> Column:
    """Split CSV text into records, converting CRLF to LF and skipping unquoted empty lines."""
    return regexp_extract_all(
        replace(text, lit("\r\n"), lit("\n")), lit(_RECORD_PATTERN), 0
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells, stripping enclosing quotes and unescaping doubled quotes."""
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)
    has_quotes = record.contains('"')
    return when(has_quotes, transform(cells, _unquote)).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def count_cells(record: Column) -> Column:
    """Count the cells in a record without splitting it."""
    quoted = array_join(regexp_extract_all(record, lit(_QUOTED_PATTERN), 0), "")
    return _count_occurrences(record, ",") - _count_occurrences(quoted, ",") + 1


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether the newline after `line` falls inside a quoted cell."""
    text = concat(lit('"' if starts_in_quotes else ""), line, lit("\n"))
    return when(line.contains('"'), text.rlike(rf"\A{_RECORD_PATTERN}\z")).otherwise(
        starts_in_quotes
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))
