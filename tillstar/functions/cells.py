"""SQL expressions that leniently cast text cells without raising on invalid input.

Each function takes a SQL expression for a text cell and returns one for its typed value, ready
for `selectExpr`. Padding (characters up to U+0020) around a number or a date is ignored.
"""

from __future__ import annotations

_PADDING = r"[\x00-\x20]*+"
_DIGITS = r"[+-]?[0-9]++"
_MANTISSA = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_FINITE = rf"{_MANTISSA}(?:[eE][+-]?[0-9]++)?[dDfF]?"
_MONTH_DAY_YEAR = r"(?:0?[1-9]|1[0-2])/(?:0?[1-9]|[12][0-9]|3[01])/(?!0000)[0-9]{4}"
_BITS = {"int": 32, "bigint": 64}


def _matches_pattern(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A{_PADDING}{pattern}{_PADDING}\z'"


def is_blank(cell: str) -> str:
    """Check whether the cell is null, empty or only padding."""
    return f"coalesce({_matches_pattern(cell, '')}, true)"


def trim_padding(cell: str) -> str:
    """Strip leading and trailing padding from the cell."""
    return rf"regexp_extract({cell}, r'(?s)[^\x00-\x20](.*[^\x00-\x20])?', 0)"


def as_text(cell: str) -> str:
    """Return the cell's text, replacing null with an empty string."""
    return f"coalesce({cell}, '')"


def as_integer(cell: str, sql_type: str = "int") -> str:
    """Cast the cell to a non-null `int` or `bigint`.

    Integer literals return their value, or 0 on overflow. Other numbers are truncated toward zero
    and clamped to the type's range. Everything else, including NaN, returns 0.
    """
    max_value = 2 ** (_BITS[sql_type] - 1) - 1
    # A double guarantees only 15 digits of precision, so truncate via double only as a fallback.
    integer_part = f"regexp_replace({cell}, '(?s)([0-9]*+)[.dDfF].*', '0$1')"
    decimal_expr = f"try_cast(translate({cell}, 'dDfF', '') AS decimal(38, 19))"
    double_expr = f"try_cast({cell} AS double)"
    truncated = f"""CASE
        WHEN {cell} NOT RLIKE '[eEI]' THEN try_cast({integer_part} AS {sql_type})
        WHEN abs({double_expr}) BETWEEN 0.5 AND 1e19 THEN try_cast({decimal_expr} AS {sql_type})
        ELSE try_cast({double_expr} AS {sql_type}) END"""
    return f"""CASE
        WHEN {_matches_pattern(cell, _DIGITS)} THEN coalesce(try_cast({cell} AS {sql_type}), 0)
        WHEN {_matches_pattern(cell, f"[+-]?(?:{_FINITE}|Infinity)")}
            THEN coalesce({truncated}, if({double_expr} > 0, {max_value}, -{max_value} - 1))
        ELSE 0 END"""


def as_amount(cell: str) -> str:
    """Cast the cell to an unrounded double (possibly NaN or infinite), or 0 if non-numeric."""
    is_number = _matches_pattern(cell, f"[+-]?(?:{_FINITE}|Infinity|NaN)")
    return f"if({is_number}, try_cast({cell} AS double), 0D)"


def as_decimal(cell: str, sql_type: str) -> str:
    """Cast to a decimal, rounding the value as written half away from zero; null on overflow."""
    return f"try_cast({as_amount(cell)} AS {sql_type})"


def as_date(cell: str) -> str:
    """Parse a month/day/year date, clamping the day to the month's end; null if malformed."""
    month, year = (
        f"try_cast(substring_index({cell}, '/', {index}) AS int)" for index in (1, -1)
    )
    day = f"try_cast(substring_index(substring_index({cell}, '/', 2), '/', -1) AS int)"
    # Start from January, which has 31 days; add_months clamps to the end of a shorter month.
    date = f"add_months(make_date({year}, 1, {day}), {month} - 1)"
    return f"if({_matches_pattern(cell, _MONTH_DAY_YEAR)}, {date}, NULL)"


def as_type(cell: str, sql_type: str) -> str:
    """Cast the cell to `sql_type` using the matching function above."""
    if sql_type in _BITS:
        return as_integer(cell, sql_type)
    if sql_type.startswith("decimal"):
        return as_decimal(cell, sql_type)
    return {"string": as_text, "double": as_amount, "date": as_date}[sql_type](cell)


def as_cell(value: str, sql_type: str) -> str:
    """Format `value` as text that round-trips through `as_type`; null becomes an empty string."""
    if sql_type == "date":
        year = f"lpad(CAST(year({value}) AS string), 4, '0')"
        return as_text(f"concat(month({value}), '/', day({value}), '/', {year})")
    return as_text(f"CAST({value} AS string)")
