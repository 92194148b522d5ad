"""SQL string literals and text normalisation for matching manually entered names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim


def sql_string_array(names: Iterable[str]) -> str:
    """Build a SQL array literal from `names`, which must not contain quotes or backslashes."""
    return f"array({', '.join(map(repr, names))})"


def normalise_name(column: str) -> Column:
    """Lowercase, collapse runs of characters up to U+0020 into a single space, and trim."""
    return trim(regexp_replace(lower(column), r"[\x00-\x20]+", " "))


def normalise_join_key(column: str) -> Column:
    """Lowercase and trim a join key. Empty keys become null so that they never match."""
    return nullif(trim(lower(column)), lit(""))
