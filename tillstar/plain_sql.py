"""Reference SQL queries for each job's output, in DuckDB's dialect.

The queries are stored in a `sql` directory next to each job and read the input tables by name.
Written for clarity rather than scale, they document the results and verify them independently.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load query `name` from a subpackage, recursively expanding `{{package/name}}` includes."""
    template = (
        files("tillstar")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE.sub(lambda include: load_sql(*include.groups()), template)
