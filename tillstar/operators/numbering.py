"""Generate surrogate keys without a sort or a shuffle."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from tillstar.scratch import materialize_with_metrics

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    next_number: int
    measures: dict[str, Any]


def index_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's index within its partition from its `monotonically_increasing_id`."""
    return monotonic_id.bitwiseAND(2**_ROW_BITS - 1)


def number_rows(
    rows: DataFrame, name: str, start: int, **measures: Column
) -> NumberedRows:
    """Assign unique ids beginning at `start`, and compute `measures` in the same pass.

    The rows are materialized to scratch storage, so ids are stable under recomputation. Each
    partition gets an id range sized for the largest partition. This leaves small gaps, but unlike
    raw monotonic ids it does not exhaust 64 bits over the lifetime of a stream.
    """
    partition_id = shiftright(name, _ROW_BITS)
    row_index = index_in_partition(col(name))
    materialized, metrics = materialize_with_metrics(
        rows.select("*", monotonically_increasing_id().alias(name)),
        _tasks=F.max(partition_id) + 1,
        _stretch=F.max(row_index) + 1,
        **measures,
    )
    num_partitions = metrics.pop("_tasks") or 0
    stride = metrics.pop("_stretch") or 0
    numbered = materialized.withColumn(name, partition_id * stride + row_index + start)
    return NumberedRows(numbered, start + num_partitions * stride, metrics)


def first_free_id(table: DataFrame, id_column: str) -> int:
    """Return the smallest positive integer greater than every id in the table."""
    return max(table.agg(F.max(id_column)).first()[0] or 0, 0) + 1
