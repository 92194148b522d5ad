"""Helpers for applying NumPy transforms to Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.arrays import offsets, run_bounds

Batches = Iterator[pa.RecordBatch]
ColumnValues = Mapping[str, Any]
"""Maps each column name to its values: an Arrow array, a NumPy array or a list."""
BatchTransform = Callable[[Batches], Iterator[ColumnValues]]

CHUNK_BYTES = 2 * 2**20
"""Approximate bytes of text per chunk. A single longer text is processed without splitting."""


def map_batches(
    rows: DataFrame, transform: BatchTransform, schema: str | StructType
) -> DataFrame:
    """Apply `transform` to the batches of each partition."""
    return rows.mapInArrow(_with_output_schema(transform, schema), schema)


def map_groups(
    groups: GroupedData, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply `transform` to each group, streaming its batches one at a time."""
    typed_transform = _with_output_schema(transform, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return typed_transform(batches)

    return groups.applyInArrow(run, schema)


def chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Split batches into chunks with about `chunk_bytes` bytes in `column`."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_bounds(offsets(lengths)[:-1] // chunk_bytes)):
            yield batch.slice(start, end - start)


def get_utf8_texts(chunk: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """Return the values of `column` as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in chunk[column].cast(pa.large_binary()).to_pylist()]


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one element per segment of `values`."""
    byte_offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_binary_column(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Flatten a column built by `to_binary_column` into a single NumPy array."""
    _, bounds, data = (column := column.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(bounds, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _with_output_schema(
    transform: BatchTransform, schema: str | StructType
) -> Callable[[Batches], Batches]:
    fields = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run(batches: Batches) -> Batches:
        for columns in transform(batches):
            yield pa.record_batch(
                [_to_arrow_array(columns[f.name], f.type) for f in fields], fields.names
            )

    return run


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == arrow_type else values.cast(arrow_type)
    if arrow_type == pa.string():
        # Spark allows invalid UTF-8 in strings, which Arrow would reject during conversion.
        return pa.array(values, pa.binary()).view(arrow_type)
    return pa.array(values, arrow_type)
