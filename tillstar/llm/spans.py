"""Position ranges within the documents of a chunk, with conversion to and from a Spark column."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import merge_spans, concat_ranges, run_bounds
from tillstar.llm.batches import to_list_column

SPANS_TYPE = "array<struct<start: int, end: int>>"
"""The SQL type of a document's spans. Offsets are zero-based and the end is exclusive."""


class Spans(NamedTuple):
    """Half-open intervals: span i covers `[starts[i], ends[i])` in document `owners[i]`."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_column(cls, column: pa.Array) -> Spans:
        counts = column.value_lengths().fill_null(0).to_numpy()
        starts, ends = (field.to_numpy() for field in column.flatten().flatten())
        return cls(np.repeat(np.arange(len(column)), counts), starts, ends)

    def column(self, num_documents: int) -> pa.Array:
        """Return one list of spans per document. The spans must be sorted by `owners`."""
        fields = [self.starts.astype(np.int32), self.ends.astype(np.int32)]
        bounds = np.searchsorted(self.owners, np.arange(num_documents + 1))
        return to_list_column(
            pa.StructArray.from_arrays(fields, ["start", "end"]), bounds
        )

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, and return them in sorted order."""
        return _unpack_spans(*merge_spans(*self._on_one_line()))

    def minus(self, inner: Spans) -> Spans:
        """Subtract `inner`, which must be contained in these spans."""
        starts, ends = merge_spans(*self._on_one_line())
        inner_starts, inner_ends = merge_spans(*inner._on_one_line())
        starts = np.sort(np.concatenate([starts, inner_ends]))
        ends = np.sort(np.concatenate([ends, inner_starts]))
        return _unpack_spans(starts[starts < ends], ends[starts < ends])

    def lengthened(self, amount: int) -> Spans:
        return Spans(self.owners, self.starts, self.ends + amount)

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and offset of every position in the spans."""
        sizes = self.ends - self.starts
        return np.repeat(self.owners, sizes), concat_ranges(self.starts, sizes)

    def total_lengths(self, num_documents: int) -> np.ndarray:
        return np.bincount(self.owners, self.ends - self.starts, num_documents).astype(
            np.int64
        )

    def by_owner(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (document index, starts, ends) for each document that has spans."""
        bounds = run_bounds(self.owners)
        for lo, hi in zip(bounds, bounds[1:]):
            yield self.owners[lo], self.starts[lo:hi], self.ends[lo:hi]

    def _on_one_line(self) -> tuple[np.ndarray, np.ndarray]:
        base_offsets = self.owners.astype(np.int64) << 32
        return base_offsets + self.starts, base_offsets + self.ends


def split_around_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the parts of `text` outside the given byte spans, which must be in ascending order."""
    return [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]


def _unpack_spans(starts: np.ndarray, ends: np.ndarray) -> Spans:
    return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)
