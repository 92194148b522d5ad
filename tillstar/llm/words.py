"""Vectorised word splitting for a chunk of texts, with no per-word Python loop."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import offsets, mask_to_spans
from tillstar.llm.batches import to_binary_column
from tillstar.llm.spans import Spans, split_around_spans

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))
"""All ASCII characters except letters and digits."""


@dataclass
class Words:
    """The words of several texts, which are concatenated in `joined` with a newline after each.

    Attributes:
        text_starts: The start offset of each text in `joined`.
        starts, ends: The start and end offsets of each word in `joined`.
        bounds: The index of each text's first word, followed by the total word count.
    """

    joined: bytes
    separators: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        """Split texts on `separators`, which must include newline. `lower` affects only ASCII."""
        joined = b"\n".join([*texts, b""])
        is_word_byte = bytes(byte not in separators for byte in range(256))
        starts, ends = mask_to_spans(
            np.frombuffer(joined.translate(is_word_byte), bool)
        )
        text_starts = offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        joined = joined.lower() if lower else joined
        return cls(joined, separators, text_starts, starts, ends, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def distinct(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in `distinct`."""
        return self._encoded.indices.to_numpy()

    def mapped(self, func: Callable[[bytes], object], dtype: np.dtype) -> np.ndarray:
        """Return the result of `func` for each word, calling it once per distinct word."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(func, distinct), dtype, len(distinct)).take(self.codes)

    def removed(self, spans: Spans, column: pa.Array) -> list[bytes | None]:
        """Return the texts in `column` with the given word spans removed and the rest unchanged."""
        texts = column.cast(pa.large_binary()).to_pylist()
        first_word_idx = self.bounds[spans.owners]
        text_offsets = self.text_starts[spans.owners]
        starts = self.starts[first_word_idx + spans.starts]
        ends = self.ends[first_word_idx + spans.ends - 1]
        for text_idx, *byte_offsets in Spans(
            spans.owners, starts - text_offsets, ends - text_offsets
        ).by_owner():
            texts[text_idx] = b"".join(
                split_around_spans(texts[text_idx], *byte_offsets)
            )
        return texts

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = np.frombuffer(
            self.joined.translate(None, self.separators), np.uint8
        )
        return to_binary_column(
            word_bytes, offsets(self.ends - self.starts)
        ).dictionary_encode()
