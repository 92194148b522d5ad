"""Tokenize documents into sequences of token ids with the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillstar.llm.arrays import offsets, owners, concat_ranges
from tillstar.llm.batches import (
    CHUNK_BYTES,
    Batches,
    ColumnValues,
    to_binary_column,
    flatten_binary_column,
    chunks,
    map_batches,
    get_utf8_texts,
)
from tillstar.llm.words import Words

ID_TYPE = np.dtype("<u4")
"""The dtype of the token ids packed into a binary `ids` column."""

_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256
# Inserted between words that are encoded in one call, so that the ids can be split by word again.
_WORD_SEPARATOR = "\x01"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split into pieces of at most `max_length`.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document's tokens,
    `length` and `ids` as little-endian 32-bit integers. A null or empty text yields only
    `eos_token_id`. Every row is encoded, including duplicates and rows with a null id; other
    columns are not read.

    The tokenizer file is read on the driver and broadcast to the executors. Set `by_word` for a
    tokenizer that drops whitespace and encodes each word independently: workers then cache the ids
    of each word, which is several times faster and gives the same result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _CachedWordEncoder(tokenizer_json).is_faithful():
        raise ValueError(f"{tokenizer_file} does not encode each word on its own")
    # A Python worker reuses a broadcast value across the job's tasks, so the word cache persists.
    encoder = (_CachedWordEncoder if by_word else _TextEncoder)(tokenizer_json)
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batches(batches: Batches) -> Iterator[ColumnValues]:
        for chunk in chunks(batches, 2 * CHUNK_BYTES):
            ids, text_offsets = broadcast_encoder.value.encode(get_utf8_texts(chunk))
            ids = np.insert(ids, text_offsets[1:], eos_token_id)
            doc_lengths = np.diff(text_offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            row_idx = owners(offsets(piece_counts))
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * max_length, max_length
            )
            yield {
                "doc_id": chunk["doc_id"].take(row_idx),
                "piece": piece_idx,
                "start": piece_idx * max_length,
                "length": piece_lengths,
                "ids": to_binary_column(ids, offsets(piece_lengths)),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(documents.select("doc_id", "text"), tokenize_batches, schema)


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        encoded = [self._ids(text) for text in texts]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), offsets(
            list(map(len, encoded))
        )

    def _ids(self, text: bytes) -> list[int]:
        decoded = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)[
            0
        ].ids


class _CachedWordEncoder:
    """Encodes like `_TextEncoder`, but keeps each word's token ids in a size-bounded cache."""

    def __init__(self, tokenizer_json: str):
        self._plain = _TextEncoder(tokenizer_json)
        self._words = self._ids = pa.array([], pa.binary())

    def is_faithful(self) -> bool:
        sample = [b" It's two  words,\nor\t3.5 "]
        return np.array_equal(self.encode(sample)[0], self._plain.encode(sample)[0])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half: the words seen first tend to be the most frequent.
            self._words, self._ids = (
                a[: len(a) // 2] for a in (self._words, self._ids)
            )
        words = Words.of(texts)
        # Arrow rehashes the second argument on every call, so pass the smaller set there.
        positions = pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        hits = np.flatnonzero(positions >= 0)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.distinct.take(misses))
        encoded = self._ids.take(cache_indices).take(words.codes)
        word_offsets = offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        return flatten_binary_column(encoded, ID_TYPE), word_offsets[words.bounds]

    def _learn(self, new_words: pa.Array) -> None:
        words = new_words.to_numpy(zero_copy_only=False).tolist()
        separator = f" {_WORD_SEPARATOR} ".encode()
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._plain.encode(
            [
                separator.join([*words[i : i + batch_starts.step], b""])
                for i in batch_starts
            ]
        )
        sep_ids, _ = self._plain.encode([_WORD_SEPARATOR.encode()])
        sep_positions = np.flatnonzero(np.isin(ids, sep_ids))
        if len(sep_ids) == 1 and len(sep_positions) == len(words):
            ids = np.delete(ids, sep_positions)
            word_offsets = np.append(0, sep_positions - np.arange(len(words)))
        else:
            ids, word_offsets = self._plain.encode(words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, to_binary_column(ids, word_offsets)])
        pa.default_memory_pool().release_unused()
