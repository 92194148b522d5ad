"""Remove long passages that also appear in an earlier document, using fixed-block anchors.

Each document is indexed in non-overlapping blocks of half a window, so any duplicated window
contains a full block of its source. Probing the index at every word position finds these anchors.
Each anchor is then extended in both directions, one word at a time, by fingerprinting the windows
that contain it. Windows shared with an earlier document are merged into maximal duplicate spans.
All occurrences of an anchor are extended together, which avoids generating document pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillstar.llm.arrays import run_bounds, window_hashes
from tillstar.llm.batches import Batches, ColumnValues, get_utf8_texts
from tillstar.llm.corpus import KEY, Corpus
from tillstar.llm.probing import (
    BUCKET_RECORDS,
    LOCATION_FIELDS,
    HashedSpans,
    bucket_count,
    partition_records,
    shuffle_and_select_spans,
    find_matching_spans,
    iter_record_chunks,
    build_span_records,
)
from tillstar.llm.spans import SPANS_TYPE, Spans
from tillstar.llm.staging import staged
from tillstar.llm.words import Words

_WINDOW_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), *LOCATION_FIELDS])
_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation, by 128-bit fingerprints.
    Windows are matched against the original input, and repeats within a single document are kept.
    Texts with fewer than `window` words are never changed.

    Returns the documents with the cleaned `text`, `n_words`, `n_removed` and the removed word
    `spans`. See the package docstring for how nulls, duplicate rows and other columns are handled.
    """
    if not 1 <= window < 2**16:
        raise ValueError("window must be between 1 and 65,535 words")
    corpus = Corpus.of(documents)
    candidates, num_windows = find_matching_spans(
        corpus.texts,
        partial(_build_anchor_probes, window=window),
        expected_marks=corpus.text_bytes() / _TYPICAL_WORD_BYTES,
    )
    # Window records are larger than probe records, and more of them are shuffled back.
    buckets = bucket_count(3 * num_windows)
    emit_windows = partial(_extract_anchor_windows, window=window, buckets=buckets)
    originals = shuffle_and_select_spans(
        corpus.texts.join(candidates, KEY),
        emit_windows,
        _find_earliest_in_bucket,
        buckets,
    )
    matches = candidates.join(originals.toDF(*KEY, "originals"), KEY, "left")
    return corpus.joined(staged(matches)).annotated(
        partial(_remove_duplicate_spans, window=window),
        f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}",
    )


def _build_anchor_probes(texts: list[bytes], window: int) -> HashedSpans:
    """Build a probe at every word position, and flag the block-aligned probes as indexed.

    Each probe's span covers the start positions of the windows that contain it.
    """
    block_size = (window + 1) // 2
    words = Words.of(texts)
    hashes = window_hashes(
        words.mapped(xxhash.xxh3_64_intdigest, np.uint64), block_size
    )
    eligible_docs = np.flatnonzero(words.counts >= window)
    probe_spans = Spans(
        eligible_docs,
        np.zeros_like(eligible_docs),
        words.counts[eligible_docs] - block_size + 1,
    )
    doc_idx, start = probe_spans.positions()
    min_start = np.maximum(start + block_size - window, 0)
    max_start = (words.counts - window)[doc_idx]
    spans = Spans(doc_idx, min_start, np.minimum(start, max_start) + 1)
    return HashedSpans(
        hashes[words.bounds[doc_idx] + start], spans, indexed=start % block_size == 0
    )


def _extract_anchor_windows(
    chunk: pa.RecordBatch, window: int, buckets: int
) -> Iterator[ColumnValues]:
    words = Words.of(get_utf8_texts(chunk))
    doc_idx, start = Spans.from_column(chunk["suspects"]).positions()
    windows = build_span_records(chunk, Spans(doc_idx, start, start + 1), _WINDOW_DTYPE)
    digests = words.mapped(xxhash.xxh3_128_digest, np.dtype("V16")).view(np.uint64)
    for name, digest_half in [("high", digests[::2]), ("low", digests[1::2])]:
        windows[name] = window_hashes(digest_half, window)[
            words.bounds[doc_idx] + start
        ]
    windows = _find_earliest_windows(windows)
    yield partition_records(windows, windows["low"], buckets)


def _find_earliest_windows(windows: np.ndarray) -> np.ndarray:
    """For each fingerprint, return the windows from the document with the smallest id."""
    if not len(windows):
        return windows
    order = np.argsort(windows["high"])
    bounds = run_bounds(windows["high"][order])
    if len(bounds) != len(run_bounds(windows["high"][order], windows["low"][order])):
        order = np.lexsort([windows["low"], windows["high"]])
        bounds = run_bounds(windows["high"][order], windows["low"][order])
    ranks = windows["rank"][order]
    min_ranks = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
    return windows.take(np.sort(order[ranks == min_ranks]))


def _find_earliest_in_bucket(batches: Batches) -> Iterator[np.ndarray]:
    earliest = np.zeros(0, _WINDOW_DTYPE)
    for windows in iter_record_chunks(batches, _WINDOW_DTYPE, BUCKET_RECORDS // 2):
        earliest = _find_earliest_windows(
            np.concatenate([earliest, windows]) if len(earliest) else windows
        )
    yield earliest


def _remove_duplicate_spans(chunk: pa.RecordBatch, window: int) -> ColumnValues:
    words = Words.of(get_utf8_texts(chunk))
    duplicates = Spans.from_column(chunk["suspects"]).minus(
        Spans.from_column(chunk["originals"])
    )
    spans = duplicates.lengthened(window - 1).merged()
    return {
        "text": words.removed(spans, chunk["text"]),
        "n_words": words.counts,
        "n_removed": spans.total_lengths(len(chunk)),
        "spans": spans.column(len(chunk)),
    }
