"""A hash join on document spans, for jobs that produce about one span per word.

One Spark row per span would shuffle several times the size of the corpus. Instead, the records
from each chunk of documents are packed into a single binary value per hash bucket. The number of
buckets scales with the corpus, so that each bucket fits in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit

from tillstar.llm.arrays import owners, run_bounds, mix64
from tillstar.llm.batches import (
    Batches,
    ColumnValues,
    to_binary_column,
    flatten_binary_column,
    chunks,
    map_batches,
    map_groups,
    get_utf8_texts,
)
from tillstar.llm.corpus import KEY, KEY_SCHEMA
from tillstar.llm.spans import SPANS_TYPE, Spans
from tillstar.llm.staging import stage_with_metrics

BUCKET_RECORDS = 2_000_000
LOCATION_FIELDS = [
    ("start", "<i4"),
    ("size", "<u2"),
    ("rank", "<i8"),
    ("variant", "<i4"),
]
"""The record fields that identify a span and its document."""

_PACKED_SCHEMA = "bucket int, records binary"
_PROBE, _INDEXED, _HIT = range(3)
_HASHED_SPAN_DTYPE = np.dtype([("hash", "<u4"), *LOCATION_FIELDS, ("role", "u1")])


class HashedSpans(NamedTuple):
    """Content hashes for a chunk, each with its span and a flag for whether it is indexed."""

    hashes: np.ndarray
    spans: Spans
    indexed: np.ndarray


def find_matching_spans(
    texts: DataFrame,
    hash_spans: Callable[[list[bytes]], HashedSpans],
    expected_marks: float,
) -> tuple[DataFrame, int]:
    """Probe the indexed spans of all documents with every hashed span, keeping both sides of a hit.

    Returns the merged spans of each document that has hits, as `suspects`, and their total length.
    There are no false negatives but a few false positives, so callers must compare the content.
    A hash that repeats within a chunk is marked as a hit locally and sent to its bucket only once,
    which prevents skew when many documents share a passage.
    """
    buckets = bucket_count(expected_marks)

    def emit_records(chunk: pa.RecordBatch) -> Iterator[ColumnValues]:
        hashes, spans, indexed = hash_spans(get_utf8_texts(chunk))
        records = build_span_records(chunk, spans, _HASHED_SPAN_DTYPE)
        records["hash"], records["role"] = hashes.astype(np.uint32), indexed
        unique_indices, duplicates = _deduplicate_hashes(records, hashes)
        yield partition_records(
            records.take(unique_indices), hashes[unique_indices], buckets
        )
        yield partition_records(duplicates, _document_hashes(duplicates), buckets)

    hits = shuffle_and_select_spans(texts, emit_records, _probe_bucket, buckets).toDF(
        *KEY, "suspects"
    )
    length = aggregate(
        "suspects", lit(0), lambda total, span: total + span.end - span.start
    )
    candidates, metrics = stage_with_metrics(hits, length=F.sum(length))
    return candidates, metrics["length"] or 0


def shuffle_and_select_spans(
    texts: DataFrame,
    emit_records: Callable[[pa.RecordBatch], Iterator[ColumnValues]],
    select_records: Callable[[Batches], Iterator[np.ndarray]],
    buckets: int,
) -> DataFrame:
    """Apply `emit_records` to each chunk, then `select_records` per bucket via `select_spans`."""

    def emit_partition(batches: Batches) -> Iterator[ColumnValues]:
        for chunk in chunks(batches):
            yield from emit_records(chunk)

    # A chunk's output depends on its documents, so sort to give a retried task the same chunks.
    sorted_df = texts.sortWithinPartitions(KEY)
    return select_spans(
        map_batches(sorted_df, emit_partition, _PACKED_SCHEMA), select_records, buckets
    )


def select_spans(
    rows: DataFrame,
    select_records: Callable[[Batches], Iterator[np.ndarray]],
    buckets: int,
) -> DataFrame:
    """Apply `select_records` to each `bucket` of rows and return the merged `spans` per document.

    The selected locations are also packed for the shuffle, hashed by document into `buckets`.
    """

    def emit_locations(batches: Batches) -> Iterator[ColumnValues]:
        for records in select_records(batches):
            locations = records[[name for name, _ in LOCATION_FIELDS]].astype(
                LOCATION_FIELDS
            )
            yield partition_records(locations, _document_hashes(locations), buckets)

    packed_df = map_groups(_group_by_bucket(rows), emit_locations, _PACKED_SCHEMA)
    return map_groups(
        _group_by_bucket(packed_df),
        _merge_by_document,
        f"{KEY_SCHEMA}, spans {SPANS_TYPE}",
    )


def bucket_count(records: float) -> int:
    return max(math.ceil(records / BUCKET_RECORDS), 1)


def build_span_records(
    chunk: pa.RecordBatch, spans: Spans, dtype: np.dtype
) -> np.ndarray:
    """Build one record per span of the chunk's documents, with `LOCATION_FIELDS` populated."""
    records = np.zeros(len(spans.starts), dtype)
    records["start"], records["size"] = spans.starts, spans.ends - spans.starts
    for name in KEY:
        records[name] = chunk[name].to_numpy()[spans.owners]
    return records


def partition_records(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> ColumnValues:
    """Pack records into one row per bucket, partitioning on the high half of their 64-bit hash."""
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
        "records": to_binary_column(records.take(order), bounds),
    }


def iter_record_chunks(
    batches: Batches, dtype: np.dtype, size: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's records in arrays, buffering batches until they exceed `size` records."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        if sum(map(len, buffer)) > size * dtype.itemsize:
            yield np.concatenate(buffer).view(dtype)
            buffer = []
        buffer.append(flatten_binary_column(batch["records"], np.uint8))
    buffer = [np.concatenate(buffer)]
    yield buffer.pop().view(dtype)


def _group_by_bucket(rows: DataFrame) -> GroupedData:
    """Group by bucket. Buckets have equal sizes and ids from 0, so round-robin balances tasks."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _deduplicate_hashes(
    records: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record index per hash, preferring indexed spans, and all duplicates as hits."""
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    is_selected, is_duplicate = np.zeros((2, len(records)), bool)
    if len(records):
        priority = records["role"][order].astype(np.int64) << 32 | order
        is_selected[np.maximum.reduceat(priority, bounds[:-1]) & 0xFFFFFFFF] = True
        is_duplicate[order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]] = True
    duplicates = records.compress(is_duplicate)
    duplicates["hash"], duplicates["role"] = 0, _HIT
    return np.flatnonzero(is_selected), duplicates


def _probe_bucket(batches: Batches) -> Iterator[np.ndarray]:
    record_chunks = iter_record_chunks(
        batches, _HASHED_SPAN_DTYPE, 3 * BUCKET_RECORDS // 2
    )
    records = next(record_chunks)
    for new_records in record_chunks:
        yield records.compress(records["role"] == _HIT)
        records = records.compress(records["role"] != _HIT)
        unique_indices, duplicates = _deduplicate_hashes(records, records["hash"])
        yield duplicates
        records = np.concatenate([records.take(unique_indices), new_records])
    is_hit = records["role"] == _HIT
    # Sorting hashes packed with their indices is several times faster than an argsort.
    row_numbers = np.arange(len(records), dtype=np.uint64)
    entries = np.sort(records["hash"].astype(np.uint64) << 32 | row_numbers)
    indices, hashes = entries.view("<u4").reshape(-1, 2).T
    equals_previous = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_duplicate = equals_previous[1:] | equals_previous[:-1]
    indices = indices[is_duplicate]
    group_ids = owners(run_bounds(hashes[is_duplicate]))
    is_hit[
        indices[np.isin(group_ids, group_ids[records["role"][indices] == _INDEXED])]
    ] = True
    yield records.compress(is_hit)


def _document_hashes(records: np.ndarray) -> np.ndarray:
    return mix64((records["rank"] ^ records["variant"]).view(np.uint64))


def _merge_by_document(batches: Batches) -> Iterator[ColumnValues]:
    merged = np.zeros((4, 0), np.int32)
    for records in iter_record_chunks(
        batches, np.dtype(LOCATION_FIELDS), BUCKET_RECORDS // 2
    ):
        incoming = (
            records["rank"],
            records["variant"],
            records["start"],
            records["start"] + records["size"],
        )
        ranks, variants, starts, ends = map(np.concatenate, zip(merged, incoming))
        order = np.lexsort([variants, ranks])
        bounds = run_bounds(ranks[order], variants[order])
        spans = Spans(owners(bounds), starts[order], ends[order]).merged()
        ranks = ranks[order[bounds[:-1]]]
        variants = variants[order[bounds[:-1]]]
        merged = ranks[spans.owners], variants[spans.owners], spans.starts, spans.ends
    yield {"rank": ranks, "variant": variants, "spans": spans.column(len(ranks))}
