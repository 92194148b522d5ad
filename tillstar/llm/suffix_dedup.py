"""Remove long byte substrings that occur earlier in the corpus, using suffix arrays.

A whole corpus is too large to index on one machine, so its suffixes are sharded by content. Each
window of the minimum length has a seed (minimizer): its shorter substring with the smallest hash.
Identical windows have the same seed and go to the same shard, while adjacent windows usually share
a seed and are shuffled as one text segment. Each task builds the Burrows-Wheeler transform of a
shard, derives common prefixes up to the minimum length, and emits each window's first occurrence.

Two optimisations keep the shards small. Segments with a unique seed are never shuffled, and
segments are deduplicated before the shuffle, since only the first copy can be the earliest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, pmod, struct, xxhash64

from tillstar.llm.arrays import (
    offsets,
    owners,
    concat_ranges,
    run_bounds,
    window_hashes,
    window_minima,
)
from tillstar.llm.batches import (
    Batches,
    ColumnValues,
    flatten_binary_column,
    chunks,
    map_batches,
    get_utf8_texts,
)
from tillstar.llm.burrows_wheeler import assign_prefix_groups
from tillstar.llm.corpus import KEY, KEY_SCHEMA, Corpus
from tillstar.llm.probing import (
    LOCATION_FIELDS,
    HashedSpans,
    bucket_count,
    select_spans,
    find_matching_spans,
    build_span_records,
)
from tillstar.llm.spans import SPANS_TYPE, Spans, split_around_spans
from tillstar.llm.staging import staged, stage_and_count, stage_with_metrics
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import lookup_join

# Seed lengths as fractions of the window. Segments with a skewed seed are split again using the
# next ratio. At the last ratio, only identical windows share a seed, and those are deduplicated.
_SEED_LENGTH_RATIOS = (0.32, 0.8, 0.94, 1.0)
# Seeds are computed in slices of this many bytes, so that their hashes fit in the CPU cache.
_SLICE_SIZE = 2**15


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 100, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of `min_length` bytes that has an earlier occurrence in the corpus.

    Earlier means under a smaller `doc_id`, or at a smaller offset in the same text; occurrences may
    overlap, but never cross documents. Substrings are matched against the original input. Different
    texts with the same id are ordered by hash. Each suffix array covers about `shard_bytes`.

    Returns the documents with `n_bytes`, `n_removed`, the maximal removed `spans` of UTF-8 bytes,
    the remaining bytes as `kept`, and their decoded `text`, without partially removed characters.
    See the package docstring for how nulls, duplicate rows and other columns are handled.
    """
    if not 1 <= min_length < 2**16:
        raise ValueError("min_length must be between 1 and 65,535 bytes")
    corpus = Corpus.of(documents)
    seed_lengths = sorted(
        {math.ceil(ratio * min_length) for ratio in _SEED_LENGTH_RATIOS}
    )
    candidates, _ = find_matching_spans(
        corpus.texts,
        partial(_build_seed_marks, window=min_length, seed_length=seed_lengths[0]),
        expected_marks=4 * corpus.text_bytes() / (min_length - seed_lengths[0] + 2),
    )
    candidate_texts = corpus.texts.join(candidates, KEY).withColumn("start", lit(0))
    segments, total_bytes = _deduplicate_segments(
        candidate_texts, min_length, seed_lengths, shard_bytes
    )
    shard_id = pmod(xxhash64("seed"), lit(total_bytes // shard_bytes + 1)).cast("int")
    originals = select_spans(
        segments.withColumn("bucket", shard_id).drop("seed"),
        partial(_find_earliest_windows, window=min_length),
        bucket_count(4 * total_bytes / min_length),
    )
    matches = candidates.join(originals.toDF(*KEY, "originals"), KEY, "left")
    return corpus.joined(staged(matches)).annotated(
        partial(_remove_duplicate_spans, window=min_length),
        f"text string, kept binary, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}",
    )


def _build_seed_marks(texts: list[bytes], window: int, seed_length: int) -> HashedSpans:
    """Return each run of windows that share a seed position, with the hash of that seed."""
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    slice_results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(data) - window + 1, _SLICE_SIZE):
        hashes = _hash_byte_windows(
            data[offset : offset + _SLICE_SIZE + window - 1], seed_length
        )
        sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        minimizers = window_minima(sort_keys, window - seed_length + 1)
        run_starts = run_bounds(minimizers)[:-1]
        slice_results.append(
            (run_starts + offset, hashes[minimizers[run_starts] & 0xFFFFFFFF])
        )
    run_starts, seeds = map(np.concatenate, zip(*slice_results))

    # Runs can cross text boundaries. Keep only the parts whose windows lie within a single text.
    max_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([run_starts, bounds, max_ends]))
    is_nonempty = split_points[:-1] < split_points[1:]
    starts = split_points[:-1][is_nonempty]
    ends = split_points[1:][is_nonempty]
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = ends <= max_ends[text_idx]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    seeds = seeds[np.searchsorted(run_starts, starts, side="right") - 1]
    spans = Spans(text_idx, starts - bounds[text_idx], ends - bounds[text_idx])
    return HashedSpans(seeds, spans, indexed=np.ones(len(seeds), bool))


def _hash_byte_windows(data: bytes, width: int) -> np.ndarray:
    """Hash every window of `width` bytes, reading eight bytes at a time if `width` allows."""
    item_size = 8 if width >= 8 else 1
    values = np.ndarray(len(data) - item_size + 1, f"<u{item_size}", data, strides=1)
    return window_hashes(values.astype(np.uint64), width, item_size)


def _deduplicate_segments(
    candidate_texts: DataFrame, window: int, seed_lengths: list[int], shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the first occurrence of each segment, and the total segment size in bytes.

    Segments with a skewed `seed` are split again using the next seed length.
    """
    unskewed_dfs, total_bytes = [], 0
    for seed_length in seed_lengths:
        split_texts = partial(
            _split_into_segments, window=window, seed_length=seed_length
        )
        segments, metrics = stage_with_metrics(
            map_batches(
                candidate_texts,
                split_texts,
                f"seed bigint, text binary, {KEY_SCHEMA}, start int",
            )
            .groupBy("seed", "text")
            .agg(F.min(struct(*KEY, "start")).alias("first"))
            .select("seed", "text", "first.*"),
            size=F.sum(length("text")),
        )
        total_bytes += metrics["size"] or 0
        seed_sizes = segments.groupBy("seed").agg(F.sum(length("text")).alias("crowd"))
        skewed_seeds, num_skewed = stage_and_count(
            seed_sizes.filter(col("crowd") > 4 * shard_bytes)
        )
        if not num_skewed or seed_length == window:
            break
        segments = lookup_join(segments, {"seed": skewed_seeds})
        unskewed_dfs.append(segments.filter("crowd IS NULL").drop("crowd"))
        full_span = struct(
            lit(0).alias("start"), (length("text") - window + 1).alias("end")
        )
        candidate_texts = segments.filter("crowd IS NOT NULL").withColumn(
            "suspects", array(full_span)
        )
    return union_all([*unskewed_dfs, segments]), total_bytes


def _split_into_segments(
    batches: Batches, window: int, seed_length: int
) -> Iterator[ColumnValues]:
    """Split `suspects` spans into segments by seed. `start` is a text's offset in its document."""
    for chunk in chunks(batches):
        candidates = Spans.from_column(chunk["suspects"])
        candidate_texts = _slice_texts(
            get_utf8_texts(chunk), candidates.lengthened(window - 1)
        )
        seeds, runs, _ = _build_seed_marks(candidate_texts, window, seed_length)
        row_idx = candidates.owners[runs.owners]
        yield {
            "seed": seeds.view(np.int64),
            "text": _slice_texts(candidate_texts, runs.lengthened(window - 1)),
            **{name: chunk[name].take(row_idx) for name in KEY},
            "start": chunk["start"].to_numpy()[row_idx]
            + candidates.starts[runs.owners]
            + runs.starts,
        }


def _slice_texts(texts: list[bytes], spans: Spans) -> list[bytes]:
    return [
        texts[text_idx][start:end]
        for text_idx, start, end in zip(*(a.tolist() for a in spans))
    ]


def _find_earliest_windows(batches: Batches, window: int) -> Iterator[np.ndarray]:
    """Index a shard's segments in corpus order and yield the first occurrence of each window."""
    sort_keys = [(name, "ascending") for name in (*KEY, "start")]
    segments = pa.concat_batches(list(batches)).sort_by(sort_keys)
    sizes = pc.binary_length(segments["text"]).to_numpy()
    bounds = offsets(sizes)
    positions = concat_ranges(bounds[:-1], sizes - window + 1)
    groups = assign_prefix_groups(
        flatten_binary_column(segments["text"], np.uint8), window
    )[positions]
    earliest = np.full(groups.max() + 1, bounds[-1])
    np.minimum.at(earliest, groups, positions)
    is_first = earliest[groups] == positions

    segment_idx = owners(offsets(sizes - window + 1))[is_first]
    starts = (
        positions[is_first] + (segments["start"].to_numpy() - bounds[:-1])[segment_idx]
    )
    yield build_span_records(
        segments,
        Spans(segment_idx, starts, starts + 1).merged(),
        np.dtype(LOCATION_FIELDS),
    )


def _remove_duplicate_spans(chunk: pa.RecordBatch, window: int) -> ColumnValues:
    duplicates = Spans.from_column(chunk["suspects"]).minus(
        Spans.from_column(chunk["originals"])
    )
    spans = duplicates.lengthened(window - 1).merged()
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    retained_bytes = [text or b"" for text in texts]
    sizes = [len(text) for text in retained_bytes]
    for doc_idx, starts, ends in spans.by_owner():
        parts = split_around_spans(retained_bytes[doc_idx], starts, ends)
        retained_bytes[doc_idx] = b"".join(parts)
        texts[doc_idx] = "".join(
            part.decode(errors="ignore") for part in parts
        ).encode()
    return {
        "text": texts,
        "kept": retained_bytes,
        "n_bytes": sizes,
        "n_removed": spans.total_lengths(len(chunk)),
        "spans": spans.column(len(chunk)),
    }
