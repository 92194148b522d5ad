"""Remove passages from training documents that overlap with benchmark items.

Benchmark words are indexed in a suffix automaton that is broadcast to every task. Documents are
scanned in one pass without a shuffle, and the longest match at each word determines whether a
benchmark window ends there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, flatten, length, lit, pmod, xxhash64

from tillstar.llm.arrays import owners
from tillstar.llm.batches import (
    Batches,
    ColumnValues,
    chunks,
    map_batches,
    get_utf8_texts,
)
from tillstar.llm.corpus import KEY, KEY_SCHEMA, Corpus
from tillstar.llm.spans import SPANS_TYPE, Spans
from tillstar.llm.staging import staged
from tillstar.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from tillstar.llm.words import NOT_ALPHANUMERIC, Words
from tillstar.operators.frames import union_all

_HITS_SCHEMA = f"spans {SPANS_TYPE}, item_ids array<string>, longest_match bigint"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove benchmark item (`item_id`, `text`) matches that meet a length or coverage threshold.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    A match qualifies if it spans at least `window` words or the `coverage` fraction of the item's
    words, whichever is smaller. Items without words never match, and null item ids are not reported.

    Returns the documents with the cleaned `text`, `n_words`, `n_hit`, the removed word `spans`, the
    qualifying `longest_match` and the matched `item_ids`, sorted lexicographically. See the package
    documentation for how null texts, duplicate rows and other columns are handled.

    Each automaton indexes at most roughly `shard_bytes` of item text. Larger benchmarks are matched
    in multiple passes with the same result. Building an automaton takes about 150 bytes of memory
    per byte of text.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be positive, and coverage above 0 and at most 1")
    corpus, sc = Corpus.of(documents), documents.sparkSession.sparkContext
    *earlier_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)

    def broadcast_matcher(shard: DataFrame) -> Broadcast:
        items = shard.collect()
        ids = [item.item_id for item in items]
        texts = [bytes(item.text) for item in items]
        return sc.broadcast(_BenchmarkMatcher.of(ids, texts, window, coverage))

    if earlier_shards:
        hits = union_all(
            staged(_find_shard_matches(corpus, broadcast_matcher(shard)))
            for shard in earlier_shards
        )
        corpus = corpus.joined(
            hits.groupBy(KEY).agg(
                flatten(collect_set("spans")).alias("spans"),
                flatten(collect_set("item_ids")).alias("item_ids"),
                F.max("longest_match").alias("longest_match"),
            )
        )
    last_matcher = broadcast_matcher(last_shard)
    return corpus.annotated(
        lambda chunk: _decontaminate_chunk(chunk, last_matcher.value),
        f"text string, n_words bigint, n_hit bigint, {_HITS_SCHEMA}",
    )


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """A suffix automaton over benchmark items, with an index of their word windows.

    Attributes:
        windows: Sorted window keys, encoded as `width << 32 | state`, with one entry per item that
            contains the window.
        holders: The item id for each entry in `windows`.
    """

    vocabulary: pa.Array
    automaton: SuffixAutomaton
    widths: list[int]
    windows: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls,
        ids: Sequence[str | None],
        texts: Sequence[bytes],
        window: int,
        coverage: float,
    ):
        words = _words(texts)
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        automaton = SuffixAutomaton.of(sequences)
        states, match_lengths = automaton.stream(words.codes, words.bounds)
        item_indices = owners(words.bounds)
        widths = np.clip(np.ceil(words.counts * coverage - 1e-9), 1, window).astype(
            int
        )[item_indices]
        end_mask = match_lengths >= widths
        windows = widths[end_mask] << 32 | automaton.suffix_states(
            states[end_mask], widths[end_mask]
        )
        windows, item_indices = np.unique([windows, item_indices[end_mask]], axis=1)
        item_ids = np.array(ids, object)[item_indices]
        return cls(
            words.distinct, automaton, np.unique(widths).tolist(), windows, item_ids
        )

    def match(
        self, words: Words
    ) -> tuple[list[Spans], list[set[str | None]], np.ndarray]:
        """Return matched window spans, plus each text's item ids and longest qualifying match."""
        tokens = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        states, match_lengths = self.automaton.stream(tokens[words.codes], words.bounds)
        matched_spans = [Spans(*np.zeros((3, 0), int))]
        item_ids = [set() for _ in words.counts]
        longest_match = np.zeros(len(item_ids), np.int64)
        for width in self.widths:
            ends = np.flatnonzero(match_lengths >= width)
            window_keys = width << 32 | self.automaton.suffix_states(
                states[ends], width
            )
            ranges = np.searchsorted(self.windows, [window_keys, window_keys + 1])
            ends = ends[ranges[0] < ranges[1]]
            ranges = ranges[:, ranges[0] < ranges[1]]
            text_indices = np.searchsorted(words.bounds, ends, side="right") - 1
            for text_index, start, stop in set(
                zip(text_indices.tolist(), *ranges.tolist())
            ):
                item_ids[text_index].update(self.holders[start:stop])
            np.maximum.at(longest_match, text_indices, match_lengths[ends])
            span_ends = ends - words.bounds[text_indices] + 1
            matched_spans.append(Spans(text_indices, span_ends - width, span_ends))
        return matched_spans, item_ids, longest_match


def _words(texts: Sequence[bytes]) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
    items = items.filter("text IS NOT NULL").distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / shard_bytes
    )
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return [items.filter(shard_id == index) for index in range(num_shards)]


def _union_spans(parts: Sequence[Spans]) -> Spans:
    return Spans(*map(np.concatenate, zip(*parts))).merged()


def _sort_item_ids(item_ids: Sequence[set[str | None]]) -> list[list[str]]:
    return [sorted(ids - {None}) for ids in item_ids]


def _find_shard_matches(corpus: Corpus, matcher: Broadcast) -> DataFrame:
    """Return the matches against one benchmark shard, omitting documents that have none."""

    def match_batches(batches: Batches) -> Iterator[ColumnValues]:
        for chunk in chunks(batches):
            matched_spans, item_ids, longest_match = matcher.value.match(
                _words(get_utf8_texts(chunk))
            )
            yield {
                **{name: chunk[name] for name in KEY},
                "spans": _union_spans(matched_spans).column(len(chunk)),
                "item_ids": _sort_item_ids(item_ids),
                "longest_match": longest_match,
            }

    return map_batches(
        corpus.texts, match_batches, f"{KEY_SCHEMA}, {_HITS_SCHEMA}"
    ).filter("longest_match > 0")


def _decontaminate_chunk(
    chunk: pa.RecordBatch, matcher: _BenchmarkMatcher
) -> ColumnValues:
    words = _words(get_utf8_texts(chunk))
    matched_spans, item_ids, longest_match = matcher.match(words)
    if "spans" in chunk.column_names:
        matched_spans.append(Spans.from_column(chunk["spans"]))
        item_ids = [
            ids.union(prior_ids or ())
            for ids, prior_ids in zip(item_ids, chunk["item_ids"].to_pylist())
        ]
        longest_match = np.maximum(
            longest_match, chunk["longest_match"].fill_null(0).to_numpy()
        )
    spans = _union_spans(matched_spans)
    return {
        "text": words.removed(spans, chunk["text"]),
        "n_words": words.counts,
        "n_hit": spans.total_lengths(len(chunk)),
        "spans": spans.column(len(chunk)),
        "item_ids": _sort_item_ids(item_ids),
        "longest_match": longest_match,
    }
