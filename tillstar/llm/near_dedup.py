"""Find near-duplicate documents using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 3,
either one segment is identical and another differs by at most one bit, or all three differ by
exactly one bit. Segments that differ by at most one bit share a nearby Golay codeword. Similar
fingerprints therefore share a join key made of one segment and a codeword of another, or of three
codewords. These keys have 33 to 36 bits, so unrelated fingerprints collide about once in a hundred
million pairs, compared with once in 16,000 when matching on four plain blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import permutations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tillstar.llm.arrays import offsets, concat_ranges
from tillstar.llm.batches import (
    CHUNK_BYTES,
    Batches,
    ColumnValues,
    chunks,
    to_list_column,
    map_batches,
    get_utf8_texts,
)
from tillstar.llm.corpus import KEY, KEY_SCHEMA, Corpus
from tillstar.llm.golay import INDEX_BITS, nearby_codewords
from tillstar.llm.graph import find_component_roots
from tillstar.llm.staging import staged
from tillstar.llm.tiles import tiled_join
from tillstar.llm.words import Words
from tillstar.operators.frames import top_per_group
from tillstar.operators.lookup import lookup_join

# (bit offset, mask) for each segment.
_SEGMENTS = [(0, 2**22 - 1), (22, 2**21 - 1), (43, 2**21 - 1)]
# (exact-match segment, fuzzy-match segment) for each key type except the last, which is all fuzzy.
_SEGMENT_PAIRS = list(permutations(range(3), 2))
_KEY_TYPE_BITS = 3


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each input row.

    Text is split on ASCII whitespace and A to Z are lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash (seed 42) of more than half of the shingles. Text with fewer than
    `shingle_words` words forms a single shingle; null or empty text has fingerprint 0. Fingerprints
    are connected if their Hamming distance is at most `max_distance` (up to 3). Each connected
    component is identified by its first `doc_id`.
    """
    grouped = _group_near_duplicates(Corpus.of(documents), shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group from `near_duplicate_groups`."""
    corpus = Corpus.of(documents)
    grouped = _group_near_duplicates(corpus, shingle_words, max_distance)
    canonical_docs = corpus.rows.join(
        grouped.select("leader.*").select(KEY).distinct(), KEY
    )
    return Corpus(
        top_per_group(canonical_docs, KEY, KEY, 1), corpus.names
    ).with_results()


def compute_simhashes(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    words = Words.of([b" ".join(text.split()) for text in texts], lower=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = words.ends[first_words + np.repeat(widths, shingle_counts) - 1]
    slices = map(slice, words.starts[first_words].tolist(), ends.tolist())
    shingles = map(words.joined.__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(first_words)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    bounds = offsets(shingle_counts)[non_empty]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, bounds)
        fingerprints[non_empty[2 * votes > shingle_counts[non_empty]]] |= np.uint64(
            1 << bit
        )
    return fingerprints.view(np.int64)


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair (`one`, `other`) within Hamming distance `max_distance` exactly once.

    The input `fingerprint` values must be distinct.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("three Golay segments cover distances of at most 3 bits")
    codeword_schema = ", ".join(
        f"near{index} array<int>" for index in range(len(_SEGMENTS))
    )
    decoded = staged(
        map_batches(
            fingerprints, _decode_segments, f"fingerprint bigint, {codeword_schema}"
        )
    )
    diff_bits = col("one").bitwiseXOR(col("other"))
    join_condition = (
        (bit_count(diff_bits) <= max_distance)
        & (col("one") < col("other"))
        & (
            col("key").bitwiseAND(2**_KEY_TYPE_BITS - 1)
            == _first_guaranteed_key_type(diff_bits)
        )
    )
    return tiled_join(
        _build_join_keys(decoded, True),
        _build_join_keys(decoded, False),
        join_condition,
    ).drop("key")


def _group_near_duplicates(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `leader` (the first document in its group)."""
    fingerprinted = staged(
        map_batches(
            corpus.rows.select(*KEY, "doc_id", "text"),
            partial(_fingerprint_batches, shingle_words=shingle_words),
            f"{KEY_SCHEMA}, doc_id bigint, fingerprint bigint",
        )
    )
    # Deduplicate by fingerprint first, so the similarity join processes each one only once.
    first_doc = F.min(struct(*KEY, "doc_id")).alias("node")
    nodes = staged(fingerprinted.groupBy("fingerprint").agg(first_doc))
    edges = staged(find_similar_fingerprints(nodes.select("fingerprint"), max_distance))
    node_lookups = {
        "one": nodes.toDF("one", "node"),
        "other": nodes.toDF("other", "neighbour"),
    }
    roots = find_component_roots(
        lookup_join(edges, node_lookups).select("node", "neighbour")
    )
    leaders = nodes.join(roots, "node", "left")
    leaders = leaders.select("fingerprint", coalesce("lowest", "node").alias("leader"))
    return lookup_join(fingerprinted, {"fingerprint": leaders})


def _fingerprint_batches(
    batches: Batches, shingle_words: int
) -> Iterator[ColumnValues]:
    for chunk in chunks(batches, CHUNK_BYTES // 4):
        id_columns = {name: chunk[name] for name in (*KEY, "doc_id")}
        yield {
            **id_columns,
            "fingerprint": compute_simhashes(get_utf8_texts(chunk), shingle_words),
        }


def _decode_segments(batches: Batches) -> Iterator[ColumnValues]:
    for batch in batches:
        decoded = {"fingerprint": batch["fingerprint"]}
        for index, (shift, mask) in enumerate(_SEGMENTS):
            segments = batch["fingerprint"].to_numpy() >> shift & mask
            decoded[f"near{index}"] = to_list_column(*nearby_codewords(segments))
        yield decoded


def _extract_segment(bits: Column, index: int) -> Column:
    shift, mask = _SEGMENTS[index]
    return shiftright(bits, shift).bitwiseAND(mask)


def _build_join_keys(decoded: DataFrame, is_probe: bool) -> DataFrame:
    """Generate all join keys for one side of the self-join.

    For each fuzzy-match segment, one side uses all nearby codewords and the other only the nearest.
    """

    def get_codewords(index: int, include_all: bool) -> Column:
        return col(f"near{index}") if include_all else F.slice(f"near{index}", 1, 1)

    key_types = [
        [
            array(_extract_segment(col("fingerprint"), exact)),
            get_codewords(fuzzy, is_probe),
            lit([0]),
        ]
        for exact, fuzzy in _SEGMENT_PAIRS
    ]
    key_types.append(
        [
            get_codewords(0, not is_probe),
            get_codewords(1, is_probe),
            get_codewords(2, is_probe),
        ]
    )
    parts_by_type = array(*[array(*parts) for parts in key_types])
    keys = decoded.select(
        "fingerprint", posexplode(parts_by_type).alias("key", "parts")
    )
    for index in range(3):
        keys = keys.withColumn("part", explode(col("parts")[index]))
        shift = _KEY_TYPE_BITS + INDEX_BITS * (2 - index)
        keys = keys.withColumn("key", col("key") + shiftleft("part", shift))
    return keys.select("key", "fingerprint")


def _first_guaranteed_key_type(diff_bits: Column) -> Column:
    """Return the first key type guaranteed to match, so that each pair is emitted only once."""
    distances = [
        bit_count(_extract_segment(diff_bits, index)) for index in range(len(_SEGMENTS))
    ]
    guaranteed_types = [
        when((distances[exact] == 0) & (distances[fuzzy] <= 1), key_type)
        for key_type, (exact, fuzzy) in enumerate(_SEGMENT_PAIRS)
    ]
    return coalesce(*guaranteed_types, lit(len(_SEGMENT_PAIRS)))
