import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    index_by_id,
    make_documents_df,
    brute_force_components,
    mutate_text,
    make_edge_case_rows,
    random_text,
    records,
    simhash,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillstar.llm import tiles
from tillstar.llm.golay import nearby_codewords
from tillstar.llm.graph import find_component_roots
from tillstar.llm.near_dedup import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillstar.llm.pigeonhole import find_pairs_by_blocks


def fingerprint(text):
    words = (text or "").encode().lower().split()
    return simhash(
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )


def test_words_at_hamming_distance_one_include_each_others_nearest_codeword():
    for word in random.Random(0).sample(range(2**23), 200):
        words = np.array([word, *(word ^ 1 << bit for bit in range(23))])
        indices, offsets = nearby_codewords(words)
        codewords, *neighbour_codewords = np.split(indices, offsets[1:-1])
        assert len(codewords) in (1, 6) and codewords.max() < 4096
        assert all(
            codewords[0] in other and other[0] in codewords
            for other in neighbour_codewords
        )


@pytest.mark.parametrize(
    "search",
    [
        lambda df: find_similar_fingerprints(df, 3),
        lambda df: find_pairs_by_blocks(df, 10**9, 3),
    ],
    ids=["golay", "blocks"],
)
def test_finds_each_similar_pair_once_with_skewed_buckets(cluster, monkeypatch, search):
    monkeypatch.setattr(tiles, "TILE_ROWS", 16)
    rng = random.Random(1)
    centres = [0] * 150 + [rng.getrandbits(64) for _ in range(150)] * 5
    bit_flips = [rng.sample(range(64), rng.randrange(4)) for _ in centres]
    hashes = {
        centre ^ sum(1 << bit for bit in bits)
        for centre, bits in zip(centres, bit_flips)
    }
    signed_hashes = sorted(np.array(list(hashes), np.uint64).view(np.int64).tolist())
    expected = [
        (a, b)
        for a, b in combinations(signed_hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert (
        collect_sorted_rows(
            search(cluster.createDataFrame(pa.table({"fingerprint": signed_hashes})))
        )
        == expected
    )


def test_component_root_is_smallest_node_in_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    actual = collect_sorted_rows(find_component_roots(edges_df))
    assert actual == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 150), 200]
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [random_text(seed, 400) for seed in range(10)]
    for _ in range(100):
        texts.append(mutate_text(rng.choice(texts), rng, rng.randrange(4)))
    rng.shuffle(texts)
    texts += [texts[0].upper().replace(" ", "\t "), "É b", "é b"]
    rows = [*enumerate(texts), *make_edge_case_rows(500)]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    roots = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    actual = index_by_id(near_duplicate_groups(make_documents_df(spark, rows)))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == roots


def test_keeps_one_row_per_group_with_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "a b c"),
        (5, "A b c"),
        (5, "A b c"),
        (7, None),
        (8, ""),
        (None, "only this"),
    ]
    actual = records(
        drop_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    expected = [(5, "A b c"), (7, None), (None, "only this")]
    assert (
        sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == expected
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_table(spark):
    assert not records(near_duplicate_groups(make_documents_df(spark, [])))
