from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    index_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    random_text,
    records,
    with_conflicting_columns,
)
from tillstar.llm import probing
from tillstar.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from tillstar.llm.suffix_dedup import remove_repeated_bytes


def brute_force_suffix_dedup(rows, length):
    seen, removed_offsets = set(), {}
    for doc_id, text in sorted(rows):
        data, removed_offsets[doc_id] = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_offsets[doc_id].update(range(start, start + length))
            seen.add(data[start : start + length])
    return removed_offsets


def assert_equals_brute_force(result_df, rows, length):
    actual = index_by_id(result_df)
    expected = brute_force_suffix_dedup(rows, length)
    for doc_id, text in rows:
        row, removed_offsets, data = (
            actual[doc_id],
            expected[doc_id],
            (text or "").encode(),
        )
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(removed_offsets))
        assert len(row["spans"]) == sum(
            offset - 1 not in removed_offsets for offset in removed_offsets
        )
        assert row["kept"] == bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 7, 7, 8, 255]), min_size=1, max_size=70),
    st.integers(1, 30),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, limit):
    text = np.array(values, np.uint8)
    cyclic_text = bytes(values) * (limit + 1)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [cyclic_text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("length", [3, 20, 100])
def test_deduplicated_bytes_match_brute_force(cluster, monkeypatch, length):
    monkeypatch.setattr(probing, "BUCKET_RECORDS", 1000)
    long_text = random_text(1, 12_000)
    rows = (
        generate_overlapping_texts(length, 100, length)
        + make_edge_case_rows(5000)
        + make_edge_case_rows(6000)
    )
    rows += [(7000, long_text), (7001, long_text[30_000:70_000] + "|" + long_text[:99])]
    result_df = remove_repeated_bytes(
        make_documents_df(cluster, rows, 5), length, shard_bytes=20_000
    )
    assert_equals_brute_force(result_df, rows, length)


def test_phrase_shared_by_all_documents_is_partitioned_by_longer_seeds(cluster):
    phrase = random_text(0, 14)[:90]
    rows = [
        (n, f"{random_text(n % 150, 12)} {phrase} {random_text(n % 170 + 500, 12)}")
        for n in range(1, 300)
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(cluster, rows), shard_bytes=2000
    )
    assert_equals_brute_force(result_df, rows, 100)


def test_splitting_multibyte_character_leaves_valid_utf8_text(spark):
    row = index_by_id(
        remove_repeated_bytes(
            make_documents_df(spark, [(1, "abcdé"), (2, "abcdè!")]), 5
        )
    )[2]
    assert (row["kept"], row["text"]) == (b"\xa8!", "!")


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "abcx"), (1, "abc"), (1, "abc"), (2, None)]
    actual = records(
        remove_repeated_bytes(
            with_conflicting_columns(make_documents_df(spark, rows)), 3
        )
    )
    expected = [(1, "abc"), (1, "abc"), (2, None), (None, "x")]
    assert (
        sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == expected
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert not records(remove_repeated_bytes(make_documents_df(spark, [])))
