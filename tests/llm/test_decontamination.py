import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    index_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    records,
    table,
    with_conflicting_columns,
)
from tillstar.llm.decontamination import decontaminate
from tillstar.llm.suffix_automaton import UNKNOWN, SuffixAutomaton


def make_benchmark_df(spark, items):
    return table(
        spark, items, pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window, coverage):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(window, math.ceil(coverage * len(item)))
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
    return len(words), matched_positions, sorted(item_ids)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=7), max_size=4),
    st.lists(st.integers(0, 3), max_size=50),
)
def test_suffix_automaton_tracks_longest_match(sequences, text):
    substrings = {
        tuple(s[i:j]) for s in sequences for j in range(len(s) + 1) for i in range(j)
    }
    tokens = np.array(
        [token if (token,) in substrings else UNKNOWN for token in text], int
    )
    _, lengths = SuffixAutomaton.of(sequences).stream(tokens, np.array([0, len(text)]))
    assert lengths.tolist() == [
        max(
            (end - i for i in range(end) if tuple(text[i:end]) in substrings), default=0
        )
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    "coverage, shard_bytes", [(1.0, 2**20), (0.5, 2**20), (1.0, 300)]
)
def test_decontamination_matches_brute_force(cluster, coverage, shard_bytes):
    rows = generate_overlapping_texts(1, 60, 25) + make_edge_case_rows(1000)
    rng = random.Random(2)
    items = [
        (n, " ".join(text.split()[3 : 3 + rng.randrange(4, 20)]))
        for n, text in rows[:25]
    ]
    items += [
        (900, None),
        (901, "?!"),
        (902, "X"),
        (903, "A, " * 12),
        (904, items[3][1]),
        items[5],
    ]
    actual = index_by_id(
        decontaminate(
            make_documents_df(cluster, rows),
            make_benchmark_df(cluster, items),
            10,
            coverage,
            shard_bytes,
        )
    )
    for doc_id, text in rows:
        num_words, matched_positions, item_ids = brute_force_matches(
            text, items, 10, coverage
        )
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            num_words,
            len(matched_positions),
            item_ids,
        )
        assert {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        } == matched_positions
        assert split_words(row["text"]) == [
            w for i, w in enumerate(split_words(text)) if i not in matched_positions
        ]


def test_removes_only_matched_passage(spark):
    rows = [
        (1, "Keep This. What is, TWO plus two? And this."),
        (2, "Clean,  text."),
        (3, None),
    ]
    benchmark_df = make_benchmark_df(spark, [(7, "so what is two plus two")])
    actual = index_by_id(
        decontaminate(make_documents_df(spark, rows), benchmark_df, window=4)
    )
    texts = [actual[n]["text"] for n in (1, 2, 3)]
    assert texts == ["Keep This. ? And this.", "Clean,  text.", None]
    assert [actual[n]["longest_match"] for n in (1, 2, 3)] == [5, 0, 0]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, [(None, "a b c"), (1, "a b"), (1, "a b")]
    ).selectExpr("*", "0.5 N_HIT")
    actual = records(
        decontaminate(
            with_conflicting_columns(docs_df), make_benchmark_df(spark, [(None, "a b")])
        )
    )
    assert [(row["N_HIT"], row["item_ids"]) for row in actual] == [(2, [])] * 3
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_tables(spark):
    assert not records(
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        )
    )
    [row] = records(
        decontaminate(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        )
    )
    assert row["text"] == "a"
