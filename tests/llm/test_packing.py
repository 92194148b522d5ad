from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_texts,
    records,
    with_conflicting_columns,
)
from tillstar.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from tillstar.llm.tokenizing import ID_TYPE, tokenize_documents, get_tokenizer_path

# Synthetic edge cases for word-by-word tokenization.
EDGE_CASE_TEXTS = [
    "It's <|endoftext|>x <|ENDOFTEXT|>",
    "e ́ J̌ ΟΔΟΣ",
    "a\x01 \x01 b\x1cc\x85d 12.5",
]


def sum_of_squares_cost(loads, capacity):
    return sum(
        count**2 for load, count in Counter(loads).items() if 0 < load < capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(sizes):
    loads = defaultdict(int)
    for size, assigned_bin in zip(sizes, pack_sum_of_squares(np.array(sizes, int), 12)):
        candidates = [
            bin_id for bin_id in [*loads, "new"] if loads.get(bin_id, 0) + size <= 12
        ]
        min_cost = min(
            sum_of_squares_cost({**loads, b: loads.get(b, 0) + size}.values(), 12)
            for b in candidates
        )
        loads[assigned_bin] += size
        assert (
            loads[assigned_bin] <= 12
            and sum_of_squares_cost(loads.values(), 12) == min_cost
        )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(cluster, name, by_word):
    rows = (
        generate_overlapping_texts(1, 80, 15)
        + make_edge_case_rows(1000)
        + list(enumerate(EDGE_CASE_TEXTS, 2000))
    )
    pieces_df = tokenize_documents(
        make_documents_df(cluster, rows), get_tokenizer_path(name), 1, 64, by_word
    )
    packed_df = pack_pieces(pieces_df, 64, group_size=150)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    assert all(
        len(row["ids"]) == 4 * row["length"] <= 4 * 64 for row in sequences.values()
    )
    restored_ids = defaultdict(list)
    for piece in sorted(records(packed_df), key=lambda piece: piece["piece"]):
        assert (
            piece["start"] == len(restored_ids[piece["doc_id"]]) == 64 * piece["piece"]
        )
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], ID_TYPE)
        restored_ids[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert restored_ids == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="on its own"):
        tokenize_documents(
            make_documents_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            64,
            by_word=True,
        )


def test_sequence_count_is_near_lower_bound(spark):
    pieces_df = spark.range(8000).selectExpr(
        "least(4096, ceil(exp(6.4 + randn(1)))) AS length"
    )
    packed_rows = records(pack_pieces(pieces_df))
    min_sequences = sum(piece["length"] for piece in packed_rows) / 4096
    assert len({piece["sequence_id"] for piece in packed_rows}) <= 1.005 * min_sequences


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    pieces_df = tokenize_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), 1, 8, by_word=True
    )
    pieces_df = with_conflicting_columns(pieces_df.drop("start")).selectExpr(
        "*", "'old' AS offset"
    )
    packed_rows = records(pack_pieces(pieces_df, 8))
    assert sorted(piece["offset"] for piece in packed_rows) == [0, 2, 4]
    assert_conflicting_columns_preserved(packed_rows)


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces_df = tokenize_documents(
        make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1, 8
    )
    assert not records(pack_pieces(pieces_df, 8))
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(8, 10).toDF("length"), 8)
