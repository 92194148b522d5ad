import numpy as np
import pyarrow as pa
import pytest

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
from tests.support import get_physical_plan
from tillstar.llm import probing
from tillstar.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        results[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)
    return results


@pytest.mark.parametrize("window", [1, 7, 50])
def test_deduplicated_words_match_brute_force(cluster, monkeypatch, window):
    monkeypatch.setattr(probing, "BUCKET_RECORDS", 1000)
    rows = (
        generate_overlapping_texts(window, 120, 2 * window + 3)
        + make_edge_case_rows(5000)
        + make_edge_case_rows(6000)
    )
    actual = index_by_id(
        remove_repeated_passages(make_documents_df(cluster, rows, 7), window)
    )
    for doc_id, (n_words, kept_words) in brute_force_substring_dedup(
        rows, window
    ).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(kept_words),
        )
        assert (row["text"] or "").encode().split() == kept_words


def test_detects_duplicates_at_any_alignment_only_if_they_span_a_full_window(spark):
    rows = []
    for shift in range(26):
        for doc_id, length in [(shift, 50), (100 + shift, 49)]:
            passage = random_text(doc_id, length)
            rows.append(
                (doc_id, f"{random_text(1000 + doc_id, shift)} {passage} end{doc_id}")
            )
            rows.append((500 + doc_id, f"before{doc_id} {passage}\nafter"))
    actual = index_by_id(remove_repeated_passages(make_documents_df(spark, rows, 16)))
    assert {n for n, row in actual.items() if row["n_removed"]} == set(range(500, 526))
    assert actual[503]["spans"] == [{"start": 1, "end": 51}]
    assert actual[503]["text"] == "before3 \nafter"


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (1, "a b"),
        (1, "a b"),
        (1, "a b d"),
        (2, "b d e"),
        (3, None),
    ]
    actual = records(
        remove_repeated_passages(
            with_conflicting_columns(make_documents_df(spark, rows)), 2
        )
    )
    expected = [
        (None, " c"),
        (1, "a b"),
        (1, "a b"),
        (1, "a b d"),
        (2, " e"),
        (3, None),
    ]
    assert sorted(((r["doc_id"], r["text"]) for r in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert not records(remove_repeated_passages(make_documents_df(spark, [])))


def test_records_and_probe_results_are_each_shuffled_once(cluster):
    df = cluster.range(9).selectExpr("int(id) AS bucket", "X'00' AS records")
    assert (
        get_physical_plan(probing.select_spans(df, iter, buckets=3)).count(") Exchange")
        == 2
    )


def test_oversized_bucket_is_probed_in_chunks_without_missing_matches(monkeypatch):
    monkeypatch.setattr(probing, "BUCKET_RECORDS", 20)
    rng = np.random.default_rng(0)
    spans = np.zeros(600, probing._HASHED_SPAN_DTYPE)
    spans["hash"], spans["role"] = rng.integers(0, 900, 600), rng.integers(0, 2, 600)
    spans["start"] = np.arange(600)
    batches = (
        pa.record_batch({"records": [chunk.tobytes()]}) for chunk in np.split(spans, 20)
    )
    matched_starts = set(np.concatenate(list(probing._probe_bucket(batches)))["start"])
    for span in spans:
        same_hash_spans = spans[spans["hash"] == span["hash"]]
        if len(same_hash_spans) == 1 or same_hash_spans["role"].any():
            assert (span["start"] in matched_starts) == (len(same_hash_spans) > 1)
