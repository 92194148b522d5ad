"""Test the report queries on the sample tables using production settings."""

import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import index_by_id, brute_force_components, records
from tests.llm.test_near_dedup import fingerprint
from tests.llm.test_neighbours import brute_force_knn as true_neighbours
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup as removed_bytes
from tests.support import collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.__main__ import main
from tillstar.llm.tokenizing import get_tokenizer_path
from tillstar.plain_sql import load_sql


def read_column_mapping(data_dir, table_name, *columns):
    return dict(
        collect_sorted_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_mapping(
            sample_dir, "documents", "doc_id", "text"
        ).items()
    }


@pytest.mark.parametrize("name", ["benchmark_overlap", "repeated_passages"])
def test_cli_report_matches_reference_sql(spark, sample_dir, target, name):
    main([name, sample_dir, target], spark)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = pa.table(conn.sql(load_sql("llm", name)))
    actual = pq.read_table(target, columns=expected.column_names)
    assert actual.schema.types == expected.schema.types and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_repeated_bytes(spark, sample_dir, texts):
    actual = index_by_id(queries.repeated_bytes(spark, sample_dir))
    for doc_id, removed_offsets in removed_bytes(texts.items(), 100).items():
        kept_bytes = bytes(
            byte
            for i, byte in enumerate(texts[doc_id].encode())
            if i not in removed_offsets
        )
        assert actual[doc_id]["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc_id]["n_spans"] == sum(
            offset - 1 not in removed_offsets for offset in removed_offsets
        )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    actual = index_by_id(queries.language_model_scores(spark, sample_dir))
    tokens_by_id = {
        doc_id: [*text.encode().lower().split(), b""] for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in tokens_by_id.items():
        row = actual[doc_id]
        unigram_score = sum(
            math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens
        )
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out_ids,
            n_train_tokens,
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)
    gain = sum(
        actual[doc_id]["score"] - actual[doc_id]["base_score"]
        for doc_id in held_out_ids
    )
    assert gain / sum(actual[doc_id]["n_tokens"] for doc_id in held_out_ids) > 0.2


def test_packed_sequences_are_contiguous_and_nearly_full(spark, sample_dir, texts):
    encode = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE)).encode
    token_ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    pieces = records(queries.packed_sequences(spark, sample_dir))
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        piece_tokens = np.array(
            token_ids[piece["doc_id"]][piece["start"] :][:4096], "<u4"
        )
        assert (piece["length"], piece["ids_crc32"]) == (
            len(piece_tokens),
            zlib.crc32(piece_tokens),
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += len(piece_tokens)
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) <= 4096
    )
    assert len(sequence_lengths) <= 1.01 * total_tokens / 4096


def test_archived_pages(spark, sample_dir):
    pages = read_column_mapping(sample_dir, "pages", "page_id", "html")
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    latest_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    assert collect_sorted_rows(queries.archived_pages(spark, sample_dir)) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if latest_ids[payload] == page_id
                else ("revisit", latest_ids[payload])
            ),
        )
        for page_id, payload in sorted(payloads.items())
    ]


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(texts)
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_toxicity_matches_labels_and_has_similar_rate_on_unlabelled_documents(
    spark, sample_dir
):
    labels = read_column_mapping(sample_dir, "labels", "doc_id", "toxic")
    predictions = dict(
        collect_sorted_rows(
            queries.toxicity_grades(spark, sample_dir), "doc_id", "toxic"
        )
    )
    labelled = {doc_id: toxic for doc_id, toxic in labels.items() if toxic is not None}
    assert (
        np.mean([predictions[doc_id] == toxic for doc_id, toxic in labelled.items()])
        > 0.98
    )
    unlabelled_rate = np.mean(
        [toxic for doc_id, toxic in predictions.items() if doc_id not in labelled]
    )
    assert unlabelled_rate == pytest.approx(np.mean(list(labelled.values())), rel=0.4)


def test_nearest_neighbours_achieve_reported_recall(spark, sample_dir):
    embeddings = np.array(
        list(
            read_column_mapping(
                sample_dir, "embeddings", "vec_id", "embedding"
            ).values()
        )
    )
    ground_truth = {
        (q, row[2])
        for q in range(0, len(embeddings), 100)
        for row in true_neighbours(embeddings, q)
    }
    actual = records(queries.nearest_neighbours(spark, sample_dir))
    recall = np.mean(
        [(row["query_id"], row["vec_id"]) in ground_truth for row in actual]
    )
    assert (
        len(actual) == len(ground_truth)
        and actual[0]["measured_recall"] == recall >= 0.9
    )
