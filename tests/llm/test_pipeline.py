"""Test the five pipeline stages on a synthetic corpus designed to exercise each one."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import index_by_id, random_text, records
from tillstar.llm.staging import staged

BENCHMARK_QUESTION = random_text("question", 12)
BOILERPLATE_LINE = "Subscribe to our letter"
# These three heavily repeated words dominate a text's fingerprint, regardless of its length.
REPETITIVE_TEXT = "one two three " * 300
TEXTS = {
    **{n: random_text(n, 40, 300) + " grumble snarl" * (n < 10) for n in range(40)},
    50: f"{random_text(50, 30)} snarl grumble\n{BOILERPLATE_LINE}",
    51: f"{BOILERPLATE_LINE}!\n{random_text(51, 30)}",
    52: f"{random_text(52, 30)}\n{BOILERPLATE_LINE.upper()}",
    53: random_text(51, 30),
    54: REPETITIVE_TEXT + "alpha beta gamma",
    55: REPETITIVE_TEXT + "delta epsilon zeta",
    56: f"Before. {BENCHMARK_QUESTION} After.",
    57: BENCHMARK_QUESTION,
    58: None,
    59: "",
    60: REPETITIVE_TEXT * 2 + "eta theta iota",
    61: f"{BENCHMARK_QUESTION} {BENCHMARK_QUESTION}",
}


def write_corpus_folder(folder, texts):
    doc_ids = pa.array([*texts, *list(texts)[20:21]], pa.int64())
    text_column = pa.array(
        [texts[doc_id] for doc_id in doc_ids.to_pylist()], pa.string()
    )
    lengths = pa.array(
        [len(text or "") for text in text_column.to_pylist()], pa.int64()
    )
    conflicting_columns = {
        name: doc_ids
        for name in ("toxic", "n_removed", "fingerprint", "n_hit", "place")
    }
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": text_column,
            "n_chars": lengths,
            **conflicting_columns,
        },
        "labels": {
            "doc_id": list(range(40)),
            "toxic": [int(n < 10) for n in range(40)],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    data_dir = write_corpus_folder(tmp_path, TEXTS)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids, dropped_by_stage = set(TEXTS), []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = staged(stage(spark, docs_df, data_dir))
        docs_by_id = index_by_id(docs_df)
        assert docs_df.dtypes == input_df.dtypes
        dropped_by_stage.append(remaining_ids - docs_by_id.keys())
        remaining_ids = set(docs_by_id)
    assert dropped_by_stage == [{*range(10), 50}, {53, 55, 57}, {59, 60}, {61}]
    expected = {**TEXTS, 52: random_text(52, 30), 56: "Before.  After."}
    for doc_id, row in docs_by_id.items():
        assert (row["text"], row["n_chars"]) == (
            expected[doc_id],
            len(expected[doc_id] or ""),
        )
        assert (
            row["toxic"] == row["n_removed"] == row["n_hit"] == row["place"] == doc_id
        )
    assert sorted(
        piece["doc_id"] for piece in records(pack(spark, docs_df, data_dir))
    ) == sorted(remaining_ids)


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus_folder(tmp_path, {}))
    assert packed_df.isEmpty() and {"ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
