"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the remaining documents and the data directory. All but the
last preserve the input columns; the last returns tokenized chunks of the documents.
See the operators in `tillstar.llm` for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillstar.llm.corpus import read_corpus_table
from tillstar.llm.decontamination import decontaminate
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.near_dedup import drop_near_duplicates
from tillstar.llm.packing import pack_pieces
from tillstar.llm.queries import (
    SEQUENCE_LENGTH,
    train_toxicity_model,
    build_training_pieces,
)
from tillstar.llm.staging import staged_alone
from tillstar.llm.toxicity import score_severity
from tillstar.operators.frames import filter_without_pushdown


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    model = train_toxicity_model(spark, sf_dir)
    return _apply_text_cleaner(
        docs, lambda df: score_severity(df, model).filter("NOT toxic")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result."""
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    return _apply_text_cleaner(
        docs,
        lambda df: filter_without_pushdown(remove_repeated_lines(df), should_keep),
        "n_removed",
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching the benchmark in `sf_dir` and drop fully contaminated documents."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    should_keep = "n_hit = 0 OR n_hit < n_words"
    return _apply_text_cleaner(
        docs, lambda df: decontaminate(df, benchmark).filter(should_keep), "n_hit"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each token chunk a position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged_alone(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _apply_text_cleaner(
    docs: DataFrame,
    cleaner: Callable[[DataFrame], DataFrame],
    removed_count_col: str | None = None,
) -> DataFrame:
    """Apply `cleaner` to `text` only, and recompute `n_chars` where `removed_count_col` is positive."""
    aliases = [
        n if n in ("doc_id", "text") else f"given_{i}"
        for i, n in enumerate(docs.columns)
    ]
    cleaned_df = cleaner(docs.toDF(*aliases))
    if removed_count_col and "n_chars" in docs.columns:
        length_col = aliases[docs.columns.index("n_chars")]
        new_length = length("text").cast(cleaned_df.schema[length_col].dataType)
        is_modified = col(removed_count_col) > 0
        cleaned_df = cleaned_df.withColumn(
            length_col, when(is_modified, new_length).otherwise(col(length_col))
        )
    return cleaned_df.select(aliases).toDF(*docs.columns)
