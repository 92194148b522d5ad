"""Reports that run each corpus operator with production settings on a data directory's tables.

The operators return texts, spans and files. These reports reduce them to counts and digests that
are cheap to store and easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillstar.llm.corpus import read_corpus_table
from tillstar.llm.decontamination import decontaminate
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.lm_scoring import fit_language_model, score_documents
from tillstar.llm.near_dedup import near_duplicate_groups
from tillstar.llm.neighbours import build_index, calibrate, search
from tillstar.llm.packing import pack_pieces
from tillstar.llm.substring_dedup import remove_repeated_passages
from tillstar.llm.suffix_dedup import remove_repeated_bytes
from tillstar.llm.tokenizing import tokenize_documents, get_tokenizer_path
from tillstar.llm.toxicity import SeverityModel, fit_severity_model, score_severity
from tillstar.llm.warc import read_archives, resolve_revisits, write_archives
from tillstar.scratch import create_scratch_folder

SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: matched word counts and benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(_read_texts(spark, data_dir), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in earlier documents."""
    single_spaced = regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]+", " ")
    return remove_repeated_passages(_read_texts(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings seen earlier in the corpus."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split of the corpus."""
    documents = _read_texts(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in packed 4,096-token training sequences."""
    segments = build_training_pieces(_read_texts(spark, data_dir))
    return pack_pieces(segments.drop("ids"), SEQUENCE_LENGTH)


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to `target` or scratch, and return the records read back."""
    output_dir = target or f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir, min_bytes=0)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return resolve_revisits(read_archives(spark, output_dir).select(columns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, expected severity and grade."""
    scored_df = score_severity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", "toxic", "expected_severity", "grade")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th embedding, with measured recall."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 100 = 0")
    probes, recall = calibrate(index, queries, k=10)
    return search(index, queries, probes, k=10).withColumn(
        "measured_recall", lit(recall)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


REPORTS = {
    report.__name__: report
    for report in (
        benchmark_overlap,
        repeated_passages,
        repeated_bytes,
        language_model_scores,
        packed_sequences,
        archived_pages,
        near_duplicates,
        toxicity_grades,
        nearest_neighbours,
        repeated_lines,
    )
}


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the labelled documents, using the `toxic` label as the grade."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity_model(_read_texts(spark, data_dir), labels)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into segments that fit in a sequence, and add a checksum to each."""
    path = get_tokenizer_path(TOKENIZER_FILE)
    segments = tokenize_documents(
        documents, path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
