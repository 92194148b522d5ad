"""Grade document toxicity with ordinal regression on hashed word and prefix features."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, floor, lit, when

from tillstar.llm.arrays import owners, run_bounds
from tillstar.llm.batches import (
    Batches,
    ColumnValues,
    to_binary_column,
    flatten_binary_column,
    chunks,
    to_list_column,
    map_batches,
    get_utf8_texts,
)
from tillstar.llm.corpus import KEY, KEY_SCHEMA, Corpus
from tillstar.llm.ordinal import SparseRows, fit_ordinal, level_probabilities
from tillstar.llm.staging import staged
from tillstar.llm.words import NOT_ALPHANUMERIC, Words

_NUM_FEATURES = 2**22
# Prefix lengths in bytes. Prefix features let the inflected forms of a word share a weight.
_PREFIX_LENGTHS = (4, 6)
_MAX_GRADES = 32
_NUM_SLICES = 1024
_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class SeverityModel:
    """Ascending `grades`, the `thresholds` between them, and the features with nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 16 * 2**20,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model on the documents that have an integer grade in `labels` (`doc_id`, `grade`).

    Training runs on the driver, on a sample of at most `sample_rows` distinct texts totalling at
    most `sample_bytes`. The sample is stratified with an equal budget per grade, so that rare
    grades are well represented, and sample weights restore the true class proportions. Null labels
    are ignored, and a text with several grades takes the highest. With only one grade the model
    always predicts it; with none, it predicts 0.
    """
    corpus = Corpus.of(documents)
    grades_df = (
        labels.groupBy("doc_id")
        .agg(F.max(col("grade").cast("int")).alias("grade"))
        .dropna()
    )
    metadata_df = corpus.rows.selectExpr(
        *KEY, "doc_id", "zeroifnull(octet_length(text)) AS size"
    )
    labelled_df = staged(
        metadata_df.join(grades_df, "doc_id")
        .groupBy("variant", "size")
        .agg(F.min("rank").alias("rank"), F.max("grade").alias("grade"))
    )
    grade_counts = dict(
        sorted(labelled_df.groupBy("grade").count().take(_MAX_GRADES + 1))
    )
    if len(grade_counts) > _MAX_GRADES:
        raise ValueError(f"labels may use at most {_MAX_GRADES} grades")
    num_strata = max(len(grade_counts), 1)
    sample_df = sample_per_grade(
        labelled_df, grade_counts, sample_rows // num_strata, sample_bytes // num_strata
    )
    features, feature_ids, sampled_grades = _collect_examples(
        corpus.texts.join(broadcast(sample_df), KEY)
    )
    pa.default_memory_pool().release_unused()
    if not len(sampled_grades):
        return SeverityModel(
            np.zeros(1, int), np.zeros(0), np.zeros(0, int), np.zeros(0)
        )
    grades, levels, sample_counts = np.unique(
        sampled_grades, return_inverse=True, return_counts=True
    )
    sample_weights = (
        np.array([grade_counts[grade] for grade in grades]) / sample_counts
    )[levels]
    weights, thresholds = fit_ordinal(
        features, levels, sample_weights / sample_weights.min(), penalty
    )
    return SeverityModel(
        grades, thresholds, feature_ids[weights != 0], weights[weights != 0]
    )


def score_severity(
    documents: DataFrame, model: SeverityModel, min_toxic_grade: int = 1
) -> DataFrame:
    """Add `expected_severity`, the most likely `grade` and `grade_probabilities` for whole texts.

    A document is flagged `toxic` if the probability that its grade is at least `min_toxic_grade`
    exceeds 0.5. A null or empty text has no features. See the package docstring for how duplicate
    rows and other columns are handled.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> ColumnValues:
        model = broadcast_model.value
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        scores = extract_text_features(get_utf8_texts(chunk)).times(weights)
        probabilities = level_probabilities(scores, model.thresholds)
        row_offsets = np.arange(len(chunk) + 1) * len(model.grades)
        return {
            "toxic": probabilities[:, model.grades >= min_toxic_grade].sum(axis=1)
            > 0.5,
            "expected_severity": probabilities @ model.grades,
            "grade": model.grades[probabilities.argmax(axis=1)],
            "grade_probabilities": to_list_column(probabilities.ravel(), row_offsets),
        }

    schema = "toxic boolean, expected_severity double, grade int, grade_probabilities array<double>"
    return Corpus.of(documents).annotated(score_chunk, schema)


def extract_text_features(texts: Sequence[bytes]) -> SparseRows:
    """Build one sparse row per text, with features for its distinct words and their prefixes.

    A word's value is the square root of its term frequency. From about a hundred words on, it is
    normalised by the square root of the text length, so that noise does not accumulate in long
    texts.
    """
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = Words.of(lowercased, NOT_ALPHANUMERIC)
    columns = np.column_stack(
        [_hash_words(words.distinct, length) for length in (0, *_PREFIX_LENGTHS)]
    )
    doc_word_keys = np.sort(owners(words.bounds) << 32 | words.codes)
    run_offsets = run_bounds(doc_word_keys)
    rows = doc_word_keys[run_offsets[:-1]] >> 32
    codes = doc_word_keys[run_offsets[:-1]] & 0xFFFFFFFF
    values = np.sqrt(np.diff(run_offsets)) * ((1 + words.counts / 100) ** -0.5)[rows]
    columns = columns.take(codes, axis=0).ravel()
    valid_idx = np.flatnonzero(columns >= 0)
    doc_word_idx = valid_idx // (1 + len(_PREFIX_LENGTHS))
    return SparseRows(
        rows[doc_word_idx],
        columns[valid_idx],
        values[doc_word_idx],
        (len(texts), _NUM_FEATURES),
    )


def sample_per_grade(
    labelled_df: DataFrame, grade_counts: Mapping[int, int], rows: int, max_bytes: int
) -> DataFrame:
    """Sample the texts with the lowest hashes, up to `rows` rows and `max_bytes` per grade.

    Hashes are uniformly distributed, so a grade's row count bounds the hash range that its sample
    can span. That range is split into a fixed number of slices, and cumulative row and byte counts
    determine how many of them fit. This avoids sorting a grade or collecting it in a single task.
    """
    scale = _map_grade_to_value(
        {grade: max(n / (1.2 * rows + 100), 1.0) for grade, n in grade_counts.items()}
    )
    slice_expr = floor((col("variant") / 2**32 + 0.5) * scale * _NUM_SLICES)
    sliced_df = labelled_df.withColumn("slice", slice_expr).filter(
        f"slice < {_NUM_SLICES} AND size <= {max_bytes}"
    )
    slice_totals_df = sliced_df.groupBy("grade", "slice").agg(count("*"), F.sum("size"))
    running_totals = {grade: np.zeros((_NUM_SLICES, 2), int) for grade in grade_counts}
    for grade, slice_idx, *slice_totals in slice_totals_df.collect():
        running_totals[grade][slice_idx:] += slice_totals
    cutoffs = {
        grade: int((n <= (rows, max_bytes)).all(axis=1).sum())
        for grade, n in running_totals.items()
    }
    return sliced_df.filter(col("slice") < _map_grade_to_value(cutoffs)).select(
        *KEY, "grade"
    )


def _hash_words(words: pa.Array, prefix_length: int) -> np.ndarray:
    """Hash each word, or its first `prefix_length` bytes if that is nonzero, to a feature id.

    Words no longer than `prefix_length` map to -1.
    """
    terms = (
        pc.binary_slice(words, 0, prefix_length) if prefix_length else words
    ).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (zlib.crc32(term, prefix_length) for term in terms), np.int64, len(terms)
    )
    return np.where(
        pc.binary_length(words).to_numpy() > prefix_length, hashes % _NUM_FEATURES, -1
    )


def _map_grade_to_value(value_by_grade: Mapping[int, float]) -> Column:
    cases = [
        when(col("grade") == grade, value) for grade, value in value_by_grade.items()
    ]
    return coalesce(*cases, lit(0))


def _collect_examples(
    sample_df: DataFrame,
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's feature matrix, the feature id of each column, and the grades."""

    def featurise(batches: Batches) -> Iterator[ColumnValues]:
        for chunk in chunks(batches):
            features = extract_text_features(get_utf8_texts(chunk))
            entries = np.rec.fromarrays(
                [features.columns, features.values], _SPARSE_ENTRY_DTYPE
            )
            row_offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1))
            passthrough_columns = {name: chunk[name] for name in (*KEY, "grade")}
            yield {
                **passthrough_columns,
                "entries": to_binary_column(entries, row_offsets),
            }

    schema = f"{KEY_SCHEMA}, grade int, entries binary"
    examples = map_batches(
        sample_df.distinct().sortWithinPartitions(KEY), featurise, schema
    ).toArrow()
    entry_counts = (
        pc.binary_length(examples["entries"]).to_numpy() // _SPARSE_ENTRY_DTYPE.itemsize
    )
    entry_arrays = [
        np.zeros(0, _SPARSE_ENTRY_DTYPE),
        *(
            flatten_binary_column(c, _SPARSE_ENTRY_DTYPE)
            for c in examples["entries"].chunks
        ),
    ]
    is_used = np.zeros(_NUM_FEATURES, bool)
    for entries in entry_arrays:
        is_used[entries["column"]] = True
    feature_ids = np.flatnonzero(is_used)
    features = SparseRows(
        np.repeat(np.arange(len(entry_counts), dtype=np.int32), entry_counts),
        np.concatenate(
            [
                feature_ids.searchsorted(entries["column"]).astype(np.int32)
                for entries in entry_arrays
            ]
        ),
        np.concatenate([entries["value"] for entries in entry_arrays]),
        (len(entry_counts), len(feature_ids)),
    )
    return features, feature_ids, np.array(examples["grade"].to_pylist(), int)
