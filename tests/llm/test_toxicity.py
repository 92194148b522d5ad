import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    index_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillstar.llm.ordinal import SparseRows, fit_ordinal
from tillstar.llm.toxicity import fit_severity_model, sample_per_grade, score_severity

# Synthetic insult stems for severity grades 1, 2 and 5.
STEMS = {0: "plain", 1: "grumb", 2: "snarl", 5: "wreck"}


def make_graded_text(doc_id):
    rng = random.Random(doc_id)
    grade = rng.choice([0, 0, 0, 1, 2, 5])
    insults = " ".join(f"{STEMS[grade].title()}{rng.randrange(50)}!" for _ in range(3))
    return (
        grade,
        f"{random_text(doc_id, rng.randrange(30, 90), 2000)} {insults if grade else ''}",
    )


def make_labels_df(spark, rows):
    return table(
        spark, rows, pa.schema([("doc_id", pa.int64()), ("grade", pa.int32())])
    )


@pytest.fixture(scope="module")
def model(cluster):
    rows = [(n, make_graded_text(n)[1]) for n in [*range(900), 5]] + [
        (None, "x"),
        *make_edge_case_rows(2000),
    ]
    grades = [(n, make_graded_text(n)[0]) for n in range(900)] + [
        (None, 1),
        (3, None),
        (2000, 0),
    ]
    return fit_severity_model(
        make_documents_df(cluster, rows),
        make_labels_df(cluster, grades),
        sample_rows=400,
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6000, 4))
    true_weights = np.array([1.5, 1, 0, 0.5])
    levels = np.searchsorted(
        [-1, 0.5, 2], dense @ true_weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense.ravel(), dense.shape)
    fitted_weights, thresholds = fit_ordinal(
        features, levels, np.ones(len(levels)), penalty=0.3
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_predicts_grades_for_held_out_documents(cluster, model):
    ground_truth = {n: make_graded_text(n) for n in range(1000, 1400)}
    predictions = index_by_id(
        score_severity(
            make_documents_df(cluster, [(n, t[1]) for n, t in ground_truth.items()]),
            model,
        )
    )
    assert (
        np.mean(
            [predictions[n]["grade"] == grade for n, (grade, _) in ground_truth.items()]
        )
        >= 0.95
    )
    assert all(
        predictions[n]["toxic"] == (grade > 0) for n, (grade, _) in ground_truth.items()
    )
    for row in predictions.values():
        assert sum(row["grade_probabilities"]) == pytest.approx(1)
        expected_severity = np.dot(row["grade_probabilities"], [*STEMS])
        assert row["expected_severity"] == pytest.approx(expected_severity)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [*make_edge_case_rows(0), (None, random_text(0, 100_000, 2000)), (3, "x")]
    rows.append((50, f"{random_text(1, 80)} " + "WRECK1 wreck2 " * 2))
    actual = records(
        score_severity(with_conflicting_columns(make_documents_df(spark, rows)), model)
    )
    assert len(actual) == len(rows) and [
        row["doc_id"] for row in actual if row["toxic"]
    ] == [50]
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("grades, expected", [([], 0), ([(1, 2)], 2)])
def test_fewer_than_two_distinct_grades_produce_constant_model(spark, grades, expected):
    docs_df = make_documents_df(spark, [(1, "a")])
    model = fit_severity_model(docs_df, make_labels_df(spark, grades))
    assert (
        index_by_id(score_severity(docs_df, model))[1]["expected_severity"] == expected
    )
    assert not records(score_severity(make_documents_df(spark, []), model))


@pytest.mark.parametrize(("rows", "size"), [(500, 10**9), (10**6, 40_000)])
def test_stratified_sample_fills_budget_and_keeps_all_rare_grade_rows(
    cluster, rows, size
):
    labelled_df = cluster.range(30_000).selectExpr(
        "id AS rank",
        "hash(id) AS variant",
        "id % 80 AS size",
        "int(id % 1000 = 0) AS grade",
    )
    sample_df = sample_per_grade(labelled_df, {0: 29_970, 1: 30}, rows, size)
    sampled_rows = collect_sorted_rows(sample_df, "rank", "grade")
    majority_sizes = [rank % 80 for rank, grade in sampled_rows if grade == 0]
    assert 0.9 < max(len(majority_sizes) / rows, sum(majority_sizes) / size) <= 1
    assert len(sampled_rows) - len(majority_sizes) == 30
    assert "Exchange" not in get_physical_plan(sample_df)
