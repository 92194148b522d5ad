import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import records, table, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillstar.llm.neighbours import build_index, calibrate, search
from tillstar.llm.router import partition_graph, build_knn_graph


def vectors(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    return table(spark, rows, schema)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 3, (16, 12))
    return (centres[np.arange(count) % 16] + rng.normal(size=(count, 12))).astype(
        np.float32
    )


def brute_force_knn(points, query_id):
    distances = np.linalg.norm(
        points.astype(float) - points[query_id].astype(float), axis=1
    )
    neighbour_ids = [n for n in np.argsort(distances, kind="stable") if n != query_id][
        :10
    ]
    return [
        (query_id, rank, n, distances[n]) for rank, n in enumerate(neighbour_ids, 1)
    ]


@pytest.fixture(scope="module")
def points():
    points = make_clustered_vectors(3000)
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def searched(cluster, points):
    vectors_df = vectors(cluster, list(enumerate(points.tolist())))
    return build_index(vectors_df, sample_rows=1500), vectors_df.filter(
        "vec_id % 20 = 0"
    )


def test_graph_partitions_are_balanced_and_preserve_most_edges():
    points = make_clustered_vectors(1024)
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(graph, points, 3, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [128] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_search_reaches_calibrated_recall_with_few_probes(searched, points):
    index, queries_df = searched
    probes, recall = calibrate(index, queries_df)
    assert index.sizes.sum() == len(points) and probes <= index.router.partitions // 4
    actual = set(
        collect_sorted_rows(search(index, queries_df, probes), "query_id", "vec_id")
    )
    expected = {
        (row[0], row[2])
        for query_id in range(0, 3000, 20)
        for row in brute_force_knn(points, query_id)
    }
    assert (
        len(actual & expected) / len(expected) == pytest.approx(recall)
        and recall >= 0.97
    )


def test_exhaustive_search_in_small_blocks_is_exact_and_breaks_ties_by_smaller_id(
    searched, points
):
    index, queries_df = searched
    actual = collect_sorted_rows(
        search(index, queries_df, index.router.partitions, block_rows=100)
    )
    assert actual == [
        row
        for query_id in range(0, 3000, 20)
        for row in brute_force_knn(points, query_id)
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [4, 4]), (3, [1, 1]), (None, [1, 0])]
    rows += enumerate(invalid_vectors, 10)
    rows = with_conflicting_columns(vectors(spark, rows)).selectExpr(
        "*", "'x' AS partition"
    )
    index = build_index(rows)
    actual = collect_sorted_rows(search(index, rows, calibrate(index, rows).probes))
    assert actual[:2] == [(1, 1, 3, 1.0), (1, 2, 2, 5.0)] and len(actual) == 6


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_handles_empty_table_and_single_vector(spark, rows):
    rows = vectors(spark, rows)
    index = build_index(rows)
    assert not records(search(index, rows, calibrate(index, rows).probes))
