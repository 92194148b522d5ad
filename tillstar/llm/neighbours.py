"""Approximate nearest neighbour search using learned partitions.

A router, fitted on a bounded sample, assigns each vector to one partition and routes each query to
its most probable partitions, where candidates are ranked by exact distance. The number of
partitions to probe depends on the data, so it is calibrated against a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    xxhash64,
)

from tillstar.llm.arrays import offsets, concat_ranges, run_bounds
from tillstar.llm.batches import (
    Batches,
    ColumnValues,
    to_list_column,
    map_batches,
    map_groups,
)
from tillstar.llm.router import Router
from tillstar.llm.staging import staged, stage_and_count
from tillstar.operators.frames import repartition_by_keys, top_per_group

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"
_SAMPLE_ROWS_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 128
_EXACT_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their `partition`, staged in the application's scratch directory."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray


class Calibration(NamedTuple):
    probes: int
    recall: float


def build_index(vectors: DataFrame, sample_rows: int = 16_384) -> VectorIndex:
    """Index (`vec_id`, `embedding`) rows, fitting the router on at most `sample_rows` of them.

    A row is dropped if its id or vector is null, or if the vector is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector. Other columns are not read. The number of partitions is about
    sqrt(row count) / 2, capped to leave about 32 sample rows per partition.
    """
    valid_df, count = stage_and_count(_get_valid_vectors(vectors))
    dimensions = (
        valid_df.agg(mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    sample = np.unique(
        _to_matrix(_sample_vectors(valid_df, count, sample_rows), dimensions), axis=0
    )
    target_partitions = min(
        math.sqrt(count) / 2, len(sample) / _SAMPLE_ROWS_PER_PARTITION
    )
    depth = round(math.log2(max(target_partitions, 1)))
    router = Router.fit(sample if len(sample) else np.zeros((1, dimensions)), depth)

    def assign_partitions(batches: Batches) -> Iterator[ColumnValues]:
        for batch in _slice_batches(batches):
            partition = router.scores(_to_matrix(batch, dimensions)).argmax(axis=1)
            yield {
                **{name: batch[name] for name in batch.column_names},
                "partition": partition,
            }

    indexed_df = staged(
        map_batches(
            valid_df, assign_partitions, f"{valid_df.schema.toDDL()}, partition int"
        )
    )
    sizes = np.zeros(router.partitions, np.int64)
    for partition, size in indexed_df.groupBy("partition").count().collect():
        sizes[partition] = size
    return VectorIndex(indexed_df, router, sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = 512,
) -> Calibration:
    """Return the minimum number of probes that reaches `recall`, and the recall achieved.

    Recall is measured on at most `sample_rows` queries, with ground truth from a single
    brute-force scan of all indexed vectors.
    """
    queries = _prepare_queries(queries, index)
    sample = _sample_vectors(queries, queries.count(), sample_rows)
    router = index.router

    def scan(batches: Batches) -> Iterator[ColumnValues]:
        for batch in batches:
            yield from _exact_knn(sample, batch, k, len(router.centre))

    ground_truth = _select_top_k(
        map_batches(index.vectors, scan, _NEIGHBOUR_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return Calibration(router.partitions, 1.0)
    ranks = np.argsort(router.ranking(_to_matrix(sample, len(router.centre))), axis=1)
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    recall_curve = np.cumsum(
        np.bincount(ranks[query_idx, ground_truth["partition"].to_numpy()])
    ) / len(ground_truth)
    probes = int(np.searchsorted(recall_curve, recall)) + 1
    return Calibration(probes, float(recall_curve[probes - 1]))


def search(
    index: VectorIndex,
    queries: DataFrame,
    probes: int,
    k: int = 10,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (double-precision Euclidean
    distance). Ties are broken by ascending id, and a query never matches its own id. Queries are
    validated and deduplicated as in `build_index`. Each probes `probes` partitions, or more if
    those hold too few vectors. A task compares about `block_rows` queries with `block_rows`
    vectors, regardless of partition skew.
    """
    queries = _prepare_queries(queries, index)
    router = index.router
    route_fn = partial(
        _route_queries, router=router, sizes=index.sizes, probes=probes, k=k
    )
    routed_df = staged(
        map_batches(queries, route_fn, f"{queries.schema.toDDL()}, visits array<int>")
    )
    probes_df = routed_df.select(
        "vec_id", "embedding", explode("visits").alias("partition")
    )
    query_counts = dict(probes_df.groupBy("partition").count().collect())
    # Small enough to broadcast: one row per partition, and the sample size caps the partition count.
    grids = [
        (
            partition,
            count // block_rows + 1,
            int(index.sizes[partition]) // block_rows + 1,
        )
        for partition, count in query_counts.items()
    ]
    columns = list(np.array(grids, np.int32).reshape(-1, 3).T)
    grids = pa.table(columns, ["partition", "height", "width"])
    grids = broadcast(queries.sparkSession.createDataFrame(grids))

    def assign_tiles(
        rows: DataFrame, is_query: bool, row_expr: str, column_expr: str
    ) -> DataFrame:
        tile_exprs = [
            f"{row_expr} AS row",
            f"{column_expr} AS column",
            f"{is_query} AS is_query",
        ]
        return rows.join(grids, "partition").selectExpr(
            "partition", "vec_id", "embedding", *tile_exprs
        )

    query_tiles = assign_tiles(
        probes_df, True, "pmod(hash(vec_id), height)", "explode(sequence(0, width - 1))"
    )
    tiles = query_tiles.unionAll(
        assign_tiles(
            index.vectors,
            False,
            "explode(sequence(0, height - 1))",
            "pmod(hash(vec_id), width)",
        )
    )

    def search_tile(batches: Batches) -> Iterator[ColumnValues]:
        tile = pa.concat_batches(list(batches))
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        return _exact_knn(
            tile.filter(is_query), tile.filter(~is_query), k, len(router.centre)
        )

    tile_keys = ["partition", "row", "column"]
    candidates = map_groups(
        repartition_by_keys(tiles, *tile_keys).groupBy(tile_keys),
        search_tile,
        _NEIGHBOUR_SCHEMA,
    )
    return _select_top_k(candidates, k).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _prepare_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    return _get_valid_vectors(queries).filter(
        F.size("embedding") == len(index.router.centre)
    )


def _sample_vectors(vectors: DataFrame, total_rows: int, sample_rows: int) -> pa.Table:
    """Sample at most `sample_rows` rows by id hash and return them sorted by id."""
    sample_key = pmod(xxhash64("vec_id"), lit(2**40)) / 2**40
    oversampled = vectors.filter(sample_key * total_rows < 1.2 * sample_rows + 100)
    return (
        oversampled.orderBy(sample_key).limit(sample_rows).toArrow().sort_by("vec_id")
    )


def _to_matrix(rows: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), dimensions)


def _slice_batches(batches: Batches, size: int = 1024) -> Batches:
    for batch in batches:
        yield from (batch[start : start + size] for start in range(0, len(batch), size))


def _route_queries(
    batches: Batches, router: Router, sizes: np.ndarray, probes: int, k: int
) -> Iterator[ColumnValues]:
    for batch in _slice_batches(batches):
        ranking = router.ranking(_to_matrix(batch, len(router.centre)))
        ranked_sizes = sizes[ranking]
        is_probed = (np.arange(router.partitions) < probes) | (
            np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
        )
        partitions = to_list_column(ranking[is_probed], offsets(is_probed.sum(axis=1)))
        yield {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "visits": partitions,
        }


def _exact_knn(
    queries: pa.RecordBatch | pa.Table,
    candidates: pa.RecordBatch,
    k: int,
    dimensions: int,
) -> Iterator[ColumnValues]:
    """Yield the exact `k` nearest candidates for each query.

    A matrix product estimates squared distances and shortlists every candidate that could be in the
    top `k` given rounding error. Their distances are then recomputed by direct subtraction.
    """
    if not len(candidates):
        return
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates, dimensions)
    sq_norms = (vectors**2).sum(axis=1)
    for batch in _slice_batches([queries], _QUERY_BATCH_SIZE):
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _to_matrix(
            batch, dimensions
        )
        sq_norm_sums = (query_vectors**2).sum(axis=1)[:, None] + sq_norms
        sq_dists = sq_norm_sums - 2 * query_vectors @ vectors.T
        tolerance = 1e-10 * sq_norm_sums
        kth = min(k, len(vec_ids) - 1)
        cutoff = np.partition(sq_dists + tolerance, kth, axis=1)[:, [kth]]
        query_idx, vec_idx = np.nonzero(
            (sq_dists - tolerance <= cutoff) & (query_ids[:, None] != vec_ids)
        )
        n_chunks = len(query_idx) * dimensions // _EXACT_VALUES_PER_BATCH + 1
        pair_chunks = np.array_split(np.arange(len(query_idx)), n_chunks)
        scores = np.concatenate(
            [
                np.linalg.norm(
                    query_vectors[query_idx[chunk]] - vectors[vec_idx[chunk]], axis=1
                )
                for chunk in pair_chunks
            ]
        )
        bounds = run_bounds(query_idx)
        top_k_positions = concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))
        top_k = np.lexsort([vec_ids[vec_idx], scores, query_idx])[top_k_positions]
        yield {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
            "partition": candidates["partition"].take(vec_idx[top_k]),
        }


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
