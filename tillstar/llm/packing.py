"""Pack document pieces into training sequences using sum-of-squares bin packing.

Open sequences are counted by remaining capacity, and each piece is placed to minimise the sum of
the squared counts (Csirik et al., 2006). This keeps a few sequences available for every length, so
most are filled exactly. Pieces are hash-partitioned into groups of bounded size, which are packed
in parallel. The wasted space per group barely grows with group size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillstar.llm.arrays import offsets, run_bounds
from tillstar.llm.batches import Batches, ColumnValues, map_groups
from tillstar.llm.staging import stage_with_metrics
from tillstar.operators.frames import repartition_by_keys

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, group_size: int = 50_000
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length` (at most `capacity`).

    Pieces in a sequence are contiguous, starting at offset 0. Every row is packed, including
    duplicates, and a null length is treated as 0. Existing `sequence_id` and `offset` columns are
    replaced; all other columns pass through.
    """
    column_map = {f"_{position}": name for position, name in enumerate(pieces.columns)}
    size = coalesce(col("length").cast("bigint"), lit(0))
    staged_df, metrics = stage_with_metrics(
        pieces.select("*", size, monotonically_increasing_id()).toDF(
            *column_map, "size", "row"
        ),
        count=F.count("*"),
        misfits=count_if(~col("size").between(0, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length between 0 and {capacity}"
        )
    row_hash = xxhash64("row")
    group = pmod(row_hash, lit(metrics["count"] // group_size + 1))
    sizes = staged_df.select(
        "row", "size", row_hash.alias("draw"), group.alias("group")
    )
    placements = map_groups(
        repartition_by_keys(sizes, "group").groupBy("group"),
        partial(_place_group, capacity=capacity),
        "row bigint, sequence_id bigint, offset bigint",
    )
    passthrough_cols = [
        col(temp_name).alias(name)
        for temp_name, name in column_map.items()
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    return staged_df.join(placements, "row").select(
        *passthrough_cols, *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with `ids`, `length`, `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .withColumns({"doc_ids": col("pieces.doc_id"), "offsets": col("pieces.offset")})
        .withColumn("ids", ids)
        .drop("pieces")
    )


def pack_sum_of_squares(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items in input order and return each item's bin id.

    A bin's id is the index of the item that opened it. Ties are broken by tightest fit, and a new
    bin is opened only if its cost is strictly lower.
    """
    # Change in the sum of squares from adding or removing a bin with each remaining capacity (gap).
    # Full bins are not counted, and an empty bin is always available.
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, infeasible := 2**30, np.int32)
    add_cost[0] = remove_cost[capacity] = 0
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    # Zero-size items go in the first bin.
    bins = np.full(len(sizes), np.flatnonzero(sizes)[:1].sum())

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else infeasible
        )

    for item, size in enumerate(sizes.tolist()):
        if not size:
            continue
        remaining = int((add_cost[: capacity + 1 - size] + remove_cost[size:]).argmin())
        bin_id = item
        if remaining + size < capacity:
            bin_id = bins_by_gap[remaining + size].pop()
            update_costs(remaining + size)
        if remaining:
            bins_by_gap[remaining].append(bin_id)
            update_costs(remaining)
        bins[item] = bin_id
    return bins


def _pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack in input order, then repack underfilled bins longest-first while the bin count drops."""
    bins = pack_sum_of_squares(sizes, capacity)
    while True:
        to_repack = np.flatnonzero(np.bincount(bins, sizes)[bins] < capacity)
        to_repack = to_repack[np.argsort(-sizes[to_repack], kind="stable")]
        repacked = to_repack[pack_sum_of_squares(sizes[to_repack], capacity)]
        if len(np.unique(repacked)) >= len(np.unique(bins[to_repack])):
            return bins
        bins[to_repack] = repacked


def _place_group(batches: Batches, capacity: int) -> Iterator[ColumnValues]:
    group = pa.concat_batches(list(batches)).sort_by("draw")
    row_ids = group["row"].to_numpy()
    sizes = group["size"].to_numpy()
    bins = _pack(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    starts = offsets(sizes[order])[:-1]
    bounds = run_bounds(bins[order])
    yield {
        "row": row_ids[order],
        "sequence_id": row_ids[bins[order]],
        "offset": starts - np.repeat(starts[bounds[:-1]], np.diff(bounds)),
    }
