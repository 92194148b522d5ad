"""A many-to-many join whose tasks stay small however many rows share a key. Built-ins only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstar.llm.staging import stage_and_count
from tillstar.operators.frames import repartition_by_keys
from tillstar.operators.lookup import lookup_join

TILE_ROWS = 1024
_COSTLY_TILE_ROWS = 128
# The size of a key's group is estimated from as many values as leave this many for a full tile.
_PROBES_PER_TILE = 16
_TILE_KEYS = ["key", "row", "column"]


def tiled_join(
    left: DataFrame, right: DataFrame, condition: Column, *, is_costly: bool = False
) -> DataFrame:
    """The (`key`, `one`, `other`) of two (key, value) tables that meet `condition`.

    The rows of a crowded key are dealt over a grid of tiles, in which every two of them meet once.
    Estimates decide the grid and thus only the spread of the work, never its result. Both tables
    are read more than once, so they should be cheap to compute. A condition that `is_costly` gets
    smaller tiles, which are dealt to all tasks however few bytes they hold.
    """
    left, right, tile = _assign_tiles(left, right, is_costly)
    return left.join(right, tile).filter(condition).select("key", "one", "other")


def tiled_semi_join(
    left: DataFrame, right: DataFrame, sizes: tuple[str, str], condition: Column
) -> DataFrame:
    """The (`key`, `one`) that have a partner in `tiled_join`, once per tile that holds any.

    Beside `key` and `value`, both tables have the `sizes` of the key's left and right group.
    """
    height, width = (ceil(col(size) / TILE_ROWS) for size in sizes)
    left, right = _replicate_across_grid(
        left.select("key", "value", height, width).toDF(
            "key", "one", "height", "width"
        ),
        right.select("key", "value", height, width).toDF(
            "key", "other", "height", "width"
        ),
    )
    right = right.withColumnsRenamed({name: f"other_{name}" for name in _TILE_KEYS})
    meets = [col(name) == col(f"other_{name}") for name in _TILE_KEYS]
    return left.join(right, [*meets, condition], "semi").select("key", "one")


def filter_matched_rows(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows that, as `one`, meet `condition` with an `other` row of their `key`.

    Rows have an `id`, and the `size` of their key's group, which is cut into blocks. Every two
    blocks make a tile, and a row is returned once per tile that holds a partner. If `condition`
    reads the same columns of both sides, they share a single shuffle.
    """
    blocks = ceil(col("size") / TILE_ROWS)
    dealt = rows.withColumn("block", pmod(xxhash64("id"), blocks)).withColumn(
        "facing", explode(sequence(lit(0), blocks - 1))
    )
    meets = expr(
        "one.key = other.key"
        " AND least(one.block, one.facing) = least(other.block, other.facing)"
        " AND greatest(one.block, one.facing) = greatest(other.block, other.facing)"
        " AND (one.block != other.block OR one.block = one.facing)"
    )
    found = dealt.alias("one").join(dealt.alias("other"), meets & condition, "semi")
    return found.select(rows.columns)


def _assign_tiles(
    left: DataFrame, right: DataFrame, is_costly: bool
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both tables with a row for each of its tiles, and the columns that name a tile."""
    tile_rows = _COSTLY_TILE_ROWS if is_costly else TILE_ROWS
    left = left.toDF("key", "one")
    right = right.toDF("key", "other")
    grids, crowded = stage_and_count(
        _sample_keys(left, "one", tile_rows, is_left=True)
        .unionAll(_sample_keys(right, "other", tile_rows, is_left=False))
        .groupBy("key")
        .agg(
            _estimate_tile_count(col("is_left")).alias("height"),
            _estimate_tile_count(~col("is_left")).alias("width"),
        )
        .filter("height > 1 OR width > 1")
    )
    if not crowded and not is_costly:
        return left, right, ["key"]
    left, right = _replicate_across_grid(
        lookup_join(left, {"key": grids}), lookup_join(right, {"key": grids})
    )
    return (
        repartition_by_keys(left, *_TILE_KEYS),
        repartition_by_keys(right, *_TILE_KEYS),
        _TILE_KEYS,
    )


def _replicate_across_grid(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Send each `one` along a row of its `height` by `width` grid, each `other` down a column."""
    left = left.select(
        "key",
        "one",
        _hash_to_tile("one", "height").alias("row"),
        _explode_tile_indices("width").alias("column"),
    )
    right = right.select(
        "key",
        "other",
        _explode_tile_indices("height").alias("row"),
        _hash_to_tile("other", "width").alias("column"),
    )
    return left, right


def _sample_keys(
    side: DataFrame, value: str, tile_rows: int, is_left: bool
) -> DataFrame:
    probed = pmod(F.hash(value), lit(tile_rows // _PROBES_PER_TILE)) == 0
    return side.filter(probed).select("key", lit(is_left).alias("is_left"))


def _estimate_tile_count(is_counted: Column) -> Column:
    return ceil(count_if(is_counted) / _PROBES_PER_TILE)


def _hash_to_tile(value: str, tiles: str) -> Column:
    return pmod(xxhash64(value), greatest(tiles, lit(1)))


def _explode_tile_indices(tiles: str) -> Column:
    return explode(sequence(lit(0), greatest(tiles, lit(1)) - 1))
