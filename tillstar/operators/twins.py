"""Compute product co-occurrence in large baskets without materializing every product pair.

Products that appear in exactly the same large baskets form an *equivalence class* (`twin_set`),
represented by one member. A basket with a third of all sales therefore costs no more than its own
line items. Co-occurrence between classes is a sparse matrix product. Spark splits it into tiles of
similar cost, and each tile is reduced to a few rows per class in the task that computes it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillstar.functions.kernels import count_overlaps, top_overlaps
from tillstar.operators.frames import repartition_by_keys, top_per_group
from tillstar.operators.lookup import lookup_join
from tillstar.schema import to_ddl
from tillstar.scratch import materialize

WORK_PER_TILE = 1_000_000
"""Target number of class co-occurrences counted per tile; each uses about 100 bytes."""


@dataclass(frozen=True)
class ProductEquivalenceClasses:
    """Products grouped into classes whose members appear in exactly the same large baskets.

    Attributes:
        members: Each `product_id` with its class id, `twin_set`: the class's lowest product id.
        pieces: One row per `basket` and `band`, with arrays of class ids (`sets`) and their
            `sizes`. Classes are hash-partitioned into bands, and a tile is a pair of bands. Array
            length is roughly bounded by the square root of the work per tile.
    """

    members: DataFrame
    pieces: DataFrame

    @classmethod
    def of(
        cls, line_items: DataFrame, tile_work: int = WORK_PER_TILE
    ) -> ProductEquivalenceClasses:
        """Build classes from distinct (`basket`, `product_id`) rows. Input must not be empty."""
        # Two independent 64-bit checksums identify each set of baskets without collecting it.
        checksums = [bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)]
        products = materialize(
            line_items.groupBy("product_id").agg(array(*checksums).alias("digest"))
        )
        classes = materialize(
            products.groupBy("digest").agg(
                F.min("product_id").alias("twin_set"), count("*").alias("size")
            )
        )
        members = lookup_join(products, {"digest": classes}).select(
            "product_id", "twin_set"
        )

        line_items = line_items.withColumnRenamed("product_id", "twin_set")
        line_items = lookup_join(
            line_items, {"twin_set": classes.drop("digest")}, "inner"
        )
        total_work = (
            line_items.groupBy("basket")
            .count()
            .agg(F.sum(F.pow("count", 2)))
            .first()[0]
        )
        band = pmod(F.hash("twin_set"), math.ceil(math.sqrt(total_work / tile_work)))
        basket_bands = (
            line_items.groupBy("basket", band.alias("band"))
            .agg(collect_list(struct("twin_set", "size")).alias("held"))
            .selectExpr("basket", "band", "held.twin_set AS sets", "held.size AS sizes")
        )
        return cls(members, materialize(basket_bands))

    def best_companions(self, top_n: int) -> DataFrame:
        """Return a superset of each product's `top_n` co-occurring products, by shared `baskets`.

        Ties are broken by lowest id, so only the lowest ids in the top classes can qualify.
        Each step keeps `top_n + 1` rows, since one of them may be the product itself.
        """
        limit = top_n + 1
        overlaps = self._reduce_tiles(
            lambda tile: top_overlaps(tile, limit), "twin_set", "other_set", "baskets"
        )
        top_classes = top_per_group(
            overlaps, ["twin_set"], [desc("baskets"), "other_set"], limit
        )
        lowest_ids = top_per_group(
            self.members, ["twin_set"], ["product_id"], limit
        ).selectExpr("twin_set AS other_set", "product_id AS other_id")
        candidates = lookup_join(
            materialize(top_classes.drop("place")), {"other_set": lowest_ids}, "inner"
        )
        candidates = top_per_group(
            candidates, ["twin_set"], [desc("baskets"), "other_id"], limit
        )
        return (
            lookup_join(self.members, {"twin_set": materialize(candidates)}, "inner")
            .where("product_id != other_id")
            .select("product_id", "other_id", "baskets")
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the product pairs, lower id first, that share at least `min_baskets` baskets."""
        class_pairs = self._reduce_tiles(
            lambda tile: tile[tile["baskets"] >= min_baskets], "twin_set", "other_set"
        )
        return (
            class_pairs.join(self.members, "twin_set")
            .join(self.members.toDF("other_id", "other_set"), "other_set")
            .where("product_id < other_id")
            .select("product_id", "other_id")
        )

    def neighbour_counts(self) -> DataFrame:
        """For each product, count the other products that share a basket with it."""
        partial_counts = self._reduce_tiles(
            lambda tile: tile.groupby("twin_set", as_index=False)["other_size"].sum(),
            "twin_set",
            "other_size",
        )
        total_counts = partial_counts.groupBy("twin_set").agg(
            (F.sum("other_size") - 1).alias("neighbours")
        )
        return lookup_join(self.members, {"twin_set": materialize(total_counts)}).drop(
            "twin_set"
        )

    def _reduce_tiles(
        self, reducer: Callable[[pd.DataFrame], pd.DataFrame], *columns: str
    ) -> DataFrame:
        """Apply `reducer` to each tile's `count_overlaps` result and select `columns`."""

        def reduce_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return reducer(count_overlaps(left, right))[list(columns)]

        other_bands = self.pieces.selectExpr("basket", "band AS band_met")
        band_pairs = lookup_join(
            repartition_by_keys(self.pieces, "basket", "band"),
            {"basket": other_bands},
            "inner",
        )
        sides = [
            band_pairs.selectExpr(
                f"concat({tile_key_parts})", "basket", "sets", "sizes"
            )
            for tile_key_parts in ("band, '/', band_met", "band_met, '/', band")
        ]
        left, right = (
            repartition_by_keys(df.toDF("tile", "basket", "sets", "sizes"), "tile")
            for df in sides
        )
        tiles = left.groupBy("tile").cogroup(right.groupBy("tile"))
        return tiles.applyInPandas(
            reduce_tile, to_ddl(dict.fromkeys(columns, "bigint"))
        )
