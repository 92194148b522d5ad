"""Shopping baskets and exact product co-occurrence counts.

A basket is the set of products that one customer bought in one store on one day. Most are small,
but a guest account in a web store can cover the whole catalogue, so baskets are split by size:

* A *small* basket is a bounded-length array, so its pair count is a bounded multiple of its size.
* A *large* basket stays one row per product and is never exploded into pairs. Known pairs are
  looked up in bitmaps of the large baskets, and `ProductEquivalenceClasses` handles all others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    zeroifnull,
)

from tillstar.functions.measures import is_valid_id
from tillstar.operators.frames import top_per_group
from tillstar.operators.lookup import lookup_join
from tillstar.operators.numbering import number_rows
from tillstar.operators.twins import WORK_PER_TILE, ProductEquivalenceClasses
from tillstar.scratch import materialize
from tillstar.session import run_concurrently

PAIR_KEYS = ["product_id", "other_id"]
SMALL_BASKET_LINES = 128

_BASKET_KEYS = ("customer_id", "store_id", "sale_date")
_WORDS_PER_BITMAP = 16


@dataclass(frozen=True)
class Baskets:
    """The baskets in a set of sales facts, each with a numeric id.

    Attributes:
        small: One row per small `basket`, with its sorted `products`.
        large: One row per large `basket` and `product_id`; None if no basket is large.
        twins: Equivalence classes of the products in large baskets; None if no basket is large.
        count: The total number of baskets.
        large_count: The number of large baskets.
    """

    small: DataFrame
    large: DataFrame | None
    twins: ProductEquivalenceClasses | None
    count: int
    large_count: int

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        small_lines: int = SMALL_BASKET_LINES,
        tile_work: int = WORK_PER_TILE,
    ) -> Baskets:
        """Build baskets from facts with valid customer and product ids and a non-null store id."""
        lines = facts.select("sale_id", *_BASKET_KEYS, "product_id").filter(
            is_valid_id("customer_id")
            & is_valid_id("product_id")
            & col("store_id").isNotNull()
        )
        large_keys = (
            lines.groupBy(*_BASKET_KEYS)
            .count()
            .filter(col("count") > small_lines)
            .drop("count")
        )
        numbered_large = number_rows(large_keys, "basket", 0, count=F.count("*"))
        large_count = numbered_large.measures["count"]
        if large_count:
            lines = lookup_join(lines, {_BASKET_KEYS: numbered_large.rows})

        def build_small_baskets() -> tuple[DataFrame, int]:
            small_basket_lines = (
                lines.filter("basket IS NULL") if large_count else lines
            )
            products = sort_array(collect_set("product_id")).alias("products")
            product_arrays = (
                small_basket_lines.repartition(*_BASKET_KEYS)
                .groupBy(*_BASKET_KEYS)
                .agg(products)
                .select("products")
            )
            numbered_small = number_rows(
                product_arrays, "basket", numbered_large.next_number, count=F.count("*")
            )
            return numbered_small.rows, numbered_small.measures["count"]

        def build_large_baskets() -> (
            tuple[DataFrame | None, ProductEquivalenceClasses | None]
        ):
            if not large_count:
                return None, None
            large = materialize(
                lines.select("basket", "product_id").dropna().distinct()
            )
            return large, ProductEquivalenceClasses.of(large, tile_work)

        results = run_concurrently(
            facts.sparkSession, [build_small_baskets, build_large_baskets]
        )
        (small, small_count), (large, equivalence_classes) = results
        return cls(
            small, large, equivalence_classes, small_count + large_count, large_count
        )

    def lines(self) -> DataFrame:
        """Return one row per `basket` and `product_id`."""
        lines = self.small.select("basket", explode("products").alias("product_id"))
        return lines if self.large is None else lines.unionByName(self.large)

    def supports(self) -> DataFrame:
        """Return each product's `support`: the number of baskets that contain it."""
        return _count_support(self.lines())

    def small_pairs(self) -> DataFrame:
        """Return the product pairs that co-occur in a small basket, lower id first.

        `in_small` and `in_large` count the small and large baskets that contain both products.
        """
        pairs = (
            self._small_pair_rows()
            .groupBy(*PAIR_KEYS)
            .agg(F.count("*").alias("in_small"))
        )
        if self.large is None:
            return pairs.withColumn("in_large", lit(0))
        pairs = materialize(pairs)
        return (
            pairs.unionByName(
                _count_shared_baskets(pairs, self.large), allowMissingColumns=True
            )
            .groupBy(*PAIR_KEYS)
            .agg(
                *[
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("in_small", "in_large")
                ]
            )
        )

    def top_companions(self, top_n: int) -> DataFrame:
        """Return each product's `top_n` co-purchases by shared `baskets`, with the rank in `place`.

        Each result either shares a small basket with the product, or is in its top `top_n` by
        large baskets alone. Ties go to the lower id.
        """

        def select_top_pairs(pairs: DataFrame) -> DataFrame:
            return top_per_group(
                pairs, ["product_id"], [desc("baskets"), "other_id"], top_n
            )

        pairs = symmetrize_pairs(self.small_pairs()).selectExpr(
            *PAIR_KEYS, "in_small + in_large AS baskets"
        )
        if self.twins is None:
            return select_top_pairs(pairs)
        candidates = (
            select_top_pairs(pairs)
            .drop("place")
            .unionByName(self.twins.best_companions(top_n))
        )
        return select_top_pairs(
            candidates.groupBy(*PAIR_KEYS).agg(F.max("baskets").alias("baskets"))
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs that co-occur in at least `min_baskets` baskets, lower id first."""
        pairs = (
            self.small_pairs()
            .filter(f"in_small + in_large >= {min_baskets}")
            .select(*PAIR_KEYS)
        )
        if self.twins is None:
            return pairs
        return pairs.unionByName(self.twins.frequent_pairs(min_baskets)).distinct()

    def holding(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair and `basket` containing it; `product_id` is the rarer product."""
        oriented_pairs = materialize(_orient_pairs_by_support(pairs, self.lines()))
        small_matches = lookup_join(
            symmetrize_pairs(self._small_pair_rows()),
            {tuple(PAIR_KEYS): oriented_pairs},
            "left_semi",
        )
        if self.large is None:
            return small_matches
        candidates = lookup_join(self.large, {"product_id": oriented_pairs}, "inner")
        other_lines = self.large.withColumnRenamed("product_id", "other_id")
        return small_matches.unionByName(
            candidates.join(other_lines, ["basket", "other_id"], "left_semi")
        )

    def _small_pair_rows(self) -> DataFrame:
        """Explode each small `basket` into one row per product pair, lower id first."""
        indexed_products = self.small.selectExpr(
            "*", "posexplode(products) AS (index, other_id)"
        )
        lower_ids_expr = "explode(slice(products, 1, index)) AS product_id"
        return indexed_products.selectExpr("basket", lower_ids_expr, "other_id")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each product pair in both directions."""
    value_columns = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.selectExpr("*", "explode(array(false, true)) AS swapped").selectExpr(
        *_swap_pair_if("swapped"), *value_columns
    )


def _count_shared_baskets(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return partial `in_large` counts that sum to the number of baskets each pair shares.

    Each product's baskets are packed into bitmaps, so one comparison covers 1,024 baskets.
    """
    word_indices = range(_WORDS_PER_BITMAP)
    word_index_expr = f"basket div 64 % {_WORDS_PER_BITMAP}"
    bit_mask_expr = "shiftleft(1L, int(basket % 64))"
    bits = array(
        *[
            expr(f"bit_or(if({word_index_expr} = {index}, {bit_mask_expr}, 0L))")
            for index in word_indices
        ]
    )
    block = expr(f"basket div {64 * _WORDS_PER_BITMAP} AS block")
    bitmaps = materialize(lines.groupBy("product_id", block).agg(bits.alias("bits")))
    bitmap_lookups = {
        "product_id": bitmaps,
        ("other_id", "block"): bitmaps.toDF("other_id", "block", "other_bits"),
    }
    oriented_pairs = _orient_pairs_by_support(pairs, bitmaps)
    for key, table in bitmap_lookups.items():
        oriented_pairs = lookup_join(oriented_pairs, {key: table}, "inner")
    shared_count_expr = " + ".join(
        f"bit_count(bits[{index}] & other_bits[{index}])" for index in word_indices
    )
    partial_counts = oriented_pairs.selectExpr(
        *_swap_pair_if("product_id > other_id"), f"{shared_count_expr} AS in_large"
    )
    return partial_counts.filter("in_large > 0")


def _orient_pairs_by_support(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return pairs with both products in `lines`, with the lower-support one as `product_id`.

    Joining `lines` on the rarer product avoids fanning out a best seller's rows.
    """
    supports = materialize(_count_support(lines))
    support_lookups = {
        "product_id": supports,
        "other_id": supports.toDF("other_id", "other_support"),
    }
    has_higher_support = (
        "(support, product_id) > (other_support AS support, other_id AS product_id)"
    )
    return lookup_join(pairs, support_lookups, "inner").selectExpr(
        *_swap_pair_if(has_higher_support)
    )


def _swap_pair_if(condition: str) -> list[str]:
    return [
        f"if({condition}, other_id, product_id) AS product_id",
        f"if({condition}, product_id, other_id) AS other_id",
    ]


def _count_support(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count("*").alias("support"))
