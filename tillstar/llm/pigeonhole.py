"""Find pairs of 64-bit fingerprints within a Hamming distance, using only built-in functions."""

from __future__ import annotations

import math
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    when,
    xxhash64,
)

from tillstar.llm.tiles import tiled_join

_BIT_MASKS = [*(2**position for position in range(63)), -(2**63)]


def find_pairs_by_blocks(
    fingerprints: DataFrame, approx_count: int, max_distance: int
) -> DataFrame:
    """Return each fingerprint pair (`one`, `other`) within `max_distance` bits exactly once.

    The input has about `approx_count` distinct `fingerprint` values. Matching fingerprints differ
    in at most `max_distance` blocks, so masking out each combination of that many blocks gives a
    join key. More blocks produce more and longer keys. The block count is the smallest that makes
    collisions between unrelated fingerprints rare; it does not affect the result.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be between 0 and 8 bits")
    min_key_bits = math.log2(approx_count + 1)
    num_blocks = next(
        n
        for n in count(max_distance + 1)
        if 64 * (1 - max_distance / n) >= min_key_bits
    )
    masks = [
        sum(
            bit
            for position, bit in enumerate(_BIT_MASKS)
            if position % num_blocks not in ignored
        )
        for ignored in combinations(range(num_blocks), max_distance)
    ]

    def build_join_key(col_name: str, mask: Column) -> Column:
        return xxhash64(mask, col(col_name).bitwiseAND(mask))

    mask_cols = [lit(mask).cast("bigint") for mask in masks]
    keyed_df = fingerprints.withColumn("mask", explode(array(*mask_cols)))
    keyed_df = keyed_df.select(
        build_join_key("fingerprint", col("mask")), "fingerprint"
    )
    diff_bits = col("one").bitwiseXOR(col("other"))
    first_mask = coalesce(
        *[when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in mask_cols]
    )
    join_condition = (
        (bit_count(diff_bits) <= max_distance)
        & (col("one") < col("other"))
        & (col("key") == build_join_key("one", first_mask))
    )
    return tiled_join(keyed_df, keyed_df, join_condition).drop("key")
