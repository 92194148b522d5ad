"""MinHash sketches of line n-grams for LSH bucketing, using only built-in Spark functions.

A sketch has 64 MinHash values, 32 from each half of the line. Each of its 32 bands combines one
value from each half into a key. Edits shift text only slightly, so similar lines have similar
halves, whereas lines that merely share common words or one passage rarely do. Lines whose halves
have n-gram Jaccard similarity J match on a band with probability J ** 2: they almost always share
a bucket at J = 0.4, and about 75% of the time at J = 0.2. Short lines have too few n-grams to be
split, so they use 64 bands of three MinHash values computed over the whole line.

Changing a word affects few n-grams, but a typo in every word affects most of them, so such
duplicates can be missed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, get, shiftright, when

from tillstar.session import with_settings

_NUM_MINHASHES = 64
_MINHASHES_PER_HALF = _NUM_MINHASHES // 2
# All pairwise differences are distinct, so no two bands share more than one MinHash value.
_BAND_OFFSETS = (0, 1, 3)
# Maps maximum line length in characters to n-gram width in bytes. Short lines need short n-grams
# to tolerate edits, and long lines need long n-grams to be distinguishable.
_NGRAM_WIDTH_BY_LENGTH = {16: 2, 32: 3, 48: 4, 128: 7, math.inf: 9}
_MIN_SPLIT_WIDTH = 7
# Unrelated lines that share a band match in few signature bytes beyond those of that band.
_LEAST_EQUAL_WHOLE, _LEAST_EQUAL_HALVED = 10, 7
# Updating the minima costs more than hashing, so each row batches several n-grams from each half.
# This count must fit in one hexadecimal digit.
_NGRAMS_PER_ROW = 12
_PREFIX_SUM_NIBBLES = 0x0111_1111_1111_1111
# Skip overflow checks: the sums in a sketch cannot overflow, and there are several per n-gram.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
_LINE_COLUMNS = ["id", "length", "width", "brief"]
# Lines of up to this many characters are barely larger than their signature, so are stored inline.
_SHORT_LINE_LENGTH = 128
_HASH_MASK = 2**31 - 1
_HASH_MULTIPLIERS = [
    int(random.Random(seed).random() * _HASH_MASK) | 1 for seed in range(_NUM_MINHASHES)
]


def compute_sketches(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the `id`, `length`, n-gram `width`, `bands` and `signature` of each `plain` line.

    Each line is sketched at its own width and at the width of any longer line it could match.
    `brief` holds the text of short lines and is null otherwise.
    """
    length = col("length")
    widths = [
        when((length > lower_bound * min_similarity) & (length <= upper_bound), width)
        for lower_bound, (upper_bound, width) in zip(
            [0, *_NGRAM_WIDTH_BY_LENGTH], _NGRAM_WIDTH_BY_LENGTH.items()
        )
    ]
    # Unlike strings, binary values can be sliced at any offset without scanning from the start.
    with_widths = (
        lines.selectExpr(
            "id", "plain", "length(plain) AS length", "binary(plain) AS bytes"
        )
        .withColumn("brief", when(length <= _SHORT_LINE_LENGTH, col("plain")))
        .withColumn("width", explode(array(*widths)))
        .filter("width IS NOT NULL")
    )
    should_split = col("width") >= _MIN_SPLIT_WIDTH
    with with_settings(lines.sparkSession, _ANSI_DISABLED_CONF):
        return _sketch_by_halves(with_widths.filter(should_split)).unionAll(
            _sketch_whole_lines(with_widths.filter(~should_split))
        )


def band_keys(sketches: DataFrame, pass_index: int, num_passes: int) -> DataFrame:
    """Return a bucket `key` for each band in the given pass, with `id`, `length` and `width`."""
    slice_size = f"(size(bands) div {num_passes})"
    bands = f"posexplode(slice(bands, {pass_index} * {slice_size} + 1, {slice_size})) AS (n, value)"
    exploded = sketches.selectExpr(
        "id", "length", "width", f"{pass_index} * {slice_size} AS skipped", bands
    )
    key = "shiftleft(bigint(value), 16) | shiftleft(width, 8) | (skipped + n) AS key"
    return exploded.selectExpr(key, "id", "length", "width")


def signatures_may_match(one: Column, other: Column, width: Column) -> Column:
    """Check whether two signatures of n-gram `width` match in more bytes than expected by chance."""

    def count_unequal_bytes(bits: Column) -> Column:
        # Mask alternate bytes and add 0xFF, so each nonzero byte carries into the next one.
        carried = bits.bitwiseAND(0x00FF_00FF_00FF_00FF) + 0x00FF_00FF_00FF_00FF
        return bit_count(carried.bitwiseAND(0x0100_0100_0100_0100))

    differences = [
        get(one, n).bitwiseXOR(get(other, n)) for n in range(_NUM_MINHASHES // 8)
    ]
    num_unequal = sum(
        count_unequal_bytes(shiftright(bits, shift))
        for bits in differences
        for shift in (0, 8)
    )
    min_equal = when(width >= _MIN_SPLIT_WIDTH, _LEAST_EQUAL_HALVED).otherwise(
        _LEAST_EQUAL_WHOLE
    )
    return _NUM_MINHASHES - num_unequal >= min_equal


def _sketch_whole_lines(lines: DataFrame) -> DataFrame:
    ngrams = (
        _pad_lines(lines, "width - 1")
        .selectExpr("*", "explode(sequence(1, length(padded) - width + 1)) AS start")
        .selectExpr(
            "*", f"xxhash64(substr(padded, start, width)) & {_HASH_MASK} AS gram"
        )
    )
    hash_exprs = [
        f"(gram * {multiplier}) & {_HASH_MASK}" for multiplier in _HASH_MULTIPLIERS
    ]
    bands = [
        [(n + offset) % _NUM_MINHASHES for offset in _BAND_OFFSETS]
        for n in range(_NUM_MINHASHES)
    ]
    return _pack_signatures(_aggregate_minhashes(ngrams, hash_exprs), bands)


def _sketch_by_halves(lines: DataFrame) -> DataFrame:
    offsets = range(_NGRAMS_PER_ROW)
    ngram_hashes = [
        f"hash({side}, substr(padded, start + {side} * half + {offset}, width)) AS gram{side}_{offset}"
        for side in (0, 1)
        for offset in offsets
    ]
    # Each half has a multiple of four n-grams. Its last row may repeat some, which MinHash ignores.
    ngrams = (
        _pad_lines(lines, "1")
        .selectExpr("*", "greatest(int((length(padded) - width) div 2) + 1, 1) AS half")
        .selectExpr(
            "*", f"greatest(((half + 3) & -4) - {_NGRAMS_PER_ROW - 1}, 1) AS last"
        )
        .selectExpr("*", f"explode(sequence(1, half, {_NGRAMS_PER_ROW})) AS due")
        .selectExpr("*", "least(due, last) AS start")
        .selectExpr("*", *ngram_hashes)
    )
    # Each XOR mask on the top five bits makes a different bin (1/32 of the hash space) sort first.
    hash_exprs = [
        f"get(sorted{side}, ({_bin_start(side, n)}) % {_NGRAMS_PER_ROW}) ^ shiftleft({n}, 27)"
        for side in (0, 1)
        for n in range(_MINHASHES_PER_HALF)
    ]
    minhashes = _densify_bins(
        _aggregate_minhashes(
            _sort_half_hashes(_sort_half_hashes(ngrams, 0), 1), hash_exprs
        )
    )
    # Adjacent bins may hold the same n-gram, so use bit reversal to pair them with distant bins.
    bands = [
        [n, _MINHASHES_PER_HALF + int(f"{n:05b}"[::-1], 2)]
        for n in range(_MINHASHES_PER_HALF)
    ]
    return _pack_signatures(minhashes, bands)


def _sort_half_hashes(ngrams: DataFrame, side: int) -> DataFrame:
    """Sort each row's hashes for one half and compute bin offsets, avoiding a full scan per bin.

    There are 16 bins per sign, whose offsets are packed into the hexadecimal digits of one integer.
    """
    hash_columns = [f"gram{side}_{offset}" for offset in range(_NGRAMS_PER_ROW)]
    increments = {
        column: f"shiftright({_PREFIX_SUM_NIBBLES}L, shiftright({column}, 25) & 60)"
        for column in hash_columns
    }
    sum_terms = {
        "negatives": [f"shiftrightunsigned({column}, 31)" for column in hash_columns],
        "low_counts": [
            f"({increment} & shiftright({column}, 31))"
            for column, increment in increments.items()
        ],
        "all_counts": increments.values(),
    }
    return ngrams.selectExpr(
        "*",
        f"sort_array(array({', '.join(hash_columns)})) AS sorted{side}",
        *[f"{' + '.join(terms)} AS {name}{side}" for name, terms in sum_terms.items()],
    )


def _bin_start(side: int, bin_index: int) -> str:
    """Return a SQL expression for a bin's offset in the hashes sorted by `_sort_half_hashes`."""
    is_low = bin_index < _MINHASHES_PER_HALF // 2
    counts = f"low_counts{side}" if is_low else f"all_counts{side} - low_counts{side}"
    nibble = f"int(shiftright({counts}, {60 - bin_index % 16 * 4}) & 15)"
    return nibble if is_low else f"negatives{side} + {nibble}"


def _densify_bins(minhashes: DataFrame) -> DataFrame:
    """Fill empty bins by propagating minima across the bins of each half, one bit flip at a time."""
    for bit in (1, 2, 4, 8, 16):
        min_exprs = [
            f"least(least{n}, least{n ^ bit} ^ shiftleft({bit}, 27))"
            for n in range(_NUM_MINHASHES)
        ]
        minhashes = _select_line_columns(
            minhashes, [f"{expr} AS least{n}" for n, expr in enumerate(min_exprs)]
        )
    return minhashes


def _pad_lines(lines: DataFrame, pad_length_expr: str) -> DataFrame:
    padding = f"binary(space({pad_length_expr}))"
    return lines.selectExpr("*", f"concat({padding}, bytes, {padding}) AS padded")


def _aggregate_minhashes(ngrams: DataFrame, hash_exprs: Sequence[str]) -> DataFrame:
    # The minima are never null. Marking them non-nullable shortens the generated code downstream.
    minhashes = [
        F.expr(f"coalesce(min({expr}), 0) AS least{n}")
        for n, expr in enumerate(hash_exprs)
    ]
    return ngrams.groupBy(_LINE_COLUMNS).agg(*minhashes)


def _pack_signatures(minhashes: DataFrame, bands: Sequence[Sequence[int]]) -> DataFrame:
    """Hash each band's MinHash values and pack the low byte of every value into the signature."""
    band_hashes = [f"hash({', '.join(f'least{n}' for n in band)})" for band in bands]
    low_bytes = [
        f"shiftleft(least{n} & 255L, {n % 8 * 8})" for n in range(_NUM_MINHASHES)
    ]
    packed_longs = [
        " | ".join(low_bytes[n : n + 8]) for n in range(0, _NUM_MINHASHES, 8)
    ]
    columns = [
        f"array({', '.join(band_hashes)}) AS bands",
        f"array({', '.join(packed_longs)}) AS signature",
    ]
    return _select_line_columns(minhashes, columns)


def _select_line_columns(minhashes: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Reading each column twice makes codegen emit a separate method, small enough to JIT-compile.
    return minhashes.selectExpr(
        *[f"greatest({name}, {name}) AS {name}" for name in _LINE_COLUMNS], *columns
    )
