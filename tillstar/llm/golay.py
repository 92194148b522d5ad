"""The perfect binary Golay code, used as a locality-sensitive hash for 23-bit words.

Each of the 2**23 words is within Hamming distance 3 of exactly one of 4,096 codewords. If two words
differ in one bit, the nearest codeword of each is therefore within distance 4 of the other. Every
word has either one or six codewords within that distance.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

from tillstar.llm.arrays import offsets, concat_ranges

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of codewords within 4 bits of each word, nearest first, and per-word offsets."""
    error_patterns, bounds = _build_syndrome_table()
    syndromes = _compute_syndromes(words)
    counts = np.diff(bounds)[syndromes]
    codewords = (
        np.repeat(words, counts)
        ^ error_patterns[concat_ranges(bounds[syndromes], counts)]
    )
    return codewords >> _CHECK_BITS, offsets(counts)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    bits = [1 << position for position in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(flipped) for weight in range(5) for flipped in combinations(bits, weight)]
    )
    syndromes = _compute_syndromes(error_patterns)
    return error_patterns[np.argsort(syndromes, kind="stable")], offsets(
        np.bincount(syndromes)
    )
