"""An exact edit similarity check that accepts most similar texts without a full alignment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    ceil,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    position,
    right,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

SEGMENT_LENGTH = 4096
_SHORT_SEGMENT_LENGTH = 64
_ANCHOR_LENGTH = 12
# Unrelated prose needs more than one edit per this many characters. Affects performance only.
_CHARACTERS_PER_EDIT = 1.5

_AffixExtractor = Callable[[Column, Column], Column]


def is_similar(
    one: Column, other: Column, min_similarity: float, affixes_checked: bool = False
) -> Column:
    """Check whether `1 - edit distance / length of the longer text` is at least `min_similarity`.

    Edits are first counted word by word, then in short segments. Both counts are upper bounds, so
    pairs they reject fall back to the exact distance. `affixes_checked` indicates that the texts
    have already passed `has_like_ends`, and affects performance only.
    """
    max_length = greatest(F.length(one), F.length(other))
    # Segment alignment recovers from insertions in the second text, so put the longer text second.
    is_shorter = F.length(one) < F.length(other)
    pair = struct(
        when(is_shorter, one).otherwise(other).alias("first"),
        when(is_shorter, other).otherwise(one).alias("second"),
        greatest(sqrt(max_length).cast("int"), lit(_SHORT_SEGMENT_LENGTH)).alias(
            "width"
        ),
        _allowed_edits(max_length, min_similarity).cast("int").alias("allowed"),
    )

    def check_pair(pair: Column) -> Column:
        first = pair.first
        second = pair.second
        max_edits = pair.allowed

        def check_stripped_pair(stripped: Column) -> Column:
            return _is_within_edit_budget(
                stripped, min_similarity, max_edits, affixes_checked
            )

        return (F.length(second) - F.length(first) <= max_edits) & (
            _is_within_wordwise_distance(first, second, max_edits)
            | _is_within(first, second, pair.width, max_edits)
            | _evaluate_once(_strip_common_affixes(first, second), check_stripped_pair)
        )

    return (one == other) | _evaluate_once(pair, check_pair)


def has_like_ends(
    one: Column, other: Column, min_similarity: float, shared_length: Column | int = 0
) -> Column:
    """Check that neither the prefixes nor the suffixes alone exceed the texts' edit budget.

    Removing the same number of characters from the same end of two texts never increases their
    distance, so all similar texts pass. Most that share only a passage or vocabulary do not.
    `shared_length` is the number of characters already stripped from both texts, which still count
    towards their length.
    """

    def check_affixes(max_length: Column) -> Column:
        max_edits = _allowed_edits(max_length + shared_length, min_similarity).cast(
            "int"
        )
        trim_length = max_length - ceil(max_edits * _CHARACTERS_PER_EDIT).cast("int")
        prefixes, suffixes = (
            [end(text, F.length(text) - trim_length) for text in (one, other)]
            for end in (left, right)
        )
        # A Levenshtein threshold this close to the length would skip few steps and slow the rest.
        return (levenshtein(*prefixes) <= max_edits) & (
            levenshtein(*suffixes) <= max_edits
        )

    return _evaluate_once(greatest(F.length(one), F.length(other)), check_affixes)


def has_few_edits(
    one: Column, other: Column, min_similarity: float, shared_length: Column | int = 0
) -> Column:
    """Check similarity using only the exact distance. Faster than `is_similar` for short texts."""
    max_length = greatest(F.length(one), F.length(other)) + shared_length
    return _is_within_edit_distance(
        one, other, _allowed_edits(max_length, min_similarity).cast("int")
    )


def has_compatible_length(one: Column, other: Column, min_similarity: float) -> Column:
    """Check whether texts with these two lengths can reach `min_similarity`."""
    return F.abs(one - other) <= _allowed_edits(greatest(one, other), min_similarity)


def _allowed_edits(length: Column, min_similarity: float) -> Column:
    return floor(length * (1 - min_similarity) + 1e-9)


def _is_within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    # `F.levenshtein` only accepts a constant threshold.
    return call_function("levenshtein", one, other, max_edits) >= 0


def _is_within_edit_budget(
    stripped: Column, min_similarity: float, max_edits: Column, affixes_checked: bool
) -> Column:
    """Check whether the edit distance between the `stripped` texts is at most `max_edits`.

    The exact distance costs O(length * max_edits), so the affix check and an alignment in segments
    of `SEGMENT_LENGTH` characters run first when they are cheaper.
    """
    first = stripped.first
    second = stripped.second
    length = F.length(stripped.second)
    is_short = length <= 2 * _CHARACTERS_PER_EDIT * max_edits
    is_checked = lit(affixes_checked) & (stripped.shared < _ANCHOR_LENGTH)
    may_match = (
        is_short
        | is_checked
        | has_like_ends(first, second, min_similarity, stripped.shared)
    )
    segments_match = (max_edits > SEGMENT_LENGTH / 2) & _is_within(
        first, second, lit(SEGMENT_LENGTH), max_edits
    )
    return may_match & (
        segments_match | has_few_edits(first, second, min_similarity, stripped.shared)
    )


def _strip_common_affixes(one: Column, other: Column) -> Column:
    """Strip the common prefix and suffix from both texts, which preserves their edit distance.

    Returns a struct of the remaining texts, `first` and `second`, and the number of characters
    stripped from each, `shared`.
    """

    def strip_affix(
        pair: Column, end: _AffixExtractor, opposite_end: _AffixExtractor
    ) -> Column:
        texts = {"first": pair.first, "second": pair.second}

        def trim_texts(affix_length: Column) -> Column:
            remainders = [
                opposite_end(text, F.length(text) - affix_length).alias(name)
                for name, text in texts.items()
            ]
            return struct(*remainders, (pair.shared + affix_length).alias("shared"))

        return _evaluate_once(_common_affix_length(*texts.values(), end), trim_texts)

    original = struct(one.alias("first"), other.alias("second"), lit(0).alias("shared"))
    without_prefix = _evaluate_once(
        original, lambda pair: strip_affix(pair, left, right)
    )
    return _evaluate_once(without_prefix, lambda pair: strip_affix(pair, right, left))


def _common_affix_length(one: Column, other: Column, end: _AffixExtractor) -> Column:
    """Binary search for the length of the common prefix or suffix, as selected by `end`."""

    def extend_match(matched_length: Column, bit: Column) -> Column:
        candidate = matched_length + call_function("shiftleft", lit(1), bit)
        return when(end(one, candidate) == end(other, candidate), candidate).otherwise(
            matched_length
        )

    min_length = least(F.length(one), F.length(other))
    bits = sequence(F.length(F.bin(min_length)) - 1, lit(0), lit(-1))
    return least(aggregate(bits, lit(0), extend_match), min_length)


def _is_within_wordwise_distance(
    one: Column, other: Column, max_edits: Column
) -> Column:
    """Check whether aligning the texts' words by position takes at most `max_edits` edits."""

    def count_edits(word: Column, other_word: Column) -> Column:
        max_length = greatest(F.length(word), F.length(other_word))
        return (
            when(word == other_word, 0)
            .when(max_length <= _SHORT_SEGMENT_LENGTH, levenshtein(word, other_word))
            .otherwise(max_length)
        )

    def check_words(words: Column) -> Column:
        total = aggregate(
            zip_with(words[0], words[1], count_edits), lit(0), lambda acc, x: acc + x
        )
        return (array_size(words[0]) == array_size(words[1])) & (total <= max_edits)

    return _evaluate_once(array(split(one, " "), split(other, " ")), check_words)


def _is_within(one: Column, other: Column, width: Column, max_edits: Column) -> Column:
    """Check whether aligning the texts segment by segment takes at most `max_edits` edits.

    A segment of `other` ends where it matches the anchor: the start of the next segment of `one`.
    """

    def align_segment(state: Column, start: Column) -> Column:
        context = struct(
            one.substr(start, width).alias("stretch"),
            one.substr(start + width, lit(_ANCHOR_LENGTH)).alias("landmark"),
            other.substr(state.at, 2 * width + max_edits - state.edits).alias("ahead"),
        )
        remainder = other.substr(state.at, F.length(other))

        def advance(context: Column) -> Column:
            aligned_segment = _find_aligned_segment(context, remainder, width)
            return _evaluate_once(
                aligned_segment,
                lambda aligned: _advance_alignment(state, context.stretch, aligned),
            )

        return when(state.edits > max_edits, state).otherwise(
            _evaluate_once(context, advance)
        )

    initial_state = struct(lit(1).alias("at"), lit(0).alias("edits"))
    starts = sequence(lit(1), greatest(F.length(one), lit(1)), width)
    return aggregate(starts, initial_state, align_segment).edits <= max_edits


def _find_aligned_segment(context: Column, remainder: Column, width: Column) -> Column:
    anchor_pos = position(context.landmark, context.ahead)
    return (
        when(context.landmark == "", remainder)
        .when(context.ahead.startswith(context.stretch), context.stretch)
        .otherwise(
            left(context.ahead, when(anchor_pos > 0, anchor_pos - 1).otherwise(width))
        )
    )


def _advance_alignment(
    state: Column, segment: Column, aligned_segment: Column
) -> Column:
    edits = when(segment == aligned_segment, 0).otherwise(
        levenshtein(segment, aligned_segment)
    )
    return struct(
        (state.at + F.length(aligned_segment)).alias("at"),
        (state.edits + edits).alias("edits"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]
