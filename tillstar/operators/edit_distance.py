"""An exact similarity join for strings within an edit distance of two.

If the alignment of two such strings is split into equal-width chunks, at most two chunks contain
an edit, and deleting those chunks makes the strings equal. Each string therefore generates all its
deletion signatures, and only strings that share a signature are compared. Short strings use
single-character chunks, which is the classic deletion neighbourhood; longer ones use wider chunks
to bound the number of signatures per string. Strings that share a signature differ in only a few
percent of their characters, so the number of candidate pairs stays close to that of true matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from tillstar.operators.frames import repartition_by_keys
from tillstar.operators.lookup import lookup_join
from tillstar.scratch import materialize

MAX_EDITS = 2
_MAX_CHUNKS = 40


def find_similar_pairs(texts: DataFrame, group_column: str) -> DataFrame:
    """Find pairs of distinct `text` values at most `MAX_EDITS` apart within each group.

    Returns one row per pair: `group_column`, `text`, `other_text` and `distance` in code points.
    """
    join_key = (group_column, "remainder")
    # All signatures of a string are in one partition, so deduplicating them needs no shuffle.
    signatures = _build_deletion_signatures(texts, group_column).distinct()
    shared_signatures = (
        signatures.groupBy(*join_key).count().filter("count > 1").select(*join_key)
    )
    candidates = materialize(
        lookup_join(signatures, {join_key: materialize(shared_signatures)}, "left_semi")
    )
    return (
        lookup_join(
            candidates,
            {join_key: candidates.withColumnRenamed("text", "other_text")},
            "inner",
        )
        .filter("text < other_text")
        .select(group_column, "text", "other_text")
        .distinct()
        .withColumn("distance", levenshtein("text", "other_text", MAX_EDITS))
        .filter("distance >= 0")
    )


def _build_deletion_signatures(texts: DataFrame, group_column: str) -> DataFrame:
    """Hash every variant of each string with two chunks deleted.

    A chunk is one character shorter where the other string has an insertion. Each string also uses
    the chunk width of a string two characters longer, so that it can match strings of that length.
    """
    width_exprs = ", ".join(
        f"int(ceil((length(text) + {extra_length}) / {_MAX_CHUNKS}))"
        for extra_length in (0, MAX_EDITS)
    )
    remainder_expr = """concat(
        left(text, first), substr(text, first + gap + 1, second - first),
        substr(text, second + gap + next_gap + 1))"""
    return (
        repartition_by_keys(texts, "text")
        .selectExpr(group_column, "text", "length(text) AS length")
        .selectExpr("*", f"explode(array_distinct(array({width_exprs}))) AS width")
        .selectExpr("*", "explode(array(width - 1, width)) AS gap")
        .selectExpr("*", "explode(array(width - 1, width)) AS next_gap")
        # A zero-length deletion gives the same result at any offset, so generate it only once.
        .selectExpr("*", "explode(sequence(0, if(gap = 0, 0, length), width)) AS first")
        .selectExpr("*", "if(next_gap = 0, first, length) AS last")
        .selectExpr("*", "explode(sequence(first, last, width)) AS second")
        .selectExpr(group_column, "text", f"xxhash64({remainder_expr}) AS remainder")
    )
