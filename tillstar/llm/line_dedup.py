"""Remove near-duplicate lines, keeping one per group, using only built-in Spark functions.

Exact duplicates are collapsed first. The distinct lines are then bucketed by the MinHash bands of
their n-grams, and candidate pairs are verified by edit distance. Buckets hold only numeric values;
long texts are joined back only for candidate lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    floor,
    get,
    isnull,
    lag,
    lead,
    lit,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.corpus import KEY, Corpus
from tillstar.llm.edit_similarity import (
    has_few_edits,
    has_like_ends,
    has_compatible_length,
    is_similar,
)
from tillstar.llm.graph import find_component_roots
from tillstar.llm.line_sketches import band_keys, signatures_may_match, compute_sketches
from tillstar.llm.staging import staged, staged_alone, stage_and_count
from tillstar.llm.tiles import tiled_join, tiled_semi_join, filter_matched_rows
from tillstar.operators.frames import (
    filter_without_pushdown,
    repartition_by_keys,
    union_all,
)
from tillstar.operators.lookup import lookup_join
from tillstar.session import run_concurrently, with_settings

_LETTERS = r"\p{L}\p{N}\p{M}"
_WORD = f"[{_LETTERS}]+"
# Capture a run of space-separated words in a single match.
_PHRASE = f"[{_LETTERS}](?:[{_LETTERS} ]*[{_LETTERS}])?"
# Above this line count, process in multiple passes, each freeing its disk space for the next.
_FEW_LINES = 250_000
_SKETCH_PASSES, _BAND_PASSES = 2, 4
# Above this many characters, aligning two lines costs far more than shuffling them to another task.
_LONG_LINE_THRESHOLD = 2048
_SKETCH_KEY = ["id", "width"]
# The sketch columns that rule out most dissimilar pairs.
_SUMMARY_COLUMNS = ("width", "length", "signature", "brief")
_SPARK_CONF = {
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Otherwise common subexpressions of an expensive predicate run before the cheap predicates.
    "spark.sql.subexpressionElimination.skipForShortcutExpr": "true",
    # The distinct lines stay on disk throughout, and Snappy compresses text poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}


def remove_repeated_lines(
    documents: DataFrame, *, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the first line, by `doc_id` and line number, of each connected group of similar lines.

    Lines are normalised to lowercase alphanumeric words. Two lines are connected if their sketches
    share a band and `1 - edit distance / length of the longer line` is at least `min_similarity`.
    Differences in case, spacing and punctuation therefore never hide a duplicate, and changed words
    rarely do; see `line_sketches` for the probabilities. Lines without words are always kept.

    Returns the documents with the cleaned `text`, `n_lines` and `n_removed`. A null text has no
    lines. See the package documentation for how null ids, duplicate rows and other columns are
    handled.
    """
    corpus = Corpus.of(documents)
    with with_settings(spark := documents.sparkSession, _SPARK_CONF):
        first_occurrences = staged_alone(
            spark, lambda: _find_first_occurrences(corpus.texts, min_similarity)
        )
    return _rebuild_documents(corpus.joined(first_occurrences))


def _find_first_occurrences(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return `firsts` for each document: the line numbers that occur first in their groups."""
    lines, count = stage_and_count(_distinct_lines(texts))
    groups = staged_alone(
        texts.sparkSession, lambda: _cluster_lines(lines, count, min_similarity)
    )
    positions = lines.select("id", "place").join(groups, "id", "left")
    first_occurrences = positions.groupBy(coalesce("group", "id")).agg(
        F.min("place").alias("place")
    )
    first_occurrences = repartition_by_keys(first_occurrences.select("place.*"), *KEY)
    return first_occurrences.groupBy(KEY).agg(collect_list("number").alias("firsts"))


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised line (`plain`) with its first position (`place`) and an `id`.

    Ids are stable only once the result is staged. Frequent lines get lower ids so that they become
    bucket leaders, since most variants are similar to their original.
    """
    lines = texts.select(*KEY, posexplode(split("text", "\n")).alias("number", "line"))
    line = col("line")
    single_spaced = when(
        line.contains("  "), regexp_replace(line, "  +", " ")
    ).otherwise(line)
    normalised = array_join(
        regexp_extract_all(lower(single_spaced), lit(_PHRASE), 0), " "
    )
    frequency_offset = shiftleft(floor(log2("copies")), 57)
    return (
        lines.filter(line.rlike(_WORD))
        .groupBy(normalised.alias("plain"))
        .agg(F.min(struct(*KEY, "number")).alias("place"), F.count("*").alias("copies"))
        .select(
            "plain",
            "place",
            (monotonically_increasing_id() - frequency_offset).alias("id"),
        )
    )


def _cluster_lines(lines: DataFrame, count: int, min_similarity: float) -> DataFrame:
    """Map each line `id` to its `group`, the minimum id in its component, omitting the roots.

    Lines are first compared with the leader of each of their buckets, then with other members only
    if they are still in different groups. This preserves connectivity while avoiding an all-pairs
    comparison within large groups of variants.
    """
    stage_isolated = partial(staged_alone, lines.sparkSession)
    sketches = stage_isolated(lambda: _find_candidates(lines, count, min_similarity))
    bucketed = sketches.selectExpr("explode(keys) AS key", "length", *_SKETCH_KEY)

    def pair_with_leaders() -> tuple[DataFrame, DataFrame]:
        members = staged(_get_bucket_members(bucketed))
        return members, stage_isolated(
            lambda: _led_pairs(members, sketches, min_similarity)
        )

    fetch_texts = partial(
        staged, lines.join(sketches, "id", "semi").select("id", "plain")
    )
    (members, leader_pairs), texts = run_concurrently(
        lines.sparkSession, [pair_with_leaders, fetch_texts]
    )
    edges = stage_isolated(lambda: _verify_pairs(leader_pairs, texts, min_similarity))
    groups = stage_isolated(lambda: _build_components(edges))
    candidates = stage_isolated(
        lambda: _find_cross_group_candidates(members, sketches, groups, min_similarity)
    )
    if candidates.isEmpty():
        return groups
    cross_group_edges = stage_isolated(
        lambda: _find_cross_group_edges(candidates, sketches, texts, min_similarity)
    )
    return _merge_components(groups, cross_group_edges)


def _build_components(edges: DataFrame) -> DataFrame:
    """Build connected components from edges that point from line id `one` to a lower id `other`.

    Most components are stars centred on an original, so only edges between stars need traversing.
    """
    stars = staged(edges.groupBy("one").agg(F.min("other")).toDF("id", "group"))
    lookups = {side: stars.toDF(side, f"of_{side}") for side in ("one", "other")}
    cross_star_edges = lookup_join(edges, lookups).select(
        "of_one", coalesce("of_other", "other")
    )
    return _merge_components(stars, cross_star_edges).distinct()


def _merge_components(groups: DataFrame, cross_group_edges: DataFrame) -> DataFrame:
    """Merge the `groups` that are connected by `cross_group_edges`."""
    roots = find_component_roots(cross_group_edges).toDF("group", "lowest")
    relabelled = lookup_join(groups, {"group": roots}).selectExpr(
        "id", "coalesce(lowest, group) AS group"
    )
    return relabelled.unionAll(roots)


def _find_candidates(lines: DataFrame, count: int, min_similarity: float) -> DataFrame:
    """Return sketch summaries that share buckets with a likely duplicate, and those bucket `keys`.

    Chance collisions are filtered out here, so all other sketches can be discarded. Each pass
    compares fewer summaries than there are lines, so its disk usage does not grow with bucket size.
    """
    is_large = count > _FEW_LINES

    def split_by_hash(df: DataFrame, column: str, num_passes: int) -> list[DataFrame]:
        batch_id = pmod(xxhash64(column), lit(num_passes))
        return (
            [df.filter(batch_id == n) for n in range(num_passes)] if is_large else [df]
        )

    sketches = union_all(
        map(
            staged,
            split_by_hash(
                compute_sketches(lines, min_similarity), "id", _SKETCH_PASSES
            ),
        )
    )
    num_passes = _BAND_PASSES if is_large else 1
    collisions = union_all(
        staged(
            _find_bucket_collisions(band_keys(sketches, n, num_passes), min_similarity)
        )
        for n in range(num_passes)
    )
    collisions, num_collisions = stage_and_count(collisions.distinct())
    summaries = sketches.select("id", *_SUMMARY_COLUMNS)
    is_candidate = expr(
        "one.id != other.id AND one.width = other.width"
    ) & _is_candidate_pair(min_similarity)
    candidates = union_all(
        staged(
            filter_matched_rows(batch.join(summaries, _SKETCH_KEY), is_candidate).drop(
                "size"
            )
        )
        for batch in split_by_hash(
            collisions, "key", num_collisions // max(count, 1) + 1
        )
    )
    return candidates.groupBy(summaries.columns).agg(collect_set("key").alias("keys"))


def _find_bucket_collisions(bucketed: DataFrame, min_similarity: float) -> DataFrame:
    """Return lines that share a bucket with a line of compatible length, and the bucket `size`.

    Each bucket `key` is replaced with a hash of its members. Duplicates collide in most of their
    bands, so this collapses buckets with identical members into one.
    """
    bucket_window = Window.partitionBy("key")
    length = col("length")
    prev_compatible, next_compatible = (
        has_compatible_length(
            length,
            offset_func(length).over(bucket_window.orderBy(length)),
            min_similarity,
        )
        for offset_func in (lag, lead)
    )
    bucket_size = F.count("*").over(bucket_window)
    collisions = bucketed.withColumn("size", bucket_size).filter("size > 1")
    compatible = collisions.withColumn(
        "fits", prev_compatible | next_compatible
    ).filter("fits")
    members_hash = bit_xor(xxhash64(*_SKETCH_KEY)).over(bucket_window)
    return compatible.select(
        members_hash.alias("key"), bucket_size.alias("size"), *_SKETCH_KEY
    )


def _collect_keys_by_sketch(members: DataFrame) -> DataFrame:
    return members.groupBy(_SKETCH_KEY).agg(
        sort_array(collect_set("key")).alias("keys")
    )


def _get_bucket_members(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's lines except its `leader` (the minimum id), with the bucket `size`."""
    bucket_window = Window.partitionBy("key")
    return bucketed.select(
        "*",
        F.min("id").over(bucket_window).alias("leader"),
        min_by("length", "id").over(bucket_window).alias("leader_length"),
        F.count("*").over(bucket_window).alias("size"),
    ).filter("id != leader")


def _led_pairs(
    members: DataFrame, sketches: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each member with its bucket leader, using their sketches to drop chance collisions."""
    compatible = members.filter(
        has_compatible_length(col("length"), col("leader_length"), min_similarity)
    )
    pairs = staged(compatible.select("id", "leader", "width").distinct())
    summaries = sketches.select("id", "width", struct(*_SUMMARY_COLUMNS))
    lookups = {
        ("id", "width"): summaries.toDF("id", "width", "one"),
        ("leader", "width"): summaries.toDF("leader", "width", "other"),
    }
    candidates = lookup_join(pairs, lookups, "inner").filter(
        _is_candidate_pair(min_similarity)
    )
    return candidates.selectExpr("id AS one", "leader AS other").distinct()


def _find_cross_group_candidates(
    members: DataFrame, sketches: DataFrame, groups: DataFrame, min_similarity: float
) -> DataFrame:
    """Return members that share a bucket with a likely duplicate from a different group.

    At least one line in each such pair is outside the bucket leader's group, as flagged by `strays`.
    Members carry their sketch summaries, so chance collisions are filtered out during the join and
    never materialised as pairs.
    """
    group_lookups = {"id": groups, "leader": groups.toDF("leader", "leader_group")}
    group = coalesce("group", "id")
    is_outside_leader_group = group != coalesce("leader_group", "leader")
    labelled = staged(
        lookup_join(members.filter("size > 2"), group_lookups).select(
            "key",
            "id",
            "width",
            group.alias("group"),
            is_outside_leader_group.alias("strays"),
        )
    )
    bucket_counts = labelled.groupBy("key").agg(
        F.count("*").alias("n_lines"),
        count_if("strays").alias("n_straying"),
        count_if(~col("strays")).alias("n_settled"),
    )
    detail_lookups = {
        "key": staged(bucket_counts.filter("n_straying > 0")),
        ("id", "width"): sketches.select("id", *_SUMMARY_COLUMNS),
    }
    line = struct("id", "group", "strays", *_SUMMARY_COLUMNS).alias("value")
    lines = staged(
        lookup_join(labelled, detail_lookups, "inner").select(
            *bucket_counts.columns, line
        )
    )
    other_group_lines = lines.filter("value.strays")
    leader_group_lines = lines.filter("NOT value.strays")
    is_candidate = expr("one.group != other.group") & _is_candidate_pair(min_similarity)
    join_inputs = [
        (other_group_lines, lines, ("n_straying", "n_lines")),
        (leader_group_lines, other_group_lines, ("n_settled", "n_straying")),
    ]
    candidates = union_all(
        tiled_semi_join(*inputs, is_candidate) for inputs in join_inputs
    )
    return candidates.select(
        "key", "one.id", "one.width", "one.group", "one.strays"
    ).distinct()


def _find_cross_group_edges(
    candidates: DataFrame, sketches: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pairs of groups that are connected by similar candidate lines.

    Each pair of lines is compared in only one of their shared buckets. Texts are shuffled once per
    tile rather than once per pair, which matters when many lines share a passage without being
    similar. Only long lines that pass the affix check are reshuffled as pairs, so that no single
    tile has to align them all.
    """
    summaries = sketches.select("id", *_SUMMARY_COLUMNS)
    details = staged(
        _collect_keys_by_sketch(candidates)
        .join(summaries, _SKETCH_KEY)
        .join(texts, "id")
    )
    line = struct("id", "group", "strays", *_SUMMARY_COLUMNS, "keys", "plain").alias(
        "line"
    )
    bucketed = staged(candidates.join(details, _SKETCH_KEY).select("key", line))
    text_columns = (col("one.plain"), col("other.plain"))
    is_long = col("one.length") > _LONG_LINE_THRESHOLD
    affixes_checked = True
    join_condition = (
        expr("one.group != other.group AND (one.id < other.id OR NOT other.strays)")
        & _is_candidate_pair(min_similarity)
        & _is_assigned_bucket()
        & has_like_ends(*text_columns, min_similarity)
        & (is_long | is_similar(*text_columns, min_similarity, affixes_checked))
    )
    pair_hash = xxhash64("one.id", "other.id")
    pairs = (
        tiled_join(
            bucketed.filter("line.strays"), bucketed, join_condition, is_costly=True
        )
        .select(
            pair_hash,
            "one.group",
            "other.group",
            *[when(is_long, text) for text in text_columns],
        )
        .toDF("pair", "one", "other", "of_one", "of_other")
    )
    long_texts = col("of_one"), col("of_other")
    is_match = isnull("of_one") | is_similar(
        *long_texts, min_similarity, affixes_checked
    )
    return (
        filter_without_pushdown(repartition_by_keys(pairs, "pair"), is_match)
        .select("one", "other")
        .distinct()
    )


def _is_assigned_bucket() -> Column:
    """Check whether `key` is the shared bucket selected by hashing the ids of `one` and `other`.

    This distributes the pairs of a large cluster across all of its buckets.
    """
    shared_keys = array_intersect("one.keys", "other.keys")
    pair_hash = F.hash(col("one.id").bitwiseXOR(col("other.id")))
    return get(shared_keys, pmod(pair_hash, array_size(shared_keys))) == col("key")


def _is_candidate_pair(min_similarity: float) -> Column:
    """Check whether the lines with sketch summaries `one` and `other` may be similar."""
    lengths, signatures, short_texts = (
        (col(f"one.{name}"), col(f"other.{name}"))
        for name in ("length", "signature", "brief")
    )
    return (
        has_compatible_length(*lengths, min_similarity)
        & signatures_may_match(*signatures, col("one.width"))
        & coalesce(has_few_edits(*short_texts, min_similarity), lit(True))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pairs whose texts meet `min_similarity`."""
    lookups = {side: texts.toDF(side, f"of_{side}") for side in ("one", "other")}
    is_match = is_similar(col("of_one"), col("of_other"), min_similarity)
    return filter_without_pushdown(
        repartition_by_keys(lookup_join(pairs, lookups), "one", "other"), is_match
    ).select("one", "other")


def _rebuild_documents(corpus: Corpus) -> DataFrame:
    """Rebuild each document from the lines listed in `firsts` and the lines without words."""
    lines = col("lines")
    wordless_indices = array_compact(
        transform(lines, lambda line, n: when(~line.rlike(_WORD), n))
    )
    retained_indices = sort_array(concat(coalesce("firsts", array()), wordless_indices))
    df = corpus.rows.withColumn("lines", split("text", "\n")).withColumn(
        "kept", retained_indices
    )
    return Corpus(df, corpus.names).with_results(
        text=array_join(transform("kept", lambda index: get(lines, index)), "\n"),
        n_lines=zeroifnull(array_size(lines)).cast("bigint"),
        n_removed=zeroifnull(array_size(lines) - array_size("kept")).cast("bigint"),
    )
