import random

import duckdb
import pyarrow as pa
import regex
from pyspark.sql.functions import col, expr, greatest, length, levenshtein, lit

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    index_by_id,
    make_documents_df,
    brute_force_components,
    mutate_text,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillstar.llm import edit_similarity, line_dedup
from tillstar.llm.edit_similarity import has_few_edits, has_like_ends, is_similar
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.line_sketches import compute_sketches
from tillstar.llm.tiles import TILE_ROWS, filter_matched_rows
from tillstar.session import with_settings


def similar(left, right):
    distance = duckdb.execute("SELECT levenshtein(?, ?)", [left, right]).fetchone()[0]
    return 5 * distance <= max(len(left), len(right))


def brute_force_line_dedup(rows):
    lines = {
        (doc_id, i): line
        for doc_id, text in rows
        for i, line in enumerate(text.split("\n"))
    }
    words = {
        pos: regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())
        for pos, line in lines.items()
    }
    normalized = {pos: " ".join(tokens) for pos, tokens in words.items() if tokens}

    def has_edge(left, right):
        shorter, longer = sorted([len(normalized[left]), len(normalized[right])])
        return 5 * (longer - shorter) <= longer and similar(
            normalized[left], normalized[right]
        )

    roots = brute_force_components(normalized, has_edge)
    retained_lines = {
        pos: line for pos, line in lines.items() if roots.get(pos, pos) == pos
    }
    return {
        doc_id: "\n".join(
            line for pos, line in retained_lines.items() if pos[0] == doc_id
        )
        for doc_id, _ in rows
    }


def rotate_words(text, offset):
    words = text.split()
    return " ".join(words[offset:] + words[:offset])


def test_line_dedup_matches_brute_force(cluster):
    rng, lines = random.Random(1), [
        random_text(seed, 5 + 12 * seed, 500) for seed in range(8)
    ]
    for _ in range(250):
        # Rotation preserves most n-grams, so only edit distance distinguishes these lines.
        variant = mutate_text(rng.choice(lines), rng, rng.randrange(2))
        lines.append(rotate_words(variant, rng.choice([0, 3, 6])))
    lines += [line.upper().replace(" ", ",  ") for line in lines[:20]] + [
        "",
        "---",
        "\r",
    ] * 5
    rng.shuffle(lines)
    rows = [(100 - n, "\n".join(lines[n::60])) for n in range(60)]
    actual = index_by_id(remove_repeated_lines(make_documents_df(cluster, rows)))
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == brute_force_line_dedup(rows)
    assert sum(row["n_lines"] for row in actual.values()) == len(lines)


def test_detects_near_duplicates_with_word_edits_or_typos_across_lengths(spark):
    rng, pairs = random.Random(4), []
    for seed in range(200):
        num_words = rng.choice([2, 3, 5, 7, 12, 20, 60])
        line = variant = random_text(seed, num_words)
        if seed % 2:
            variant = mutate_text(line, rng, 1 + num_words // 8)
        else:
            for pos in rng.sample(range(len(line) - 1), 1 + len(line) // 25):
                variant = f"{variant[:pos]}q{variant[pos + rng.randrange(2) :]}"
        pairs.append((line, variant))
    rows = list(enumerate(map("\n".join, pairs)))
    actual = index_by_id(remove_repeated_lines(make_documents_df(spark, rows)))
    modified_ids = {doc_id for doc_id, row in actual.items() if row["n_removed"]}
    expected_ids = {doc_id for doc_id, pair in enumerate(pairs) if similar(*pair)}
    assert (
        modified_ids <= expected_ids
        and len(modified_ids) >= 0.99 * len(expected_ids) > 100
    )


def test_lines_sharing_only_a_prefix_have_no_band_collisions(spark):
    prefix = random_text("opening", 25)
    lines = [
        f"{prefix} {random.Random(n).randbytes(len(prefix)).hex()}" for n in range(300)
    ]
    lines_df = spark.createDataFrame(pa.table({"id": range(300), "plain": lines}))
    sketches = records(compute_sketches(lines_df, 0.8))
    band_keys = [key for sketch in sketches for key in enumerate(sketch["bands"])]
    assert len(set(band_keys)) == len(band_keys) == 300 * 32


def test_sketch_codegen_stays_within_jit_method_size_limit(spark, capsys):
    lines_df = make_documents_df(spark, [(1, random_text(1, 40))]).toDF("id", "plain")
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        compute_sketches(lines_df, 0.8).explain("codegen")
    method_sizes = regex.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert len(method_sizes) == 4 and all(
        0 < int(size) <= 8000 for size in method_sizes
    )


def test_sketch_matches_minhash_over_all_ngrams(spark):
    lines = [
        random_text(n, 70 + n, vocab_size)[: 129 + n]
        for n in range(150)
        for vocab_size in (1, 999)
    ]
    lines_df = spark.createDataFrame(
        pa.table({"id": range(len(lines)), "plain": lines})
    )
    half_count = "(int((length(plain) - 7) div 2) + 1)"
    ngram_hash = f"hash(int(n div 32), substr(binary(' ' || plain || ' '), at + n div 32 * {half_count}, 9))"
    hashes = f"transform(sequence(1, ({half_count} + 3) & -4), at -> {ngram_hash} ^ shiftleft(n, 27))"
    minhash_df = lines_df.selectExpr(
        "id", f"transform(sequence(0, 63), n -> array_min({hashes})) AS least"
    )
    bands = [
        f"hash(least[{n}], least[{32 + int(f'{n:05b}'[::-1], 2)}])" for n in range(32)
    ]
    expected_df = minhash_df.selectExpr("id", f"array({', '.join(bands)}) AS bands")
    assert index_by_id(
        compute_sketches(lines_df, 0.8).select("id", "bands"), "id"
    ) == index_by_id(expected_df, "id")


def test_normalizes_lines_to_words_regardless_of_separators(spark):
    # The garbled lines are synthetic test data.
    rng = random.Random(12)
    lines = [
        "".join(rng.choices("aÉ7𠀀\u0301    \t,😀", k=n % 30)) for n in range(3000)
    ]
    docs_df = make_documents_df(spark, list(enumerate(lines)))
    actual_df = line_dedup._distinct_lines(
        docs_df.selectExpr("doc_id AS rank", "0 AS variant", "text")
    )
    normalized = {
        " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())) for line in lines
    }
    assert sorted(row["plain"] for row in records(actual_df)) == sorted(
        normalized - {""}
    )


def test_finds_all_near_duplicates_among_many_lines_sharing_a_passage(cluster):
    rng = random.Random(6)
    passage = random_text("passage", 60)[:150]
    affixes = [rng.randbytes(rng.randrange(10, 20)).hex() for _ in range(600)]
    rows = [(n, f"{affixes[2 * n]} {passage} {affixes[2 * n + 1]}") for n in range(300)]
    lines = pa.table(
        {"n": range(300), "plain": [" ".join(text.split()) for _, text in rows]}
    )
    pairs_sql = """SELECT a.n, b.n FROM lines a, lines b
        WHERE 5 * levenshtein(a.plain, b.plain) <= greatest(length(a.plain), length(b.plain))"""
    edges = set(duckdb.connect().from_arrow(lines).query("lines", pairs_sql).fetchall())
    roots = brute_force_components(dict(rows), lambda *pair: pair in edges)
    actual = index_by_id(remove_repeated_lines(make_documents_df(cluster, rows)))
    retained_ids = {doc_id for doc_id, row in actual.items() if not row["n_removed"]}
    assert (
        retained_ids == {n for n in range(300) if roots.get(n, n) == n}
        and 128 < len(retained_ids) < 300
    )


def test_multi_pass_search_retains_only_lines_with_near_duplicates(
    cluster, monkeypatch
):
    rng, texts = random.Random(8), [random_text(seed, 40) for seed in range(400)]
    texts += [mutate_text(text, rng, 2) for text in texts[:20]]
    original_led_pairs = line_dedup._led_pairs
    calls = []

    def spy_led_pairs(members, sketches, min_similarity):
        calls.append((sketches.count(), "bands" in sketches.columns))
        return original_led_pairs(members, sketches, min_similarity)

    monkeypatch.setattr(line_dedup, "_led_pairs", spy_led_pairs)
    monkeypatch.setattr(line_dedup, "_FEW_LINES", 100)
    actual = index_by_id(
        remove_repeated_lines(make_documents_df(cluster, list(enumerate(texts))))
    )
    assert {doc_id for doc_id, row in actual.items() if row["n_removed"]} == set(
        range(400, 420)
    )
    assert calls == [(40, False)]


def test_lines_colliding_in_multiple_bands_are_compared_in_one_bucket(
    spark, monkeypatch
):
    rng, texts = random.Random(10), [random_text(seed, 80) for seed in range(20)]
    texts += [mutate_text(text, rng, 1) for text in texts]
    original_led_pairs = line_dedup._led_pairs
    member_counts = []

    def spy_led_pairs(members, sketches, min_similarity):
        member_counts.append(members.count())
        return original_led_pairs(members, sketches, min_similarity)

    monkeypatch.setattr(line_dedup, "_led_pairs", spy_led_pairs)
    actual = index_by_id(
        remove_repeated_lines(make_documents_df(spark, list(enumerate(texts))))
    )
    assert {doc_id for doc_id, row in actual.items() if row["n_removed"]} == set(
        range(20, 40)
    )
    assert member_counts == [20]


def test_long_candidates_with_common_affixes_match_only_if_similar(cluster):
    prefix = random_text("opening", 150)
    suffix = random_text("ending", 150)
    lines = [
        f"{prefix} {random.Random(n).randbytes(500).hex()} {suffix}" for n in range(3)
    ]
    lines.append(f"x {lines[0]}")
    lines_df = cluster.createDataFrame(pa.table({"id": range(4), "plain": lines}))
    candidates_df = lines_df.selectExpr(
        "1L AS key", "id", "9 AS width", "id AS group", "true AS strays"
    )
    edges_df = line_dedup._find_cross_group_edges(
        candidates_df, compute_sketches(lines_df, 0.8), lines_df, 0.8
    )
    assert records(edges_df) == [{"one": 0, "other": 3}]


def test_skewed_key_finds_all_matches_with_one_shuffle(cluster):
    size = 3 * TILE_ROWS
    skewed_df = cluster.range(2 * size).selectExpr(
        "id % 2 AS key", "id", f"{size} AS size"
    )
    actual_df = filter_matched_rows(skewed_df, expr("one.id + other.id = 5000")).select(
        "id"
    )
    assert sorted(row.id for row in actual_df.collect()) == list(range(5001))
    assert "ReusedExchange" in get_physical_plan(actual_df)


def test_edit_similarity_is_exact(spark):
    rng = random.Random(2)
    pairs = [("", ""), ("", "a"), ("abcde", "abcdx"), ("abcd", "abcx")]
    for _ in range(300):
        text = random_text(rng.random(), rng.randrange(1, 90), rng.choice([2, 1000]))
        pairs.append(
            (
                text,
                rotate_words(
                    mutate_text(text, rng, rng.randrange(15)), rng.randrange(6)
                ),
            )
        )
    pairs_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["one", "other"]))
    actual = records(
        pairs_df.withColumn("alike", is_similar(col("one"), col("other"), 0.8))
    )
    assert [row["alike"] for row in actual] == [
        similar(row["one"], row["other"]) for row in actual
    ]


def test_edit_similarity_is_exact_when_common_prefix_and_suffix_overlap(spark):
    rng, pairs = random.Random(11), []
    for _ in range(3000):
        alphabet = rng.choice(["a", "aé", "abcé😀 "])
        text = variant = "".join(rng.choices(alphabet, k=rng.randrange(150)))
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(variant) + 1)
            insertion = rng.choice("aé x") * rng.randrange(20)
            variant = variant[:pos] + insertion + variant[pos + rng.randrange(20) :]
        pairs.append((text, variant))
    pairs_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["one", "other"]))
    distance = levenshtein("one", "other")
    for threshold_tenths in (2, 8, 10):
        expected = 10 * distance <= (10 - threshold_tenths) * greatest(
            length("one"), length("other")
        )
        actual = is_similar(pairs_df.one, pairs_df.other, threshold_tenths / 10)
        assert not records(pairs_df.filter(~actual.eqNullSafe(expected)))


def test_affix_filter_accepts_all_similar_pairs(spark):
    rng, pairs = random.Random(9), [("", "")]
    for _ in range(3000):
        text = variant = "".join(rng.choices("abcdé😀 ", k=rng.randrange(1, 60)))
        for _ in range(rng.randrange(15)):
            pos = rng.choice(
                [0, max(len(variant) - 1, 0), rng.randrange(len(variant) + 1)]
            )
            variant = (
                variant[:pos]
                + rng.choice(["", "x"])
                + variant[pos + rng.randrange(2) :]
            )
        pairs.append((text, variant))
    pairs_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["one", "other"]))
    for threshold in (0.2, 0.8, 1.0):
        similar_df = pairs_df.filter(has_few_edits(col("one"), col("other"), threshold))
        actual = records(
            similar_df.select(
                has_like_ends(pairs_df.one, pairs_df.other, threshold).alias("passes")
            )
        )
        assert len(actual) > 100 and all(row["passes"] for row in actual)


def test_candidates_with_dissimilar_prefixes_skip_pairwise_alignment(
    cluster, monkeypatch
):
    # With this patch, any pair that reaches the full comparison produces an edge.
    monkeypatch.setattr(line_dedup, "is_similar", lambda *_: lit(True))
    passage = random_text("passage", 60)[:300]
    lines = [f"{random.Random(n).randbytes(80).hex()} {passage}" for n in range(100)]
    lines.append(f"x{lines[0]}")
    lines_df = cluster.createDataFrame(pa.table({"id": range(101), "plain": lines}))
    candidates_df = lines_df.selectExpr(
        "1L AS key", "id", "9 AS width", "id AS group", "true AS strays"
    )
    edges_df = line_dedup._find_cross_group_edges(
        candidates_df, compute_sketches(lines_df, 0.8), lines_df, 0.8
    )
    assert records(edges_df) == [{"one": 0, "other": 100}]


def test_candidate_affixes_are_aligned_only_once(spark, monkeypatch):
    # With these patches, a pair is rejected if the full comparison realigns its prefixes and suffixes.
    monkeypatch.setattr(edit_similarity, "has_like_ends", lambda *_: lit(False))
    monkeypatch.setattr(edit_similarity, "_is_within", lambda *_: lit(False))
    passages = random_text("short", 60), random_text("long", 400)
    lines = [line for passage in passages for line in (passage, f"x {passage} y")]
    lines_df = spark.createDataFrame(pa.table({"id": range(4), "plain": lines}))
    candidates_df = lines_df.selectExpr(
        "1L AS key", "id", "9 AS width", "id AS group", "true AS strays"
    )
    edges_df = line_dedup._find_cross_group_edges(
        candidates_df, compute_sketches(lines_df, 0.8), lines_df, 0.8
    )
    assert sorted(map(tuple, edges_df.collect())) == [(0, 1), (2, 3)]


def test_long_deletion_is_exact_at_edit_distance_threshold(spark):
    text = random_text(5, 4000).replace("w", "é")[:17_000]
    variants = [
        text[:3000] + text[3000 + num_deleted :] for num_deleted in (1850, 3400, 3401)
    ]
    variants += [
        f"?{text[1:3000]}{text[3000 + num_deleted :]}" for num_deleted in (3399, 3400)
    ]
    pairs_df = spark.createDataFrame(pa.table({"one": [text] * 5, "other": variants}))
    for left, right in [pairs_df.columns, pairs_df.columns[::-1]]:
        actual = records(
            pairs_df.select(is_similar(col(left), col(right), 0.8).alias("alike"))
        )
        assert [row["alike"] for row in actual] == [True, True, False, True, False]


def test_inserted_passage_is_accepted_without_full_alignment(spark, monkeypatch):
    monkeypatch.setattr(edit_similarity, "has_few_edits", lambda *_: lit(False))
    text = random_text(7, 1000)[:3000]
    pair = [text, text[:1000] + text[1450:]]
    pairs_df = spark.createDataFrame(pa.table({"one": pair, "other": pair[::-1]}))
    is_match = is_similar(col("one"), col("other"), 0.8).alias("alike")
    assert [row["alike"] for row in records(pairs_df.select(is_match))] == [True, True]


def test_word_edits_in_repetitive_text_skip_full_alignment(spark, monkeypatch):
    monkeypatch.setattr(edit_similarity, "has_few_edits", lambda *_: lit(False))
    left = " ".join(["abcde"] * 1000)
    right = " ".join(["abcde", "abcdefg"] * 500)
    pairs_df = spark.createDataFrame(pa.table({"one": [left], "other": [right]}))
    assert pairs_df.select(is_similar(pairs_df.one, pairs_df.other, 0.8)).first()[0]


def test_common_affixes_are_trimmed_before_full_alignment(spark, monkeypatch):
    def has_few_edits_if_short(left, *args):
        return (length(left) <= 1000) & has_few_edits(left, *args)

    monkeypatch.setattr(edit_similarity, "has_few_edits", has_few_edits_if_short)
    monkeypatch.setattr(edit_similarity, "_is_within", lambda *_: lit(False))
    text = random_text(12, 1000)
    pairs_df = spark.createDataFrame(
        pa.table({"one": [text], "other": [text[:3000] + text[4000:]]})
    )
    assert pairs_df.select(is_similar(pairs_df.one, pairs_df.other, 0.8)).first()[0]


def test_distinguishes_very_long_texts_with_same_vocabulary(spark):
    left = random_text(1, 60_000, 500)
    right = random_text(2, 60_000, 500)
    pairs_df = spark.createDataFrame(
        pa.table({"one": [left] * 2, "other": [right, left[900:]]})
    )
    is_match = is_similar(col("one"), col("other"), 0.8).alias("alike")
    assert [row["alike"] for row in records(pairs_df.select(is_match))] == [False, True]


def test_handles_edge_case_rows_long_lines_and_conflicting_columns(spark):
    long_line = random_text(0, 40_000)
    edited_line = f"{random_text(1, 30)} {mutate_text(long_line, random.Random(3), 5)}"
    rows = [
        (1, "Été!\n\nété"),
        (1, "Été!\n\nété"),
        (None, "ÉTÉ\nnew"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, long_line), (5, f"{edited_line}\nend")]
    actual = records(
        remove_repeated_lines(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    actual_tuples = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_removed"]) for row in actual
    ]
    assert sorted(actual_tuples, key=repr) == [
        (1, "Été!\n", 3, 1),
        (1, "Été!\n", 3, 1),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, long_line, 1, 0),
        (5, "end", 2, 1),
        (None, "new", 2, 1),
    ]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_table(spark):
    assert not records(remove_repeated_lines(make_documents_df(spark, [])))
