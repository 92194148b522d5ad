"""Tests for generic operators against brute force, with a third of the rows skewed to one key."""

import itertools
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillstar.functions.kernels import find_local_roots
from tillstar.functions.measures import count_rows_and_keys
from tillstar.operators.components import connected_components
from tillstar.operators.edit_distance import find_similar_pairs
from tillstar.operators.lookup import (
    get_broadcast_threshold,
    find_hot_keys,
    lookup_join,
)
from tillstar.operators.numbering import number_rows


def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 != 1 THEN id END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(cluster, how):
    df = skewed(cluster)
    lookup_df = make_df(
        cluster, [(7, "hot"), (8, "cold"), (None, "none")], key="bigint", label="string"
    )
    assert collect_sorted_rows(
        lookup_join(df, {"key": lookup_df}, how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("row_id", ["sale_id", "anything"])
def test_lookup_join_distributes_colocated_hot_key_across_partitions(cluster, row_id):
    df = cluster.range(0, 30_000, numPartitions=3).selectExpr(
        f"id AS {row_id}", "if(id < 10000, 7, id) AS key"
    )
    joined = lookup_join(
        df, {"key": cluster.range(100).selectExpr("id AS key", "-id AS value")}
    )
    partition_ids = collect_sorted_rows(
        joined.withColumn("task", spark_partition_id()), "task"
    )
    assert max(Counter(partition_ids).values()) < 1.2 * 30_000 / 4


def test_lookup_join_broadcasts_only_small_tables(spark):
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed(spark), {"key": small_df})
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed(spark), {"key": large_df})
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("512", 512), ("64b", 64), ("3k", 3072), ("2GB", 2**31)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    session = spark.newSession()
    assert get_broadcast_threshold(session) == 10 * 2**20
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(session) == size


def test_hot_keys_are_cached_until_table_changes(spark, target, monkeypatch):
    skewed(spark).where("key IS NOT NULL").write.parquet(target)
    hot_keys = find_hot_keys(spark.read.parquet(target), ["key", "id"])
    assert len(hot_keys["key"]) == 1 and not hot_keys["id"]
    with monkeypatch.context() as patch:
        reloaded_df = spark.read.parquet(target).selectExpr("-id AS other", "key")
        patch.setattr(type(reloaded_df), "count", lambda _: pytest.fail("probed twice"))
        assert find_hot_keys(reloaded_df, ["key"]) == {"key": hot_keys["key"]}
    spark.range(5000).selectExpr("id", "-1L AS key").write.mode("append").parquet(
        target
    )
    assert len(find_hot_keys(spark.read.parquet(target), ["key"])["key"]) == 2


def test_row_numbers_are_unique_stable_and_nearly_contiguous(spark):
    numbered = number_rows(skewed(spark), "number", 100)
    rows = collect_sorted_rows(numbered.rows, "number", "id")
    assert len(dict(rows)) == 30_000 and rows == collect_sorted_rows(
        numbered.rows, "number", "id"
    )
    assert 100 <= rows[0][0] and rows[-1][0] < numbered.next_number <= 30_200


def test_row_and_distinct_key_counts_are_exact(spark):
    ids = [0, 0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 64, None]
    counts = count_rows_and_keys(
        make_df(spark, [(value,) for value in ids], id="bigint"), "id"
    )
    assert collect_sorted_rows(counts) == [(11, 8)]


@pytest.fixture(scope="module")
def grouped_rows():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "z", "", None]
    return [
        (rng.choice(groups), position, rng.randint(-5, 5)) for position in range(400)
    ]


def brute_force_components(edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping]
        components.append(frozenset(edge).union(*overlapping))
    return set(components)


def group_by_label(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    assert all(label in nodes for label, nodes in groups.items())
    return set(map(frozenset, groups.values()))


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
    )
)
def test_local_roots_match_brute_force_components(edges):
    roots = find_local_roots(pd.DataFrame(edges, columns=["node", "other"]), seed=1)
    assert group_by_label(
        zip(roots["node"], roots["leader"])
    ) == brute_force_components(edges)


def test_connected_components_with_long_chain_star_graph_and_extreme_ids(cluster):
    edges = [(n, n + 1) for n in range(150)] + [(-1, -n) for n in range(2, 100)]
    edges += [(2**63 - 1, -(2**63)), (500, 501), (501, 500)]
    labels = connected_components(
        make_df(cluster, edges, node="bigint", other="bigint")
    )
    assert group_by_label(
        collect_sorted_rows(labels, "node", "component")
    ) == brute_force_components(edges)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def test_similar_pairs_match_brute_force_for_short_and_long_strings(spark):
    rng, groups = random.Random(1), defaultdict(set)
    for length in (1, 3, 12, 39, 40, 41, 80, 130):
        original = rng.choices("ab é🐾", k=length)
        for _ in range(20):
            chars = list(original)
            for _ in range(rng.choice([0, 1, 1, 2])):
                position = rng.randint(0, len(chars))
                chars[position : position + rng.randint(0, 1)] = rng.choice(
                    ["", "a", "🐾"]
                )
            groups[length].add("".join(chars) or "a")
    expected = [
        (group, left, right, distance)
        for group, texts in groups.items()
        for left, right in itertools.combinations(sorted(texts), 2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    assert (
        collect_sorted_rows(
            find_similar_pairs(make_df(spark, rows, size="int", text="string"), "size")
        )
        == expected
    )


def test_similar_pairs_with_repeated_characters_and_shared_prefix(cluster):
    texts = [
        "a" * 40,
        "a" * 39,
        "a" * 36,
        *(f"shop {chr(0x4E00 + n)}" for n in range(120)),
    ]
    df = make_df(cluster, [(1, text) for text in texts], size="int", text="string")
    pairs = find_similar_pairs(df, "size")
    assert collect_sorted_rows(pairs.groupBy("distance").count()) == [
        (1, 1 + 120 * 119 // 2)
    ]
