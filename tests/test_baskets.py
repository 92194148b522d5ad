"""Test market basket analyses against brute force, using low thresholds to cover every path."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.support import make_fact, collect_sorted_rows, make_table_df
from tillstar.models.copurchases import (
    find_top_associations,
    find_frequent_itemsets,
    page_rank,
)
from tillstar.operators.baskets import Baskets


def make_basket_facts_df(spark, contents):
    line_items = [
        make_fact(0, customer_id=customer, product_id=product)
        for customer, products in enumerate(contents, 1)
        for product in products
    ]
    invalid_keys = [
        {"customer_id": 0},
        {"customer_id": None},
        {"product_id": 0},
        {"store_id": None},
    ]
    return make_table_df(
        spark,
        "fact_sales",
        line_items + [make_fact(0, **overrides) for overrides in invalid_keys],
    )


def compute_expected_weights(contents):
    weights = defaultdict(Counter)
    for products in contents:
        for product, other in itertools.permutations(set(products), 2):
            weights[product][other] += 1
    return weights


@pytest.fixture(scope="module")
def contents():
    """Generate small baskets, overlapping large ones, a huge one and a large single-product one."""
    rng = random.Random(1)
    catalogue = [-3, *range(1, 30), 2**63 - 1]
    small_baskets = [
        rng.choices(catalogue[:12], k=rng.randint(1, 4)) for _ in range(150)
    ]
    large_baskets = [rng.choices(catalogue, k=rng.randint(5, 12)) for _ in range(25)]
    return [
        *small_baskets,
        *large_baskets,
        list(range(5, 90)),
        [70, 88],
        [500] * 9,
        *[[40, 41, 42, 43, 44]] * 3,
    ]


@pytest.fixture(scope="module")
def baskets(cluster, contents):
    return Baskets.of(
        make_basket_facts_df(cluster, contents), small_lines=4, tile_work=300
    )


def test_large_baskets_are_partitioned_into_multiple_bands(baskets, contents):
    assert (baskets.count, baskets.large_count) == (len(contents), 30)
    assert baskets.twins.pieces.select("band").distinct().count() >= 3


def test_top_associations_match_brute_force(baskets, contents):
    support = Counter(p for products in contents for p in set(products))
    expected = []
    for product, pair_counts in sorted(compute_expected_weights(contents).items()):
        for rank, other in enumerate(
            sorted(pair_counts, key=lambda p: (-pair_counts[p], p))[:5], 1
        ):
            confidence = pair_counts[other] / support[product]
            metrics = map(
                pytest.approx, (confidence, confidence * len(contents) / support[other])
            )
            expected.append((product, rank, other, pair_counts[other], *metrics))
    assert collect_sorted_rows(find_top_associations(baskets, size=5)) == expected


def test_frequent_itemsets_match_brute_force(baskets, contents):
    basket_sets = [set(products) for products in contents]
    expected = {}
    catalogue = sorted(set().union(*basket_sets))
    itemsets = [(product,) for product in catalogue]
    while itemsets:
        candidates = [
            (*items, p) for items in itemsets for p in catalogue if p > items[-1]
        ]
        support = {
            items: sum(basket.issuperset(items) for basket in basket_sets)
            for items in candidates
        }
        itemsets = [items for items in candidates if support[items] >= 4]
        expected.update({items: support[items] for items in itemsets})
    actual = collect_sorted_rows(find_frequent_itemsets(baskets, min_baskets=4))
    assert {tuple(items): count for items, _, count in actual} == expected
    assert len(actual) == len(expected) and max(size for _, size, _ in actual) == 5


def test_page_rank_matches_brute_force(baskets, contents):
    weights = compute_expected_weights(contents)
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        contributions = {
            product: scores[product] / weights[product].total() for product in weights
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85 * sum(contributions[p] * w for p, w in edges.items())
            for product, edges in weights.items()
        }
    expected = [
        (p, len(weights[p]), pytest.approx(scores[p], rel=1e-9))
        for p in sorted(weights)
    ]
    assert collect_sorted_rows(page_rank(baskets, steps=3)) == expected


def test_pairs_are_counted_across_multiple_bitmaps(spark):
    contents = [[1, 2], [2, 3], [1, 9], *[[1, 2, 4]] * 1500, *[[2, 3, 4]] * 700]
    pairs_df = Baskets.of(
        make_basket_facts_df(spark, contents), small_lines=2
    ).small_pairs()
    assert collect_sorted_rows(pairs_df) == [
        (1, 2, 1, 1500),
        (1, 9, 1, 0),
        (2, 3, 1, 700),
    ]


def test_full_catalogue_basket_forms_one_equivalence_class(spark):
    product_groups = Baskets.of(make_basket_facts_df(spark, [range(1, 20_001)])).twins
    assert collect_sorted_rows(product_groups.pieces, "sets", "sizes") == [
        ([1], [20_000])
    ]
