"""Tests that compare market basket analysis results with brute-force itemset counts."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_order, make_orders_df, collect_rows
from tillroll.operators.baskets import (
    materialize_basket_items,
    find_frequent_pairs,
    find_frequent_itemsets,
    cluster_products,
    generate_candidate_pairs,
)


def baskets_to_orders_df(spark, baskets):
    rows = [
        make_order(order_id=f"o{i}", product_id=product)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    ineligible_rows = [
        make_order(order_id=None),
        make_order(product_id=None),
        make_order(status="Returned"),
    ]
    return make_orders_df(spark, rows + rows[:20] + ineligible_rows)


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for itemset in itertools.combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_across_basket_sizes(spark, min_baskets):
    rng = random.Random(3)
    products = [f"g{n}" for n in range(120)]
    baskets = [
        rng.sample(products, size) for size in (120, 80, 50, 33, 33, 32, 9, 2, 1)
    ]
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (
            a,
            b,
            n,
            item_counts[a,],
            item_counts[b,],
            n * len(baskets) / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(baskets_to_orders_df(spark, baskets), min_baskets), expected
    )


def test_finds_candidates_in_huge_baskets_without_pair_explosion(spark):
    huge_baskets_df = spark.range(40_000).select(
        F.concat(F.lit("huge"), F.col("id") % 2).alias("order_id"),
        F.floor(F.col("id") / 2).cast("string").alias("product_id"),
        F.lit("Created").alias("status"),
    )
    orders_df = baskets_to_orders_df(spark, [["1", "2"]]).unionByName(
        huge_baskets_df, allowMissingColumns=True
    )
    candidates_df = generate_candidate_pairs(
        materialize_basket_items(orders_df), min_baskets=3
    )
    assert sorted(collect_rows(candidates_df)) == [
        (basket, "1", "2") for basket in ("huge0", "huge1", "o0")
    ]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefgh", rng.randint(1, 8)) for _ in range(25)]
    expected = [
        (",".join(itemset), size, count)
        for size in (3, 4, 5)
        for itemset, count in count_itemsets(baskets, size).items()
        if count >= 5
    ]
    assert {size for _, size, _ in expected} == {3, 4, 5}
    assert_same_rows(
        find_frequent_itemsets(baskets_to_orders_df(spark, baskets)), expected
    )


def test_clustering_is_transitive_and_ignores_weak_edges(spark):
    chain = [f"c{n:02}" for n in range(30)]
    weak_edge_baskets = [("popular", "rare")] * 2 + [("popular",)] * 99
    clusters_df = cluster_products(
        baskets_to_orders_df(
            spark, list(itertools.pairwise(chain)) * 2 + weak_edge_baskets
        )
    )
    expected_chain_rows = [
        (product_id, "c00", 30, 1 if product_id in ("c00", "c29") else 2)
        for product_id in chain
    ]
    assert_same_rows(
        clusters_df,
        [*expected_chain_rows, ("popular", "popular", 1, 0), ("rare", "rare", 1, 0)],
    )


def test_prunes_infrequent_products_from_large_overlapping_baskets(spark):
    frequent_products = [f"staple{n}" for n in range(10)]
    baskets = [
        [*frequent_products, *(f"g{200 * n + offset}" for offset in range(400))]
        for n in range(20)
    ]
    candidates_df = generate_candidate_pairs(
        materialize_basket_items(baskets_to_orders_df(spark, baskets)), min_baskets=3
    )
    assert candidates_df.count() == len(baskets) * len(
        count_itemsets([frequent_products], 2)
    )


def test_min_percent_prunes_imbalanced_pairs_and_keeps_high_confidence_pairs(spark):
    rng = random.Random(5)
    products = [f"g{n}" for n in range(70)]
    baskets = [["bread", *rng.sample(products, 40)] for _ in range(12)] + [
        ["bread"]
    ] * 30
    candidates_df = generate_candidate_pairs(
        materialize_basket_items(baskets_to_orders_df(spark, baskets)),
        min_baskets=2,
        min_percent=70,
    )
    candidate_counts = Counter(row[1:] for row in collect_rows(candidates_df))
    item_counts = count_itemsets(baskets, 1)
    pair_counts = count_itemsets(baskets, 2)
    strong_pairs = [
        pair
        for pair, n in pair_counts.items()
        if 10 * n >= 7 * max(item_counts[p,] for p in pair)
    ]
    assert strong_pairs and all(
        candidate_counts[pair] == pair_counts[pair] for pair in strong_pairs
    )
    assert not any("bread" in pair for pair in candidate_counts)
