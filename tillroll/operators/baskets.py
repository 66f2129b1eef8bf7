"""Market basket analysis: frequent pairs, frequent itemsets and product clusters.

A basket is the set of products sold in one order. Counts are exact and include baskets of every
size, without expanding large baskets into all their pairs. Two products that share ``t``
baskets share one that is not among the ``t - 1`` largest of either. Each product's ``t - 1``
largest baskets are therefore deferred: candidate pairs are generated from the rest, and deferred
baskets are only probed for those pairs (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006).
Products in fewer than ``t`` baskets are pruned before pair generation.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import is_sale
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.selection import drop_nulls
from tillroll.scratch import materialize

# Baskets up to this size are paired directly; larger ones use prefix filtering and a tiled join.
MAX_SMALL_BASKET_SIZE = 32

_ITEM_KEY = ("order_id", "product_id")
_PAIR_KEY = ("product_a", "product_b")

# The product id, its basket count, and the minimum support for any pair that contains it.
_PRODUCT_COLUMNS = ("product_id", "baskets", "needed")


def find_frequent_pairs(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    items = materialize_basket_items(orders)
    total_baskets = items.agg(F.count_distinct("order_id")).scalar().cast("double")
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    pairs = _count_pairs(generate_candidate_pairs(items, min_baskets), min_baskets)
    return _with_basket_counts(pairs, items).withColumn(
        "lift", F.col("pair_baskets") * total_baskets / lift_denominator
    )


def cluster_products(
    orders: DataFrame, min_baskets: int = 2, min_percent: int = 2
) -> DataFrame:
    """Group all products into connected components, each identified by its smallest product id.

    Two products are connected if they share at least ``min_baskets`` baskets and ``min_percent``
    percent of each product's baskets.
    """
    items = materialize_basket_items(orders)
    pairs = _count_pairs(
        generate_candidate_pairs(items, min_baskets, min_percent), min_baskets
    )
    meets_min_percent = (
        F.col("pair_baskets") * 100
        >= F.greatest("baskets_a", "baskets_b") * min_percent
    )
    edges = (
        _with_basket_counts(pairs, items)
        .filter(meets_min_percent)
        .select(*_PAIR_KEY)
        .toDF("a", "b")
    )
    edges = materialize(edges, "links")
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    members = materialize(
        _compute_degrees(edges).join(components, "product_id"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        items.select("product_id")
        .distinct()
        .join(join_lookup(members, groups, "component"), "product_id", "left")
        .select(
            "product_id",
            F.coalesce("group_id", "product_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("degree", F.lit(0)).alias("link_count"),
        )
    )


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 5, max_size: int = 5
) -> DataFrame:
    """Return itemsets of three to ``max_size`` products found in at least ``min_baskets`` baskets.

    Itemsets grow one product at a time. Within a basket, two frequent itemsets are combined only
    if they differ in just their last product and those two products are a frequent pair. The cost
    therefore scales with the number of frequent itemsets rather than with basket size.
    """
    candidates = generate_candidate_pairs(materialize_basket_items(orders), min_baskets)
    pairs = materialize(
        _count_pairs(candidates, min_baskets).select(*_PAIR_KEY), "frequent-pairs"
    )
    itemsets = materialize(
        join_lookup(
            candidates, _orient_pairs_by_degree(pairs), *_PAIR_KEY, how="inner"
        ).drop(*_PAIR_KEY),
        "sets-2",
    )
    levels = []
    for size in range(3, max_size + 1):
        itemsets = materialize(_extend_itemsets(itemsets, pairs), f"sets-{size}")
        counts = itemsets.groupBy("stem", "last").agg(
            F.count("*").alias("basket_count")
        )
        levels.append(counts.filter(F.col("basket_count") >= min_baskets))
        itemsets = join_lookup(itemsets, levels[-1], "stem", "last", how="left_semi")
    product_ids = F.sort_array(F.array_append("stem", F.col("last")))
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join(product_ids, ",").alias("product_ids"),
        F.size(product_ids).alias("set_size"),
        "basket_count",
    )


def materialize_basket_items(orders: DataFrame) -> DataFrame:
    """Materialize one row per basket and product as a scratch table."""
    items = (
        drop_nulls(orders.filter(is_sale()), *_ITEM_KEY).select(*_ITEM_KEY).distinct()
    )
    return materialize(items, "basket-items")


def generate_candidate_pairs(
    items: DataFrame, min_baskets: int, min_percent: int = 0
) -> DataFrame:
    """Return (``order_id``, ``product_a``, ``product_b``) rows with the smaller product id first.

    A pair that shares at least ``min_baskets`` baskets and ``min_percent`` percent of each product's
    baskets has one row per shared basket. Other pairs may be missing.
    """
    min_support = F.greatest(
        F.lit(min_baskets), F.ceil(F.col("baskets") * min_percent / 100)
    )
    frequent_products = (
        _count_baskets_per_product(items)
        .withColumn("needed", min_support)
        .filter("baskets >= needed")
    )
    items = materialize(
        _with_basket_size(
            join_lookup(items, frequent_products, "product_id", how="inner")
        ),
        "common-items",
    )
    is_small = F.col("basket_size") <= MAX_SMALL_BASKET_SIZE
    small_basket_pairs = _pair_small_baskets(
        items.filter(is_small & (F.col("basket_size") > 1))
    )
    large_baskets = items.filter(~is_small)
    if large_baskets.isEmpty():
        return small_basket_pairs

    ranked = large_baskets.withColumns(
        {"largest_first": -F.col("basket_size"), "one": F.lit(1)}
    )
    ranked = with_running_totals(
        ranked, ["product_id"], ["largest_first", "order_id"], ["one"]
    )
    is_deferred = (F.col("running_one") < F.col("needed")).alias("is_aside")
    large_baskets = materialize(
        ranked.select(*_ITEM_KEY, "baskets", "needed", is_deferred), "large-baskets"
    )
    candidates = small_basket_pairs.union(
        _pair_with_tiled_join(_with_basket_size(large_baskets.filter("not is_aside")))
    )
    symmetric_pairs = (
        candidates.select(*_PAIR_KEY)
        .distinct()
        .select(
            F.stack(F.lit(2), *_PAIR_KEY, *reversed(_PAIR_KEY)).alias(
                "product_id", "partner"
            )
        )
    )
    deferred_pairs = (
        symmetric_pairs.join(
            large_baskets.filter("is_aside").select(*_ITEM_KEY), "product_id"
        )
        .join(
            large_baskets.withColumnRenamed("product_id", "partner"),
            ["order_id", "partner"],
            "semi",
        )
        .select(
            "order_id",
            F.least("product_id", "partner").alias("product_a"),
            F.greatest("product_id", "partner").alias("product_b"),
        )
        .distinct()
    )
    return candidates.unionByName(deferred_pairs)


def _with_basket_size(items: DataFrame) -> DataFrame:
    sizes = items.groupBy("order_id").agg(F.count("*").alias("basket_size"))
    return join_lookup(items, sizes, "order_id")


def _pair_small_baskets(items: DataFrame) -> DataFrame:
    """Generate pairs from baskets with at most ``MAX_SMALL_BASKET_SIZE`` items."""
    subsequent_products = F.slice("products", F.col("place") + 2, MAX_SMALL_BASKET_SIZE)
    return _prune_candidate_pairs(
        items.groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_PRODUCT_COLUMNS))).alias("products")
        )
        .select("*", F.posexplode("products").alias("place", "a"))
        .withColumn("b", F.explode(subsequent_products))
    )


def _pair_with_tiled_join(items: DataFrame) -> DataFrame:
    """Self-join items by basket, with about ``MAX_SMALL_BASKET_SIZE`` rows per join key on each side."""
    n_tiles = F.ceil(F.col("basket_size") / MAX_SMALL_BASKET_SIZE)
    tile_id = F.pmod(F.xxhash64("product_id"), n_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    product = F.struct(*_PRODUCT_COLUMNS)
    left = items.select(
        "order_id",
        product.alias("a"),
        tile_id.alias("row"),
        all_tile_ids.alias("column"),
    )
    right = items.select(
        "order_id",
        product.alias("b"),
        all_tile_ids.alias("row"),
        tile_id.alias("column"),
    )
    pairs = left.join(right, ["order_id", "row", "column"])
    return _prune_candidate_pairs(
        pairs.filter(F.col("a.product_id") < F.col("b.product_id"))
    )


def _prune_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose less frequent product meets both products' minimum support."""
    can_meet_support = F.least("a.baskets", "b.baskets") >= F.greatest(
        "a.needed", "b.needed"
    )
    candidates = pairs.filter(can_meet_support).select(
        "order_id", "a.product_id", "b.product_id"
    )
    return candidates.toDF("order_id", *_PAIR_KEY)


def _count_pairs(candidates: DataFrame, min_baskets: int) -> DataFrame:
    counts = candidates.groupBy(*_PAIR_KEY).agg(F.count("*").alias("pair_baskets"))
    return counts.filter(F.col("pair_baskets") >= min_baskets)


def _count_baskets_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count("*").alias("baskets"))


def _with_basket_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    return _with_product_metrics(pairs, _count_baskets_per_product(items))


def _with_product_metrics(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join a per-product metric to both sides of each pair, as ``<metric>_a`` and ``<metric>_b``."""
    _, metric_name = metrics.columns
    for side in ("a", "b"):
        join_key = f"product_{side}"
        pairs = join_lookup(
            pairs, metrics.toDF(join_key, f"{metric_name}_{side}"), join_key
        )
    return pairs


def _compute_degrees(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(F.explode(F.array(*pairs.columns)).alias("product_id"))
    return endpoints.groupBy("product_id").agg(F.count("*").alias("degree"))


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Split each pair into a prefix (``stem``) holding the lower-degree product, and a ``last`` item.

    This keeps a best seller that pairs with every product from becoming a prefix: of ``m`` frequent
    pairs, at most ``sqrt(2m)`` share a prefix.
    """
    is_a_first = F.col("degree_a") <= F.col("degree_b")
    a, b = F.col("product_a"), F.col("product_b")
    return _with_product_metrics(pairs, _compute_degrees(pairs)).select(
        *_PAIR_KEY,
        F.array(F.when(is_a_first, a).otherwise(b)).alias("stem"),
        F.when(is_a_first, b).otherwise(a).alias("last"),
    )


def _extend_itemsets(itemsets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    left, right = (
        itemsets.select("order_id", "stem", F.col("last").alias(name))
        for name in _PAIR_KEY
    )
    candidates = left.join(right, ["order_id", "stem"]).filter("product_a < product_b")
    return join_lookup(candidates, frequent_pairs, *_PAIR_KEY, how="left_semi").select(
        "order_id",
        F.array_append("stem", F.col("product_a")).alias("stem"),
        F.col("product_b").alias("last"),
    )
