"""Recommend products to customers based on their category preferences."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import top_n, with_running_totals
from tillroll.operators.selection import filter_dated_sales
from tillroll.scratch import materialize

# Weight of the market-wide popularity prior, as an equivalent number of customer purchases.
_MARKET_WEIGHT = 3.0

# Maximum number of ranks exploded from a single row.
_RANKS_PER_ROW = 1000


def recommend(
    orders: DataFrame, products: DataFrame, as_of: date, n: int = 10
) -> DataFrame:
    """Return each customer's ``n`` most likely next products, excluding those already purchased.

    The next purchase is modelled as a choice of scope (the ``shelf`` column), then of a product by
    its share of that scope's buyers. The scopes are the customer's purchased categories, weighted
    proportionally, and the whole market. If a customer has bought ``k`` products in a scope, their
    best ``n`` are within its top ``n + k``, so the result is exact without scoring every product.
    """
    sales = filter_dated_sales(orders, "customer_id", "product_id").filter(
        F.col("order_day") < as_of
    )
    purchases = sales.select("customer_id", "product_id").distinct()
    purchases = materialize(
        with_product_attributes(purchases, products, "categoryname"), "owned"
    )
    preferences = (
        _expand_to_category_and_market(purchases)
        .groupBy("customer_id", "shelf")
        .count()
    )
    preferences = materialize(
        preferences.withColumn("depth", F.col("count") + n), "tastes"
    )
    # Only a few ranks are searched. Materialize them so they are broadcast based on actual size.
    max_depths = preferences.groupBy("shelf").agg(F.max("depth").alias("deepest"))
    top_products = (
        join_lookup(_rank_products_by_scope(purchases), max_depths, "shelf")
        .filter("rank <= deepest")
        .drop("deepest")
    )
    rankings = materialize(top_products, "shelves")

    search_bounds = _with_score_lower_bound(preferences, rankings)
    candidates = (
        join_lookup(
            _explode_ranks(search_bounds), rankings, "shelf", "rank", how="inner"
        )
        .filter(_score() >= F.col("floor"))
        .groupBy("customer_id", "product_id")
        .agg(F.max(_score()).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], n, "offer_rank"
    )
    return recommendations.select("customer_id", "offer_rank", "product_id", "score")


def _score() -> Column:
    """Score a product from its scope and market shares and the customer's ``count`` in that scope."""
    category_score = F.when(
        F.col("shelf").isNotNull(), F.col("count") * F.col("share")
    ).otherwise(0)
    return category_score + _MARKET_WEIGHT * F.col("market_share")


def _expand_to_category_and_market(df: DataFrame) -> DataFrame:
    """Emit each row twice: with its category as ``shelf``, and with null for the whole market."""
    return df.withColumn(
        "shelf", F.explode(F.array(F.struct("categoryname"), F.lit(None)))
    )


def _rank_products_by_scope(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count within each scope and compute their scope and market shares."""
    buyer_counts = purchases.groupBy("product_id", "categoryname").agg(
        F.count("*").alias("buyers")
    )
    scoped = _expand_to_category_and_market(buyer_counts).withColumns(
        {"standing": -F.col("buyers"), "rank": F.lit(1)}
    )
    ranked = with_running_totals(
        scoped, ["shelf"], ["standing", "product_id"], ["buyers", "rank"]
    )
    return ranked.select(
        "shelf",
        F.col("running_rank").alias("rank"),
        "product_id",
        (F.col("buyers") / F.col("total_buyers")).alias("share"),
        (F.col("buyers") / purchases.agg(F.count("*")).scalar()).alias("market_share"),
    )


def _with_score_lower_bound(preferences: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add ``floor``, the maximum score at rank ``depth`` across the customer's scopes.

    One scope alone supplies enough products scoring at least this, so lower scores can be pruned.
    """
    at_depth = join_lookup(
        preferences, rankings.withColumnRenamed("rank", "depth"), "shelf", "depth"
    )
    lower_bound = F.zeroifnull(F.max(_score()).over(Window.partitionBy("customer_id")))
    return at_depth.select(*preferences.columns, lower_bound.alias("floor"))


def _explode_ranks(search_bounds: DataFrame) -> DataFrame:
    """Emit a row per ``rank`` from 1 to ``depth``, repartitioning long ranges in chunks to limit skew."""
    chunk_start = F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    chunk_end = F.least(F.col("first") + (_RANKS_PER_ROW - 1), "depth")
    chunks = search_bounds.withColumn("first", chunk_start).repartition(
        "customer_id", "first"
    )
    return chunks.withColumn("rank", F.explode(F.sequence("first", chunk_end)))
