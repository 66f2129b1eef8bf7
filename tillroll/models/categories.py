"""Suggest a product's category from its title and brand using leave-one-out naive Bayes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.catalog import PRODUCT_ATTRIBUTES, get_product_attributes
from tillroll.operators.joins import join_lookup
from tillroll.operators.selection import drop_nulls
from tillroll.scratch import materialize

# Every product has this feature, so its count in a category is the category's size.
_ANY_PRODUCT = "*"

# Additive smoothing: the pseudocount per feature and the assumed vocabulary size.
_SMOOTHING = 0.1
_VOCABULARY_SIZE = 500


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict the category of each product with a title, with its probability as ``confidence``.

    The model is a table of (feature, category) counts. A product's own listing is subtracted
    from the counts used to score it, which is equivalent to training one model per product with
    that product held out. This lets a suggestion disagree with a miscategorized listing.
    """
    listings = _prepare_listings(products)
    features = listings.select(
        "productid",
        "listed_category",
        (F.size("features") - 1).alias("feature_count"),
        F.explode("features").alias("feature"),
    )
    model = (
        drop_nulls(features, "listed_category")
        .groupBy("feature", F.col("listed_category").alias("category"))
        .agg(
            F.count("*").alias("products"),
            F.sum("feature_count").alias("category_features"),
        )
    )
    is_listed_category = (
        F.col("category").eqNullSafe(F.col("listed_category")).cast("int")
    )
    other_product_count = F.col("products") - is_listed_category
    other_feature_count = F.col("category_features") - is_listed_category * F.col(
        "feature_count"
    )
    # Start from the category's log prior with all features treated as unseen, then add a
    # correction for each observed feature. This way, only nonzero counts need to be joined.
    unseen_log_prob = F.log(
        _SMOOTHING / (other_feature_count + _SMOOTHING * _VOCABULARY_SIZE)
    )
    score_term = F.when(
        F.col("feature") == _ANY_PRODUCT,
        F.log(other_product_count) + F.col("feature_count") * unseen_log_prob,
    ).otherwise(F.log1p(other_product_count / _SMOOTHING))
    scores = (
        join_lookup(features, model, "feature", how="inner")
        .filter(other_product_count > 0)
        .groupBy("productid", "category")
        .agg(F.sum(score_term).alias("score"))
    )
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("productid")))
    predictions = (
        scores.withColumn("odds", odds)
        .groupBy("productid")
        .agg(
            F.min(F.when(F.col("odds") > 1 - 1e-9, F.col("category"))).alias(
                "suggested_category"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return (
        listings.drop("features")
        .join(predictions, "productid", "left")
        .fillna({"confidence": 0.0})
    )


def _prepare_listings(products: DataFrame) -> DataFrame:
    def tokenize(column: str) -> Column:
        text = F.lower(F.coalesce(column, F.lit("")))
        return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    # Titles often repeat the brand, so deduplicate tokens to avoid counting it twice.
    features = F.array_union(tokenize("productname"), tokenize("brandname"))
    listings = drop_nulls(
        get_product_attributes(products, *PRODUCT_ATTRIBUTES), "productname"
    ).select(
        F.col("product_id").alias("productid"),
        F.col("categoryname").alias("listed_category"),
        F.array_append(features, _ANY_PRODUCT).alias("features"),
    )
    return materialize(listings, "listings")
