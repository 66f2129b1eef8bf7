"""Deduplicate the catalog, which may list a product several times, to one row per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import top_n
from tillroll.operators.selection import drop_nulls

PRODUCT_ATTRIBUTES = ("brandname", "categoryname", "productname")


def get_product_attributes(products: DataFrame, *attributes: str) -> DataFrame:
    """Return the minimum non-null value of each attribute per ``product_id``."""
    return (
        drop_nulls(products, "productid")
        .groupBy(F.col("productid").alias("product_id"))
        .agg(*(F.min(attr).alias(attr) for attr in attributes))
    )


def with_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Left join product attributes without duplicating rows. Unlisted products get nulls."""
    return join_lookup(df, get_product_attributes(products, *attributes), "product_id")


def deduplicate_listings(products: DataFrame) -> DataFrame:
    """Keep each product's first listing, ordered by name, brand and category with nulls last."""
    order_by = [
        F.asc_nulls_last(attr) for attr in ("productname", "brandname", "categoryname")
    ]
    first_listings = top_n(
        drop_nulls(products, "productid"), ["productid"], order_by, 1, "listing"
    )
    return first_listings.select("productid", *PRODUCT_ATTRIBUTES)


def merge_listings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` listings into ``existing`` and add each product's ``outcome``.

    An incoming listing overwrites all attributes. The outcome is ``inserted``, ``updated`` or
    ``unchanged`` for incoming products and ``kept`` for the others.
    """
    old = existing.select("productid", F.struct(*PRODUCT_ATTRIBUTES).alias("old"))
    new = incoming.select("productid", F.struct(*PRODUCT_ATTRIBUTES).alias("new"))
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, "productid", "full")
        .select(
            "productid",
            F.coalesce("new", "old").alias("merged"),
            outcome.alias("outcome"),
        )
        .select("productid", "merged.*", "outcome")
    )
