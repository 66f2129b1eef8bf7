"""Estimate the probability that a purchase is returned, from hierarchically smoothed return rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import RETURNED, has_status, is_sale
from tillroll.functions.times import order_day
from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.joins import join_lookup
from tillroll.operators.selection import drop_nulls
from tillroll.scratch import materialize

# From coarse to fine: each level's grouping keys and the prior weight of its parent's rate, in purchases.
_SMOOTHING_LEVELS = (
    (("categoryname",), 50),
    (("categoryname", "brandname"), 200),
    (("product_id",), 60),
)


def return_risk(orders: DataFrame, products: DataFrame, start: date) -> DataFrame:
    """Score each purchase on or after ``start`` with a ``risk`` estimated from earlier purchases.

    The global return rate is refined by category, brand and product in turn. Each level is
    shrunk towards its parent, so a product with little or no history still gets a
    calibrated score.
    """
    purchases = (
        drop_nulls(orders, "order_id", "product_id")
        .groupBy("order_id", "product_id")
        .agg(
            F.min(F.when(is_sale(), order_day())).alias("sale_day"),
            (F.count_if(has_status(RETURNED)) > 0).alias("returned"),
        )
    )
    purchases = materialize(drop_nulls(purchases, "sale_day"), "purchases")
    is_training = F.col("sale_day") < start
    history = purchases.groupBy("product_id").agg(
        F.count_if(is_training).alias("bought"),
        F.count_if(is_training & F.col("returned")).alias("back"),
    )
    history = materialize(
        with_product_attributes(history, products, "categoryname", "brandname"),
        "returns",
    )
    return join_lookup(
        purchases.filter(~is_training), _estimate_product_risk(history), "product_id"
    )


def _estimate_product_risk(history: DataFrame) -> DataFrame:
    global_rate = history.agg((F.sum("back") + 0.5) / (F.sum("bought") + 1)).scalar()
    risks = history.select(
        "product_id", "categoryname", "brandname", global_rate.alias("risk")
    )
    for keys, prior_weight in _SMOOTHING_LEVELS:
        level_counts = history.groupBy(*keys).agg(
            F.sum("bought").alias("bought"), F.sum("back").alias("back")
        )
        smoothed_rate = (F.col("back") + prior_weight * F.col("risk")) / (
            F.col("bought") + prior_weight
        )
        risks = (
            join_lookup(risks, level_counts, *keys)
            .withColumn("risk", smoothed_rate)
            .drop("bought", "back")
        )
    return risks.select("product_id", "risk")
