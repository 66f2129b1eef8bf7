"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import is_sale
from tillroll.functions.times import daily_window, format_month, order_month
from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.selection import filter_dated_orders, filter_dated_sales

# 2**12 HyperLogLog registers: at most 4 KB per sketch, 1.6% relative standard deviation.
_HLL_LG_CONFIG_K = 12

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def daily_reach_sketches(orders: DataFrame) -> DataFrame:
    """Build HLL sketches of distinct ``sellers`` and ``customers`` per location and day."""
    return (
        filter_dated_orders(orders)
        .groupBy("location", "order_day")
        .agg(
            _hll_sketch("seller_id").alias("sellers"),
            _hll_sketch("customer_id").alias("customers"),
        )
    )


def location_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into seller and customer counts per location, by month and ``all``."""
    month = format_month(F.col("order_day"))
    return (
        daily_sketches.withColumn(
            "period_name", F.explode(F.array(month, F.lit("all")))
        )
        .groupBy("location", "period_name")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("seller_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count"),
        )
    )


def rolling_active_sellers(
    orders: DataFrame, products: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct sellers over each trailing window, per category and day with sales."""
    seller_activity = filter_dated_sales(orders, "seller_id").select(
        "product_id", "seller_id", "order_day"
    )
    daily_sketches = (
        with_product_attributes(seller_activity.distinct(), products, "categoryname")
        .groupBy("categoryname", "order_day")
        .agg(_hll_sketch("seller_id").alias("sellers"))
    )

    def estimate_sellers(days: int) -> Column:
        window = daily_window("categoryname").rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sellers").over(window))

    return daily_sketches.select(
        "categoryname",
        "order_day",
        *(estimate_sellers(days).alias(f"sellers_{days}d") for days in window_days),
    )


def price_quantiles(
    orders: DataFrame,
    products: DataFrame,
    percentiles: tuple[int, ...] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute the count, exact range and approximate percentiles of sale prices per category."""
    sales = orders.filter(is_sale() & (F.col("price") > 0))
    probabilities = [percent / 100 for percent in percentiles]
    return (
        with_product_attributes(sales, products, "categoryname")
        .groupBy("categoryname")
        .agg(
            F.count("*").alias("units"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.percentile_approx("price", probabilities, _QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
        .withColumns(
            {f"p{percent}": F.col("prices")[i] for i, percent in enumerate(percentiles)}
        )
        .drop("prices")
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products that account for at least ``min_share`` of a month's rows.

    Tasks shuffle one frequent-items sketch per month instead of a count per product. The sketch
    error is below a quarter of ``min_share``, so the threshold is set at three quarters of it.
    False positives are possible, but never for products below half of ``min_share``.
    """
    k = math.ceil(2 / min_share)
    # The count error of Spark's sketch is at most 3.5 * total rows / tracked items.
    max_items_tracked = math.ceil(3.5 / (min_share / 4))
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        filter_dated_orders(orders, "product_id")
        .groupBy(order_month().alias("month_start"))
        .agg(top_k.alias("top"), F.count("*").alias("month_rows"))
        .select(
            "month_start",
            F.inline("top").alias("product_id", "product_rows"),
            "month_rows",
        )
        .filter(F.col("product_rows") >= F.col("month_rows") * (min_share * 3 / 4))
    )


def _hll_sketch(column: str) -> Column:
    # Hash the IDs first because the sketch ignores empty strings as well as nulls.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)
