"""Reports on price history, price differences between sellers and the effect of price on sales.

Reports that count rows expect deduplicated orders; those that only use minimum prices are
unaffected by duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.orders import is_sale
from tillroll.functions.times import (
    daily_window,
    previous_month_value,
    order_month,
    order_time,
)
from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import exact_median, with_previous
from tillroll.operators.selection import drop_nulls, filter_priced_sales, deduplicate
from tillroll.scratch import materialize

_OFFER_KEY = ("product_id", "seller_id")


def seller_price_periods(orders: DataFrame) -> DataFrame:
    """Build contiguous price validity periods (SCD Type 2) per product and seller by event time."""
    sales = orders.filter(is_sale() & (F.col("price") > 0)).withColumn(
        "valid_from", order_time()
    )
    prices = (
        drop_nulls(sales, *_OFFER_KEY, "valid_from")
        .groupBy(*_OFFER_KEY, "valid_from")
        .agg(F.min("price").alias("price"))
    )
    changes = with_previous(prices, _OFFER_KEY, ["valid_from"], "price").filter(
        ~F.col("price").eqNullSafe(F.col("previous_price"))
    )
    periods = materialize(changes, "periods").withColumn(
        "age", -F.unix_micros("valid_from")
    )
    return with_previous(periods, _OFFER_KEY, ["age"], "valid_from").select(
        *_OFFER_KEY,
        "valid_from",
        F.col("previous_valid_from").alias("valid_to"),
        "price",
        "previous_price",
    )


def daily_price_range(orders: DataFrame) -> DataFrame:
    """Compute daily open, high, low, close and mean prices and rise/fall counts per product."""
    keys = ("product_id", "order_day")
    # Sales with equal time and price are interchangeable; the hash lets large ties span slices.
    sales = filter_priced_sales(orders).select(
        *keys, "order_date", "price", F.xxhash64(*orders.columns).alias("tie")
    )
    price = F.col("price")
    previous = F.col("previous_price")
    return (
        with_previous(sales, keys, ["order_date", "price", "tie"], "price")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("units"),
            F.max(F.when(previous.isNull(), price)).alias("open_price"),
            F.max(F.struct("order_date", "price"))["price"].alias("close_price"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
            F.avg(price).alias("mean_price"),
            F.count_if(price > previous).alias("rises"),
            F.count_if(price < previous).alias("falls"),
        )
    )


def price_change_sales_effect(orders: DataFrame, days: int = 7) -> DataFrame:
    """Compare units sold in the ``days`` before and after each change in a product's daily low."""
    window = daily_window("product_id")
    return (
        _daily_min_prices(orders, "product_id")
        .select(
            "product_id",
            F.col("order_day").alias("change_day"),
            F.lag("price").over(window).alias("previous_price"),
            "price",
            F.sum("units").over(window.rangeBetween(-days, -1)).alias("units_before"),
            F.sum("units").over(window.rangeBetween(0, days - 1)).alias("units_after"),
        )
        .filter(F.col("price") != F.col("previous_price"))
        .fillna({"units_before": 0})
    )


def compare_drops_to_prior_low(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return a seller's daily price drops, flagging those below their low of the prior ``days``."""
    window = daily_window(*_OFFER_KEY)
    return (
        _daily_min_prices(orders, *_OFFER_KEY)
        .select(
            *_OFFER_KEY,
            F.col("order_day").alias("fall_day"),
            F.lag("price").over(window).alias("previous_price"),
            "price",
            F.min("price").over(window.rangeBetween(-days, -1)).alias("prior_low"),
        )
        .filter(F.col("price") < F.col("previous_price"))
        .withColumn("is_new_low", F.col("price") < F.col("prior_low"))
    )


def price_outliers(
    orders: DataFrame, factor: float = 4.0, min_rows: int = 5
) -> DataFrame:
    """Return distinct rows priced more than ``factor`` times above or below the product's median.

    The median uses positive prices only. ``orders`` may contain duplicates.
    """
    price = F.col("price")
    median = F.col("median_price")
    priced = drop_nulls(orders, "product_id", "price")
    medians = (
        exact_median(deduplicate(priced.filter(price > 0)), ["product_id"], "price")
        .filter(F.col("value_count") >= min_rows)
        .select("product_id", F.col("median").alias("median_price"))
    )
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged = join_lookup(priced, medians, "product_id", how="inner").withColumn(
        "direction", direction
    )
    return deduplicate(drop_nulls(flagged, "direction"))


def seller_price_gaps(orders: DataFrame) -> DataFrame:
    """Compare each seller's daily offers with competing offers for the same product.

    Returns total, contested and cheapest offer counts, and the mean premium over the lowest price.
    """
    offers = _daily_min_prices(orders, *_OFFER_KEY)
    best_prices = offers.groupBy("product_id", "order_day").agg(
        F.when(F.count("*") > 1, F.min("price")).alias("best")
    )
    price, best_price = F.col("price"), F.col("best")
    return (
        join_lookup(offers, drop_nulls(best_prices, "best"), "product_id", "order_day")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("offers"),
            F.count(best_price).alias("contested_offers"),
            F.count_if(price == best_price).alias("cheapest_offers"),
            F.avg((price - best_price) / best_price).alias("mean_premium"),
        )
    )


def category_price_index(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a monthly chained Jevons index (base 100) of median prices per category.

    Only products priced in two consecutive months contribute, so changes in product mix do not
    affect the index.
    """
    sales = filter_priced_sales(orders).withColumn("month_start", order_month())
    medians = exact_median(sales, ["product_id", "month_start"], "price")
    log_ratios = medians.withColumn(
        "move", F.log(F.col("median") / previous_month_value("median", "product_id"))
    )
    log_index = F.sum("mean_move").over(
        Window.partitionBy("categoryname").orderBy("month_start")
    )
    return (
        with_product_attributes(log_ratios, products, "categoryname")
        .groupBy("categoryname", "month_start")
        .agg(
            F.count("move").alias("matched_products"), F.avg("move").alias("mean_move")
        )
        .select(
            "categoryname",
            "month_start",
            "matched_products",
            F.exp("mean_move").alias("price_ratio"),
            (100 * F.exp(F.coalesce(log_index, F.lit(0.0)))).alias("price_index"),
        )
    )


def price_elasticity(orders: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit a log-log OLS regression of weekly units on weekly minimum price for each product."""
    weekly = (
        filter_priced_sales(orders)
        .groupBy("product_id", F.trunc("order_day", "week"))
        .agg(F.log(F.min("price")).alias("x"), F.log(F.count("*")).alias("y"))
    )
    return (
        weekly.groupBy("product_id")
        .agg(
            F.count("*").alias("weeks"),
            F.round(F.regr_slope("y", "x"), 6).alias("elasticity"),
            F.round(F.regr_intercept("y", "x"), 6).alias("intercept"),
            (F.min("x") < F.max("x")).alias("price_moved"),
        )
        .filter(F.col("price_moved") & (F.col("weeks") >= min_weeks))
        .drop("price_moved")
    )


def _daily_min_prices(orders: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_priced_sales(orders, *keys)
        .groupBy(*keys, "order_day")
        .agg(F.min("price").alias("price"), F.count("*").alias("units"))
    )
