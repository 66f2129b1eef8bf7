"""Post-purchase customer metrics: retention, returns and cancellations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.orders import CANCELLED, CREATED, RETURNED, total_price
from tillroll.functions.times import order_month, order_time
from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import exact_median
from tillroll.operators.selection import filter_dated_sales, drop_nulls
from tillroll.scratch import materialize


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue per first-purchase cohort."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_dated_sales(orders, "customer_id")
        .groupBy("customer_id", order_month().alias("month"))
        .agg(total_price().alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def return_rates_and_delays(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count purchases, returns and cancellations per category, with their median delays.

    A purchase is identified by order and product. Its delay is measured from its earliest sale to
    the first return or cancellation at or after that time.
    """
    keys = ("order_id", "product_id")
    events = orders.select(
        *keys, F.lower("status").alias("status"), order_time().alias("at")
    )
    events = drop_nulls(events, *keys, "at")
    purchases = (
        events.filter(F.col("status") == CREATED)
        .groupBy(*keys)
        .agg(F.min("at").alias("start"))
    )
    purchases = materialize(
        with_product_attributes(purchases, products, "categoryname"), "purchases"
    )
    delay_seconds = (F.unix_millis("at") - F.unix_millis("start")) / 1000
    delays = (
        join_lookup(
            events.filter(F.col("status").isin(RETURNED, CANCELLED)), purchases, *keys
        )
        .filter(F.col("at") >= F.col("start"))
        .groupBy(*keys, "categoryname", "status")
        .agg(F.min(delay_seconds).alias("seconds"))
        .drop(*keys)
    )

    def max_for_status(status: str, column: str) -> Column:
        return F.max(F.when(F.col("status") == status, F.col(column)))

    medians = exact_median(
        materialize(delays, "delays"), ["categoryname", "status"], "seconds"
    )
    counts = purchases.groupBy("categoryname").agg(F.count("*").alias("purchases"))
    return (
        counts.unionByName(medians, allowMissingColumns=True)
        .groupBy("categoryname")
        .agg(
            F.max("purchases").alias("purchases"),
            F.coalesce(max_for_status(RETURNED, "value_count"), F.lit(0)).alias(
                "returned"
            ),
            F.coalesce(max_for_status(CANCELLED, "value_count"), F.lit(0)).alias(
                "cancelled"
            ),
            max_for_status(RETURNED, "median").alias("median_return_seconds"),
            max_for_status(CANCELLED, "median").alias("median_cancel_seconds"),
        )
    )
