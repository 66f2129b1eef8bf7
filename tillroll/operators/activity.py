"""Windowed seller and product counts per location, for both batch and streaming queries.

Exact seller counts group by seller first and then count the groups. Streaming queries do not
support distinct counts, and collecting sellers per window would skew a busy location onto one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import (
    parse_duration,
    order_time,
    shift_timestamp,
    format_utc_timestamp,
)


@dataclass(frozen=True)
class Windows:
    """Window length, slide interval and allowed lateness (``wait``) for streaming queries."""

    length: str = "5 minutes"
    slide: str = "1 minute"
    wait: str = "20 seconds"

    def sliding(self, time_column: str) -> Column:
        """Return a sliding window expression over ``time_column``."""
        return F.window(time_column, self.length, self.slide)

    def tumbling(self, time_column: str) -> Column:
        """Return a tumbling window expression over ``time_column``."""
        return F.window(time_column, self.length)


def estimate_activity(orders: DataFrame, window: Column) -> DataFrame:
    """Estimate distinct sellers (5% error) and count non-null product ids per location and window."""
    return orders.groupBy("location", window).agg(
        F.approx_count_distinct("seller_id").alias("seller_count"),
        F.count("product_id").alias("product_count"),
    )


def encode_activity_messages(activity: DataFrame) -> DataFrame:
    """Encode ``estimate_activity`` rows as messages keyed by window, with the counts as a JSON value."""
    start = format_utc_timestamp(F.col("window.start"))
    end = format_utc_timestamp(F.col("window.end"))
    counts = F.struct("seller_count", "location", "product_count")
    return activity.select(
        F.concat(F.lit("{"), start, F.lit(", "), end, F.lit("}")).alias("msg_key"),
        F.to_json(counts, {"ignoreNullFields": "true"}).alias("msg_value"),
    )


def count_exact_activity(orders: DataFrame, window: Column) -> DataFrame:
    """Count distinct sellers and rows with a non-null product id per location and window."""
    return (
        orders.groupBy("location", window, "seller_id")
        .agg(F.count("product_id").alias("products"))
        .groupBy("location", "window")
        .agg(
            F.count("seller_id").alias("seller_count"),
            F.sum("products").alias("product_count"),
        )
        .select(
            "location",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "seller_count",
            "product_count",
        )
    )


def backfill_activity(
    orders: DataFrame, window_config: Windows = Windows()
) -> DataFrame:
    """Compute exact seller and product counts for stored orders over sliding windows of order time.

    Exploding each order into all its windows would inflate every shuffle. Instead, orders are
    pre-aggregated per slide interval (``step``), and a seller is counted at their first step in each
    window. Steps per seller and location are bounded by the time range, not by order volume.
    """
    if parse_duration(window_config.length) % parse_duration(window_config.slide):
        raise ValueError(
            f"{window_config.length} is not a whole number of steps of {window_config.slide}"
        )
    step = F.col("step")
    last_seen = F.col("seen_before")
    previous_step = F.lag(step).over(
        Window.partitionBy("location", "seller_id").orderBy(step)
    )
    lookback_limit = shift_timestamp(step, -parse_duration(window_config.length))
    step_counts = (
        orders.withColumn("order_time", order_time())
        .withColumn("step", F.window("order_time", window_config.slide)["start"])
        .groupBy("location", "seller_id", step)
        .agg(F.count("product_id").alias("products"))
        .withColumn("seen_before", F.greatest(previous_step, lookback_limit))
        .groupBy("location", step, last_seen)
        .agg(F.count("seller_id").alias("sellers"), F.sum("products").alias("products"))
    )
    new_sellers = F.when(last_seen < F.col("window_start"), F.col("sellers")).otherwise(
        0
    )
    return (
        step_counts.withColumn("window_start", window_config.sliding("step")["start"])
        .groupBy("location", "window_start")
        .agg(
            F.sum(new_sellers).alias("seller_count"),
            F.sum("products").alias("product_count"),
        )
    )


def restate_seller_counts(
    orders: DataFrame, window_config: Windows = Windows()
) -> DataFrame:
    """Count sellers per location in tumbling windows of order time, with and without late messages.

    A message is late if ``arrived_at`` is after its window's end plus the allowed lateness.
    """
    closed_at = shift_timestamp(F.col("window.end"), parse_duration(window_config.wait))
    counts_by_seller = (
        orders.withColumn("order_time", order_time())
        .select("*", window_config.tumbling("order_time"))
        .groupBy("location", F.col("window.start").alias("window_start"), "seller_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("arrived_at") > closed_at).alias("late"),
        )
    )
    on_time_seller_id = F.when(F.col("late") < F.col("messages"), F.col("seller_id"))
    return counts_by_seller.groupBy("location", "window_start").agg(
        F.sum("messages").alias("message_count"),
        F.sum("late").alias("late_count"),
        F.count("seller_id").alias("seller_count"),
        F.count(on_time_seller_id).alias("timely_seller_count"),
    )
