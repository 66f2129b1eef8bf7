"""Late-arrival and duplicate-delivery metrics for tuning the batch loads and streaming jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import order_time, shift_timestamp, classify_arrival
from tillroll.operators.activity import Windows
from tillroll.operators.selection import drop_nulls, drop_empty_rows
from tillroll.schemas import ORDER_SCHEMA

# Candidate watermark delays compared by the reports, from zero to one day.
WATERMARK_DELAYS_SECONDS = (0, 20, 60, 300, 1800, 3600, 86400)


def count_late_by_watermark_delay(
    orders: DataFrame,
    waits: Sequence[int] = WATERMARK_DELAYS_SECONDS,
    windows: Windows = Windows(),
) -> DataFrame:
    """Count late messages and incomplete event-time windows for each watermark delay in ``waits``.

    A message is late if ``arrived_at`` is more than the delay past the end of its tumbling window.
    A location's window is incomplete if any of its messages is late. ``set_aside_count`` is the
    number of messages the ``order_time_activity`` job would exclude as late with that delay. That
    job measures from the event time rather than the window end, so it is stricter.
    """
    arrived_at = F.col("arrived_at")
    window_end = F.col("window.end")
    late_counts = (
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.count_if(
                arrived_at > shift_timestamp(window_end, timedelta(seconds=delay))
            ).alias("late"),
            F.count_if(classify_arrival(f"{delay} seconds") == "late").alias(
                "set_aside"
            ),
        )
        for delay in waits
    )
    return (
        orders.withColumn("order_time", order_time())
        .select("location", "arrived_at", "order_time", windows.tumbling("order_time"))
        .groupBy("location", "window")
        .agg(F.count("*").alias("messages"), F.array(*late_counts).alias("by_wait"))
        .select("messages", F.inline("by_wait"))
        .groupBy("wait_seconds")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("late").alias("late_count"),
            F.count("*").alias("window_count"),
            F.count_if(F.col("late") > 0).alias("incomplete_windows"),
            F.sum("set_aside").alias("set_aside_count"),
        )
    )


def bucket_retry_delays(
    orders: DataFrame, waits: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Bucket duplicated records by the shortest delay in ``waits`` that covers all their retries.

    This is how long a consumer must retain state to deduplicate a record. ``wait_seconds`` is
    null for records whose retries span more than the longest delay.
    """
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    delay_buckets = (
        F.when(last_at <= shift_timestamp(first_at, timedelta(seconds=delay)), delay)
        for delay in sorted(waits)
    )
    return (
        drop_empty_rows(orders, *ORDER_SCHEMA.names)
        .groupBy(*ORDER_SCHEMA.names)
        .agg(
            (F.count("*") - 1).alias("retries"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .filter(F.col("retries") > 0)
        .groupBy(F.coalesce(*delay_buckets).alias("wait_seconds"))
        .agg(F.count("*").alias("record_count"), F.sum("retries").alias("retry_count"))
    )


def count_line_outcomes_per_file(
    decoded_lines: DataFrame, existing: DataFrame
) -> DataFrame:
    """Count the unusable lines, new records and duplicates in each order file.

    A record counts as new in the first file (by name) that contains it, unless it is already in
    ``existing``.
    """
    is_empty = F.coalesce(
        *(F.col(name).cast("string") for name in ORDER_SCHEMA.names)
    ).isNull()
    line_counts = decoded_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"), F.count_if(is_empty).alias("unusable_lines")
    )
    all_records = decoded_lines.select("file_name", *ORDER_SCHEMA.names).unionByName(
        existing.select(ORDER_SCHEMA.names), allowMissingColumns=True
    )
    first_file = F.when(F.every(F.col("file_name").isNotNull()), F.min("file_name"))
    grouped_records = drop_empty_rows(all_records, *ORDER_SCHEMA.names).groupBy(
        *ORDER_SCHEMA.names
    )
    new_counts = (
        drop_nulls(grouped_records.agg(first_file.alias("file_name")), "file_name")
        .groupBy("file_name")
        .agg(F.count("*").alias("new_records"))
    )
    duplicate_count = (
        F.col("line_count") - F.col("unusable_lines") - F.col("new_records")
    )
    return (
        line_counts.join(new_counts, "file_name", "left")
        .fillna({"new_records": 0})
        .withColumn("resent_lines", duplicate_count)
    )
