"""Streaming jobs that report sales in real time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import is_sale, total_price
from tillroll.jobs.incremental import StoredSummary
from tillroll.operators.activity import Windows
from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.ordering import top_n
from tillroll.streaming.feeds import deduplicate_stream
from tillroll.streaming.job import (
    StreamJob,
    append_per_batch,
    append_to_files,
    decode_watermarked_orders,
    for_each_batch,
)


def sales_summary(messages: DataFrame, output: str) -> StreamJob:
    """Maintain a per-product sales summary that matches the batch job over all messages so far."""
    summary = StoredSummary(messages.sparkSession, output)
    return for_each_batch(
        deduplicate_stream(messages), output, summary.absorb, summary.read, "update"
    )


def category_sales(
    messages: DataFrame,
    output: str,
    catalog: Callable[[], DataFrame],
    windows: Windows = Windows(),
) -> StreamJob:
    """Write message count, net units and net revenue per category and tumbling window.

    The stream is pre-aggregated by product and joined to the catalog only when a window closes. The
    join therefore runs once per window instead of once per micro-batch, with one row even for a hot
    product. ``catalog`` reloads the data each time, so it may be replaced while the job runs.
    """
    aggregations = {
        "message_count": F.count("*"),
        "net_units": F.count_if(is_sale()),
        "net_revenue": total_price(is_sale()),
    }
    product_totals = (
        decode_watermarked_orders(
            messages, ["product_id", "status", "price"], windows.wait
        )
        .groupBy("product_id", windows.tumbling("arrived_at"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )

    def aggregate_by_category(closed_windows: DataFrame) -> DataFrame:
        return (
            with_product_attributes(closed_windows, catalog(), "categoryname")
            .groupBy("categoryname", F.col("window.start").alias("window_start"))
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )

    return append_per_batch(product_totals, aggregate_by_category, output)


def top_products(
    messages: DataFrame, output: str, n: int = 10, windows: Windows = Windows()
) -> StreamJob:
    """Write the ``n`` best-selling products of each sliding window."""
    is_product_sale = is_sale() & F.col("product_id").isNotNull()
    units_sold = (
        decode_watermarked_orders(
            messages, ["product_id", "status"], windows.wait, keep=is_product_sale
        )
        .groupBy("product_id", windows.sliding("arrived_at"))
        .agg(F.count("*").alias("units"))
        .select(F.col("window.start").alias("window_start"), "product_id", "units")
    )

    def rank_products(closed_windows: DataFrame) -> DataFrame:
        ranked = top_n(
            closed_windows,
            ["window_start"],
            [F.desc("units"), "product_id"],
            n,
            "sales_rank",
        )
        return ranked.select("window_start", "sales_rank", "product_id", "units")

    return append_per_batch(units_sold, rank_products, output)


def seller_sessions(
    messages: DataFrame, output: str, gap: str = "5 minutes", wait: str = Windows.wait
) -> StreamJob:
    """Write each seller session once the seller has been inactive for more than ``gap``."""
    has_seller = F.col("seller_id").isNotNull()
    sessions = (
        decode_watermarked_orders(
            messages, ["seller_id", "status", "price"], wait, keep=has_seller
        )
        .groupBy("seller_id", F.session_window("arrived_at", gap))
        .agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            F.count("*").alias("message_count"),
            total_price(is_sale()).alias("net_revenue"),
        )
        .drop("session_window")
    )
    return append_to_files(sessions, output)
