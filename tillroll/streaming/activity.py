"""Streaming jobs that count sellers and products per location in time windows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import is_complete
from tillroll.functions.times import order_time, classify_arrival
from tillroll.operators.activity import (
    Windows,
    encode_activity_messages,
    estimate_activity,
    count_exact_activity,
)
from tillroll.schemas import ORDER_SCHEMA, project_order_schema
from tillroll.sources.decoding import decode_messages
from tillroll.sources.topics import FolderTopic, open_topic
from tillroll.streaming.job import (
    StreamJob,
    append_to_files,
    decode_watermarked_orders,
    for_each_batch,
    upsert_to_table,
)

_ACTIVITY_COLUMNS = ("location", "seller_id", "product_id")


def location_activity(
    messages: DataFrame,
    output: str,
    windows: Windows = Windows(),
    skip_unreadable: bool = False,
) -> StreamJob:
    """Publish seller and product counts per location when each sliding window closes.

    ``output`` is a topic address. Unreadable messages are counted under a null location unless
    ``skip_unreadable`` is set.
    """
    topic = open_topic(output)
    activity_messages = encode_activity_messages(
        _sliding_activity(messages, windows, skip_unreadable)
    )
    output_folder = output if isinstance(topic, FolderTopic) else None
    return for_each_batch(
        activity_messages,
        output_folder,
        topic.publish,
        lambda: topic.read(messages.sparkSession),
    )


def live_location_activity(
    messages: DataFrame,
    output: str,
    windows: Windows = Windows(),
    skip_unreadable: bool = False,
) -> StreamJob:
    """Upsert the ``location_activity`` counts into a table, including windows that are still open."""
    counts = _sliding_activity(messages, windows, skip_unreadable).select(
        "location",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "seller_count",
        "product_count",
    )
    return upsert_to_table(counts, output, key=["location", "window_start"])


def location_activity_with_pending(
    messages: DataFrame, output: str, windows: Windows = Windows()
) -> StreamJob:
    """Publish ``location_activity`` to ``output/topic`` and also track pending windows.

    The result contains the message for every window, with ``published`` false for open windows.
    """
    publish_job = location_activity(messages, f"{output}/topic", windows)
    counts = _sliding_activity(messages, windows, skip_unreadable=False)
    upsert_job = upsert_to_table(
        counts, f"{output}/windows", key=["location", "window"]
    )

    def read_result() -> DataFrame:
        published = publish_job.result().selectExpr(
            "string(msg_key)", "string(msg_value)"
        )
        pending = encode_activity_messages(upsert_job.result()).join(
            published, "msg_key", "left_anti"
        )
        return published.withColumn("published", F.lit(True)).union(
            pending.select("*", F.lit(False))
        )

    return replace(
        publish_job.with_side_output("windows", upsert_job), result=read_result
    )


def with_processing_time(messages: DataFrame) -> DataFrame:
    """Replace the broker timestamp in ``arrived_at`` with the processing time."""
    return messages.withColumn("arrived_at", F.current_timestamp())


def tumbling_sellers(
    messages: DataFrame, output: str, windows: Windows = Windows()
) -> StreamJob:
    """Write exact seller counts per location and tumbling window, using only complete orders."""
    orders = decode_watermarked_orders(
        messages, ORDER_SCHEMA.names, windows.wait, keep=is_complete()
    )
    seller_counts = count_exact_activity(orders, windows.tumbling("arrived_at")).drop(
        "product_count"
    )
    return append_to_files(seller_counts, output)


def order_time_activity(
    messages: DataFrame, output: str, windows: Windows = Windows()
) -> StreamJob:
    """Write exact counts per sliding window, using order time as the event time.

    Order time is checked against the message's own arrival time rather than the watermark, so the
    result does not depend on batching and clock skew cannot close windows early. Counts are written
    to ``output/windows``. Late, early and undated messages are quarantined in ``output/set_aside``.
    """
    orders = (
        decode_messages(
            messages, project_order_schema(*_ACTIVITY_COLUMNS, "order_date")
        )
        .withColumn("order_time", order_time())
        .withColumn("timing", classify_arrival(windows.wait))
    )
    is_timely = F.col("timing") == "timely"
    timely_orders = orders.filter(is_timely).withWatermark("order_time", windows.wait)
    counts = count_exact_activity(timely_orders, windows.sliding("order_time")).drop(
        "window_end"
    )
    quarantined = orders.filter(~is_timely).select(*messages.columns, "timing")
    return append_to_files(counts, f"{output}/windows").with_side_output(
        "set_aside", append_to_files(quarantined, f"{output}/set_aside")
    )


def _sliding_activity(
    messages: DataFrame, windows: Windows, skip_unreadable: bool
) -> DataFrame:
    predicate = F.col("readable") if skip_unreadable else None
    orders = decode_watermarked_orders(
        messages, _ACTIVITY_COLUMNS, windows.wait, predicate
    )
    return estimate_activity(orders, windows.sliding("arrived_at"))
