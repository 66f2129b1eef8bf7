"""Streaming jobs that ingest, clean and monitor the topics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import REQUIRED_FIELDS, is_complete
from tillroll.functions.times import order_time, classify_arrival, utc_day
from tillroll.operators.activity import Windows
from tillroll.operators.catalog import PRODUCT_ATTRIBUTES
from tillroll.operators.selection import drop_nulls, drop_empty_rows
from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA, project_order_schema
from tillroll.sources.decoding import decode_messages
from tillroll.sources.tables import AppendTable, empty_dataframe
from tillroll.streaming.job import (
    ARRIVAL_COLUMNS,
    StreamJob,
    append_to_files,
    for_each_batch,
    merge_into_table,
    build_single_query_job,
)

CONSOLE = "console"
_MAX_CONSOLE_ROWS = 2**31 - 1


def parsed_orders(messages: DataFrame, output: str) -> StreamJob:
    """Append every complete order to a table as it arrives.

    If ``output`` is ``CONSOLE``, orders are printed instead. Use this only for development topics.
    """
    orders = (
        decode_messages(messages)
        .filter(is_complete())
        .select("partition_id", "msg_offset", *REQUIRED_FIELDS)
    )
    if output != CONSOLE:
        return append_to_files(orders, output)
    console_writer = orders.writeStream.format("console").options(
        truncate=False, numRows=_MAX_CONSOLE_ROWS
    )
    empty_df = empty_dataframe(messages.sparkSession, orders.schema)
    return build_single_query_job(orders, None, console_writer, lambda: empty_df)


def orders_archive(messages: DataFrame, output: str) -> StreamJob:
    """Archive each message once in a typed table partitioned by day, with raw bytes if unreadable."""
    archive_df = decode_messages(messages).select(
        "partition_id",
        "msg_offset",
        "arrived_at",
        utc_day(F.col("arrived_at")).alias("arrival_day"),
        "readable",
        *ORDER_SCHEMA.names,
        F.when(~F.col("readable"), F.col("msg_value")).alias("raw_value"),
    )
    return append_to_files(archive_df, output, divided_by=["arrival_day"])


def dedup_orders(messages: DataFrame, output: str) -> StreamJob:
    """Append the first occurrence of each order record, dropping duplicates with no time limit."""
    table = AppendTable(messages.sparkSession, output, ORDER_SCHEMA)
    return for_each_batch(
        deduplicate_stream(messages), output, table.append, table.read, "update"
    )


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Emit each distinct non-empty record in its first micro-batch only. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a record to one task, whereas an aggregate
    combines them before the shuffle. A record is new if its first and last micro-batch are the same.
    Batches are identified by their start timestamp, which Spark checkpoints and reuses on retry.
    A duplicate could only pass if the clock were reset to the exact millisecond of an earlier batch.
    """
    # State keys are compared as bytes, so add 0 to normalize -0.0 to 0.0.
    records = drop_empty_rows(
        decode_messages(messages), *ORDER_SCHEMA.names
    ).withColumns({"price": F.col("price") + 0, "batch_time": F.current_timestamp()})
    return (
        records.groupBy(*ORDER_SCHEMA.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def product_catalog(messages: DataFrame, output: str) -> StreamJob:
    """Maintain a catalog table with the latest record for each product on the products topic."""
    records = drop_nulls(decode_messages(messages, PRODUCT_SCHEMA), "productid").select(
        "productid",
        F.struct(*ARRIVAL_COLUMNS, *PRODUCT_ATTRIBUTES).alias("last"),
        F.lit(1).alias("message_count"),
    )

    def merge_product_records(df: DataFrame) -> DataFrame:
        return df.groupBy("productid").agg(
            F.max("last").alias("last"), F.sum("message_count").alias("message_count")
        )

    job = merge_into_table(records, output, merge_product_records)
    catalog_columns = [
        *(f"last.{name}" for name in PRODUCT_ATTRIBUTES),
        F.col("last.arrived_at").alias("updated_at"),
    ]
    return replace(
        job,
        result=lambda: job.result().select(
            "productid", *catalog_columns, "message_count"
        ),
    )


def feed_health(
    messages: DataFrame, output: str, wait: str = Windows.wait
) -> StreamJob:
    """Maintain a table of volume, unreadable messages and timestamp errors per partition and minute.

    Windows never close, because this job is meant to expose lagging partitions.
    """
    orders = decode_messages(messages, project_order_schema("order_date"))
    message_status = F.when(F.col("readable"), classify_arrival(wait)).otherwise(
        "unreadable"
    )
    metrics = orders.withColumn("order_time", order_time()).select(
        "partition_id",
        F.window("arrived_at", "1 minute")["start"].alias("minute_start"),
        F.lit(1).alias("message_count"),
        F.zeroifnull(F.length("msg_value")).alias("value_bytes"),
        F.col("msg_offset").alias("last_offset"),
        *(
            (message_status == name).cast("int").alias(f"{name}_count")
            for name in ("unreadable", "undated", "late", "early")
        ),
    )
    key_columns = metrics.columns[:2]
    metric_columns = metrics.columns[2:]
    aggregations = [
        (F.max if name == "last_offset" else F.sum)(name).alias(name)
        for name in metric_columns
    ]
    return merge_into_table(
        metrics, output, lambda df: df.groupBy(key_columns).agg(*aggregations)
    )
