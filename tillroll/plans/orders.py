"""The batch order job and its stages: scans, conversions, the sales summary and the price log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import batch
from tillroll.operators import activity, price_log, summary
from tillroll.plans import sql
from tillroll.plans.inputs import read_distinct_orders, restore_export_files
from tillroll.schemas import ORDER_SCHEMA, project_order_schema
from tillroll.scratch import create_scratch_folder
from tillroll.settings import Layer, Settings, read_packaged_layer
from tillroll.sources.decoding import decode_messages, encode_orders
from tillroll.sources.topics import FolderTopic
from tillroll.sources.warehouse import read_table


def batch_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full order job on the export files and return the sales summary it wrote."""
    order_files = restore_export_files(spark, data_dir, "order_file_lines")
    product_files = restore_export_files(spark, data_dir, "product_file_lines")
    return batch.run_order_job(
        spark, _load_scratch_settings(spark), order_files, product_files
    ).sales_summary


BATCH_ORDER_JOB_SQL = sql.build_statement(sql.sales_summary_sql("file_orders"))


def price_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price log of the order export files and return it."""
    files = restore_export_files(spark, data_dir, "order_file_lines")
    return batch.run_price_log_job(spark, _load_scratch_settings(spark), files)


PRICE_BEHAVIOR_JOB_SQL = sql.build_statement(sql.price_log_sql("file_orders"))


def products_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product export files to a Parquet table and return it."""
    files = restore_export_files(spark, data_dir, "product_file_lines")
    return batch.run_conversion_job(
        spark, _load_scratch_settings(spark), "products", files
    )


PRODUCTS_CONVERSION_JOB_SQL = sql.build_statement(
    "SELECT brandname, categoryname, productid, productname FROM file_products"
)


def configured_orders_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the order export files using the promotions settings and return flattened rows."""
    files = restore_export_files(spark, data_dir, "order_file_lines")
    settings = _load_scratch_settings(spark, read_packaged_layer("promotions"))
    return batch.run_conversion_job(spark, settings, "orders", files).select(
        "order_id",
        "product_id",
        "price",
        F.col("coupon.code").alias("coupon_code"),
        F.col("coupon.percent").alias("coupon_percent"),
        F.array_size("tags").alias("tag_count"),
    )


CONFIGURED_ORDERS_CONVERSION_SQL = sql.build_statement(r"""
    SELECT order_id, product_id,
        CASE WHEN price IS NOT NULL
                OR regexp_full_match(doc ->> '$.price', '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(doc ->> '$.price' AS DECIMAL(12, 2)) END AS price,
        doc ->> '$.coupon.code' AS coupon_code,
        CASE WHEN json_type(doc, '$.coupon.percent') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.coupon.percent' AS INTEGER) END AS coupon_percent,
        CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
            THEN json_array_length(doc, '$.tags')::INTEGER END AS tag_count
    FROM file_orders
""")


def orders_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order export files with the declared schema, one row per non-blank line."""
    files = restore_export_files(spark, data_dir, "order_file_lines")
    return batch.build_file_source(_load_scratch_settings(spark), "orders", files).read(
        spark
    )


ORDERS_JSON_SCAN_SQL = sql.build_statement(
    f"SELECT {sql.ORDER_COLUMNS} FROM file_orders"
)


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history with exact duplicate rows removed."""
    return read_distinct_orders(spark, data_dir)


DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM order_records"


def sales_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and gross sales per product, with the mean price of its five latest orders."""
    return summary.sales_aggregate(read_distinct_orders(spark, data_dir))


SALES_AGGREGATE_SQL = sql.build_statement(f"""
    SELECT * EXCLUDE (top_selling_location)
    FROM ({sql.sales_summary_sql("order_records", keep_null_product=True)})
""")


def top_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location where each product is ordered most."""
    return summary.top_location(read_distinct_orders(spark, data_dir))


TOP_LOCATION_SQL = sql.build_statement("""
    SELECT product_id, location, count(location) AS location_cnt
    FROM history GROUP BY product_id, location
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY location_cnt DESC, location) = 1
""")


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, recent mean price and top-selling location per product in the history."""
    return summary.sales_summary(read_distinct_orders(spark, data_dir))


SALES_SUMMARY_SQL = sql.build_statement(sql.sales_summary_sql("order_records"))


def price_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price increase and decrease in the order history."""
    return price_log.price_log(read_distinct_orders(spark, data_dir))


PRICE_BEHAVIOR_SQL = sql.build_statement(sql.price_log_sql("order_records"))


def price_behavior_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes with records ordered by event time instead of the raw date string."""
    return price_log.price_log_by_event_time(read_distinct_orders(spark, data_dir))


PRICE_BEHAVIOR_BY_INSTANT_SQL = sql.build_statement(
    sql.price_log_sql("history WHERE order_time IS NOT NULL", first_by=sql.ORDER_TIME)
)


def sliding_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stream's sliding-window seller and product counts from history by event time."""
    return activity.backfill_activity(read_table(spark, data_dir, "order_records"))


SLIDING_COUNTS_BACKFILL_SQL = sql.build_statement(f"""
    SELECT location, window_start,
        count(DISTINCT seller_id) AS seller_count, count(product_id) AS product_count
    FROM (SELECT *, {sql.sliding_starts_sql(sql.ORDER_TIME)} AS window_start FROM order_records)
    WHERE window_start IS NOT NULL GROUP BY ALL
""")


def tumbling_sellers_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers per five-minute event-time window, with and without late messages."""
    messages = read_table(spark, data_dir, "order_messages")
    orders = decode_messages(
        messages, project_order_schema("location", "order_date", "seller_id")
    )
    return activity.restate_seller_counts(orders)


TUMBLING_SELLERS_RESTATED_SQL = sql.build_statement(f"""
    SELECT location, window_start,
        count(*) AS message_count, count(*) FILTER (late) AS late_count,
        count(DISTINCT seller_id) AS seller_count,
        count(DISTINCT seller_id) FILTER (NOT late) AS timely_seller_count
    FROM (
        SELECT *, {sql.tumbling_start_sql(sql.ORDER_TIME)} AS window_start,
            arrived_at > window_start + INTERVAL 320 SECOND AS late
        FROM topic_orders)
    WHERE window_start IS NOT NULL GROUP BY ALL
""")


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history to a topic, read it back and return the decoded messages."""
    topic = FolderTopic(create_scratch_folder(spark, "orders-topic"))
    topic.publish(encode_orders(read_table(spark, data_dir, "order_records")))
    return decode_messages(topic.read(spark)).select(
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        *ORDER_SCHEMA.names,
    )


def _load_scratch_settings(spark: SparkSession, *job_layers: Layer) -> Settings:
    """Load the packaged settings with every output path redirected to a scratch folder."""
    common_layer = read_packaged_layer("common")
    output_dir = create_scratch_folder(spark, "outputs")
    path_overrides = {
        key: f"{output_dir}/{key}" for key in common_layer if key.endswith("-path")
    }
    return Settings.layered(common_layer, *job_layers, path_overrides)
