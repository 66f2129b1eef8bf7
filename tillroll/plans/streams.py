"""Streaming jobs, each replayed over all captured messages of its topic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import sql
from tillroll.plans.inputs import catalog
from tillroll.sources.warehouse import read_table
from tillroll.streaming import activity, alerts, enrichment, feeds, sales
from tillroll.streaming.job import StreamJob
from tillroll.streaming.replay import replay

# Latest start time of a closed window: five-minute duration plus the 20-second watermark delay.
_LAST_CLOSED = "(SELECT max(arrived_at) - INTERVAL 320 SECOND FROM topic_orders)"

_IS_COMPLETE = """price IS NOT NULL
    AND (customer_id || location || order_date || order_id || seller_id || status) IS NOT NULL"""


def stream_location_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded seller and product counts published per location and sliding window."""
    return _with_decoded_counts(
        _replay_orders(spark, data_dir, activity.location_activity)
    )


def stream_wall_clock_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location activity by processing time, including pending messages for open windows.

    A short replay ends before any five-minute processing-time window is ``published``.
    """

    def make_job(messages: DataFrame, output: str) -> StreamJob:
        return activity.location_activity_with_pending(
            activity.with_processing_time(messages), output
        )

    return _with_decoded_counts(_replay_orders(spark, data_dir, make_job), "published")


def stream_tumbling_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct seller count per location and closed five-minute window."""
    return _replay_orders(spark, data_dir, activity.tumbling_sellers)


STREAM_TUMBLING_SELLERS_JOB_SQL = sql.build_statement(f"""
    SELECT location, {sql.tumbling_start_sql("arrived_at")} AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT seller_id) AS seller_count
    FROM topic_orders WHERE {_IS_COMPLETE} AND window_start <= {_LAST_CLOSED} GROUP BY 1, 2
""")


def stream_parsed_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that parse into complete, typed orders."""
    return _replay_orders(spark, data_dir, feeds.parsed_orders)


STREAM_PARSED_ORDERS_JOB_SQL = sql.build_statement(f"""
    SELECT partition_id, msg_offset,
        customer_id, location, order_date, order_id, price, seller_id, status
    FROM topic_orders WHERE {_IS_COMPLETE}
""")


def stream_orders_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the orders topic to a typed table partitioned by day and return its rows."""
    return _replay_orders(spark, data_dir, feeds.orders_archive).drop("raw_value")


STREAM_ORDERS_ARCHIVE_SQL = sql.build_statement(f"""
    SELECT partition_id, msg_offset, arrived_at, arrived_at::DATE AS arrival_day, readable,
        {sql.ORDER_COLUMNS}
    FROM topic_orders
""")


def stream_order_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers and products in on-time messages per location and sliding event-time window."""
    return _replay_orders(spark, data_dir, activity.order_time_activity)


STREAM_ORDER_TIME_ACTIVITY_SQL = sql.build_statement(f"""
    WITH timely AS (
        SELECT *, {sql.ORDER_TIME} AS order_time FROM topic_orders
        WHERE arrived_at BETWEEN order_time AND order_time + INTERVAL 20 SECOND)
    SELECT location, window_start,
        count(DISTINCT seller_id) AS seller_count, count(product_id) AS product_count
    FROM (SELECT *, {sql.sliding_starts_sql("order_time")} AS window_start FROM timely)
    WHERE window_start <= (SELECT max(order_time) - INTERVAL 320 SECOND FROM timely)
    GROUP BY ALL
""")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream to remove producer retries."""
    return _replay_orders(spark, data_dir, feeds.dedup_orders)


STREAM_DEDUP_ORDERS_SQL = sql.build_statement(f"""
    SELECT DISTINCT {sql.ORDER_COLUMNS} FROM topic_orders
    WHERE {sql.ANY_FIELD_NOT_NULL}
""")


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final per-product sales summary after replaying the order stream."""
    return _replay_orders(spark, data_dir, sales.sales_summary)


STREAM_SALES_SUMMARY_SQL = sql.build_statement(sql.sales_summary_sql("topic_orders"))


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price increase and decrease alerts emitted as orders arrive."""
    return _replay_orders(spark, data_dir, alerts.price_changes)


STREAM_PRICE_CHANGES_SQL = sql.build_statement("""
    SELECT partition_id, msg_offset, product_id, order_date,
        if(price > previous_price, 'rice', 'fall') AS change, price, previous_price
    FROM (
        SELECT *, lag(price, 1, 0) OVER (
            PARTITION BY product_id ORDER BY arrived_at, partition_id, msg_offset) AS previous_price
        FROM topic_orders WHERE product_id IS NOT NULL)
    WHERE price <> previous_price
""")


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product on the products topic."""
    return replay(
        read_table(spark, data_dir, "product_messages"), feeds.product_catalog
    )


STREAM_PRODUCT_CATALOG_SQL = sql.build_statement("""
    SELECT productid, brandname, categoryname, productname, arrived_at AS updated_at,
        count(*) OVER (PARTITION BY productid) AS message_count
    FROM topic_products WHERE productid IS NOT NULL
    QUALIFY message_count = row_number() OVER (
        PARTITION BY productid ORDER BY arrived_at, partition_id, msg_offset)
""")


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per catalog category and closed five-minute window."""
    make_job = partial(sales.category_sales, catalog=partial(catalog, spark, data_dir))
    return _replay_orders(spark, data_dir, make_job)


STREAM_CATEGORY_SALES_SQL = sql.build_statement(f"""
    SELECT categoryname, {sql.tumbling_start_sql("arrived_at")} AS window_start,
        count(*) AS message_count, count(*) FILTER ({sql.IS_SALE}) AS net_units,
        coalesce(sum(price) FILTER ({sql.IS_SALE}), 0) AS net_revenue
    FROM topic_orders LEFT JOIN traits USING (product_id)
    WHERE window_start <= {_LAST_CLOSED} GROUP BY 1, 2
""")


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per five-minute window, sliding every minute."""
    return _replay_orders(spark, data_dir, sales.top_products)


STREAM_TOP_PRODUCTS_SQL = sql.build_statement(f"""
    SELECT window_start, (row_number() OVER (
            PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INTEGER AS sales_rank,
        product_id, count(*) AS units
    FROM (SELECT *, {sql.sliding_starts_sql("arrived_at")} AS window_start FROM topic_orders)
    WHERE {sql.IS_SALE} AND product_id IS NOT NULL AND window_start <= {_LAST_CLOSED}
    GROUP BY window_start, product_id QUALIFY sales_rank <= 10
""")


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations that arrive within 30 minutes of the matching purchase."""
    return _replay_orders(spark, data_dir, alerts.quick_cancellations)


STREAM_QUICK_CANCELLATIONS_SQL = sql.build_statement("""
    SELECT undo.partition_id, undo.msg_offset, order_id, product_id,
        min(sale.arrived_at) AS created_at, undo.arrived_at AS cancelled_at
    FROM topic_orders AS undo JOIN topic_orders AS sale USING (order_id, product_id)
    WHERE lower(undo.status) = 'cancelled' AND lower(sale.status) = 'created'
        AND sale.arrived_at BETWEEN undo.arrived_at - INTERVAL 30 MINUTE AND undo.arrived_at
    GROUP BY ALL
""")


def stream_seller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's closed session windows of order activity."""
    return _replay_orders(spark, data_dir, sales.seller_sessions)


STREAM_SELLER_SESSIONS_SQL = sql.build_statement(f"""
    WITH gaps AS (
        SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY seller_id ORDER BY arrived_at)
            > INTERVAL 5 MINUTE AS after_gap
        FROM topic_orders WHERE seller_id IS NOT NULL),
    spells AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY seller_id ORDER BY arrived_at)
            AS spell
        FROM gaps)
    SELECT seller_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
        count(*) AS message_count, coalesce(sum(price) FILTER ({sql.IS_SALE}), 0) AS net_revenue
    FROM spells GROUP BY seller_id, spell HAVING last_at <= {_LAST_CLOSED}
""")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, malformed messages, late orders and clock skew per partition and minute."""
    return _replay_orders(spark, data_dir, feeds.feed_health)


STREAM_FEED_HEALTH_SQL = sql.build_statement(f"""
    SELECT partition_id, date_trunc('minute', arrived_at) AS minute_start,
        count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        max(msg_offset) AS last_offset, count(*) FILTER (NOT readable) AS unreadable_count,
        count(*) FILTER (readable AND order_time IS NULL) AS undated_count,
        count(*) FILTER (arrived_at > order_time + INTERVAL 20 SECOND) AS late_count,
        count(*) FILTER (arrived_at < order_time) AS early_count
    FROM (SELECT *, {sql.ORDER_TIME} AS order_time FROM topic_orders) GROUP BY 1, 2
""")


def stream_location_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's closed five-minute windows with its preceding one-hour baseline."""
    return _replay_orders(spark, data_dir, alerts.location_alerts)


STREAM_LOCATION_ALERTS_JOB_SQL = sql.build_statement(f"""
    WITH judged AS (
        FROM (
            SELECT min(arrived_at) AS first_at, unnest(generate_series(
                {sql.tumbling_start_sql("first_at")}, max(arrived_at), INTERVAL 5 MINUTE)) AS window_start
            FROM topic_orders)
        WHERE window_start > first_at + INTERVAL 55 MINUTE AND window_start <= {_LAST_CLOSED})
    SELECT location, window_start, count(*) FILTER (arrived_at >= window_start) AS product_count,
        count(*) FILTER (arrived_at < window_start) AS prior_count,
        CASE WHEN prior_count < 120 THEN NULL WHEN 4 * product_count > prior_count THEN 'surge'
            WHEN 36 * product_count < prior_count THEN 'slump' END AS alert
    FROM judged JOIN topic_orders ON arrived_at >= window_start - INTERVAL 1 HOUR
        AND arrived_at < window_start + INTERVAL 5 MINUTE
    WHERE product_id IS NOT NULL GROUP BY 1, 2
""")


def stream_order_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order message with the catalog record as of its arrival time."""
    return replay(
        read_table(spark, data_dir, "order_messages"),
        enrichment.enriched_orders,
        products=read_table(spark, data_dir, "product_messages"),
    )


STREAM_ORDER_ENRICHMENT_JOB_SQL = sql.build_statement(f"""
    WITH records AS (
        SELECT productid, brandname, categoryname, productname, arrived_at AS catalog_at
        FROM topic_products QUALIFY 1 = row_number() OVER (
            PARTITION BY productid, arrived_at ORDER BY partition_id DESC, msg_offset DESC))
    SELECT partition_id, msg_offset, arrived_at, {sql.ORDER_COLUMNS},
        brandname, categoryname, productname, catalog_at
    FROM topic_orders ASOF LEFT JOIN records ON product_id = productid AND arrived_at >= catalog_at
""")


def _with_decoded_counts(messages: DataFrame, *extra_columns: str) -> DataFrame:
    value = F.col("msg_value").cast("string")
    counts = F.from_json(
        value, "location string, seller_count bigint, product_count bigint"
    )
    return messages.select(
        F.col("msg_key").cast("string"), value, counts.alias("counts"), *extra_columns
    ).select("msg_key", "msg_value", "counts.*", *extra_columns)


def _replay_orders(
    spark: SparkSession, data_dir: str, make_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    return replay(read_table(spark, data_dir, "order_messages"), make_job)
