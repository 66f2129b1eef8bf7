"""Incremental loads: run an initial load of the history, then apply the export files."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.incremental import (
    OrderHistory,
    StoredCatalog,
    StoredPriceLog,
    StoredStatuses,
    StoredSummary,
)
from tillroll.plans import sql
from tillroll.plans.inputs import catalog
from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.scratch import create_scratch_folder
from tillroll.sources.decoding import decode_lines
from tillroll.sources.files import FileSource, restore_exports
from tillroll.sources.warehouse import read_table

_ALL_ORDERS = f"""(
    SELECT {sql.ORDER_COLUMNS} FROM order_records
    UNION SELECT {sql.ORDER_COLUMNS} FROM file_orders)"""


def merge_new_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order files into the stored history and return the row count growth per day."""
    history = OrderHistory(spark, create_scratch_folder(spark, "history"))
    initial_load = history.load(read_table(spark, data_dir, "order_records"))
    for orders in _read_file_batches(spark, data_dir):
        history.load(orders)
    return history.daily_growth(after_load=initial_load)


MERGE_NEW_ORDER_FILES_SQL = sql.build_statement(f"""
    SELECT merged.order_day, coalesce(stored, 0) AS stored_rows,
        total_rows - stored_rows AS added_rows, total_rows
    FROM (
        SELECT {sql.ORDER_DAY} AS order_day, count(*) AS total_rows
        FROM {_ALL_ORDERS} GROUP BY 1) AS merged
    LEFT JOIN (SELECT order_day, count(*) AS stored FROM history GROUP BY 1) AS earlier
        ON merged.order_day IS NOT DISTINCT FROM earlier.order_day
""")


def upsert_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored sales summary from the order files and return it."""
    scratch_dir = create_scratch_folder(spark, "summary")
    history = OrderHistory(spark, f"{scratch_dir}/history")
    summary = StoredSummary(spark, f"{scratch_dir}/summary")
    for orders in (
        read_table(spark, data_dir, "order_records"),
        *_read_file_batches(spark, data_dir),
    ):
        history.load(orders)
        summary.follow(history)
    return summary.read()


UPSERT_SALES_SUMMARY_SQL = sql.build_statement(sql.sales_summary_sql(_ALL_ORDERS))


def repair_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored price log from the order files and return added and retracted entries."""
    scratch_dir = create_scratch_folder(spark, "price-log")
    history = OrderHistory(spark, f"{scratch_dir}/history")
    price_log = StoredPriceLog(spark, f"{scratch_dir}/log")
    history.load(read_table(spark, data_dir, "order_records"))
    price_log.follow(history)
    history.load(decode_lines(read_table(spark, data_dir, "order_file_lines")))
    price_log.follow(history)
    return price_log.last_corrections()


REPAIR_PRICE_LOG_SQL = sql.build_statement(f"""
    SELECT product_id, order_date, change, price, sum(sign)::BIGINT AS delta
    FROM (
        SELECT *, 1 AS sign FROM ({sql.price_log_sql(_ALL_ORDERS)})
        UNION ALL SELECT *, -1 FROM ({sql.price_log_sql("order_records")}))
    GROUP BY ALL HAVING delta <> 0
""")


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ordered product's status from the order files and return the updated table."""
    statuses = StoredStatuses(spark, create_scratch_folder(spark, "statuses"))
    for orders in (
        read_table(spark, data_dir, "order_records"),
        *_read_file_batches(spark, data_dir),
    ):
        statuses.load(orders)
    return statuses.read()


UPSERT_ORDER_STATUS_SQL = sql.build_statement(f"""
    SELECT order_id, product_id,
        first(state ORDER BY order_time DESC, state = 'created', state) AS status,
        min(order_time) AS first_time, max(order_time) AS last_time
    FROM (SELECT *, lower(status) AS state, {sql.ORDER_TIME} AS order_time FROM {_ALL_ORDERS})
    WHERE order_time IS NOT NULL AND (order_id || product_id || state) IS NOT NULL
    GROUP BY ALL
""")


def merge_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product export into the stored catalog and return it with each row's outcome."""
    stored_catalog = StoredCatalog(spark, create_scratch_folder(spark, "catalog"))
    stored_catalog.load(catalog(spark, data_dir))
    return stored_catalog.load(
        decode_lines(read_table(spark, data_dir, "product_file_lines"), PRODUCT_SCHEMA)
    )


_FIRST_LISTING = """
    SELECT productid, first({'brandname': brandname, 'categoryname': categoryname,
            'productname': productname}
        ORDER BY productname NULLS LAST, brandname NULLS LAST, categoryname NULLS LAST)"""

MERGE_PRODUCT_CATALOG_SQL = sql.build_statement(f"""
    SELECT productid, unnest(coalesce(exported, stored)),
        CASE WHEN stored IS NULL THEN 'inserted' WHEN exported IS NULL THEN 'kept'
            WHEN stored IS NOT DISTINCT FROM exported THEN 'unchanged'
            ELSE 'updated' END AS outcome
    FROM ({_FIRST_LISTING} AS stored FROM product_records GROUP BY 1)
    FULL JOIN ({_FIRST_LISTING} AS exported FROM file_products GROUP BY 1) USING (productid)
    WHERE productid IS NOT NULL
""")


def _read_file_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the order files in two batches: the earlier half and the later half."""
    lines = read_table(spark, data_dir, "order_file_lines")
    files = restore_exports(lines, f"{create_scratch_folder(spark, 'exports')}/orders")
    midpoint = len(files) // 2
    return [
        FileSource(batch, ORDER_SCHEMA).read(spark)
        for batch in (files[:midpoint], files[midpoint:])
    ]
