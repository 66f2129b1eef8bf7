"""Data quality checks for the export files, the order history, the catalog and the topic."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.batch import run_cleaning_job, run_validation_job
from tillroll.operators import delivery, quality
from tillroll.operators.selection import deduplicate
from tillroll.plans import sql
from tillroll.plans.inputs import catalog, read_distinct_orders
from tillroll.schemas import ORDER_SCHEMA, project_order_schema
from tillroll.scratch import create_scratch_folder
from tillroll.sources.decoding import decode_lines, decode_messages
from tillroll.sources.files import FileTarget
from tillroll.sources.warehouse import read_table


def order_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid order lines and return the quarantined lines with their rejection reasons."""
    output_dir = create_scratch_folder(spark, "validation")
    return run_validation_job(
        read_table(spark, data_dir, "order_file_lines"),
        accepted=FileTarget(f"{output_dir}/orders"),
        quarantine=FileTarget(f"{output_dir}/quarantine"),
    )


ORDER_LINES_QUARANTINE_SQL = sql.build_statement(f"""
    SELECT file_name, line_no,
        CASE WHEN doc IS NULL THEN 'broken'
            WHEN coalesce(order_id, '') = '' OR coalesce(product_id, '') = '' THEN 'missing_id'
            WHEN {sql.ORDER_TIME} IS NULL THEN 'bad_date'
            WHEN price IS NULL OR price < 0 THEN 'bad_price' END AS reason,
        line_text
    FROM file_orders WHERE reason IS NOT NULL
""")


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fields and JSON types in each order file against the declared schema."""
    return quality.detect_schema_drift(read_table(spark, data_dir, "order_file_lines"))


ORDER_SCHEMA_DRIFT_SQL = sql.build_statement(f"""
    SELECT file_name, field_name, json_type, count(*) AS line_count, min(line_no) AS first_line_no,
        CASE WHEN field_name NOT IN {tuple(ORDER_SCHEMA.names)} THEN 'undeclared'
            WHEN json_type IN ('null', if(field_name = 'price', 'number', 'string')) THEN 'ok'
            ELSE 'wrong_type' END AS verdict
    FROM (
        SELECT file_name, line_no, field.key AS field_name,
            CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
        FROM file_orders, json_each(doc) AS field)
    GROUP BY file_name, field_name, json_type
""")


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order history column: nulls, blanks, distinct count, skew and max length."""
    return quality.profile_columns(read_table(spark, data_dir, "order_records"))


ORDER_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
        count(DISTINCT {name}) AS distinct_count,
        coalesce(max(equal_rows), 0) AS top_count,
        {"NULL" if name == "price" else f"max(length({name}))"}::INTEGER AS max_length
    FROM (SELECT *, count({name}) OVER (PARTITION BY {name}) AS equal_rows FROM order_records)
    """ for name in ORDER_SCHEMA.names)


def conflicting_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events that still have conflicting versions after deduplication."""
    return quality.find_conflicting_records(
        read_table(spark, data_dir, "order_records")
    )


CONFLICTING_ORDER_RECORDS_SQL = sql.build_statement("""
    SELECT order_id, product_id, seller_id, lower(status) AS status, count(*) AS version_count,
        count(DISTINCT [order_date]) AS date_count, count(DISTINCT [price]) AS price_count,
        count(DISTINCT [location]) AS location_count,
        count(DISTINCT [customer_id]) AS customer_count
    FROM history
    WHERE (order_id || product_id || seller_id || status) IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
""")


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a location to its canonical (most frequent) spelling."""
    return quality.map_location_spellings(read_distinct_orders(spark, data_dir))


LOCATION_SPELLINGS_SQL = sql.build_statement("""
    SELECT location,
        first(location) OVER (PARTITION BY place ORDER BY row_count DESC, location)
            AS usual_location,
        row_count, (sum(row_count) OVER (PARTITION BY place))::BIGINT AS place_row_count
    FROM (
        SELECT location, count(*) AS row_count,
            replace(lower(strip_accents(trim(location, ' '))), 'ı', 'i') AS place
        FROM history WHERE location IS NOT NULL GROUP BY location)
""")


def clean_order_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned history, one row per event, and quarantine invalid rows."""
    output_dir = output or create_scratch_folder(spark, "clean-history")
    return run_cleaning_job(
        read_table(spark, data_dir, "order_records"),
        clean=FileTarget(f"{output_dir}/events"),
        quarantine=FileTarget(f"{output_dir}/quarantine"),
    )


def _trim_to_null_sql(text: str, alias: str | None = None) -> str:
    return f"nullif(trim({text}, ' '), '') AS {alias or text}"


CLEAN_ORDER_HISTORY_JOB_SQL = f"""
    SELECT order_id, product_id, seller_id, status, order_time, {sql.mode_sql("customer_id")},
        {sql.mode_sql("location")}, {sql.mode_sql("price")}, count(*) AS source_rows
    FROM (
        SELECT {_trim_to_null_sql("order_id")}, {_trim_to_null_sql("product_id")}, {_trim_to_null_sql("seller_id")},
            {_trim_to_null_sql("customer_id")}, {_trim_to_null_sql("lower(status)", "status")},
            {_trim_to_null_sql("usual_location", "location")}, price, {sql.ORDER_TIME} AS order_time
        FROM order_records LEFT JOIN ({LOCATION_SPELLINGS_SQL}) USING (location))
    WHERE order_time IS NOT NULL AND (order_id || product_id || status) IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products that are missing from the catalog, have no orders or have conflicting entries."""
    distinct_catalog = deduplicate(catalog(spark, data_dir))
    return quality.catalog_coverage(
        read_distinct_orders(spark, data_dir), distinct_catalog
    )


CATALOG_COVERAGE_SQL = sql.build_statement("""
    SELECT product_id, coalesce(ordered, 0) AS order_rows, coalesce(listed, 0) AS catalog_rows,
        CASE WHEN listed IS NULL THEN 'unlisted' WHEN listed > 1 THEN 'conflicting'
            WHEN ordered IS NULL THEN 'unordered' ELSE 'ok' END AS finding
    FROM (SELECT product_id, count(*) AS ordered FROM history GROUP BY ALL)
    FULL JOIN (
        SELECT productid AS product_id, count(*) AS listed
        FROM (SELECT DISTINCT * FROM product_records) GROUP BY ALL) USING (product_id)
    WHERE product_id IS NOT NULL
""")


def file_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order records per hour found only in the files, only on the topic, or in both."""
    return quality.reconcile_sources(
        decode_lines(read_table(spark, data_dir, "order_file_lines")),
        decode_messages(read_table(spark, data_dir, "order_messages")),
    )


FILE_TOPIC_RECONCILIATION_SQL = sql.build_statement(f"""
    WITH files AS (SELECT {sql.ORDER_COLUMNS} FROM file_orders),
    topic AS (SELECT {sql.ORDER_COLUMNS} FROM topic_orders)
    SELECT date_trunc('hour', {sql.ORDER_TIME}) AS hour_start,
        count(*) FILTER (found = 'both') AS in_both,
        count(*) FILTER (found = 'files') AS files_only,
        count(*) FILTER (found = 'topic') AS topic_only
    FROM (
        SELECT *, 'both' AS found FROM (FROM files INTERSECT FROM topic)
        UNION ALL SELECT *, 'files' FROM (FROM files EXCEPT FROM topic)
        UNION ALL SELECT *, 'topic' FROM (FROM topic EXCEPT FROM files))
    WHERE {sql.ANY_FIELD_NOT_NULL}
    GROUP BY 1
""")


def order_file_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each order file that are invalid, new to the history, or duplicates."""
    return delivery.count_line_outcomes_per_file(
        decode_lines(read_table(spark, data_dir, "order_file_lines")),
        read_table(spark, data_dir, "order_records"),
    )


ORDER_FILE_CONTRIBUTIONS_SQL = sql.build_statement(f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT usable) AS unusable_lines,
        count(*) FILTER (usable AND sighting = 1) AS new_records,
        count(*) FILTER (usable AND sighting > 1) AS resent_lines
    FROM (
        SELECT file_name, {sql.ANY_FIELD_NOT_NULL} AS usable, row_number() OVER (
            PARTITION BY {sql.ORDER_COLUMNS} ORDER BY file_name NULLS FIRST) AS sighting
        FROM (FROM file_orders UNION ALL BY NAME FROM order_records))
    WHERE file_name IS NOT NULL GROUP BY file_name
""")


def late_messages_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages an event-time stream would drop as late at each watermark delay."""
    messages = read_table(spark, data_dir, "order_messages")
    orders = decode_messages(messages, project_order_schema("location", "order_date"))
    return delivery.count_late_by_watermark_delay(orders)


LATE_MESSAGES_BY_WAIT_SQL = sql.build_statement(f"""
    SELECT wait_seconds, count(*) AS message_count, count(*) FILTER (late) AS late_count,
        count(DISTINCT (location, start)) AS window_count,
        count(DISTINCT (location, start)) FILTER (late) AS incomplete_windows,
        count(*) FILTER (arrived_at > {sql.ORDER_TIME} + to_seconds(wait_seconds))
            AS set_aside_count
    FROM (
        SELECT *, {sql.tumbling_start_sql(sql.ORDER_TIME)} AS start,
            arrived_at > start + to_seconds(300 + wait_seconds) AS late
        FROM topic_orders, unnest({list(delivery.WATERMARK_DELAYS_SECONDS)}) AS waits(wait_seconds))
    WHERE start IS NOT NULL GROUP BY wait_seconds
""")


def message_retry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket retried records by the delay between first arrival and the last producer retry."""
    return delivery.bucket_retry_delays(
        decode_messages(read_table(spark, data_dir, "order_messages"))
    )


MESSAGE_RETRY_DELAYS_SQL = sql.build_statement(f"""
    SELECT list_min([wait FOR wait IN {list(delivery.WATERMARK_DELAYS_SECONDS)} IF wait >= span])
            AS wait_seconds,
        count(*) AS record_count, sum(copies - 1)::BIGINT AS retry_count
    FROM (
        SELECT count(*) AS copies, epoch(max(arrived_at) - min(arrived_at)) AS span
        FROM topic_orders WHERE {sql.ANY_FIELD_NOT_NULL} GROUP BY {sql.ORDER_COLUMNS} HAVING copies > 1)
    GROUP BY 1
""")
