"""SQL fragments for the DuckDB reference queries that define each plan's expected result."""

import re
import textwrap

from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA

ORDER_COLUMNS = ", ".join(ORDER_SCHEMA.names)

ANY_FIELD_NOT_NULL = " OR ".join(f"{name} IS NOT NULL" for name in ORDER_SCHEMA.names)

IS_SALE = "lower(status) = 'created'"

ORDER_DAY = r"""CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
    THEN try_cast(order_date[:10] AS DATE) END"""

ORDER_TIME = r"""CASE WHEN order_date >= '0001' AND regexp_full_match(order_date,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
    THEN make_timestamp(epoch_us(try_cast(order_date AS TIMESTAMPTZ))) END"""


def _json_fields_sql(names: list[str]) -> str:
    price_expr = """CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> '$.price' AS DOUBLE) END AS price"""
    exprs = (
        price_expr if name == "price" else f"doc ->> '$.{name}' AS {name}"
        for name in names
    )
    return ", ".join(exprs)


def _with_json_doc_sql(body_query: str) -> str:
    return rf"""SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
        THEN body END AS doc FROM ({body_query})"""


def _decode_lines_sql(table: str, fields: list[str]) -> str:
    body_query = rf"SELECT *, line_text AS body FROM {table} WHERE regexp_matches(line_text, '\S')"
    return (
        f"SELECT *, {_json_fields_sql(fields)} FROM ({_with_json_doc_sql(body_query)})"
    )


def _decode_messages_sql(table: str, fields: list[str]) -> str:
    body_query = f"""SELECT partition_id, msg_offset, msg_value, try(decode(msg_value)) AS body,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM {table}"""
    return f"""SELECT *, doc IS NOT NULL AS readable, {_json_fields_sql(fields)}
        FROM ({_with_json_doc_sql(body_query)})"""


# In dependency order: each view may only reference views defined above it.
_VIEWS = {
    "history": f"""SELECT *, {ORDER_DAY} AS order_day, {ORDER_TIME} AS order_time
        FROM (SELECT DISTINCT * FROM order_records)""",
    "sales": f"SELECT * FROM history WHERE {IS_SALE}",
    "dated_sales": """SELECT *, date_trunc('month', order_day)::DATE AS month_start
        FROM sales WHERE order_day IS NOT NULL""",
    "priced_sales": "SELECT * FROM dated_sales WHERE price > 0 AND product_id IS NOT NULL",
    "basket_items": """SELECT DISTINCT order_id, product_id FROM sales
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL""",
    "traits": """SELECT productid AS product_id, min(categoryname) AS categoryname,
            min(brandname) AS brandname, min(productname) AS productname
        FROM product_records GROUP BY productid""",
    "file_orders": _decode_lines_sql("order_file_lines", ORDER_SCHEMA.names),
    "file_products": _decode_lines_sql("product_file_lines", PRODUCT_SCHEMA.names),
    "topic_orders": _decode_messages_sql("order_messages", ORDER_SCHEMA.names),
    "topic_products": _decode_messages_sql("product_messages", PRODUCT_SCHEMA.names),
}


def build_statement(query: str) -> str:
    """Make ``query`` self-contained by prepending the shared views it depends on as CTEs."""
    main_query = f"SELECT * FROM (\n{textwrap.dedent(query).strip()}\n)"
    ctes = []
    for name, view_sql in reversed(_VIEWS.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([main_query, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({view_sql})")
    return "WITH " + ",\n".join(ctes) + "\n" + main_query if ctes else main_query


def sales_summary_sql(source: str, keep_null_product: bool = False) -> str:
    """Build the sales summary query over the distinct order records in ``source``."""
    return f"""
        WITH records AS (SELECT DISTINCT {ORDER_COLUMNS} FROM {source}),
        ranked AS (
            SELECT *,
                rank() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST) AS age,
                count(location) OVER (PARTITION BY product_id, location) AS location_rows
            FROM records {"" if keep_null_product else "WHERE product_id IS NOT NULL"})
        SELECT product_id,
            count(*) FILTER ({IS_SALE}) AS net_sales_amount,
            sum(CASE WHEN {IS_SALE} THEN price ELSE 0 END) AS net_sales_price,
            count(*) AS gross_sales_amount,
            sum(price) AS gross_sales_price,
            coalesce(avg(price) FILTER (age <= 5), CASE WHEN count(*) > 1 THEN 0 END)
                AS avg_sales_amount_last_5_selling_days,
            first(location ORDER BY location_rows DESC, location) AS top_selling_location
        FROM ranked GROUP BY product_id"""


def price_log_sql(source: str, first_by: str = "order_date") -> str:
    """Build the price log query over the distinct order records in ``source``."""
    return f"""
        SELECT product_id, order_date,
            CASE WHEN price > previous THEN 'rice' ELSE 'fall' END AS change, price
        FROM (
            SELECT *, lag(price, 1, 0) OVER (
                PARTITION BY product_id ORDER BY {first_by} NULLS FIRST,
                order_date NULLS FIRST, order_id NULLS FIRST, customer_id NULLS FIRST,
                seller_id NULLS FIRST, location NULLS FIRST, status NULLS FIRST,
                price NULLS FIRST) AS previous
            FROM (SELECT DISTINCT {ORDER_COLUMNS} FROM {source}))
        WHERE price <> previous"""


def mode_sql(column: str) -> str:
    """Build a mode aggregate aliased as ``column``, ignoring nulls; ties use the smallest value."""
    return f"""list_min([{{'rank': -entry.value::BIGINT, 'value': entry.key}}
        FOR entry IN map_entries(histogram({column}))]).value AS {column}"""


def tumbling_start_sql(timestamp_expr: str) -> str:
    """Build an expression for the start of a timestamp's five-minute tumbling window."""
    return f"time_bucket(INTERVAL 5 MINUTE, {timestamp_expr})"


def sliding_starts_sql(timestamp_expr: str) -> str:
    """Build an expression that explodes a timestamp into the starts of its sliding windows.

    Windows are five minutes long and slide by one minute.
    """
    return f"date_trunc('minute', {timestamp_expr}) - to_minutes(unnest(range(5)))"
