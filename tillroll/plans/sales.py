"""Sales reports by product, category, location, seller and customer."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.batch import run_order_totals_job
from tillroll.operators import customers, sales
from tillroll.plans import sql
from tillroll.plans.inputs import catalog, read_distinct_orders
from tillroll.scratch import create_scratch_folder
from tillroll.sources.files import FileTarget
from tillroll.sources.warehouse import read_table


def last_five_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units and revenue over its last five days with sales."""
    return sales.last_selling_days(read_distinct_orders(spark, data_dir))


LAST_FIVE_SELLING_DAYS_SQL = sql.build_statement("""
    SELECT product_id, count(DISTINCT order_day)::INTEGER AS selling_days,
        min(order_day) AS first_day, max(order_day) AS last_day, count(*) AS units,
        coalesce(sum(price), 0) AS revenue, units / selling_days AS mean_daily_units
    FROM (
        SELECT * FROM dated_sales WHERE product_id IS NOT NULL
        QUALIFY dense_rank() OVER (PARTITION BY product_id ORDER BY order_day DESC) <= 5)
    GROUP BY product_id
""")


def daily_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create or replace the daily product sales table, with rolling 7-day units, and return it."""
    target = FileTarget(output or create_scratch_folder(spark, "daily-sales"))
    return target.replace(
        sales.daily_product_sales(read_distinct_orders(spark, data_dir))
    )


DAILY_PRODUCT_SALES_SQL = sql.build_statement(f"""
    SELECT *, (sum(net_units) OVER (PARTITION BY product_id ORDER BY order_day
        RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS net_units_7d
    FROM (
        SELECT product_id, order_day, count(*) AS gross_units,
            count(*) FILTER ({sql.IS_SALE}) AS net_units, coalesce(sum(price), 0) AS gross_revenue,
            coalesce(sum(price) FILTER ({sql.IS_SALE}), 0) AS net_revenue
        FROM history WHERE product_id IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL)
""")


def settled_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units and revenue after deducting matched cancellations and returns."""
    return sales.settled_sales(read_distinct_orders(spark, data_dir))


SETTLED_PRODUCT_SALES_SQL = sql.build_statement(f"""
    WITH events AS (
        SELECT *, CASE WHEN {sql.IS_SALE} THEN 1
            WHEN lower(status) IN ('cancelled', 'returned') THEN -1 ELSE 0 END AS step
        FROM history WHERE product_id IS NOT NULL),
    units AS (
        SELECT product_id, coalesce(price, 0) AS unit_price,
            count(*) FILTER (step = 1) AS sold, count(*) FILTER (step = -1) AS undone,
            if(order_id IS NULL, sold, list_reduce(
                list_prepend(0, list(step ORDER BY (order_time IS NULL)::INTEGER * -step,
                    order_time, step DESC)),
                lambda held, change: greatest(held + change, 0))) AS kept
        FROM events GROUP BY product_id, order_id, price)
    SELECT product_id, sum(sold)::BIGINT AS sold_units, sum(kept)::BIGINT AS kept_units,
        sum(sold * unit_price) AS sold_revenue, sum(kept * unit_price) AS kept_revenue,
        sum(undone - sold + kept)::BIGINT AS unmatched_reversals
    FROM units GROUP BY product_id
""")


def order_totals_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one row per order: customer, location, times, units, value and reversals."""
    target = FileTarget(
        output or f"{create_scratch_folder(spark, 'order-totals')}/orders"
    )
    return run_order_totals_job(read_table(spark, data_dir, "order_records"), target)


ORDER_TOTALS_JOB_SQL = sql.build_statement(f"""
    SELECT order_id, {sql.mode_sql("customer_id")}, {sql.mode_sql("location")},
        min(order_time) FILTER ({sql.IS_SALE}) AS placed_at, max(order_time) AS last_event_at,
        count(*) FILTER ({sql.IS_SALE}) AS units,
        count(DISTINCT product_id) FILTER ({sql.IS_SALE}) AS product_count,
        count(DISTINCT seller_id) FILTER ({sql.IS_SALE}) AS seller_count,
        coalesce(sum(price) FILTER ({sql.IS_SALE}), 0) AS order_value,
        count(*) FILTER (lower(status) = 'cancelled') AS cancelled_units,
        count(*) FILTER (lower(status) = 'returned') AS returned_units
    FROM history WHERE order_id IS NOT NULL GROUP BY order_id
""")


def category_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and brand, with subtotals and a grand total."""
    return sales.category_brand_sales(
        read_distinct_orders(spark, data_dir), catalog(spark, data_dir)
    )


CATEGORY_BRAND_SALES_SQL = sql.build_statement(f"""
    SELECT CASE grouping(categoryname, brandname)
            WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
        categoryname, brandname, count(DISTINCT product_id) AS product_count,
        count(*) AS gross_units, count(*) FILTER ({sql.IS_SALE}) AS net_units,
        coalesce(sum(price) FILTER ({sql.IS_SALE}), 0) AS net_revenue
    FROM history LEFT JOIN traits USING (product_id)
    GROUP BY ROLLUP (categoryname, brandname)
""")


def top_products_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per location, with their names and unit shares."""
    orders = read_distinct_orders(spark, data_dir)
    return sales.top_products_per_location(orders, catalog(spark, data_dir))


TOP_PRODUCTS_PER_LOCATION_SQL = sql.build_statement("""
    SELECT location,
        (row_number() OVER (PARTITION BY location ORDER BY units DESC, product_id))::INTEGER
            AS sales_rank,
        product_id, productname, units,
        units / sum(units) OVER (PARTITION BY location) AS unit_share
    FROM (
        SELECT location, product_id, count(*) AS units FROM sales
        WHERE location IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN traits USING (product_id)
    QUALIFY sales_rank <= 10
""")


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-seller sales, product/customer counts, returns, cancellations and top location."""
    return sales.seller_scorecard(read_distinct_orders(spark, data_dir))


SELLER_SCORECARD_SQL = sql.build_statement(f"""
    SELECT seller_id, count(*) AS gross_units, count(*) FILTER ({sql.IS_SALE}) AS net_units,
        count(*) FILTER (lower(status) = 'returned') AS returned_units,
        count(*) FILTER (lower(status) = 'cancelled') AS cancelled_units,
        coalesce(sum(price) FILTER ({sql.IS_SALE}), 0) AS net_revenue,
        returned_units / nullif(net_units, 0) AS return_rate,
        count(DISTINCT product_id) AS product_count, count(DISTINCT customer_id) AS customer_count,
        first(location ORDER BY location_rows DESC, location) AS top_selling_location
    FROM (
        SELECT *, count(location) OVER (PARTITION BY seller_id, location) AS location_rows
        FROM history WHERE seller_id IS NOT NULL)
    GROUP BY seller_id
""")


def location_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's monthly sales, market share and month-over-month growth."""
    return sales.location_monthly_growth(read_distinct_orders(spark, data_dir))


LOCATION_MONTHLY_GROWTH_SQL = sql.build_statement("""
    WITH monthly AS (
        SELECT location, month_start, count(*) AS units, count(DISTINCT order_id) AS order_count,
            coalesce(sum(price), 0) AS revenue
        FROM dated_sales GROUP BY ALL)
    SELECT this.*, this.units / sum(this.units) OVER (PARTITION BY this.month_start) AS unit_share,
        coalesce(earlier.units, 0) AS prior_units,
        (this.units - earlier.units) / earlier.units AS growth
    FROM monthly AS this LEFT JOIN monthly AS earlier
        ON this.location IS NOT DISTINCT FROM earlier.location
        AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
""")


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net revenue and assign each an ABC class."""
    return sales.classify_by_revenue(read_distinct_orders(spark, data_dir))


PRODUCT_REVENUE_CLASSES_SQL = sql.build_statement("""
    SELECT product_id, amount::DOUBLE AS revenue, revenue_rank,
        running::DOUBLE / total::DOUBLE AS cumulative_share,
        CASE WHEN running - amount < total * 0.80 THEN 'A'
            WHEN running - amount < total * 0.95 THEN 'B' ELSE 'C' END AS revenue_class
    FROM (
        SELECT product_id, round(sum(price), 2)::DECIMAL(30, 2) AS amount,
            row_number() OVER ranking AS revenue_rank,
            sum(amount) OVER ranking AS running, sum(amount) OVER () AS total
        FROM sales WHERE price > 0 AND product_id IS NOT NULL
        GROUP BY product_id HAVING amount > 0
        WINDOW ranking AS (ORDER BY amount DESC, product_id))
""")


def return_rates_and_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns and cancellations per category, with their median delays after purchase."""
    orders = read_table(spark, data_dir, "order_records")
    return customers.return_rates_and_delays(orders, catalog(spark, data_dir))


RETURN_RATES_AND_DELAYS_SQL = sql.build_statement(f"""
    WITH timed AS (
        SELECT *, epoch(order_time - min(order_time) FILTER ({sql.IS_SALE})
            OVER (PARTITION BY order_id, product_id)) AS delay
        FROM history WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
    purchases AS (
        SELECT order_id, product_id, min(delay) FILTER (lower(status) = 'returned') AS to_return,
            min(delay) FILTER (lower(status) = 'cancelled') AS to_cancel
        FROM timed WHERE delay >= 0 GROUP BY ALL)
    SELECT categoryname, count(*) AS purchases,
        count(to_return) AS returned, count(to_cancel) AS cancelled,
        median(to_return) AS median_return_seconds, median(to_cancel) AS median_cancel_seconds
    FROM purchases LEFT JOIN traits USING (product_id) GROUP BY ALL
""")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention and revenue for each first-purchase-month cohort."""
    return customers.cohort_retention(read_distinct_orders(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = sql.build_statement("""
    WITH cohorts AS (
        SELECT customer_id, min(month_start) AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM dated_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS retention, coalesce(sum(price), 0) AS revenue
    FROM dated_sales JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
""")
