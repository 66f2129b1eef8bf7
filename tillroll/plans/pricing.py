"""Price reports over the order history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import pricing
from tillroll.plans import sql
from tillroll.plans.inputs import catalog, read_distinct_orders
from tillroll.scratch import create_scratch_folder
from tillroll.sources.files import FileTarget
from tillroll.sources.warehouse import read_table

_DAILY_OFFERS = """(
    SELECT product_id, seller_id, order_day, min(price) AS price
    FROM priced_sales WHERE seller_id IS NOT NULL GROUP BY ALL)"""


def seller_price_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create or replace the seller price history table (SCD Type 2) and return it."""
    periods = pricing.seller_price_periods(read_table(spark, data_dir, "order_records"))
    return FileTarget(output or create_scratch_folder(spark, "price-periods")).replace(
        periods
    )


SELLER_PRICE_PERIODS_SQL = sql.build_statement("""
    SELECT product_id, seller_id, valid_from,
        lead(valid_from) OVER (PARTITION BY product_id, seller_id ORDER BY valid_from) AS valid_to,
        low AS price, previous_price
    FROM (
        SELECT product_id, seller_id, order_time AS valid_from, min(price) AS low,
            lag(low) OVER (PARTITION BY product_id, seller_id ORDER BY order_time) AS previous_price
        FROM sales
        WHERE price > 0 AND order_time IS NOT NULL AND (product_id || seller_id) IS NOT NULL
        GROUP BY 1, 2, 3)
    WHERE low IS DISTINCT FROM previous_price
""")


def daily_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily open, high, low and close prices and price change counts."""
    return pricing.daily_price_range(read_distinct_orders(spark, data_dir))


DAILY_PRICE_RANGE_SQL = sql.build_statement("""
    SELECT product_id, order_day, count(*) AS units,
        first(price ORDER BY order_date, price) AS open_price,
        last(price ORDER BY order_date, price) AS close_price,
        min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price,
        count(*) FILTER (price > previous) AS rises, count(*) FILTER (price < previous) AS falls
    FROM (
        SELECT *, lag(price) OVER (PARTITION BY product_id, order_day ORDER BY order_date, price)
            AS previous
        FROM priced_sales)
    GROUP BY ALL
""")


def price_change_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold in the week before and the week after each daily price change."""
    return pricing.price_change_sales_effect(read_distinct_orders(spark, data_dir))


PRICE_CHANGE_SALES_EFFECT_SQL = sql.build_statement("""
    WITH daily AS (
        SELECT product_id, order_day, min(price) AS low, count(*) AS units,
            lag(low) OVER (PARTITION BY product_id ORDER BY order_day) AS previous_price
        FROM priced_sales GROUP BY 1, 2)
    SELECT this.product_id, this.order_day AS change_day, this.previous_price, this.low AS price,
        sum(if(near.order_day < this.order_day, near.units, 0))::BIGINT AS units_before,
        sum(if(near.order_day < this.order_day, 0, near.units))::BIGINT AS units_after
    FROM daily AS this JOIN daily AS near ON this.product_id = near.product_id
        AND near.order_day BETWEEN this.order_day - 7 AND this.order_day + 6
    WHERE this.low <> this.previous_price GROUP BY ALL
""")


def price_falls_against_prior_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's price drops with their lowest price in the previous 30 days."""
    return pricing.compare_drops_to_prior_low(
        read_table(spark, data_dir, "order_records")
    )


PRICE_FALLS_AGAINST_PRIOR_LOW_SQL = sql.build_statement(f"""
    SELECT product_id, seller_id, order_day AS fall_day,
        lag(price) OVER days AS previous_price, price,
        min(price) OVER (days RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
            AS prior_low,
        price < prior_low AS is_new_low
    FROM {_DAILY_OFFERS}
    WINDOW days AS (PARTITION BY product_id, seller_id ORDER BY order_day)
    QUALIFY price < previous_price
""")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows whose price is an outlier relative to the product's median."""
    return pricing.price_outliers(read_table(spark, data_dir, "order_records"))


PRICE_OUTLIERS_SQL = sql.build_statement(f"""
    SELECT {sql.ORDER_COLUMNS}, median_price, if(price > median_price, 'high', 'low') AS direction
    FROM history JOIN (
        SELECT product_id, median(price) AS median_price FROM history
        WHERE price > 0 GROUP BY ALL HAVING count(*) >= 5) USING (product_id)
    WHERE price > median_price * 4 OR price < median_price / 4
""")


def seller_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each seller is cheapest among competitors, and their mean price premium."""
    return pricing.seller_price_gaps(read_table(spark, data_dir, "order_records"))


SELLER_PRICE_GAPS_SQL = sql.build_statement(f"""
    SELECT seller_id, count(*) AS offers, count(*) FILTER (sellers > 1) AS contested_offers,
        count(*) FILTER (sellers > 1 AND price = lowest) AS cheapest_offers,
        avg((price - lowest) / lowest) FILTER (sellers > 1) AS mean_premium
    FROM (
        SELECT *, count(*) OVER market AS sellers, min(price) OVER market AS lowest
        FROM {_DAILY_OFFERS} WINDOW market AS (PARTITION BY product_id, order_day))
    GROUP BY ALL
""")


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index for each category."""
    return pricing.category_price_index(
        read_distinct_orders(spark, data_dir), catalog(spark, data_dir)
    )


CATEGORY_PRICE_INDEX_SQL = sql.build_statement("""
    WITH monthly AS (
        SELECT product_id, month_start, median(price) AS price FROM priced_sales GROUP BY ALL)
    SELECT categoryname, this.month_start, count(earlier.price) AS matched_products,
        geomean(this.price / earlier.price) AS price_ratio,
        100 * product(coalesce(price_ratio, 1))
            OVER (PARTITION BY categoryname ORDER BY this.month_start) AS price_index
    FROM monthly AS this LEFT JOIN traits USING (product_id)
    LEFT JOIN monthly AS earlier ON this.product_id = earlier.product_id
        AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY 1, 2
""")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product with enough history."""
    return pricing.price_elasticity(read_distinct_orders(spark, data_dir))


PRICE_ELASTICITY_SQL = sql.build_statement("""
    SELECT product_id, count(*) AS weeks, round(regr_slope(y, x), 6) + 0 AS elasticity,
        round(regr_intercept(y, x), 6) + 0 AS intercept
    FROM (
        SELECT product_id, ln(min(price)) AS x, ln(count(*)) AS y
        FROM priced_sales GROUP BY product_id, date_trunc('week', order_day))
    GROUP BY product_id HAVING count(*) >= 8 AND count(DISTINCT x) > 1
""")
