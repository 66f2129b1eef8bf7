"""Approximate and ML plans, tested for accuracy rather than exact results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import categories, forecast, recommendations, return_risk, segments
from tillroll.operators import sketches
from tillroll.plans.inputs import catalog, read_distinct_orders
from tillroll.scratch import create_scratch_folder
from tillroll.sources.files import FileTarget
from tillroll.sources.warehouse import read_table


def approx_location_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sellers and customers per location and period from stored sketches only."""
    daily_sketches = sketches.daily_reach_sketches(
        read_table(spark, data_dir, "order_records")
    )
    stored_sketches = FileTarget(create_scratch_folder(spark, "daily-reach")).replace(
        daily_sketches
    )
    return sketches.location_reach(stored_sketches)


def approx_rolling_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active sellers per category over the trailing 7 and 28 days."""
    orders = read_table(spark, data_dir, "order_records")
    return sketches.rolling_active_sellers(orders, catalog(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles per category."""
    return sketches.price_quantiles(
        read_distinct_orders(spark, data_dir), catalog(spark, data_dir)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter products by approximate order volume."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "order_records"))


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 17)
) -> DataFrame:
    """Return forecast and actual daily units per product for the two weeks from ``as_of``."""
    return forecast.demand_forecast(read_distinct_orders(spark, data_dir), as_of)


def return_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict return probability for purchases on or after ``as_of``, with actual outcomes."""
    orders = read_table(spark, data_dir, "order_records")
    return return_risk.return_risk(orders, catalog(spark, data_dir), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 1)
) -> DataFrame:
    """Recommend ten products per customer, training on purchases before ``as_of``."""
    orders = read_table(spark, data_dir, "order_records")
    return recommendations.recommend(orders, catalog(spark, data_dir), as_of)


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's catalog category and the one predicted from its title and brand."""
    return categories.suggest_categories(catalog(spark, data_dir))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Group customers into five segments by recency, units bought and spend before ``as_of``."""
    return segments.customer_segments(read_distinct_orders(spark, data_dir), as_of)
