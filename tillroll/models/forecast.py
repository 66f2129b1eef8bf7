"""Forecast daily demand as a smoothed per-product level times global weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.selection import filter_dated_sales
from tillroll.scratch import materialize

_DAYS_PER_WEEK = 7


def demand_forecast(
    orders: DataFrame, start: date, days: int = 14, half_life_days: float = 21.0
) -> DataFrame:
    """Return forecast and actual units for ``days`` days from ``start`` per previously sold product.

    Most products have too few sales to show weekly seasonality, so it is estimated across all
    products. A product's level is its exponentially weighted units since its first sale, including
    days without sales, divided by the seasonal exposure over that period.
    """
    daily_units = (
        filter_dated_sales(orders, "product_id")
        .filter(F.col("order_day") < start + timedelta(days))
        .groupBy("product_id", "order_day")
        .agg(F.count("*").alias("units"))
    )
    daily_units = materialize(daily_units, "daily-units")
    decay = 0.5 ** (1 / half_life_days)
    # The last training day has age 0, so forecast days have negative ages.
    units_with_age = daily_units.withColumn(
        "age", F.date_diff(F.lit(start), "order_day") - 1
    )
    history = units_with_age.filter(F.col("age") >= 0).withColumn(
        "weight", F.pow(F.lit(decay), "age")
    )
    seasonality = _estimate_weekly_seasonality(history, decay)

    full_exposure = sum(
        seasonality[age] * decay**age for age in range(_DAYS_PER_WEEK)
    ) / (1 - decay**_DAYS_PER_WEEK)
    # The first sale is only an upper bound on the launch date; assume launch was a week earlier.
    exposure = full_exposure * (1 - F.pow(F.lit(decay), F.max("age") + _DAYS_PER_WEEK))
    levels = history.groupBy("product_id").agg(
        (F.sum(F.col("units") * F.col("weight")) / exposure).alias("level")
    )
    seasonal_factors = F.lit(
        [seasonality[(-1 - day_offset) % _DAYS_PER_WEEK] for day_offset in range(days)]
    )
    forecasts = levels.select(
        "*", F.posexplode(seasonal_factors).alias("ahead", "factor")
    ).withColumn("order_day", F.date_add(F.lit(start), "ahead"))
    actuals = daily_units.filter(F.col("order_day") >= start)
    return forecasts.join(actuals, ["product_id", "order_day"], "left").select(
        "product_id",
        F.col("order_day").alias("forecast_day"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        (F.col("level") * F.col("factor")).alias("forecast_units"),
    )


def _estimate_weekly_seasonality(history: DataFrame, decay: float) -> list[float]:
    """Return the relative demand for each day of the week, indexed by age in days modulo seven."""
    weighted_units = history.groupBy(F.col("age") % _DAYS_PER_WEEK).agg(
        F.sum(F.col("units") * F.col("weight"))
    )
    units_by_weekday = dict(weighted_units.collect())
    # Add-one smoothing prevents a zero forecast for a weekday with no sales.
    return [
        1 + units_by_weekday.get(age, 0.0) / decay**age for age in range(_DAYS_PER_WEEK)
    ]
