"""Segment customers by recency, units bought and spend using MLlib's k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import total_price
from tillroll.operators.selection import filter_dated_sales
from tillroll.scratch import materialize

_FEATURE_COLUMNS = ("recency_days", "units", "spend")


def customer_segments(
    orders: DataFrame, as_of: date, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a zero-based ``segment`` to each customer with a purchase before ``as_of``.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = (
        filter_dated_sales(orders, "customer_id")
        .filter(F.col("order_day") < as_of)
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max("order_day")).alias("recency_days"),
            F.count("*").alias("units"),
            total_price(F.col("price") > 0).alias("spend"),
        )
    )
    customers = materialize(customers, "customers")
    log_features = [F.log1p(column) for column in _FEATURE_COLUMNS]
    stats = customers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=n_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(customer_features)
    return model.transform(customer_features).drop("features")
