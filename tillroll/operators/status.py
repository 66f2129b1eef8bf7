"""Current status of each ordered product, independent of event arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import CREATED
from tillroll.functions.times import order_time
from tillroll.operators.selection import drop_nulls


def order_statuses(orders: DataFrame) -> DataFrame:
    """Return the latest status and the first and last event times per order and product."""
    events = orders.select(
        "order_id",
        "product_id",
        F.lower("status").alias("status"),
        order_time().alias("last_time"),
    )
    events = drop_nulls(events, *events.columns)
    return merge_statuses(events.withColumn("first_time", F.col("last_time")))


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge ``order_statuses`` results. On timestamp ties, ``CREATED`` has lowest precedence."""
    precedence = F.struct(
        -F.unix_micros("last_time"), F.col("status") == CREATED, "status"
    )
    return statuses.groupBy("order_id", "product_id").agg(
        F.min(precedence)["status"].alias("status"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
