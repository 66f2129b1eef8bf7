"""Order predicates and aggregate expressions shared across reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses, in lower case.
CREATED = "created"
CANCELLED = "cancelled"
RETURNED = "returned"

# Fields that must be non-null in a complete order. ``product_id`` is optional.
REQUIRED_FIELDS = (
    "customer_id",
    "location",
    "order_date",
    "order_id",
    "price",
    "seller_id",
    "status",
)


def has_status(status: str) -> Column:
    """Match the row's status case-insensitively, without trimming whitespace."""
    # Avoid ``lower``: on first use, every executor spends seconds building Unicode tables.
    return F.col("status").rlike(rf"(?i)^{status}\z")


def is_sale() -> Column:
    """Check whether the row is a sale of one unit rather than a cancellation or return."""
    return has_status(CREATED)


def is_complete() -> Column:
    """Check whether all ``REQUIRED_FIELDS`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_FIELDS))


def total_price(condition: Column | None = None) -> Column:
    """Sum the non-null prices of rows matching ``condition``, defaulting to 0."""
    price = F.col("price") if condition is None else F.when(condition, F.col("price"))
    return F.coalesce(F.sum(price), F.lit(0.0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]
