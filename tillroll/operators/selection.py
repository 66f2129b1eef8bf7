"""Row filters and deduplication shared by the order reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import is_sale
from tillroll.functions.times import order_day


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows. Nulls compare equal and strings must match exactly."""
    return df.distinct()


def filter_dated_orders(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Add ``order_day`` and drop rows where it or any of ``required_columns`` is null."""
    orders_with_day = orders.withColumn("order_day", order_day())
    return drop_nulls(orders_with_day, *required_columns, "order_day")


def filter_dated_sales(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to sales and apply ``filter_dated_orders``."""
    return filter_dated_orders(orders.filter(is_sale()), *required_columns)


def filter_priced_sales(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Apply ``filter_dated_sales``, also requiring a product ID and a positive price."""
    return filter_dated_sales(
        orders.filter(F.col("price") > 0), "product_id", *required_columns
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_empty_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where all of ``columns`` are null."""
    return df.dropna("all", subset=columns)
