"""The per-product sales summary.

The summary is built from two partial aggregates: totals by location and by latest date. Both use
map-side aggregation, so no task receives all rows of a hot product key. Both can also be merged
with the aggregates of new orders, which allows a stored summary to be updated incrementally.

The functions expect deduplicated orders and require only the columns they use.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.orders import most_frequent, is_sale
from tillroll.operators.ordering import top_n

LATEST_ORDERS = 5

_SALES_METRICS = (
    "net_sales_amount",
    "net_sales_price",
    "gross_sales_amount",
    "gross_sales_price",
)
_DATE_METRICS = ("row_count", "price_count", "price_sum")


def sales_summary(orders: DataFrame) -> DataFrame:
    """Return ``sales_aggregate`` metrics and ``top_selling_location`` per non-null product ID."""
    return _summarize(_location_totals(orders), _latest_date_totals(orders))


def sales_aggregate(orders: DataFrame) -> DataFrame:
    """Compute net and gross units and revenue per product, and the mean price of its latest orders.

    Despite its name, ``avg_sales_amount_last_5_selling_days`` is the mean price of the five rows
    with the greatest ``order_date`` string, including ties with the fifth. For mean units per
    selling day, see ``sales.last_selling_days``.
    """
    metrics = _with_sales_metrics(orders).select("product_id", *_SALES_METRICS)
    metrics = metrics.unionByName(
        _latest_mean(_latest_date_totals(orders)), allowMissingColumns=True
    )
    return _with_latest_mean(
        metrics.groupBy("product_id").agg(
            *_sum_columns(_SALES_METRICS), F.max("latest_mean").alias("latest_mean")
        )
    )


def top_location(orders: DataFrame) -> DataFrame:
    """Return each product's most frequent location (smallest on ties), or null if it has none."""
    counts = orders.groupBy("product_id", "location").agg(
        F.count("location").alias("rows")
    )
    return counts.groupBy("product_id").agg(
        most_frequent("location", "rows").alias("location"),
        F.max("rows").alias("location_cnt"),
    )


def build_partial_summary(orders: DataFrame) -> DataFrame:
    """Build one table of location and latest-date totals as input to ``finalize_summary``."""
    return _union_totals(_location_totals(orders), _latest_date_totals(orders))


def merge_running_summaries(totals: DataFrame) -> DataFrame:
    """Merge the ``build_partial_summary`` results of disjoint sets of orders."""
    by_location, by_date = _split_totals(totals)
    return _union_totals(
        _merge_location_totals(by_location), _merge_latest_date_totals(by_date)
    )


def finalize_summary(totals: DataFrame) -> DataFrame:
    """Compute the ``sales_summary`` result from a merged partial summary."""
    return _summarize(*_split_totals(totals))


def _union_totals(by_location: DataFrame, by_date: DataFrame) -> DataFrame:
    by_location = by_location.withColumn("kind", F.lit("location"))
    by_date = by_date.withColumn("kind", F.lit("date"))
    return by_location.unionByName(by_date, allowMissingColumns=True)


def _split_totals(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    return totals.filter("kind = 'location'"), totals.filter("kind = 'date'")


def _location_totals(orders: DataFrame) -> DataFrame:
    """Aggregate net and gross metrics per product and location."""
    return _merge_location_totals(_with_sales_metrics(orders))


def _merge_location_totals(totals: DataFrame) -> DataFrame:
    """Merge the ``_location_totals`` of disjoint sets of orders."""
    return totals.groupBy("product_id", "location").agg(*_sum_columns(_SALES_METRICS))


def _latest_date_totals(orders: DataFrame) -> DataFrame:
    """Compute row and price totals for each product's five greatest ``order_date`` values."""
    return _merge_latest_date_totals(
        orders.select(
            "product_id",
            "order_date",
            F.lit(1).alias("row_count"),
            F.col("price").isNotNull().cast("int").alias("price_count"),
            F.col("price").alias("price_sum"),
        )
    )


def _merge_latest_date_totals(totals: DataFrame) -> DataFrame:
    """Merge the ``_latest_date_totals`` of disjoint sets of orders."""
    by_date = totals.groupBy("product_id", "order_date").agg(
        *_sum_columns(_DATE_METRICS)
    )
    return top_n(
        by_date, ["product_id"], [F.desc("order_date")], LATEST_ORDERS, "age"
    ).drop("age")


def _summarize(by_location: DataFrame, by_latest_date: DataFrame) -> DataFrame:
    """Build the final summary from merged location and latest-date totals."""
    totals = by_location.groupBy("product_id").agg(
        *_sum_columns(_SALES_METRICS),
        most_frequent("location", "gross_sales_amount").alias("top_selling_location"),
    )
    joined = totals.join(_latest_mean(by_latest_date), "product_id")
    return _with_latest_mean(joined, "top_selling_location")


def _with_sales_metrics(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "net_sales_amount": F.when(is_sale(), 1).otherwise(0),
            "net_sales_price": F.when(is_sale(), F.col("price")).otherwise(0),
            "gross_sales_amount": F.lit(1),
            "gross_sales_price": F.col("price"),
        }
    )


def _latest_mean(by_latest_date: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("product_id").orderBy(F.desc("order_date"))
    newer_row_count = F.sum("row_count").over(recency_window) - F.col("row_count")
    return (
        by_latest_date.withColumn("newer_rows", newer_row_count)
        .filter(F.col("newer_rows") < LATEST_ORDERS)
        .groupBy("product_id")
        .agg(
            F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("latest_mean")
        )
    )


def _with_latest_mean(product_totals: DataFrame, *extra_columns: str) -> DataFrame:
    # If the latest orders have no price, consumers expect 0, except for single-row products.
    mean_price = F.coalesce("latest_mean", F.when(F.col("gross_sales_amount") > 1, 0))
    return product_totals.select(
        "product_id",
        *_SALES_METRICS,
        mean_price.alias("avg_sales_amount_last_5_selling_days"),
        *extra_columns,
    )


def _sum_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
