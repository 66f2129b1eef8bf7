"""Clean raw order rows into events, and aggregate events into orders.

Modes and distinct counts are computed in a single pass with one grouping set per column, so an
order's rows are never collected in one task.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import (
    CANCELLED,
    RETURNED,
    most_frequent,
    has_status,
    is_sale,
    total_price,
)
from tillroll.functions.times import order_time
from tillroll.operators.joins import join_lookup
from tillroll.operators.selection import drop_nulls
from tillroll.scratch import materialize

_EVENT_KEY = ("order_id", "product_id", "seller_id", "status", "order_time")
_MODE_COLUMNS = ("customer_id", "location", "price")


def rejection_reason() -> Column:
    """Return ``no_<field>`` for a raw row's first missing required field, or null if valid."""
    required = {
        name: _trim_to_null(name) for name in ("order_id", "product_id", "status")
    }
    required["order_time"] = order_time()
    return F.coalesce(
        *(F.when(value.isNull(), f"no_{name}") for name, value in required.items())
    )


def clean_events(orders: DataFrame, location_mapping: DataFrame) -> DataFrame:
    """Deduplicate rows with no ``rejection_reason`` into events, each with a ``source_rows`` count.

    Locations are normalised to their ``usual_location`` in ``location_mapping``, strings are
    trimmed, and status is lowercased. Conflicting versions of an event resolve to the mode of each
    column, with ties going to the smallest value. The mode is computed only for events where it
    could differ from the minimum.
    """
    locations = location_mapping.select("location", "usual_location")
    normalised = join_lookup(
        orders.filter(rejection_reason().isNull()), locations, "location"
    ).select(
        *(
            _trim_to_null(name).alias(name)
            for name in ("order_id", "product_id", "seller_id", "customer_id")
        ),
        F.lower(_trim_to_null("status")).alias("status"),
        order_time().alias("order_time"),
        _trim_to_null("usual_location").alias("location"),
        # Adding 0 normalises -0.0 to 0.0.
        (F.col("price") + 0).alias("price"),
    )
    events = materialize(_resolve_by_min(normalised), "events")
    # Materializing gives the keys size statistics, so a small set is broadcast to avoid a shuffle.
    conflict_keys = materialize(
        events.filter("disputed").select(*_EVENT_KEY), "disputed-events"
    )
    resolved = _resolve_by_mode(
        join_lookup(normalised, conflict_keys, *_EVENT_KEY, how="left_semi")
    )
    return events.filter("not disputed").drop("disputed").unionByName(resolved)


def order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate deduplicated rows into per-order totals, including cancellations and returns.

    Product and seller counts, order value and ``placed_at`` use sales only. Customer and location
    are the mode across all of the order's rows, with ties going to the smallest value.
    """
    dimensions = ("customer_id", "location", "sold_product", "sold_by")
    events = drop_nulls(orders, "order_id").withColumns(
        {
            "sold_product": F.when(is_sale(), F.col("product_id")),
            "sold_by": F.when(is_sale(), F.col("seller_id")),
            "order_time": order_time(),
        }
    )
    subtotals = events.groupingSets(
        [["order_id", name] for name in dimensions], "order_id", *dimensions
    ).agg(
        (F.grouping("location") == 0).alias("by_location"),
        F.count("*").alias("rows"),
        F.min(F.when(is_sale(), F.col("order_time"))).alias("placed_at"),
        F.max("order_time").alias("last_event_at"),
        F.count_if(is_sale()).alias("units"),
        total_price(is_sale()).alias("order_value"),
        F.count_if(has_status(CANCELLED)).alias("cancelled_units"),
        F.count_if(has_status(RETURNED)).alias("returned_units"),
    )

    def sum_subtotals(name: str) -> Column:
        return F.sum(F.when(F.col("by_location"), F.col(name))).alias(name)

    return subtotals.groupBy("order_id").agg(
        most_frequent("customer_id", "rows").alias("customer_id"),
        most_frequent("location", "rows").alias("location"),
        F.min("placed_at").alias("placed_at"),
        F.max("last_event_at").alias("last_event_at"),
        sum_subtotals("units"),
        F.count("sold_product").alias("product_count"),
        F.count("sold_by").alias("seller_count"),
        *map(sum_subtotals, ("order_value", "cancelled_units", "returned_units")),
    )


def _resolve_by_min(df: DataFrame) -> DataFrame:
    """Take each event's minimum values and flag it as ``disputed`` if the mode could differ.

    The minimum equals the tie-broken mode when all values are equal or there are at most two.
    """
    needs_mode = (
        (F.count(name) > 2) & (F.min(name) != F.max(name)) for name in _MODE_COLUMNS
    )
    return df.groupBy(*_EVENT_KEY).agg(
        *(F.min(name).alias(name) for name in _MODE_COLUMNS),
        F.count("*").alias("source_rows"),
        reduce(or_, needs_mode).alias("disputed"),
    )


def _resolve_by_mode(df: DataFrame) -> DataFrame:
    """Take each event's most frequent values. This shuffles every row once per mode column."""
    value_counts = df.groupingSets(
        [[*_EVENT_KEY, name] for name in _MODE_COLUMNS], *_EVENT_KEY, *_MODE_COLUMNS
    ).count()
    return value_counts.groupBy(*_EVENT_KEY).agg(
        *(most_frequent(name, "count").alias(name) for name in _MODE_COLUMNS),
        F.expr(f"sum(count) div {len(_MODE_COLUMNS)}").alias("source_rows"),
    )


def _trim_to_null(name: str) -> Column:
    return F.nullif(F.trim(name), F.lit(""))
