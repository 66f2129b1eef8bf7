"""Build and incrementally update the price change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import order_time
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_previous
from tillroll.operators.selection import drop_nulls

# Downstream consumers match on these labels, including the legacy spelling "rice".
RISE = "rice"
FALL = "fall"

# Baseline that a product's first price is compared with.
OPENING_PRICE = 0.0

# Sort order within a product. Columns after the first are only tie-breakers.
SORT_COLUMNS = (
    "order_date",
    "order_id",
    "customer_id",
    "seller_id",
    "location",
    "status",
    "price",
)

LOG_COLUMNS = ("product_id", "order_date", "change", "price")


def price_log(orders: DataFrame, rise_label: str = RISE) -> DataFrame:
    """Return one log entry for each row whose price differs from the product's previous row.

    ``order_date`` is compared as a string. Tie-breaker columns missing from ``orders`` are skipped.
    Duplicate rows sort next to each other, so they never produce extra entries.
    """
    return _build_log(orders, SORT_COLUMNS, rise_label)


def price_log_by_event_time(orders: DataFrame, rise_label: str = RISE) -> DataFrame:
    """Build the ``price_log`` in event-time order, accounting for time zone offsets.

    Rows without a parseable order time cannot be ordered and are dropped.
    """
    timestamped = drop_nulls(
        orders.withColumn("order_time", order_time()), "order_time"
    )
    return _build_log(timestamped, ("order_time", *SORT_COLUMNS), rise_label)


def label_changes(lagged: DataFrame, rise_label: str = RISE) -> DataFrame:
    """Keep rows whose ``price`` and ``previous_price`` are non-null and differ; add ``change``."""
    price = F.col("price")
    previous = F.col("previous_price")
    change = F.when(price > previous, rise_label).otherwise(FALL)
    return lagged.filter(price != previous).withColumn("change", change)


def compute_log_corrections(context_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute the log entries that ``new_rows`` insert (``delta`` > 0) or retract (``delta`` < 0).

    ``context_rows`` may be any subset of the rows already processed, provided it includes each new
    row's immediate predecessor and successor. Gaps in the subset produce the same spurious entries
    with and without the new rows, so they cancel out. Both logs are computed in a single sort.
    """
    in_both_logs = context_rows.withColumn(
        "delta", F.explode(F.array(F.lit(-1), F.lit(1)))
    )
    combined = in_both_logs.unionByName(new_rows.withColumn("delta", F.lit(1)))
    lagged = with_previous(
        combined, ["product_id", "delta"], SORT_COLUMNS, "price", OPENING_PRICE
    )
    return net_corrections(label_changes(lagged))


def net_corrections(corrections: DataFrame) -> DataFrame:
    """Sum ``delta`` per log entry and drop entries that net to zero."""
    totals = corrections.groupBy(*LOG_COLUMNS).agg(F.sum("delta").alias("delta"))
    return totals.filter(F.col("delta") != 0)


def log_month() -> Column:
    """Extract ``log_month``, the ``order_date`` prefix. A month's rows are contiguous in a log."""
    return F.substring("order_date", 1, len("yyyy-MM")).alias("log_month")


def month_ends(orders: DataFrame) -> DataFrame:
    """Return each product's first and last row per ``log_month``.

    Only these rows can be adjacent to rows from other months.
    """
    return _get_boundary_rows(orders, log_month())


def changes_and_month_ends(orders: DataFrame) -> DataFrame:
    """Return the price changes for ``label_changes`` and the ``at_end`` rows from a single sort.

    The ``at_end`` rows include all ``month_ends``. In other rows, columns used only as
    tie-breakers are set to null.
    """
    df = orders.select("product_id", *SORT_COLUMNS)
    lagged = with_previous(
        df, ["product_id"], SORT_COLUMNS, "price", OPENING_PRICE, log_month()
    )
    at_end = F.col("at_end")
    filtered = lagged.filter(at_end | (F.col("price") != F.col("previous_price")))
    return filtered.withColumns(
        {
            name: F.when(at_end, F.col(name))
            for name in SORT_COLUMNS
            if name not in LOG_COLUMNS
        }
    )


def select_adjacent_month_ends(
    boundary_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Select the ``month_ends`` in ``boundary_rows`` that could be adjacent to a new row.

    All months before a product's first new row form one group, as do all months after its last.
    """
    month = F.coalesce(log_month(), F.lit(""))
    month_ranges = (
        new_rows.select("product_id", month.alias("month"))
        .distinct()
        .groupBy("product_id")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    )
    range_side = F.when(month < F.col("first_month"), -1).when(
        month > F.col("last_month"), 1
    )
    with_ranges = join_lookup(boundary_rows, month_ranges, "product_id", how="inner")
    return _get_boundary_rows(
        with_ranges, range_side, F.when(range_side.isNull(), log_month())
    )


def _get_boundary_rows(orders: DataFrame, *group_columns: Column) -> DataFrame:
    sort_key = F.struct(*SORT_COLUMNS)
    return (
        orders.groupBy("product_id", *group_columns)
        .agg(F.array_distinct(F.array(F.min(sort_key), F.max(sort_key))).alias("ends"))
        .select("product_id", F.inline("ends"))
    )


def _build_log(
    orders: DataFrame, sort_columns: tuple[str, ...], rise_label: str
) -> DataFrame:
    available_columns = [name for name in sort_columns if name in orders.columns]
    df = orders.select("product_id", *available_columns)
    lagged = with_previous(
        df, ["product_id"], available_columns, "price", OPENING_PRICE
    )
    return label_changes(lagged, rise_label).select(*LOG_COLUMNS)
