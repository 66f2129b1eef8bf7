"""Stored tables that are updated incrementally instead of being recomputed.

Loads are idempotent and safe to retry after a partial failure.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.functions.times import format_month, order_day
from tillroll.operators import catalog, price_log, status, summary
from tillroll.operators.joins import semi_join, join_lookup
from tillroll.operators.selection import drop_nulls, deduplicate
from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.scratch import Workspace, cached, materialize
from tillroll.sources.tables import (
    AppendTable,
    UpsertTable,
    latest_per_key,
    empty_dataframe,
)


class OrderHistory:
    """Deduplicated order records, partitioned by batch and ``order_day``.

    Each load appends only new records, so downstream tables process each record
    exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*ORDER_SCHEMA, StructField("order_day", DateType())])
        self.table = AppendTable(spark, path, schema, divided_by=["order_day"])

    def load(self, orders: DataFrame) -> int:
        """Append records that are not already stored and return the batch ID.

        Reads only the day partitions present in ``orders`` and rewrites none of them.
        """
        batch_id = self.table.last_batch() + 1
        records = deduplicate(orders.select(ORDER_SCHEMA.names)).withColumn(
            "order_day", order_day()
        )
        if batch_id == 0:
            self.table.append(records, batch_id)
            return batch_id
        with cached(records):
            existing = (
                self.read().filter(_day_partition_filter(records)).drop("order_day")
            )
            self.table.append(
                join_lookup(records, existing, *ORDER_SCHEMA.names, how="left_anti"),
                batch_id,
            )
        return batch_id

    def read(self) -> DataFrame:
        """Return all stored records, including ``order_day``."""
        return self.table.read()

    def daily_growth(self, after_load: int) -> DataFrame:
        """Count rows per day: up to batch ``after_load`` inclusive, added since, and in total."""
        return (
            self.table.read_batches(self.table.batches())
            .groupBy("order_day")
            .agg(
                F.count_if(F.col("batch") <= after_load).alias("stored_rows"),
                F.count_if(F.col("batch") > after_load).alias("added_rows"),
                F.count("*").alias("total_rows"),
            )
        )


class StoredSummary:
    """The sales summary, stored as mergeable partial aggregates.

    New orders are applied by upserting their per-product totals, without reading existing data.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = summary.build_partial_summary(
            empty_dataframe(spark, ORDER_SCHEMA)
        ).schema
        self._totals = UpsertTable(spark, path, schema, summary.merge_running_summaries)

    def follow(self, history: OrderHistory) -> None:
        """Merge unprocessed batches from ``history`` into the summary."""
        for batch_id in history.table.batches(after=self._totals.last_batch()):
            self.absorb(history.table.read_batches([batch_id]), batch_id)

    def absorb(self, new_orders: DataFrame, batch_id: int) -> None:
        """Upsert per-product totals for records that must not appear in any earlier batch."""
        self._totals.upsert(
            summary.build_partial_summary(drop_nulls(new_orders, "product_id")),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current summary, equivalent to ``sales_summary`` over all processed orders."""
        return summary.finalize_summary(self._totals.read())


class StoredPriceLog:
    """The price log, stored as signed deltas so that late-arriving rows can retract entries.

    A new row only affects adjacent entries. A load therefore reads the stored months it has
    rows for, plus only each product's first and last row in other months.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "product_id string, order_date string, change string, price double, delta bigint"
        )
        self._entries = UpsertTable(
            spark, f"{path}/entries", schema, price_log.net_corrections
        )
        self._month_ends = UpsertTable(
            spark, f"{path}/month_ends", ORDER_SCHEMA, price_log.month_ends
        )

    def follow(self, history: OrderHistory) -> None:
        """Apply log corrections for unprocessed batches from ``history``."""
        pending_batches = history.table.batches(after=self._entries.last_batch())
        if not pending_batches:
            return
        processed_batches = [
            batch_id
            for batch_id in history.table.batches()
            if batch_id < pending_batches[0]
        ]
        new_orders = history.table.read_batches(pending_batches).select(
            ORDER_SCHEMA.names
        )
        if processed_batches:
            corrections = price_log.compute_log_corrections(
                self._neighbours(history, processed_batches, new_orders), new_orders
            )
            self._entries.upsert(corrections, pending_batches[-1])
        else:
            self._begin(new_orders, pending_batches[-1])

    def last_corrections(self) -> DataFrame:
        """Return the latest update's net deltas: positive for additions, negative for retractions."""
        return price_log.net_corrections(self._entries.last_change())

    def read(self) -> DataFrame:
        """Return the current log, equivalent to ``price_log`` over the processed history."""
        copy_index = F.explode(F.sequence(F.lit(1), "delta"))
        return (
            self._entries.read()
            .withColumn("copy", copy_index)
            .select(*price_log.LOG_COLUMNS)
        )

    def _begin(self, orders: DataFrame, batch_id: int) -> None:
        """Initialize the log and its month boundary rows, sorting the full history only once."""
        with Workspace() as workspace:
            price_steps = workspace.materialize(
                price_log.changes_and_month_ends(orders), "price-steps"
            )
            self._month_ends.upsert(price_steps.filter("at_end"), batch_id)
            self._entries.upsert(
                price_log.label_changes(price_steps).withColumn("delta", F.lit(1)),
                batch_id,
            )

    def _neighbours(
        self, history: OrderHistory, processed_batches: list[int], new_orders: DataFrame
    ) -> DataFrame:
        """Return rows from ``processed_batches`` that may be adjacent to a new row in sort order."""
        last_boundary_batch = self._month_ends.last_batch()
        if last_boundary_batch < processed_batches[-1]:
            backlog = history.table.read_batches(
                [
                    batch_id
                    for batch_id in processed_batches
                    if batch_id > last_boundary_batch
                ]
            )
            self._month_ends.upsert(
                price_log.month_ends(backlog), processed_batches[-1]
            )
        affected_keys = new_orders.select("product_id", price_log.log_month())
        existing = history.table.read_batches(processed_batches).filter(
            _month_partition_filter(affected_keys)
        )
        same_month = semi_join(
            existing.select(*ORDER_SCHEMA.names, price_log.log_month()), affected_keys
        )
        other_months = price_log.select_adjacent_month_ends(
            self._month_ends.read_unmerged(), new_orders
        )
        return materialize(
            same_month.drop("log_month").unionByName(other_months), "neighbours"
        )


class StoredStatuses:
    """The current status of every ordered product."""

    def __init__(self, spark: SparkSession, path: str):
        schema = status.order_statuses(empty_dataframe(spark, ORDER_SCHEMA)).schema
        self._table = UpsertTable(spark, path, schema, status.merge_statuses)

    def load(self, orders: DataFrame) -> None:
        """Upsert by order and product. An older event never replaces a newer status."""
        self._table.upsert(status.order_statuses(orders), self._table.last_batch() + 1)

    def read(self) -> DataFrame:
        """Return one row per order and product."""
        return self._table.read()


class StoredCatalog:
    """The catalog with one listing per product."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, PRODUCT_SCHEMA, latest_per_key("productid")
        )

    def load(self, products: DataFrame) -> DataFrame:
        """Upsert an export without deletes; return the merged catalog with an ``outcome`` column."""
        merged = catalog.merge_listings(
            self.read(), catalog.deduplicate_listings(products)
        )
        changed = merged.filter(F.col("outcome").isin("inserted", "updated"))
        self._table.upsert(changed, self._table.last_batch() + 1)
        return merged

    def read(self) -> DataFrame:
        """Return one row per product."""
        return self._table.read()


class OrderStore:
    """All stored tables under a single root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.history = OrderHistory(spark, f"{path}/history")
        self.summary = StoredSummary(spark, f"{path}/summary")
        self.price_log = StoredPriceLog(spark, f"{path}/price_log")
        self.statuses = StoredStatuses(spark, f"{path}/statuses")
        self.catalog = StoredCatalog(spark, f"{path}/catalog")

    def load_orders(self, orders: DataFrame) -> None:
        """Update the history and every table derived from orders."""
        self.history.load(orders)
        self.summary.follow(self.history)
        self.price_log.follow(self.history)
        self.statuses.load(orders)


def _day_partition_filter(records: DataFrame) -> Column:
    """Build a partition filter for the days in ``records``, which are few enough to collect."""
    days = [row.order_day for row in records.select("order_day").distinct().collect()]
    matches_day = F.col("order_day").isin([day for day in days if day is not None])
    return matches_day | F.col("order_day").isNull() if None in days else matches_day


def _month_partition_filter(records: DataFrame) -> Column:
    """Build a filter for the day partitions that may contain any ``log_month`` in ``records``."""
    valid_months = records.select("log_month").filter(
        F.col("log_month").rlike(r"^\d{4}-(0[1-9]|1[0-2])")
    )
    months = [row.log_month for row in valid_months.distinct().collect()]
    day = F.col("order_day")
    return day.isNull() | format_month(day).isin(months)
