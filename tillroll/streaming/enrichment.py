"""Streaming job that enriches each order with the catalog record as of its arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.catalog import PRODUCT_ATTRIBUTES
from tillroll.operators.joins import semi_join, join_lookup
from tillroll.operators.ordering import with_running_max
from tillroll.operators.selection import drop_nulls
from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.scratch import Workspace
from tillroll.sources.decoding import decode_messages
from tillroll.sources.tables import UpsertTable
from tillroll.streaming.job import ARRIVAL_COLUMNS, StreamJob, for_each_batch
from tillroll.streaming.state import with_previous_state

_ORDER_DETAIL_COLUMNS = [name for name in ORDER_SCHEMA.names if name != "product_id"]


def enriched_orders(messages: DataFrame, output: str, products: DataFrame) -> StreamJob:
    """Maintain a table of all order messages, each joined to its product record as of arrival.

    Either topic may lag the other by any amount. Each product's latest record is held in keyed state.
    Superseded records are stored for orders that are read late, and a record that is read late
    corrects the stored orders. Both lookups scan back only to the micro-batch's earliest arrival.
    """
    orders = decode_messages(messages).select(
        "product_id", *ARRIVAL_COLUMNS, F.struct(_ORDER_DETAIL_COLUMNS).alias("details")
    )
    records = drop_nulls(decode_messages(products, PRODUCT_SCHEMA), "productid").select(
        F.col("productid").alias("product_id"),
        *ARRIVAL_COLUMNS,
        F.struct(*ARRIVAL_COLUMNS, *PRODUCT_ATTRIBUTES).alias("record"),
    )
    events = orders.unionByName(records, allowMissingColumns=True)
    spark = messages.sparkSession
    orders_table = UpsertTable(
        spark, f"{output}/orders", events.schema, _with_latest_record
    )
    history_schema = records.withColumn("replaced_by", F.col("arrived_at")).schema
    history_table = UpsertTable(
        spark, f"{output}/retired", history_schema, lambda df: df
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = drop_nulls(batch_df, "details")
        batch_records = drop_nulls(batch_df, "record")
        new_records = batch_records.filter("is_new")
        affected_events = (
            batch_df.drop("is_new")
            .union(_prune_stored_rows(orders_table.read(), "arrived_at", new_records))
            .unionByName(
                _prune_stored_rows(
                    history_table.read(), "replaced_by", new_orders
                ).drop("replaced_by"),
                allowMissingColumns=True,
            )
        )
        with Workspace() as workspace:
            orders_table.upsert(
                _join_as_of_arrival(workspace, affected_events), batch_id
            )
        history_table.upsert(_get_superseded_records(batch_records), batch_id)

    def read_result() -> DataFrame:
        catalog_columns = [
            *(f"record.{name}" for name in PRODUCT_ATTRIBUTES),
            "record.arrived_at AS catalog_at",
        ]
        df = orders_table.read().select("*", "details.*")
        return df.selectExpr(
            "partition_id",
            "msg_offset",
            "arrived_at",
            *ORDER_SCHEMA.names,
            *catalog_columns,
        )

    events_with_state = with_previous_state(
        events, "product_id", remember=F.col("record").isNotNull()
    )
    return for_each_batch(events_with_state, output, process_batch, read_result)


def _prune_stored_rows(
    stored_df: DataFrame, timestamp_column: str, new_df: DataFrame
) -> DataFrame:
    """Return stored rows for the products in ``new_df``, at or after its earliest arrival time.

    The bound on ``timestamp_column`` is a literal, so predicate pushdown can skip older files.
    """
    min_arrival_micros = new_df.agg(F.min(F.unix_micros("arrived_at"))).first()[0]
    recent_df = stored_df.filter(
        F.col(timestamp_column)
        >= F.timestamp_micros(F.lit(min_arrival_micros).cast("long"))
    )
    return semi_join(recent_df, new_df.select("product_id"))


def _join_as_of_arrival(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Join each order in ``events`` to its product's latest record at or before its arrival."""
    is_order = F.col("details").isNotNull()
    # Clear the record already attached to a stored order so that other orders cannot match it.
    events = events.withColumns(
        {"is_order": is_order, "record": F.when(~is_order, F.col("record"))}
    )
    events = workspace.materialize(events, "events")
    sort_columns = ["arrived_at", "is_order", "partition_id", "msg_offset"]
    # The record struct sorts by arrival first, so the running maximum is the record in effect.
    orders = with_running_max(events, ["product_id"], sort_columns, "record").filter(
        "is_order"
    )
    return orders.withColumn("record", F.col("max_record"))


def _get_superseded_records(records: DataFrame) -> DataFrame:
    """Return all but each product's latest record, with an upper bound on when each was replaced."""
    latest = records.groupBy("product_id").agg(F.max("record").alias("latest"))
    superseded = join_lookup(records, latest, "product_id").filter(
        F.col("record") < F.col("latest")
    )
    return superseded.withColumn("replaced_by", F.col("latest.arrived_at"))


def _with_latest_record(orders: DataFrame) -> DataFrame:
    # This is a sort-based aggregate, which is fastest when the first key has high cardinality.
    return orders.groupBy(*ARRIVAL_COLUMNS, "product_id", "details").agg(
        F.max("record").alias("record")
    )
