"""Stateful streaming jobs that detect price changes, quick cancellations and volume anomalies.

Per-key stateful processing would send all messages for a hot key to one task, and a stream-stream
join would produce every pair of them. Instead, these jobs store only a summary of earlier messages
and compare each micro-batch against it using batch operators that split hot keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.orders import CANCELLED, has_status, is_sale
from tillroll.functions.times import parse_duration, shift_timestamp
from tillroll.operators.activity import Windows
from tillroll.operators.joins import semi_join, join_lookup
from tillroll.operators.ordering import with_previous
from tillroll.operators.price_log import LOG_COLUMNS, OPENING_PRICE, label_changes
from tillroll.operators.selection import drop_nulls
from tillroll.schemas import project_order_schema
from tillroll.sources.decoding import decode_messages
from tillroll.sources.tables import (
    AppendTable,
    MergeFunction,
    UpsertTable,
    empty_dataframe,
)
from tillroll.streaming.job import (
    ARRIVAL_COLUMNS,
    StreamJob,
    append_per_batch,
    for_each_batch,
)
from tillroll.streaming.state import with_previous_state

_ITEM_KEY = ("order_id", "product_id")


def price_changes(messages: DataFrame, output: str) -> StreamJob:
    """Emit each message whose price differs from the previous message for the same product."""
    orders = decode_messages(
        messages, project_order_schema("product_id", "order_date", "price")
    )
    prices = drop_nulls(orders, "product_id").select(
        "product_id", *ARRIVAL_COLUMNS, "order_date", "price"
    )
    return append_per_batch(
        with_previous_state(prices, "product_id"), _detect_new_price_changes, output
    )


def quick_cancellations(
    messages: DataFrame,
    output: str,
    within: timedelta = timedelta(minutes=30),
    wait: timedelta = timedelta(seconds=20),
) -> StreamJob:
    """Emit cancellations arriving at most ``within`` after a purchase of the same order and product.

    An unmatched cancellation stays in state for ``wait``, in case its purchase is read out of order.
    """
    events = (
        drop_nulls(
            decode_messages(messages, project_order_schema(*_ITEM_KEY, "status")),
            *_ITEM_KEY,
        )
        .filter(is_sale() | has_status(CANCELLED))
        .select(*_ITEM_KEY, *ARRIVAL_COLUMNS, has_status(CANCELLED).alias("cancels"))
    )

    def evict_expired_events(df: DataFrame) -> DataFrame:
        ttl = F.when(F.col("cancels"), wait).otherwise(within + wait)
        return df.filter(
            F.col("arrived_at") + ttl >= df.agg(F.max("arrived_at")).scalar()
        )

    return _build_stateful_alert_job(
        events,
        output,
        announce=lambda df: _match_new_cancellations(df, within),
        remember=evict_expired_events,
    )


def location_alerts(
    messages: DataFrame,
    output: str,
    windows: Windows = Windows(),
    prior_windows: int = 12,
    factor: int = 3,
    min_prior_count: int = 120,
) -> StreamJob:
    """Compare each location's closed tumbling windows with the preceding ``prior_windows``.

    Only messages with a product ID are counted. A window is a ``surge`` if its count exceeds the
    prior mean times ``factor``, and a ``slump`` if its count, even zero, is below that mean divided
    by ``factor``. No alert is raised if the prior windows total less than ``min_prior_count``.
    Evaluation starts once the stream at least partly covers every prior window.
    """
    has_product = F.col("product_id").isNotNull()
    counts = decode_messages(
        messages, project_order_schema("location", "product_id")
    ).select(
        F.when(has_product, F.col("location")).alias("location"),
        windows.tumbling("arrived_at")["start"].alias("counted_in"),
        has_product.cast("long").alias("products"),
        F.col("arrived_at").alias("first_at"),
        F.col("arrived_at").alias("last_at"),
    )
    window_length = parse_duration(windows.length)
    open_duration = window_length + parse_duration(windows.wait)

    def evict_expired_windows(df: DataFrame) -> DataFrame:
        first_arrival = df.agg(F.min("first_at")).scalar()
        last_arrival = df.agg(F.max("last_at")).scalar()
        expires_at = shift_timestamp(
            F.col("counted_in"), prior_windows * window_length + open_duration
        )
        # Never evict the earliest row: it records when the stream started.
        return _merge_window_counts(
            df.filter(
                (expires_at > last_arrival) | (F.col("first_at") == first_arrival)
            )
        )

    def evaluate_newly_closed_windows(df: DataFrame) -> DataFrame:
        stream_progress = df.agg(
            F.struct(
                F.min("first_at").alias("first"),
                F.max(F.when(~F.col("is_new"), F.col("last_at"))).alias("before"),
                F.max("last_at").alias("now"),
            )
        ).scalar()
        window_start = F.col("window_start")
        count = F.col("product_count")
        prior_count = F.col("prior_count")
        closes_at = shift_timestamp(window_start, open_duration)
        was_closed = (closes_at <= F.col("clock.before")).eqNullSafe(True)
        window_starts = (
            shift_timestamp(F.col("counted_in"), n * window_length)
            for n in range(prior_windows + 1)
        )
        alert = (
            F.when(prior_count < min_prior_count, None)
            .when(prior_windows * count > factor * prior_count, "surge")
            .when(prior_windows * count * factor < prior_count, "slump")
        )
        return (
            _merge_window_counts(df.filter(F.col("products") > 0))
            .select("*", stream_progress.alias("clock"))
            .withColumn("window_start", F.explode(F.array(*window_starts)))
            .filter(
                window_start
                > shift_timestamp(
                    F.col("clock.first"), (prior_windows - 1) * window_length
                )
            )
            .filter((closes_at <= F.col("clock.now")) & ~was_closed)
            .groupBy("location", "window_start")
            .agg(
                F.expr("sum(if(counted_in = window_start, products, 0))").alias(
                    "product_count"
                ),
                F.expr("sum(if(counted_in < window_start, products, 0))").alias(
                    "prior_count"
                ),
            )
            .withColumn("alert", alert)
        )

    return _build_stateful_alert_job(
        counts,
        output,
        announce=evaluate_newly_closed_windows,
        remember=evict_expired_windows,
    )


def _build_stateful_alert_job(
    events: DataFrame, output: str, announce: MergeFunction, remember: MergeFunction
) -> StreamJob:
    """Build a job that applies ``announce`` to stored and new events and appends the result.

    New events are flagged with ``is_new``. ``remember`` reduces events to the recent ones that later
    batches may need, which are kept in a state table next to the alerts. Alerts are written before
    state, so a retried batch finds either its output complete or its state unchanged.
    """
    spark = events.sparkSession
    state_table = UpsertTable(spark, f"{output}/memory", events.schema, remember)

    def compute_alerts(batch_df: DataFrame) -> DataFrame:
        stored_events = state_table.read().withColumn("is_new", F.lit(False))
        return announce(
            stored_events.unionByName(batch_df.withColumn("is_new", F.lit(True)))
        )

    alerts_schema = compute_alerts(empty_dataframe(spark, events.schema)).schema
    alerts_table = AppendTable(spark, f"{output}/alerts", alerts_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(compute_alerts(batch_df), batch_id)
        state_table.upsert(remember(batch_df), batch_id)

    return for_each_batch(events, output, process_batch, alerts_table.read)


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("location", "counted_in").agg(
        F.sum("products").alias("products"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _detect_new_price_changes(prices: DataFrame) -> DataFrame:
    lagged_prices = with_previous(
        prices, ["product_id"], ["is_new", *ARRIVAL_COLUMNS], "price", OPENING_PRICE
    )
    changes = label_changes(lagged_prices.filter("is_new"))
    return changes.select("partition_id", "msg_offset", *LOG_COLUMNS, "previous_price")


def _match_new_cancellations(events: DataFrame, within: timedelta) -> DataFrame:
    """Match cancellations to their earliest purchase, skipping those matched in an earlier batch.

    Events are grouped into time buckets of length ``within``, so a purchase can only match in its
    own bucket or the next. Each bucket's distinct timestamps are scanned in descending order, with
    each cancellation sorted at the start of its lookback interval.
    """
    lookback_micros = within // timedelta(microseconds=1)
    is_cancellation = F.col("cancels")
    arrived_at = F.col("arrived_at")
    arrival_micros = F.unix_micros("arrived_at")
    bucket = F.floor(arrival_micros / lookback_micros)
    sort_key = F.when(is_cancellation, arrival_micros - lookback_micros).otherwise(
        arrival_micros
    )
    bucket_window = Window.partitionBy(*_ITEM_KEY, "stretch").orderBy(sort_key.desc())
    first_purchase_at = F.min(F.when(~is_cancellation, arrived_at)).over(bucket_window)
    first_stored_purchase_at = F.min(
        F.when(~is_cancellation & ~F.col("is_new"), arrived_at)
    ).over(bucket_window)
    matched = (
        semi_join(events, events.filter(is_cancellation).select(*_ITEM_KEY))
        .groupBy(*_ITEM_KEY, "cancels", "arrived_at")
        .agg(F.min("is_new").alias("is_new"))
        .withColumn(
            "stretch",
            F.explode(F.sequence(bucket, bucket + (~is_cancellation).cast("int"))),
        )
        .withColumns(
            {
                "created_at": first_purchase_at,
                "matched_before": first_stored_purchase_at <= arrived_at,
            }
        )
        .filter(is_cancellation & (F.col("created_at") <= arrived_at))
        .select(*_ITEM_KEY, "arrived_at", "created_at", "matched_before")
    )
    return (
        join_lookup(
            events.filter(is_cancellation),
            matched,
            *_ITEM_KEY,
            "arrived_at",
            how="inner",
        )
        .filter(F.col("is_new") | ~F.col("matched_before").eqNullSafe(True))
        .select(
            "partition_id",
            "msg_offset",
            *_ITEM_KEY,
            "created_at",
            arrived_at.alias("cancelled_at"),
        )
    )
