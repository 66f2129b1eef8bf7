"""Tests for streaming jobs, restarted from their checkpoints for each batch of messages.

The malformed messages are synthetic test data.
"""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_messages_table,
    assert_same_rows,
    at,
    on_day,
    make_order,
    make_orders_df,
    make_products_df,
    collect_rows,
    stop_after_write,
    stop_before_write,
    order_date_at,
)
from tillroll.operators.activity import Windows
from tillroll.operators.delivery import count_late_by_watermark_delay
from tillroll.scratch import Workspace
from tillroll.sources.decoding import decode_messages, encode_orders
from tillroll.sources.files import FileTarget
from tillroll.sources.topics import FolderTopic
from tillroll.streaming import activity, alerts, enrichment, feeds, sales

MALFORMED_PAYLOAD = b"<html>"


@pytest.fixture
def topic(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def deliver(spark, tmp_path, topic):
    """Provide a helper that publishes messages, processes them with a new job and returns its result."""
    published = []

    def publish_and_process(make_job, *arrivals, **options):
        if arrivals:
            pq.write_table(
                make_messages_table(arrivals, len(published)),
                f"{topic.path}/{len(published)}.parquet",
            )
            published.extend(arrivals)
        job = make_job(topic.stream(spark), str(tmp_path / "output"), **options)
        job.catch_up(str(tmp_path / "checkpoint"))
        return job.result()

    return publish_and_process


def test_window_is_emitted_once_when_watermark_reaches_its_end(deliver):
    make_job = activity.location_activity
    assert deliver(make_job, (59, make_order()), (59, MALFORMED_PAYLOAD)).count() == 0
    second_seller_order = make_order(seller_id="s2", product_id=None)
    assert (
        deliver(
            make_job,
            (59.999, second_seller_order),
            (60, make_order()),
            (79.999, MALFORMED_PAYLOAD),
        ).count()
        == 0
    )
    key = b"{2024-03-01 11:56:00, 2024-03-01 12:01:00}"
    expected = [
        (key, b'{"seller_count":2,"location":"Harbour","product_count":1}'),
        (key, b'{"seller_count":0,"product_count":0}'),
    ]
    assert_same_rows(
        deliver(make_job, (80, MALFORMED_PAYLOAD)).select("msg_key", "msg_value"),
        expected,
    )
    after_late_event_df = deliver(make_job, (30, make_order()), (81, MALFORMED_PAYLOAD))
    assert_same_rows(after_late_event_df.select("msg_key", "msg_value"), expected)


def test_live_counts_can_skip_malformed_messages(deliver):
    live_counts = deliver(
        activity.live_location_activity,
        (0, make_order()),
        (0, MALFORMED_PAYLOAD),
        skip_unreadable=True,
    )
    window_starts = range(-240, 1, 60)
    assert_same_rows(
        live_counts,
        [("Harbour", at(start), at(start + 300), 1, 1) for start in window_starts],
    )


def test_processing_time_windows_ignore_message_timestamps(deliver):
    def make_job(messages, output_path):
        window_config = Windows("1 second", "1 second", "0 seconds")
        return activity.location_activity(
            activity.with_processing_time(messages), output_path, window_config
        )

    started_at = datetime.now(UTC)
    deliver(make_job, (0, make_order()), (9000, make_order()))
    time.sleep(1)
    ((key, value),) = collect_rows(
        deliver(make_job, (0, MALFORMED_PAYLOAD)).select("msg_key", "msg_value")
    )
    assert key.decode() >= f"{{{started_at:%Y-%m-%d %H:%M:%S}"
    assert value == b'{"seller_count":1,"location":"Harbour","product_count":2}'


def test_incomplete_orders_are_not_counted_but_advance_watermark(deliver):
    make_job = activity.tumbling_sellers
    deliver(make_job, (0, make_order()), (1, make_order(seller_id="s2", price="10")))
    closed_windows = deliver(
        make_job,
        (2, make_order()),
        (3, make_order(seller_id="", product_id=None)),
        (320, MALFORMED_PAYLOAD),
    )
    assert collect_rows(closed_windows) == [("Harbour", at(0), at(300), 2)]


def test_late_early_and_undated_messages_are_quarantined_without_closing_windows(
    spark, tmp_path, deliver
):
    make_job = activity.order_time_activity
    dates = [order_date_at(0), order_date_at(-0.001), order_date_at(9000), "soon"]
    assert (
        deliver(
            make_job, *((20, make_order(order_date=text)) for text in dates)
        ).count()
        == 0
    )
    closed_windows = deliver(make_job, (80, make_order(order_date=order_date_at(80))))
    assert collect_rows(closed_windows) == [("Harbour", at(-240), 1, 1)]
    quarantined_df = spark.read.parquet(str(tmp_path / "output/set_aside")).select(
        "msg_offset", "timing"
    )
    assert_same_rows(quarantined_df, [(1, "late"), (2, "early"), (3, "undated")])


def test_console_sink_prints_only_complete_orders(spark, tmp_path, topic):
    arrivals = [(0, make_order()), (0, make_order(order_id="unpriced", price=None))]
    pq.write_table(make_messages_table(arrivals), f"{topic.path}/0.parquet")
    job = feeds.parsed_orders(topic.stream(spark), feeds.CONSOLE)
    jvm = spark._jvm
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    captured_stdout = jvm.java.io.ByteArrayOutputStream()
    console.setOutDirect(jvm.java.io.PrintStream(captured_stdout))
    try:
        job.catch_up(str(tmp_path / "checkpoint"))
    finally:
        console.setOutDirect(original_stdout)
    assert (
        "|Harbour " in captured_stdout.toString()
        and "unpriced" not in captured_stdout.toString()
    )
    assert (
        job.result().count() == 0 and (tmp_path / "checkpoint/main/commits/0").exists()
    )


def test_archive_is_partitioned_by_day_and_preserves_malformed_payloads(
    tmp_path, deliver
):
    deliver(feeds.orders_archive, (0, make_order()))
    archive = deliver(feeds.orders_archive, (12 * 3600, b"\xff"))
    assert_same_rows(
        archive.select("order_id", "raw_value"), [("o1", None), (None, b"\xff")]
    )
    partitions = sorted(path.name for path in tmp_path.glob("output/arrival_day=*"))
    assert partitions == ["arrival_day=2024-03-01", "arrival_day=2024-03-02"]


def test_retries_are_deduplicated_regardless_of_delay(deliver):
    deliver(feeds.dedup_orders, (0, make_order(price=0.0)), (1, make_order(price=0)))
    retry = make_order(price=-0.0, note="sent again")
    records = deliver(
        feeds.dedup_orders, (10**8, retry), (10**8, make_order()), (10**8, {})
    )
    assert_same_rows(records.select("price"), [(0.0,), (10.0,)])


@pytest.mark.parametrize("stop", [stop_before_write, stop_after_write])
def test_summary_does_not_double_count_after_mid_batch_failure(
    deliver, monkeypatch, stop
):
    deliver(sales.sales_summary, (0, on_day(1, price=4.0)))
    stop(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        deliver(
            sales.sales_summary, (1, on_day(1, price=4.0)), (2, on_day(2, price=6.0))
        )
    assert collect_rows(deliver(sales.sales_summary)) == [
        ("p1", 2, 10.0, 2, 10.0, 5.0, "Harbour")
    ]


@pytest.mark.parametrize("stop", [stop_before_write, stop_after_write])
def test_price_changes_are_not_duplicated_after_mid_batch_failure(
    deliver, monkeypatch, stop
):
    make_job = alerts.price_changes
    stop(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        deliver(make_job, (0, make_order(price=4.0)), (1, make_order(price=6.0)))
    changes = deliver(make_job, (2, make_order(price=6.0)), (3, make_order(price=5.0)))
    assert_same_rows(
        changes.select("msg_offset", "change", "price", "previous_price"),
        [(0, "rice", 4.0, 0.0), (1, "rice", 6.0, 4.0), (3, "fall", 5.0, 6.0)],
    )


def test_cancellation_matches_earliest_purchase_in_last_30_minutes(deliver):
    make_job = alerts.quick_cancellations
    cancellation = make_order(status="Cancelled")
    deliver(make_job, (0, make_order()), (60, make_order()))
    matches = deliver(
        make_job,
        (1800, cancellation),
        (1800.001, cancellation),
        (1860.001, cancellation),
    )
    assert_same_rows(
        matches.select("msg_offset", "created_at"), [(2, at(0)), (3, at(60))]
    )


def test_cancellation_received_before_purchase_is_emitted_once(deliver):
    make_job = alerts.quick_cancellations
    assert deliver(make_job, (10, make_order(status="Cancelled"))).count() == 0
    assert deliver(make_job, (10, make_order())).count() == 1
    assert deliver(make_job, (10, make_order())).count() == 1


def test_category_sales_use_latest_catalog_after_overwrite(spark, tmp_path, topic):
    catalog_target = FileTarget(str(tmp_path / "catalog"))
    catalog_target.replace(
        make_products_df(spark, [{"productid": "p1", "categoryname": "Toys"}])
    )
    output_path = str(tmp_path / "output")
    job = sales.category_sales(
        topic.stream(spark),
        output_path,
        lambda: spark.read.parquet(catalog_target.path),
    )
    catalog_target.replace(
        make_products_df(spark, [{"productid": "p1", "categoryname": "Kites"}] * 2)
    )
    pq.write_table(
        make_messages_table([(0, make_order()), (320, MALFORMED_PAYLOAD)]),
        f"{topic.path}/0.parquet",
    )
    job.catch_up(str(tmp_path / "checkpoint"))
    assert collect_rows(job.result()) == [("Kites", at(0), 1, 1, 10.0)]


def test_session_window_spans_restarts_and_exact_five_minute_gap(deliver):
    deliver(sales.seller_sessions, (0, make_order()))
    sessions = deliver(
        sales.seller_sessions,
        (300, make_order()),
        (600.001, make_order()),
        (620, MALFORMED_PAYLOAD),
    )
    assert collect_rows(sessions) == [("s1", at(0), at(300), 2, 20.0)]


def test_job_runs_until_stopped(spark, tmp_path, topic):
    job = feeds.parsed_orders(topic.stream(spark), str(tmp_path / "output"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, str(tmp_path / "checkpoint"))
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for published_count in (1, 2):
                topic.publish(
                    spark.createDataFrame(make_messages_table([(0, make_order())]))
                )
                query.processAllAvailable()
                assert job.result().count() == published_count and not future.done()
        finally:
            query.stop()
        future.result(timeout=60)


def test_feed_health_fully_counts_partition_lagging_three_days(deliver):
    lag_seconds = 3 * 86400
    deliver(feeds.feed_health, (0, MALFORMED_PAYLOAD), (lag_seconds, MALFORMED_PAYLOAD))
    metrics = deliver(feeds.feed_health, (1, MALFORMED_PAYLOAD), (2, None))
    counts = metrics.select("minute_start", "message_count", "last_offset")
    assert_same_rows(counts, [(at(0), 3, 3), (at(lag_seconds), 1, 1)])


def test_existing_output_rejects_different_checkpoint(spark, tmp_path, topic, deliver):
    deliver(feeds.dedup_orders, (0, make_order()))
    job = feeds.dedup_orders(topic.stream(spark), str(tmp_path / "output"))
    with pytest.raises(FileExistsError, match="another checkpoint"):
        job.catch_up(str(tmp_path / "fresh-checkpoint"))


def test_each_product_is_counted_in_five_processing_time_windows(deliver):
    def make_job(messages, output_path):
        return activity.location_activity_with_pending(
            activity.with_processing_time(messages), output_path
        )

    windows = deliver(
        make_job,
        (0, make_order()),
        (9000, make_order()),
        (0, make_order(product_id=None)),
    ).collect()
    assert len({row.msg_key for row in windows}) == 5
    assert [json.loads(row.msg_value)["product_count"] for row in windows] == [2] * 5


@pytest.mark.parametrize(("wait", "late"), [(20, 3), (60, 1)])
def test_lateness_report_matches_quarantined_count(
    spark, tmp_path, topic, deliver, wait, late
):
    arrivals = [
        (delay, make_order(order_date=order_date_at(0))) for delay in (20, 21, 60, 61)
    ]
    deliver(
        activity.order_time_activity, *arrivals, windows=Windows(wait=f"{wait} seconds")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "output/set_aside")).filter(
        "timing = 'late'"
    )
    report = count_late_by_watermark_delay(
        decode_messages(topic.read(spark)), [wait]
    ).first()
    assert report.set_aside_count == quarantined_df.count() == late


def test_enrichment_joins_product_version_as_of_arrival_when_either_topic_lags(
    spark, tmp_path, deliver
):
    product_topic = FolderTopic(str(tmp_path / "products"))
    (tmp_path / "products").mkdir()

    def enrich_and_collect_brands(brand_updates: dict, *order_times: int):
        listings = [
            (seconds, {"productid": "p1", "brandname": name})
            for seconds, name in brand_updates.items()
        ]
        pq.write_table(
            make_messages_table(listings, min(brand_updates)),
            f"{product_topic.path}/{min(brand_updates)}.parquet",
        )
        arrivals = [(seconds, make_order()) for seconds in order_times]
        orders = deliver(
            enrichment.enriched_orders, *arrivals, products=product_topic.stream(spark)
        )
        return [row.brandname for row in orders.orderBy("arrived_at").collect()]

    assert enrich_and_collect_brands({10: "old", 40: "new"}, 5, 30) == [None, "old"]
    assert enrich_and_collect_brands({20: "between"}, 10, 50) == [
        None,
        "old",
        "between",
        "new",
    ]


def test_enrichment_materializes_hot_key_orders_once(
    spark, tmp_path, deliver, small_slices, monkeypatch
):
    materialize_calls = []
    original_materialize = Workspace.materialize
    monkeypatch.setattr(
        Workspace,
        "materialize",
        lambda *args: materialize_calls.append(args) or original_materialize(*args),
    )
    product_topic = FolderTopic(str(tmp_path / "products"))
    (tmp_path / "products").mkdir()
    brand_updates = [(10, "z"), (10, "b"), (40, None), (45, "a")]
    listings = [
        (seconds, {"productid": "p1", "brandname": name})
        for seconds, name in brand_updates
    ]
    pq.write_table(make_messages_table(listings), f"{product_topic.path}/0.parquet")
    arrivals = [(seconds, make_order()) for seconds in range(80)]
    orders = deliver(
        enrichment.enriched_orders, *arrivals, products=product_topic.stream(spark)
    )
    actual_brands = [row.brandname for row in orders.orderBy("arrived_at").collect()]
    assert actual_brands == [None] * 10 + ["b"] * 30 + [None] * 5 + ["a"] * 35
    assert len(materialize_calls) == 1


def test_published_history_is_consumed_in_event_time_order(spark, topic, deliver):
    history = [on_day(3, price=2.0), on_day(1, price=9.0), on_day(2, price=5.0)]
    topic.publish(encode_orders(make_orders_df(spark, history)))
    changes = deliver(alerts.price_changes).orderBy("msg_offset").collect()
    assert [(row.change, row.price) for row in changes] == [
        ("rice", 9),
        ("fall", 5),
        ("fall", 2),
    ]
    assert len({row.msg_offset for row in changes} - {None}) == 3
