"""Incrementally loaded tables match a full recomputation, regardless of batching or interruptions."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    on_day,
    make_order,
    make_orders_df,
    make_products_df,
    stop_before_write,
)
from tillroll.jobs.incremental import (
    OrderHistory,
    OrderStore,
    StoredCatalog,
    StoredPriceLog,
)
from tillroll.operators.price_log import price_log
from tillroll.operators.status import order_statuses
from tillroll.operators.summary import sales_summary
from tillroll.sources.warehouse import read_table


def assert_equals_recomputation(store: OrderStore, orders) -> None:
    orders = orders.distinct()
    assert_same_rows(store.history.read().drop("order_day"), orders)
    assert_same_rows(store.summary.read(), sales_summary(orders))
    assert_same_rows(store.price_log.read(), price_log(orders))
    assert_same_rows(store.statuses.read(), order_statuses(orders))


def test_overlapping_out_of_order_loads_match_recomputation(
    spark, tmp_path, awkward_dir, small_slices
):
    rows = read_table(spark, awkward_dir, "order_records").toArrow().to_pylist()
    rng = random.Random(2)
    batches = [rng.sample(rows, size) for size in (300, 8, 0, 40)]
    store = OrderStore(spark, str(tmp_path))
    for batch in batches:
        store.load_orders(make_orders_df(spark, batch))
    assert_equals_recomputation(store, make_orders_df(spark, sum(batches, [])))


def test_load_can_be_retried_after_repeated_interruptions(spark, tmp_path, monkeypatch):
    initial_rows = [on_day(1, price=5.0), on_day(3, price=7.0)]
    late_rows = [
        on_day(2, price=7.0),
        on_day(4, status="Returned"),
        make_order(product_id="new"),
        initial_rows[0],
    ]
    OrderStore(spark, str(tmp_path)).load_orders(make_orders_df(spark, initial_rows))
    for write_number in (1, 2, 3, 3, 3, 3, 3):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            stop_before_write(patch, write_number)
            OrderStore(spark, str(tmp_path)).load_orders(
                make_orders_df(spark, late_rows)
            )
    store = OrderStore(spark, str(tmp_path))
    store.load_orders(make_orders_df(spark, late_rows))
    assert_equals_recomputation(store, make_orders_df(spark, initial_rows + late_rows))


def test_load_writes_only_partitions_with_new_rows(spark, tmp_path):
    def get_file_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    history = OrderHistory(spark, str(tmp_path))
    history.load(make_orders_df(spark, [on_day(1), on_day(2), on_day(3)]))
    before = get_file_mtimes()
    history.load(make_orders_df(spark, [on_day(1), on_day(2, price=1.0)]))
    after = get_file_mtimes()
    assert before.items() <= after.items()
    assert [path.parent.name for path in after.keys() - before] == [
        "order_day=2024-03-02"
    ]


def test_price_log_correction_skips_months_without_new_rows(spark, tmp_path):
    history = OrderHistory(spark, str(tmp_path / "history"))
    log = StoredPriceLog(spark, str(tmp_path / "log"))

    def load_prices(*months_and_prices: tuple[int, float]) -> None:
        rows = [
            make_order(order_date=f"2024-0{month}-01", price=price)
            for month, price in months_and_prices
        ]
        history.load(make_orders_df(spark, rows))
        log.follow(history)

    load_prices((1, 9.0), (5, 7.0))
    load_prices((6, 7.0))
    for path in tmp_path.glob("history/batch=0/*/part-*"):
        # Corrupt the file so that any attempt to read it fails the test.
        path.write_bytes(b"not a table")
    load_prices((3, 7.0))
    assert_same_rows(
        log.last_corrections().drop("product_id"),
        [("2024-03-01", "fall", 7.0, 1), ("2024-05-01", "fall", 7.0, -1)],
    )


def test_first_price_log_correction_does_not_rescan_initial_load(
    spark, tmp_path, small_slices
):
    history = OrderHistory(spark, str(tmp_path / "history"))
    log = StoredPriceLog(spark, str(tmp_path / "log"))

    def make_orders_for_months(*months: int):
        days = [(month, day) for month in months for day in range(1, 6)]
        rows = [
            make_order(order_date=f"2024-0{m}-0{d}", price=float((m + d) // 2 % 3))
            for m, d in days
        ]
        return make_orders_df(spark, rows)

    history.load(make_orders_for_months(1, 2, 4, 5, 7, 8))
    log.follow(history)
    for path in tmp_path.glob("history/batch=0/*/part-*"):
        # Corrupt the file so that any attempt to read it fails the test.
        path.write_bytes(b"not a table")
    history.load(make_orders_for_months(3, 6))
    log.follow(history)
    assert_same_rows(log.read(), price_log(make_orders_for_months(*range(1, 9))))


def test_catalog_load_upserts_listings_without_deleting(spark, tmp_path):
    def make_listings(**brands):
        rows = [
            {"productid": product_id, "brandname": brand}
            for product_id, brand in brands.items()
        ]
        return make_products_df(spark, rows)

    def collect_outcomes(merged_df) -> dict:
        return {row.productid: row.outcome for row in merged_df.collect()}

    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.load(make_listings(a="x", b="x", c=None))
    export_df = make_listings(b=None, c=None, d="y")
    first_run = collect_outcomes(catalog.load(export_df))
    second_run = collect_outcomes(catalog.load(export_df))
    assert first_run == {"a": "kept", "b": "updated", "c": "unchanged", "d": "inserted"}
    assert second_run == {
        "a": "kept",
        "b": "unchanged",
        "c": "unchanged",
        "d": "unchanged",
    }
    assert_same_rows(catalog.read(), make_listings(a="x", b=None, c=None, d="y"))
