"""Tests for reports, using small hand-verifiable datasets and non-default settings."""

from datetime import date

import pytest

from tests.support import (
    make_messages_table,
    assert_same_rows,
    at,
    on_day,
    make_order,
    make_orders_df,
    make_products_df,
    collect_rows,
    order_date_at,
)
from tillroll.operators import activity, customers, delivery, pricing, quality, sales
from tillroll.sources.decoding import decode_messages


def march(day: int) -> date:
    return date(2024, 3, day)


def after(seconds: float, **fields) -> dict:
    return make_order(order_date=order_date_at(seconds), **fields)


def make_decoded_messages(spark, *arrivals):
    return decode_messages(spark.createDataFrame(make_messages_table(arrivals)))


def test_selling_days_need_not_be_consecutive(spark):
    rows = [
        on_day(1),
        on_day(5),
        on_day(5, price=None),
        on_day(20),
        on_day(25, status="Returned"),
    ]
    recent_sales = sales.last_selling_days(make_orders_df(spark, rows), days=2)
    assert collect_rows(recent_sales) == [("p1", 2, march(5), march(20), 3, 20.0, 1.5)]


def test_rolling_7_day_window_uses_calendar_days(spark):
    daily_sales = sales.daily_product_sales(
        make_orders_df(spark, map(on_day, (1, 7, 8, 15)))
    )
    assert collect_rows(daily_sales.orderBy("order_day").select("net_units_7d")) == [
        (1,),
        (2,),
        (2,),
        (1,),
    ]


def test_reversal_offsets_one_unit_with_matching_order_and_price(spark):
    rows = [make_order(), make_order(price=20.0), make_order(status="Returned")]
    rows += [make_order(order_id="never placed", status="Cancelled")]
    assert collect_rows(sales.settled_sales(make_orders_df(spark, rows))) == [
        ("p1", 2, 1, 30.0, 20.0, 1)
    ]


def test_reversal_does_not_match_later_sale_or_null_order_id(spark):
    rows = [after(0, status="Returned"), after(1)]
    rows += [after(0, order_id=None), after(1, order_id=None, status="Returned")]
    assert collect_rows(sales.settled_sales(make_orders_df(spark, rows))) == [
        ("p1", 2, 2, 20.0, 20.0, 2)
    ]


def test_product_starting_at_abc_threshold_gets_lower_class(spark):
    revenues = {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1, "free": 0.0}
    orders = make_orders_df(
        spark, [make_order(product_id=p, price=revenues[p]) for p in revenues]
    )
    assert_same_rows(
        sales.classify_by_revenue(orders, b_percent=90).drop("revenue"),
        [
            ("a", 1, 0.7, "A"),
            ("b", 2, 0.8, "A"),
            ("c", 3, 0.9, "B"),
            ("d", 4, 1.0, "C"),
        ],
    )


def test_reverting_to_earlier_price_starts_new_period(spark):
    prices = [(0, 5.0), (1, 5.0), (2, 9.0), (2, 7.0), (3, 5.0)]
    orders = make_orders_df(
        spark, [after(seconds, price=price) for seconds, price in prices]
    )
    assert_same_rows(
        pricing.seller_price_periods(orders).drop("product_id", "seller_id"),
        [(at(0), at(2), 5.0, None), (at(2), at(3), 7.0, 5.0), (at(3), None, 5.0, 7.0)],
    )


def test_price_drop_back_to_prior_low_is_not_new_low(spark):
    prices = {1: 5.0, 2: 9.0, 3: 5.0, 4: 4.0, 20: 3.0}
    orders = make_orders_df(
        spark, [on_day(day, price=price) for day, price in prices.items()]
    )
    price_drops = pricing.compare_drops_to_prior_low(orders, days=2)
    assert_same_rows(
        price_drops.select("fall_day", "prior_low", "is_new_low"),
        [(march(3), 5.0, False), (march(4), 5.0, True), (march(20), None, None)],
    )


def test_outlier_threshold_is_exclusive_and_median_ignores_duplicates(spark):
    prices = [None, 0.0, 5.0, 9.0, 10.0, 20.0, *[21.0] * 9]
    outliers = pricing.price_outliers(
        make_orders_df(spark, [make_order(price=p) for p in prices]), 2
    )
    assert_same_rows(
        outliers.select("price", "median_price", "direction"),
        [(0.0, 10.0, "low"), (21.0, 10.0, "high")],
    )


def test_new_expensive_product_does_not_affect_price_index(spark):
    april = "2024-04-01"
    rows = [make_order(), make_order(order_date=april, price=11.0)]
    rows += [make_order(order_date=april, product_id="new", price=500.0)]
    index = pricing.category_price_index(
        make_orders_df(spark, rows), make_products_df(spark, [])
    )
    assert_same_rows(
        index.select("matched_products", "price_index"), [(0, 100.0), (1, 110.0)]
    )


def test_elasticity_is_minus_one_when_units_double_at_half_price(spark):
    rows = [on_day(3, price=2.0), on_day(4, price=1.0), on_day(10, price=1.0)]
    elasticity_df = pricing.price_elasticity(make_orders_df(spark, rows), min_weeks=2)
    assert collect_rows(elasticity_df) == [("p1", 2, -1.0, 0.693147)]


def test_return_delay_uses_first_reversal_at_or_after_sale(spark):
    rows = [after(0), *(after(seconds, status="Returned") for seconds in (-5, 10, 99))]
    rows += [after(0, order_id="o2"), after(0, order_id="o2", status="Returned")]
    rates = customers.return_rates_and_delays(
        make_orders_df(spark, rows), make_products_df(spark, [])
    )
    assert collect_rows(rates) == [(None, 2, 2, 0, 5.0, None)]


def test_location_mapping_normalizes_case_padding_and_accents(spark):
    variants = [
        "Kıyı Çay",
        "Kıyı Çay",
        " KIYI ÇAY ",
        "KİYİ C\N{COMBINING CEDILLA}ay",
        "kiyi cay",
    ]
    orders = make_orders_df(
        spark, [make_order(location=text) for text in [*variants, "kiyi\tcay", None]]
    )
    assert_same_rows(
        quality.map_location_spellings(orders).drop("row_count"),
        [
            *((text, "Kıyı Çay", 5) for text in set(variants)),
            ("kiyi\tcay", "kiyi\tcay", 1),
        ],
    )


def test_seller_is_counted_once_per_sliding_window(spark):
    orders = make_orders_df(
        spark, [after(0), after(10), after(30), after(39, seller_id=None)]
    )
    counts = activity.backfill_activity(
        orders, activity.Windows("20 seconds", "10 seconds")
    )
    product_counts = {-10: 1, 0: 2, 10: 1, 20: 2, 30: 2}
    assert_same_rows(
        counts, [("Harbour", at(start), 1, n) for start, n in product_counts.items()]
    )
    with pytest.raises(ValueError, match="whole number of steps"):
        activity.backfill_activity(orders, activity.Windows("25 seconds", "10 seconds"))


def test_longer_watermark_delay_drops_fewer_messages(spark):
    orders = make_decoded_messages(
        spark, (300, after(0)), (310, after(0)), (311, after(0)), (311, after(300))
    )
    late_counts = delivery.count_late_by_watermark_delay(orders, waits=[0, 10, 11])
    assert_same_rows(
        late_counts, [(0, 4, 2, 2, 1, 4), (10, 4, 1, 2, 1, 4), (11, 4, 0, 2, 0, 3)]
    )


def test_retry_delay_bucket_is_determined_by_last_duplicate(spark):
    fast_retry, slow_retry, no_retry = (make_order(order_id=name) for name in "abc")
    orders = make_decoded_messages(
        spark,
        (0, fast_retry),
        (1, fast_retry),
        (5, fast_retry),
        (0, slow_retry),
        (6, slow_retry),
        (0, no_retry),
    )
    assert_same_rows(
        delivery.bucket_retry_delays(orders, waits=[5, 1]), [(5, 1, 2), (None, 1, 1)]
    )


def test_one_day_retry_delay_is_24_hours_across_dst_change(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    day_seconds = 24 * 3600
    orders = make_decoded_messages(
        spark, (8 * day_seconds, make_order()), (9 * day_seconds, make_order())
    )
    assert collect_rows(delivery.bucket_retry_delays(orders, waits=[day_seconds])) == [
        (day_seconds, 1, 1)
    ]
