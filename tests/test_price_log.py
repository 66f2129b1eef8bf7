import pytest

from tests.support import (
    assert_same_rows,
    on_day,
    make_order,
    make_orders_df,
    collect_rows,
)
from tillroll.operators.price_log import (
    compute_log_corrections,
    price_log,
    price_log_by_event_time,
)


def collect_price_changes(log_df) -> list[tuple]:
    return collect_rows(log_df.orderBy("order_date").select("change", "price"))


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        pytest.param([5, 5, 7, 6], [("rice", 5), ("rice", 7), ("fall", 6)], id="moves"),
        pytest.param([0, 0, 1], [("rice", 1)], id="opening at zero"),
        pytest.param([-2], [("fall", -2)], id="opening below zero"),
        pytest.param(
            [5, None, 7, 8], [("rice", 5), ("rice", 8)], id="an unknown price between"
        ),
    ],
)
def test_compares_each_price_with_previous_price(spark, prices, expected):
    rows = [on_day(day, price=price) for day, price in enumerate(prices, start=1)]
    assert (
        collect_price_changes(price_log(make_orders_df(spark, reversed(rows))))
        == expected
    )


def test_breaks_timestamp_ties_by_remaining_columns(spark):
    rows = [make_order(order_id="b", price=1.0), make_order(order_id=None, price=9.0)]
    log_df = price_log(make_orders_df(spark, rows)).select("change", "price")
    assert_same_rows(log_df, [("rice", 9.0), ("fall", 1.0)])


def test_accepts_minimal_schema_and_custom_rise_label(spark):
    orders = make_orders_df(spark, [make_order()]).select(
        "product_id", "order_date", "price"
    )
    assert collect_price_changes(price_log(orders, rise_label="rise")) == [
        ("rise", 10.0)
    ]


def test_lexicographic_and_event_time_order_differ_across_utc_offsets(spark):
    earlier = make_order(order_date="2024-03-01T12:00:00.000+03:00", price=5.0)
    later = make_order(order_date="2024-03-01T10:00:00.000Z", price=7.0)
    orders = make_orders_df(spark, [earlier, later])
    assert collect_price_changes(price_log(orders)) == [("rice", 7.0), ("fall", 5.0)]
    assert collect_price_changes(price_log_by_event_time(orders)) == [
        ("rice", 7.0),
        ("rice", 5.0),
    ]


def test_late_row_replaces_log_entry_of_next_row(spark):
    first = on_day(1, price=5.0)
    late = on_day(2, price=7.0)
    last = on_day(3, price=7.0)
    assert_same_rows(
        compute_log_corrections(
            make_orders_df(spark, [first, last]), make_orders_df(spark, [late])
        ),
        [
            ("p1", late["order_date"], "rice", 7.0, 1),
            ("p1", last["order_date"], "rice", 7.0, -1),
        ],
    )
