"""Tests of plans against hand-computed results on small synthetic tables."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    make_messages_table,
    assert_same_rows,
    at,
    on_day,
    make_order,
    order_date_at,
)
from tillroll.plans import orders, pricing, quality, sales, streams
from tillroll.sources.warehouse import TABLE_SCHEMAS

MARCH, APRIL, JUNE = (date(2024, month, 1) for month in (3, 4, 6))
MALFORMED_PAYLOAD = b"<html>"


@pytest.fixture
def run(spark, tmp_path, configure):
    """Return a function that runs a plan on tables passed as keyword arguments."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run_plan(plan, **tables):
        for name, rows in tables.items():
            table = (
                rows
                if isinstance(rows, pa.Table)
                else to_arrow_table(rows, TABLE_SCHEMAS[name])
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return plan(spark, str(tmp_path))

    return run_plan


def make_line_rows(file_name: str, *records: dict | str) -> list[dict]:
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    return [
        {"file_name": file_name, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


def test_duplicate_listing_counts_once_at_every_grain(run):
    listings = [
        {"productid": "p1", "categoryname": "Toys", "brandname": name} for name in "BA"
    ]
    rows = [
        make_order(),
        make_order(),
        make_order(status="Returned"),
        make_order(product_id="unlisted", price=5.0),
    ]
    assert_same_rows(
        run(sales.category_brand_sales, order_records=rows, product_records=listings),
        [
            ("brand", "Toys", "A", 1, 2, 1, 10.0),
            ("brand", None, None, 1, 1, 1, 5.0),
            ("category", "Toys", None, 1, 2, 1, 10.0),
            ("category", None, None, 1, 1, 1, 5.0),
            ("total", None, None, 2, 3, 2, 15.0),
        ],
    )


def test_shares_include_products_outside_top_ten(run):
    rows = [
        *(make_order(product_id=name) for name in "abcdefghijk"),
        on_day(2, product_id="k"),
    ]
    listings = [{"productid": "k", "productname": "Kite"}]
    tied_rows = [
        ("Harbour", rank, name, None, 1, 1 / 12)
        for rank, name in enumerate("abcdefghi", 2)
    ]
    assert_same_rows(
        run(
            sales.top_products_per_location,
            order_records=rows,
            product_records=listings,
        ),
        [("Harbour", 1, "k", "Kite", 2, 2 / 12), *tied_rows],
    )


def test_return_rate_is_null_for_seller_without_sales(run):
    rows = [
        make_order(),
        make_order(product_id="p2", price=None, location="Bay"),
        make_order(status="RETURNED"),
    ]
    rows += [make_order(status="Cancelled", customer_id="c2", location="Bay")]
    rows += [
        make_order(seller_id="s2", status="Returned", location=None),
        make_order(seller_id=None),
    ]
    assert_same_rows(
        run(sales.seller_scorecard, order_records=rows),
        [
            ("s1", 4, 2, 1, 1, 10.0, 0.5, 2, 2, "Bay"),
            ("s2", 1, 0, 1, 0, 0.0, None, 1, 1, None),
        ],
    )


def test_growth_is_relative_to_previous_calendar_month(run):
    rows = [
        make_order(order_date=day)
        for day in ("2024-03-31", "2024-04-01", "2024-04-02", "2024-06-01")
    ]
    assert_same_rows(
        run(
            sales.location_monthly_growth,
            order_records=[*rows, make_order(location=None)],
        ),
        [
            ("Harbour", MARCH, 1, 1, 10.0, 0.5, 0, None),
            (None, MARCH, 1, 1, 10.0, 0.5, 0, None),
            ("Harbour", APRIL, 2, 1, 20.0, 1.0, 1, 1.0),
            ("Harbour", JUNE, 1, 1, 10.0, 1.0, 0, None),
        ],
    )


def test_retention_counts_customer_once_per_month(run):
    rows = [
        make_order(),
        make_order(order_date="2024-06-01"),
        make_order(order_date="2024-06-30"),
    ]
    rows += [
        make_order(customer_id="c2"),
        make_order(customer_id="c3", order_date="2024-06-09"),
    ]
    assert_same_rows(
        run(sales.customer_cohort_retention, order_records=rows),
        [
            (MARCH, 0, 2, 2, 1.0, 20.0),
            (MARCH, 3, 2, 1, 0.5, 20.0),
            (JUNE, 0, 1, 1, 1.0, 10.0),
        ],
    )


def test_daily_opening_price_is_not_counted_as_change(run):
    prices = enumerate([5.0, 9.0, 9.0, 0.0, 3.0, 4.0])
    rows = [
        make_order(order_date=order_date_at(second), price=price)
        for second, price in prices
    ]
    assert_same_rows(
        run(pricing.daily_price_range, order_records=[*rows, on_day(2)]),
        [
            ("p1", MARCH, 5, 5.0, 4.0, 3.0, 9.0, 6.0, 2, 1),
            ("p1", date(2024, 3, 2), 1, *[10.0] * 5, 0, 0),
        ],
    )


def test_price_change_effect_compares_seven_days_before_and_after(run):
    rows = [
        *map(on_day, (2, 3, 9, 10)),
        *(on_day(day, price=8.0) for day in (10, 16, 17)),
    ]
    assert_same_rows(
        run(pricing.price_change_sales_effect, order_records=rows),
        [("p1", date(2024, 3, 10), 10.0, 8.0, 2, 3)],
    )


def test_tied_sellers_are_both_cheapest(run):
    rows = [*map(on_day, (1, 2, 3)), on_day(1, seller_id="s2", price=15.0)]
    rows += [on_day(2, seller_id="s2"), on_day(4, seller_id="s3")]
    assert_same_rows(
        run(pricing.seller_price_gaps, order_records=rows),
        [("s1", 3, 2, 2, 0.0), ("s2", 2, 2, 1, 0.25), ("s3", 1, 0, 0, None)],
    )


def test_schema_drift_distinguishes_wrong_types_from_undeclared_fields(run):
    lines = make_line_rows(
        "a",
        "broken",
        {"price": 1},
        {"price": "1", "status": None},
        {"price": 2, "Price": []},
    )
    assert_same_rows(
        run(quality.order_schema_drift, order_file_lines=lines),
        [
            ("a", "price", "number", 2, 2, "ok"),
            ("a", "price", "string", 1, 3, "wrong_type"),
            ("a", "status", "null", 1, 3, "ok"),
            ("a", "Price", "array", 1, 4, "undeclared"),
        ],
    )


def test_column_profile_counts_duplicates_and_treats_only_spaces_as_blank(run):
    rows = [make_order(location=text) for text in ("Çay", "Çay", "", "  ", "\t", None)]
    profile = run(quality.order_column_profile, order_records=rows)
    assert_same_rows(
        profile.filter("column_name in ('location', 'price')"),
        [("location", 6, 1, 2, 4, 2, 3), ("price", 6, 0, 0, 1, 6, None)],
    )


def test_conflicting_records_exclude_exact_duplicates(run):
    rows = [
        make_order(),
        make_order(status="CREATED"),
        make_order(price=None),
        *[make_order(order_id="o2")] * 2,
    ]
    assert_same_rows(
        run(quality.conflicting_order_records, order_records=rows),
        [("o1", "p1", "s1", "created", 3, 1, 2, 1, 1)],
    )


def test_catalog_coverage_reports_all_finding_types(run):
    listings = [{"productid": name} for name in ("p1", "p1", "idle", "twice")]
    listings.append({"productid": "twice", "brandname": "A"})
    rows = [make_order(), make_order(), make_order(product_id="P1")]
    assert_same_rows(
        run(quality.catalog_coverage, order_records=rows, product_records=listings),
        [
            ("p1", 1, 1, "ok"),
            ("P1", 1, 0, "unlisted"),
            ("idle", 0, 1, "unordered"),
            ("twice", 0, 2, "conflicting"),
        ],
    )


def test_reconciliation_counts_distinct_records_by_utc_hour(run):
    in_both = make_order()
    file_only = make_order(order_id="o2")
    undated = make_order(order_date="soon")
    result = run(
        quality.file_topic_reconciliation,
        order_file_lines=make_line_rows("a", in_both, in_both, file_only, {}, "broken"),
        order_messages=make_messages_table(
            [(0, make_order(price=10)), (0, undated), (0, MALFORMED_PAYLOAD)]
        ),
    )
    assert_same_rows(result, [(at(-3 * 3600), 1, 1, 0), (None, 0, 0, 1)])


def test_record_counts_as_new_only_in_first_file(run):
    lines = make_line_rows(
        "a", on_day(1), on_day(2), on_day(2), "broken"
    ) + make_line_rows("b", on_day(2), on_day(3))
    assert_same_rows(
        run(
            quality.order_file_contributions,
            order_file_lines=lines,
            order_records=[on_day(1)],
        ),
        [("a", 4, 1, 1, 2), ("b", 2, 0, 1, 1)],
    )


def test_restated_windows_include_late_arriving_sellers(run):
    arrivals = [(0, "s1"), (320, "s2"), (321, "s3"), (999, "s1")]
    messages = make_messages_table(
        (second, make_order(order_date=order_date_at(0), seller_id=s))
        for second, s in arrivals
    )
    assert_same_rows(
        run(orders.tumbling_sellers_restated, order_messages=messages),
        [("Harbour", at(0), 4, 2, 3, 2)],
    )


def test_top_products_are_ranked_in_closed_windows_only(run):
    sale_events = [(0, make_order(product_id=name)) for name in "cbca"]
    messages = make_messages_table(
        [
            *sale_events,
            (1, make_order(product_id="b", status="Returned")),
            (80, MALFORMED_PAYLOAD),
        ]
    )
    assert_same_rows(
        run(streams.stream_top_products, order_messages=messages),
        [(at(-240), 1, "c", 2), (at(-240), 2, "a", 1), (at(-240), 3, "b", 1)],
    )


def test_latest_record_overwrites_listing_including_nulls(run):
    brand_only = {"productid": 7, "brandname": "A"}
    name_only = {"productid": "7", "productname": "Kite"}
    messages = make_messages_table(
        [(0, brand_only), (9, brand_only), (9, name_only), (9, MALFORMED_PAYLOAD)]
    )
    assert_same_rows(
        run(streams.stream_product_catalog, product_messages=messages),
        [("7", None, None, "Kite", at(9), 3)],
    )


def test_feed_health_counts_at_most_one_error_per_message(run):
    dated_payloads = [
        json.dumps({"order_date": order_date_at(second)}).encode()
        for second in (9, 10, 31)
    ]
    messages = make_messages_table(
        [
            *((30, value) for value in (*dated_payloads, b"{}", None)),
            (60, MALFORMED_PAYLOAD),
        ]
    )
    assert_same_rows(
        run(streams.stream_feed_health, order_messages=messages),
        [
            (0, at(0), 5, 3 * len(dated_payloads[0]) + 2, 4, 1, 1, 1, 1),
            (0, at(60), 1, 6, 5, 1, 0, 0, 0),
        ],
    )
