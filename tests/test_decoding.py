"""Tests that files and messages decode consistently. The malformed records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    make_messages_table,
    assert_same_rows,
    make_order,
    make_orders_df,
    collect_rows,
    write_json_lines,
)
from tillroll.functions.times import parse_duration, order_day, order_time
from tillroll.plans.orders import publish_order_messages
from tillroll.schemas import ORDER_SCHEMA
from tillroll.sources.decoding import decode_lines, decode_messages
from tillroll.sources.files import FileSource, read_lines
from tillroll.sources.warehouse import read_table

# Maps each raw JSON record to its expected (location, price).
RECORDS = {
    '{"location": "a", "price": 3}': ("a", 3.0),
    r' {"price":1e2, "location":"ç "} ': ("ç ", 100.0),
    '{"location": 12, "price": "3.5"}': ("12", None),
    '{"price": [1], "location": true}': ("true", None),
    '{"Location": "a", "price": null, "extra": {"location": "b"}}': (None, None),
    "{}": (None, None),
}
MALFORMED_RECORDS = [
    '{"location": "a", "price": 3',
    "connection reset",
    "17",
    '"a"',
    "null",
]


def test_decodes_file_lines(spark, tmp_path):
    path = write_json_lines(
        tmp_path / "orders.json", [*RECORDS, "", " \t", *MALFORMED_RECORDS]
    )
    orders_df = FileSource([path], ORDER_SCHEMA).read(spark)
    assert orders_df.schema == ORDER_SCHEMA
    expected = [*RECORDS.values(), *[(None, None)] * len(MALFORMED_RECORDS)]
    assert collect_rows(orders_df.select("location", "price")) == expected


def test_decodes_messages(spark):
    malformed_values = [
        *map(str.encode, MALFORMED_RECORDS),
        b"",
        None,
        b'[{"price": 1}]',
        b'{"location": "\xff"}',
    ]
    values = [*map(str.encode, RECORDS), *malformed_values]
    orders_df = decode_messages(
        spark.createDataFrame(make_messages_table((0, value) for value in values))
    )
    assert collect_rows(
        orders_df.orderBy("msg_offset").select("readable", "location", "price")
    ) == [
        *((True, *fields) for fields in RECORDS.values()),
        *[(False, None, None)] * len(malformed_values),
    ]


def test_all_decoders_preserve_numeric_literals_in_string_columns(spark, tmp_path):
    numeric_literals = ["1.50", "1e3", "12345678.5"]
    json_lines = [
        f'{{"product_id": {literal}, "price": 1.50}}' for literal in numeric_literals
    ]
    path = write_json_lines(tmp_path / "orders.json", json_lines)
    messages_df = spark.createDataFrame(
        make_messages_table((0, line.encode()) for line in json_lines)
    )
    for orders_df in (
        FileSource([path], ORDER_SCHEMA).read(spark),
        decode_lines(read_lines(spark, [path])),
        decode_messages(messages_df),
    ):
        assert_same_rows(
            orders_df.select("product_id", "price"),
            [(literal, 1.5) for literal in numeric_literals],
        )


def test_file_source_and_line_decoder_match_on_whitespace_only_lines(spark, tmp_path):
    path = write_json_lines(
        tmp_path / "orders.json", [make_order(), "", " \t", "\f", "\v "]
    )
    decoded_df = decode_lines(read_lines(spark, [path])).select(ORDER_SCHEMA.names)
    assert_same_rows(decoded_df, FileSource([path], ORDER_SCHEMA).read(spark))


def test_parses_decimals_from_numbers_and_plain_decimal_strings(spark, tmp_path):
    prices = {
        1.005: "1.01",
        "-1.005": "-1.01",
        "12,50": None,
        "1e1": None,
        100: None,
        True: None,
    }
    path = write_json_lines(
        tmp_path / "prices.json", [{"price": price} for price in prices]
    )
    prices_df = FileSource([path], StructType.fromDDL("price decimal(4,2)")).read(spark)
    assert collect_rows(prices_df) == [
        (text and Decimal(text),) for text in prices.values()
    ]


def test_published_orders_decode_to_the_same_rows(spark, awkward_dir):
    orders_df = read_table(spark, awkward_dir, "order_records")
    messages_df = publish_order_messages(spark, awkward_dir)
    assert_same_rows(
        messages_df.drop("msg_value"), orders_df.select("order_id", *ORDER_SCHEMA.names)
    )
    values = [row.msg_value for row in messages_df.collect()]
    assert "{}" in values and not [
        value for value in values if "\n" in value or ":null" in value
    ]


def test_order_time_parses_strictly_and_order_day_uses_date_prefix(spark):
    cases = {
        "2024-03-01T01:00:00.005+03:00": (
            date(2024, 3, 1),
            datetime(2024, 2, 29, 22, 0, 0, 5000),
        ),
        "2024-03-01T01:00:00.000Z": (date(2024, 3, 1), datetime(2024, 3, 1, 1)),
        "2024-03-01T01:00:00Z": (date(2024, 3, 1), None),
        "2024-03-01T25:00:00.000Z": (date(2024, 3, 1), None),
        "2023-02-29T01:00:00.000Z": (None, None),
        "2024-3-1": (None, None),
    }
    orders_df = make_orders_df(spark, [make_order(order_date=text) for text in cases])
    assert collect_rows(orders_df.select(order_day(), order_time())) == list(
        cases.values()
    )


def test_parse_duration():
    assert parse_duration("2 minutes") == parse_duration("120 seconds")
    with pytest.raises(ValueError, match="soon"):
        parse_duration("soon")
