"""Test data builders and order-insensitive result assertions."""

import itertools
import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.sources.tables import AppendTable
from tillroll.sources.warehouse import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 3, 1, 12)


def make_order(**fields) -> dict:
    """Build a fully populated sale record, with ``fields`` overriding the defaults."""
    return {
        "customer_id": "c1",
        "location": "Harbour",
        "order_date": "2024-03-01T12:00:00.000+03:00",
        "order_id": "o1",
        "price": 10.0,
        "product_id": "p1",
        "seller_id": "s1",
        "status": "Created",
    } | fields


def on_day(day: int, **fields) -> dict:
    """Build a sale record for the given day of March 2024."""
    return make_order(order_date=f"2024-03-{day:02}T12:00:00.000+03:00") | fields


def at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` plus ``seconds`` as a naive UTC datetime."""
    return BASE_TIME + timedelta(seconds=seconds)


def order_date_at(seconds: float) -> str:
    """Return ``BASE_TIME`` plus ``seconds`` as an ISO 8601 ``order_date`` string."""
    return f"{at(seconds).isoformat(timespec='milliseconds')}Z"


def make_messages_table(
    arrivals: Iterable[tuple[float, dict | bytes | None]], offset: int = 0
) -> pa.Table:
    """Build one topic partition's messages from (seconds after ``BASE_TIME``, record or raw value) pairs."""
    messages = (
        {
            "partition_id": 0,
            "msg_offset": msg_offset,
            "arrived_at": at(seconds),
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
        }
        for msg_offset, (seconds, value) in enumerate(arrivals, offset)
    )
    return to_arrow_table(messages, MESSAGE_SCHEMA)


def to_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_orders_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, ORDER_SCHEMA))


def make_products_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, PRODUCT_SCHEMA))


def write_json_lines(path: Path, lines: Iterable[dict | str]) -> str:
    """Write one item per line, serializing dicts as JSON and writing strings verbatim."""
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), "utf-8")
    return str(path)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def stop_before_write(monkeypatch, number: int) -> None:
    """Simulate a job crash just before the Nth subsequent ``AppendTable`` write."""
    original_append = AppendTable.append
    write_counter = itertools.count(1)

    def failing_append(table: AppendTable, rows: DataFrame, batch: int) -> None:
        if next(write_counter) == number:
            raise InterruptedError("stopped midway")
        original_append(table, rows, batch)

    monkeypatch.setattr(AppendTable, "append", failing_append)


def stop_after_write(monkeypatch, number: int) -> None:
    """Simulate a crash after the Nth subsequent write completes, before the job can record it."""
    original_append = AppendTable.append
    write_counter = itertools.count(1)

    def failing_append(table: AppendTable, rows: DataFrame, batch: int) -> None:
        original_append(table, rows, batch)
        if next(write_counter) == number:
            raise InterruptedError("stopped midway")

    monkeypatch.setattr(AppendTable, "append", failing_append)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(_to_naive_utc(value) for value in row) for row in zip(*columns)]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir, query: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    expected = connect_duckdb(data_dir).execute(query)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
