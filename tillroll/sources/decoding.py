"""Parse JSON lines and topic messages into typed columns, and serialize orders as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import json_records
from tillroll.functions.times import order_time
from tillroll.schemas import ORDER_SCHEMA


def decode_lines(lines: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Drop blank lines, parse ``line_text`` into the schema's columns and add ``readable``."""
    text = F.col("line_text")
    return _decode(lines.filter(~json_records.is_blank(text)), text, schema)


def decode_messages(
    messages: DataFrame, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Parse ``msg_value`` into the schema's columns and add a ``readable`` flag.

    A value is readable if it is a single UTF-8 JSON object. Supports batch and streaming input.
    """
    return _decode(
        messages, F.try_validate_utf8(F.col("msg_value").cast("string")), schema
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message keyed by ``order_id``, sorted by order time.

    Rows without a valid timestamp sort first, and ties keep their input order.
    """
    indexed_df = orders.withColumns(
        {"_time": order_time(), "_row": F.monotonically_increasing_id()}
    )
    return indexed_df.orderBy("_time", "_row").select(
        F.col("order_id").alias("msg_key"),
        F.to_json(F.struct(*ORDER_SCHEMA.names), {"ignoreNullFields": "true"}).alias(
            "msg_value"
        ),
    )


def _decode(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    text = json_records.quote_numeric_string_fields(text, schema)
    record = F.from_json(
        text, json_records.parser_schema(schema), json_records.PARSER_OPTIONS
    )
    # Use explode() so the JSON is parsed once; a plain projection would reparse it for each filter.
    parsed_df = df.select("*", F.explode(F.array(record)).alias("record")).select(
        "*", "record.*"
    )
    return parsed_df.withColumn(
        "readable", F.col("record").isNotNull() & json_records.is_object()
    ).select(
        *df.columns, "readable", *json_records.typed_fields(schema, F.col("readable"))
    )
