"""Explicit schemas. The library never infers a schema from its input."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


ORDER_SCHEMA = _build_schema(
    customer_id=StringType(),
    location=StringType(),
    order_date=StringType(),
    order_id=StringType(),
    price=DoubleType(),
    product_id=StringType(),
    seller_id=StringType(),
    status=StringType(),
)

PRODUCT_SCHEMA = _build_schema(
    brandname=StringType(),
    categoryname=StringType(),
    productid=StringType(),
    productname=StringType(),
)

FILE_LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

MESSAGE_SCHEMA = _build_schema(
    partition_id=LongType(),
    msg_offset=LongType(),
    arrived_at=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)


def project_order_schema(*field_names: str) -> StructType:
    """Return a subset of ``ORDER_SCHEMA`` so the JSON parser can skip the other fields."""
    return StructType([ORDER_SCHEMA[name] for name in field_names])
