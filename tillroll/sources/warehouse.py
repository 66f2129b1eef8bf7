"""The six marketplace tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas

TABLE_SCHEMAS = {
    "order_records": schemas.ORDER_SCHEMA,
    "order_file_lines": schemas.FILE_LINE_SCHEMA,
    "order_messages": schemas.MESSAGE_SCHEMA,
    "product_records": schemas.PRODUCT_SCHEMA,
    "product_file_lines": schemas.FILE_LINE_SCHEMA,
    "product_messages": schemas.MESSAGE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
