"""Input helpers shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.selection import deduplicate
from tillroll.scratch import create_scratch_folder
from tillroll.sources.files import write_lines
from tillroll.sources.warehouse import read_table


def read_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the order history."""
    return deduplicate(read_table(spark, data_dir, "order_records"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product catalog, which may contain multiple listings per product."""
    return read_table(spark, data_dir, "product_records")


def restore_export_files(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Restore a table of archived export lines to JSON Lines files."""
    export_dir = f"{create_scratch_folder(spark, 'exports')}/{table}"
    return [write_lines(read_table(spark, data_dir, table), export_dir)]
