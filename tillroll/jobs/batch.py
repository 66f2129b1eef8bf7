"""Batch jobs that convert export files to tables. Reruns overwrite the outputs.

Each job resolves all its settings first, so invalid configuration fails before any data is read
or overwritten.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.events import clean_events, rejection_reason, order_totals
from tillroll.operators.price_log import price_log
from tillroll.operators.quality import validate_lines, map_location_spellings
from tillroll.operators.selection import drop_nulls, deduplicate
from tillroll.operators.summary import sales_summary
from tillroll.schemas import ORDER_SCHEMA
from tillroll.scratch import cached, materialize
from tillroll.settings import Settings
from tillroll.sources.decoding import decode_lines
from tillroll.sources.files import FileSource, FileTarget


class OrderJobOutputs(NamedTuple):
    """The three tables written by the order job."""

    sales_summary: DataFrame
    price_log: DataFrame
    products: DataFrame


def run_order_job(
    spark: SparkSession,
    settings: Settings,
    order_files: Sequence[str],
    product_files: Sequence[str],
) -> OrderJobOutputs:
    """Write the sales summary and price log from deduplicated orders, and copy the products."""
    order_source = build_file_source(settings, "orders", order_files)
    product_source = build_file_source(settings, "products", product_files)
    summary_target = _build_file_target(settings, "target-path")
    log_target = _build_file_target(settings, "target-price-behavior-path")
    product_target = _build_file_target(settings, "target-products-path")

    products = product_source.read(spark)
    with cached(deduplicate(order_source.read(spark))) as orders:
        return OrderJobOutputs(
            summary_target.replace(sales_summary(orders)),
            log_target.replace(price_log(orders)),
            product_target.replace(products),
        )


def run_price_log_job(
    spark: SparkSession, settings: Settings, order_files: Sequence[str]
) -> DataFrame:
    """Write and return only the price log, computed from deduplicated orders."""
    source = build_file_source(settings, "orders", order_files)
    target = _build_file_target(settings, "target-price-behavior-path")
    with cached(deduplicate(source.read(spark))) as orders:
        return target.replace(price_log(orders))


def run_conversion_job(
    spark: SparkSession, settings: Settings, dataset: str, files: Sequence[str]
) -> DataFrame:
    """Write a dataset's files, row for row, to ``target-<dataset>-path``, and return the table."""
    source = build_file_source(settings, dataset, files)
    target = _build_file_target(settings, f"target-{dataset}-path")
    return target.replace(source.read(spark))


def run_validation_job(
    lines: DataFrame, accepted: FileTarget, quarantine: FileTarget
) -> DataFrame:
    """Write valid lines as typed orders and quarantine the rest with a rejection reason.

    Returns the quarantined lines.
    """
    is_valid = F.col("reason").isNull()
    validated = validate_lines(decode_lines(lines))
    with cached(
        validated.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    ) as validated:
        accepted.replace(validated.filter(is_valid).select(ORDER_SCHEMA.names))
        return quarantine.replace(
            validated.filter(~is_valid).select(
                "file_name", "line_no", "reason", "line_text"
            )
        )


def run_cleaning_job(
    orders: DataFrame, clean: FileTarget, quarantine: FileTarget
) -> DataFrame:
    """Write the order history as cleaned events and quarantine invalid rows with a rejection reason.

    Returns the cleaned events.
    """
    # Materialize the mapping to get size statistics, so a small one is broadcast and the orders
    # are not shuffled.
    location_mapping = materialize(
        map_location_spellings(deduplicate(orders)), "spellings"
    )
    quarantine.replace(
        drop_nulls(orders.withColumn("reason", rejection_reason()), "reason")
    )
    return clean.replace(clean_events(orders, location_mapping))


def run_order_totals_job(orders: DataFrame, target: FileTarget) -> DataFrame:
    """Write and return per-order totals from the deduplicated history."""
    return target.replace(order_totals(deduplicate(orders)))


def build_file_source(
    settings: Settings, dataset: str, files: Sequence[str]
) -> FileSource:
    """Build a source for a dataset's files using the configured schema and format."""
    return FileSource(
        files, settings.schema(dataset), settings.text("source-file-format")
    )


def _build_file_target(settings: Settings, path_setting: str) -> FileTarget:
    return FileTarget(
        settings.text(path_setting),
        settings.text("target-file-format"),
        settings.optional_count("target-file-count"),
    )
