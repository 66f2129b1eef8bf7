"""Data quality checks for order data issues that would distort sales metrics."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import json_records
from tillroll.functions.orders import most_frequent
from tillroll.functions.times import order_time, utc_hour
from tillroll.operators.joins import join_lookup
from tillroll.operators.selection import drop_nulls, drop_empty_rows, deduplicate
from tillroll.schemas import ORDER_SCHEMA

_TEXT_FIELDS = [field.name for field in ORDER_SCHEMA if field.dataType == StringType()]


def validate_lines(decoded_lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each line fails, or null if valid."""
    has_ids = (F.col("order_id") != "") & (F.col("product_id") != "")
    rules = {
        "broken": F.col("readable"),
        "missing_id": has_ids,
        "bad_date": order_time().isNotNull(),
        "bad_price": F.col("price") >= 0,
    }
    reasons = (
        F.when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    )
    return decoded_lines.withColumn("reason", F.coalesce(*reasons))


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare the top-level fields and JSON types in each file against the order schema."""
    field_name = F.col("field_name")
    actual_type = F.col("json_type")
    expected_type = F.when(field_name.isin(_TEXT_FIELDS), "string").when(
        field_name.isin(ORDER_SCHEMA.names), "number"
    )
    verdict = (
        F.when(expected_type.isNull(), "undeclared")
        .when((actual_type == expected_type) | (actual_type == "null"), "ok")
        .otherwise("wrong_type")
    )
    fields = F.explode(json_records.object_fields(F.col("line_text"))).alias(
        "field_name", "value"
    )
    return (
        lines.select("file_name", "line_no", fields)
        .withColumn("json_type", json_records.json_type(F.col("value")))
        .groupBy("file_name", "field_name", "json_type")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
        .withColumn("verdict", verdict)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string or numeric column for nulls, blanks, cardinality, skew and length.

    All columns are profiled in a single scan by unpivoting and counting (column, value) pairs.
    """
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    numeric_columns = [name for name in df.columns if name not in string_columns]
    # Adding 0 normalizes -0.0 to 0.0 before the cast to string.
    stringified = df.withColumns(
        {name: (F.col(name) + 0).cast("string") for name in numeric_columns}
        | {"_rows": F.lit(1)}
    )
    # Add a zero-weight placeholder row so that an empty table still produces a profile.
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("_rows")
    )
    value_counts = (
        stringified.unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot("_rows", df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("rows"))
    )
    value = F.col("value")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    return value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(value.isNull())).alias("null_count"),
        F.sum(row_count_if(F.trim(value) == "")).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(row_count_if(value.isNotNull())).alias("top_count"),
        F.max(F.when(F.col("column_name").isin(string_columns), F.length(value))).alias(
            "max_length"
        ),
    )


def find_conflicting_records(orders: DataFrame) -> DataFrame:
    """Find order events with conflicting versions and count the distinct values per field."""
    event_key = ("order_id", "product_id", "seller_id", "event_status")
    columns_by_alias = {
        "date_count": "order_date",
        "price_count": "price",
        "location_count": "location",
        "customer_count": "customer_id",
    }
    events = drop_nulls(
        orders.withColumn("event_status", F.lower("status")), *event_key
    )
    # Spark expands the input for each of the four distinct counts, so prefilter to duplicate keys.
    duplicate_keys = (
        events.groupBy(*event_key).count().where(F.col("count") > 1).drop("count")
    )
    return (
        deduplicate(join_lookup(events, duplicate_keys, *event_key, how="inner"))
        .groupBy(*event_key)
        .agg(
            F.count("*").alias("version_count"),
            *(
                F.count_distinct(F.struct(column)).alias(name)
                for name, column in columns_by_alias.items()
            ),
        )
        .where(F.col("version_count") > 1)
        .withColumnRenamed("event_status", "status")
    )


def map_location_spellings(orders: DataFrame) -> DataFrame:
    """Map each location spelling to the most frequent spelling with the same normalized form."""
    spellings = (
        drop_nulls(orders, "location")
        .groupBy("location")
        .agg(F.count("*").alias("row_count"))
        .withColumn("place", _normalize_location(F.col("location")))
    )
    canonical_locations = spellings.groupBy("place").agg(
        most_frequent("location", "row_count").alias("usual_location"),
        F.sum("row_count").alias("place_row_count"),
    )
    return join_lookup(spellings, canonical_locations, "place").select(
        "location", "usual_location", "row_count", "place_row_count"
    )


def catalog_coverage(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count order and catalog rows per product and flag unlisted, conflicting or unordered IDs."""
    ordered_ids = orders.select("product_id", F.lit(True).alias("ordered"))
    catalog_ids = products.select(
        F.col("productid").alias("product_id"), F.lit(False).alias("ordered")
    )
    finding = (
        F.when(F.col("catalog_rows") == 0, "unlisted")
        .when(F.col("catalog_rows") > 1, "conflicting")
        .when(F.col("order_rows") == 0, "unordered")
        .otherwise("ok")
    )
    return (
        drop_nulls(ordered_ids.unionByName(catalog_ids), "product_id")
        .groupBy("product_id")
        .agg(
            F.count_if("ordered").alias("order_rows"),
            F.count_if(~F.col("ordered")).alias("catalog_rows"),
        )
        .withColumn("finding", finding)
    )


def reconcile_sources(file_orders: DataFrame, topic_orders: DataFrame) -> DataFrame:
    """Count distinct records found in both sources or only one, per UTC hour of order time."""
    tagged_orders = file_orders.select(
        *ORDER_SCHEMA.names, F.lit(True).alias("from_file")
    ).unionByName(
        topic_orders.select(*ORDER_SCHEMA.names, F.lit(False).alias("from_file"))
    )
    in_files = F.col("in_files")
    on_topic = F.col("on_topic")
    return (
        drop_empty_rows(tagged_orders, *ORDER_SCHEMA.names)
        .groupBy(*ORDER_SCHEMA.names)
        .agg(
            F.max("from_file").alias("in_files"),
            (~F.min("from_file")).alias("on_topic"),
        )
        .groupBy(utc_hour(order_time()).alias("hour_start"))
        .agg(
            F.count_if(in_files & on_topic).alias("in_both"),
            F.count_if(~on_topic).alias("files_only"),
            F.count_if(~in_files).alias("topic_only"),
        )
    )


def _normalize_location(location: Column) -> Column:
    """Trim and lowercase a location, strip accents and replace the dotless i with ``i``."""

    # Spark has no built-in Unicode normalization. This UDF runs once per distinct spelling.
    @F.pandas_udf("string")
    def normalize_nfd(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFD")

    unaccented = F.regexp_replace(normalize_nfd(F.trim(location)), r"\p{Mn}", "")
    return F.translate(F.lower(unaccented), "\N{LATIN SMALL LETTER DOTLESS I}", "i")
