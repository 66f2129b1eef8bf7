"""Tests that batch outputs distribute a hot key across tasks and avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan
from tillroll.operators.ordering import ROWS_PER_SLICE, with_previous
from tillroll.operators.summary import sales_aggregate
from tillroll.session import SHUFFLE_PARTITIONS, session_options


@pytest.mark.parametrize("location_chars", [10, 3000])
def test_hot_key_is_distributed_regardless_of_location_length(spark, location_chars):
    row_count = 4000
    orders = spark.range(row_count).select(
        F.lit("hot").alias("product_id"),
        F.col("id").alias("day"),
        F.rpad(F.col("id").cast("string"), location_chars, "x").alias("location"),
        (F.col("id") + 1).alias("price"),
    )
    options = {
        ROWS_PER_SLICE: "40",
        SHUFFLE_PARTITIONS: "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        log = with_previous(orders, ["product_id"], ["day", "location"], "price", 0)
        rows = log.select(
            "price", "previous_price", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        (day + 1, day) for day in range(row_count)
    ]
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < row_count / 4


def test_sales_aggregate_plan_has_no_join(spark, data_dir):
    plan = executed_plan(
        sales_aggregate(spark.read.parquet(f"{data_dir}/order_records.parquet"))
    )
    assert "Aggregate" in plan and "Join" not in plan
