"""Each plan matches its DuckDB reference query and has a scalable Spark execution plan."""

import pytest

from tests.awkward import write_tables
from tests.support import assert_matches_sql, executed_plan
from tillroll.plans.registry import PLANS, get_plan_sql

EXACT_PLANS = [name for name in PLANS if get_plan_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_matches_sql_on_marketplace_tables(spark, data_dir, scalable_steps_only, name):
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, get_plan_sql(name))


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_matches_sql_on_edge_cases_with_small_slices_and_non_utc_time_zone(
    spark, awkward_dir, small_slices, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_matches_sql(PLANS[name](spark, awkward_dir), awkward_dir, get_plan_sql(name))


@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_tables(spark, empty_dir, configure, name):
    configure({"spark.sql.shuffle.partitions": "1"})
    result = PLANS[name](spark, empty_dir)
    if get_plan_sql(name):
        assert_matches_sql(result, empty_dir, get_plan_sql(name))
    else:
        assert result.collect() == []


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(PLANS["price_falls_against_prior_low"](spark, data_dir))
    assert "GreaterThan(price,0.0)" in plan and "IsNotNull(seller_id)" in plan
    assert "customer_id" not in plan and "location#" not in plan


def test_summary_scans_and_deduplicates_history_once(spark, data_dir):
    plan = executed_plan(PLANS["sales_summary"](spark, data_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
