import os
import re
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_tables
from tillroll.operators.ordering import ROWS_PER_SLICE

# The tests generate more code than fits in the JVM's default code cache.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows
# (which sort the whole table in a single task).
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:specifiedwindowframe|\S+ (?:ASC|DESC))"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "100")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to marketplace tables large enough to cover all kinds of dirty data and train models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with ties, boundary values, nulls and duplicates."""
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_slices(configure):
    """Lower the slice size so that even small test groups are split into multiple slices."""
    configure({ROWS_PER_SLICE: "3"})


@pytest.fixture
def scalable_steps_only(spark):
    """Fail the test if any query, including intermediate ones, uses an unscalable operator."""

    def get_recent_queries() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            query.executionId(): query
            for query in map(executions.apply, range(executions.size()))
        }

    prior_queries = get_recent_queries()
    yield
    queries = [
        query
        for execution_id, query in get_recent_queries().items()
        if execution_id not in prior_queries
    ]
    assert queries
    for query in queries:
        assert (
            UNSCALABLE_OPERATOR_PATTERN.findall(query.physicalPlanDescription()) == []
        )
