"""Spark session setup for the CLI, and context managers for temporary config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_INPUT_BYTES_PER_PARTITION = 64 * 2**20

# Above this limit, the overhead of tracking shuffle blocks outweighs the cost of larger partitions.
_MAX_PARTITIONS = 100_000


def build_spark_session(app_name: str, local: bool = False) -> SparkSession:
    """Get or create a session on the submit-time master, or on all local cores if ``local``."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    if local:
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs all tasks in a single local JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never raises the initial count.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return
    minimum = 1 if is_local_mode(spark) else int(spark.conf.get(SHUFFLE_PARTITIONS))
    target = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    spark.conf.set(
        SHUFFLE_PARTITIONS, max(minimum, target, spark.sparkContext.defaultParallelism)
    )


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply ``defaults`` for config keys that are not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    return session_options(spark, {key: defaults[key] for key in unset_keys})


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override the session config with ``options`` and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
