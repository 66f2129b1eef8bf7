"""Many-to-one joins that stay parallel when the join key is skewed."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffles. A plain equi-join to a table just aggregated by the same key reuses
    that table's partitioning and silently disables skew handling; a null-safe join never does. A
    lookup table is still broadcast if its runtime size is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(name)) for key, name in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` on all columns of ``keys_df``, using null-safe equality."""
    return join_lookup(df, keys_df.distinct(), *keys_df.columns, how="left_semi")
