"""Window functions for skewed groups that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task. These functions first
range-partition each group into slices, using hash-sampled rows as boundaries, and then run the
window per slice. A hot key gets many boundaries and a small group none, regardless of how its
sort values are distributed. Sampling only affects partitioning: every row is processed and all
results are exact.

The input is evaluated more than once and must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.scratch import materialize

ROWS_PER_SLICE = "spark.tillroll.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 10_000

# Boundaries are broadcast, so they are capped at one per hash bucket: 32,768 buckets for rows of
# up to 256 bytes, half as many for rows of up to twice that, and so on. Each of the 16 size classes
# thus takes at most 8 MB, or one row if that is larger. With more input, the slices grow instead.
_SEARCH_STEPS = 16
_MAX_SHORT_BOUNDARY_BYTES = 256


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of this form within each task before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    default: object = None,
    run_key: Column | None = None,
) -> DataFrame:
    """Add ``previous_<column>``, the lag of ``column``, or ``default`` for a group's first row.

    Rows are sorted by ``order_by`` and then by ``column``, ascending with nulls first. A boundary
    is the last row of its slice, so the next slice gets its initial lag value without reading
    another task's rows.

    If ``run_key`` is given, the same sort adds ``at_end``. It is true for the first and last row of
    each run of equal ``run_key`` values, where ``run_key`` is null, and at both ends of a slice.
    """
    order_by = list(dict.fromkeys([*order_by, column]))
    lower_boundary = F.get("_cuts", F.col("_slice") - 1)
    initial_lag = F.when(F.col("_slice") > 0, lower_boundary[column]).otherwise(
        F.lit(default)
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    previous = F.when(F.lag(F.lit(True)).over(window), F.lag(column).over(window))
    new_columns = [previous.otherwise(F.col("_carried")).alias(f"previous_{column}")]
    if run_key is not None:
        matches_prev, matches_next = (
            fn(run_key).over(window) == run_key for fn in (F.lag, F.lead)
        )
        new_columns.append(
            (~(matches_prev & matches_next).eqNullSafe(True)).alias("at_end")
        )
    return (
        _assign_slices(df, keys, order_by)
        .select(*df.columns, "_slice", initial_lag.alias("_carried"))
        .select(*df.columns, *new_columns)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group sum ``total_<column>``.

    ``order_by`` must be unique within a group, and ``columns`` must not be null. Each slice is
    offset by the sum of the preceding slices.
    """
    if not keys:
        # Use a computed constant key, since a literal would leave no join key.
        keyed = df.withColumn("_all", F.pmod(F.hash(*order_by), F.lit(1)))
        return with_running_totals(keyed, ["_all"], order_by, columns).drop("_all")
    sliced = _assign_slices(df, keys, order_by)
    with_offsets = join_lookup(
        sliced, F.broadcast(_compute_slice_offsets(sliced, keys, columns)), *keys
    ).select(
        *df.columns,
        "_slice",
        "_totals",
        F.get("_offsets", F.col("_slice")).alias("_earlier"),
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {}
    for name in columns:
        sums[f"running_{name}"] = F.zeroifnull(f"_earlier.{name}") + F.sum(name).over(
            running_window
        )
        sums[f"total_{name}"] = F.coalesce(
            f"_totals.{name}", F.sum(name).over(slice_window)
        )
    return with_offsets.withColumns(sums).select(*df.columns, *sums)


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``max_<column>``, the group's inclusive running maximum, ignoring nulls.

    Rows that tie on ``order_by`` must have equal values. Each slice starts with a synthetic seed
    row holding the maximum of the preceding slices, so ``df`` is shuffled only once.
    """
    sliced = _assign_slices(df, keys, order_by)
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.filter(F.col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(F.max(column).alias(column))
        .withColumns({column: F.max(column).over(prior_slices), "_given": F.lit(False)})
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_given", *order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.select(*df.columns, "_slice", F.lit(True).alias("_given"))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(f"max_{column}", F.max(column).over(running_window))
        .filter("_given")
        .drop("_slice", "_given")
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of each group's non-null values.

    Spark's ``median`` holds a group's distinct values in one task's memory. This version counts
    each value and finds the midpoint of the cumulative count, which is computed per slice.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("n"))
    )
    midpoint = F.col("total_n") / 2
    return (
        with_running_totals(materialize(counts, "value-counts"), keys, [column], ["n"])
        .filter(
            (F.col("running_n") - F.col("n") <= midpoint)
            & (F.col("running_n") >= midpoint)
        )
        .groupBy(*keys)
        .agg(F.avg(column).alias("median"), F.max("total_n").alias("value_count"))
    )


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``_totals`` and ``_offsets`` (sums of preceding slices) per group with boundaries.

    A group with n boundaries has at most n + 1 slices, so the boundary cap also limits this result.
    """
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [F.sum(name).alias(name) for name in columns]
    offset = F.struct(
        "_slice", *(F.sum(name).over(prior_slices).alias(name) for name in columns)
    )
    return (
        sliced.filter(F.col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*sums)
        .withColumn("_offset", offset)
        .groupBy(*keys)
        .agg(
            F.struct(*sums).alias("_totals"),
            F.sort_array(F.collect_list("_offset")).alias("_offsets"),
        )
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_cuts``, the group's sorted boundaries, and ``_slice``, how many precede the row."""
    rows_per_slice = int(
        df.sparkSession.conf.get(ROWS_PER_SLICE, str(_DEFAULT_ROWS_PER_SLICE))
    )
    sort_key = F.struct(*order_by)
    row_hash = F.xxhash64(*keys, *order_by)
    row_bytes = F.octet_length(F.struct(*keys, *order_by).cast("string"))
    size_class = F.greatest(
        F.ceil(F.log2(row_bytes / _MAX_SHORT_BOUNDARY_BYTES)), F.lit(0)
    )
    num_buckets = F.ceil(F.pow(F.lit(2), _SEARCH_STEPS - 1 - size_class))
    boundaries = (
        df.filter(row_hash % rows_per_slice == 0)
        .groupBy(num_buckets + F.pmod(F.xxhash64(row_hash), num_buckets))
        .agg(
            F.min(
                F.struct(row_hash.alias("lot"), *keys, sort_key.alias("position"))
            ).alias("cut")
        )
        .select("cut.*")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("position")).alias("_cuts"))
    )
    sliced = join_lookup(df, F.broadcast(boundaries), *keys).withColumns(
        {"_position": sort_key, "_slice": F.lit(0)}
    )
    # Unroll the binary search so that generated code reads the boundary array in place.
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        increment = f"if(get(_cuts, _slice + {step - 1}) < _position, {step}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {increment}"))
    return sliced
