"""Mixing sources to target weights by systematic sampling.

Every document in a source has the same expected number of copies: the source's target size divided
by its actual size. A random offset is added to the cumulative sum of these values, and a document
is emitted once for each integer its increment crosses. Documents are sorted by size, so a source's
sampled word count differs from its target by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bitmaps import build_bitmap, is_set
from tillroll.llm.documents import word_count
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_running_totals
from tillroll.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so rounding errors cannot give a document an extra copy.
_FRACTION_TYPE = "decimal(19, 14)"

# Above this limit, texts are shuffle-joined to the plan, keyed by row because sources may be skewed.
_MAX_BROADCAST_SOURCES = 100_000


def plan_mix(
    docs: DataFrame,
    weights: Weights = (3, 1, 2),
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    The output has ``document``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    ``document`` is a struct of the input columns listed in ``carry``, which may have any names.

    Sizes are word counts. A budget of ``total_share`` times the total word count is allocated to
    sources by weight. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources by weight. ``weights`` is either a mapping from
    source to weight, defaulting to 0, or a sequence assigned round-robin to the sources in code
    point order, nulls last.

    A null source is its own group, and null or blank text has size 0. A source with no words has
    target 0 and yields no copies. Ids may be null, and duplicate rows are sampled as separate
    documents. Empty input produces no rows. The result is deterministic for the same rows and
    ``seed``, regardless of partitioning.
    """
    sized_df = docs.select(
        F.struct(*carry).alias("document"),
        "source",
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), F.struct("*").cast("string")).alias("lot"),
        F.monotonically_increasing_id().alias("row"),
    )
    sized_df = materialize(sized_df, "sized-documents")
    sources_df = sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(_with_source_weights(sources_df, weights), "sources")
    targets_df = sources_df.withColumn(
        "target", _compute_target_size(sources_df, total_share, max_epochs)
    )
    # Drop the payload first, since sorting by size would put a source's longest texts in one task.
    numbered_df = _with_row_number(
        sized_df.drop("document"), ["source"], ["size", "lot", "row"]
    )
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _FRACTION_TYPE
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**32)) / 2**32).cast(
        _FRACTION_TYPE
    )
    cumulative_copies = (
        F.col("number").cast("decimal(15, 0)") * expected_copies + offset
    )
    copies = (
        F.floor(cumulative_copies) - F.floor(cumulative_copies - expected_copies)
    ).cast("int")
    plan_df = join_lookup(numbered_df, targets_df, "source").select(
        "row", "source", "size", "source_size", "target", copies.alias("copies")
    )
    if sources_df.count() > _MAX_BROADCAST_SOURCES:
        return (
            sized_df.select("row", "document").join(plan_df, "row", "left").drop("row")
        )
    # Sampling only rounds the expected copies up or down, so join one bit per row to the texts.
    row_id = F.col("row")
    cell = F.shiftright("row", 6)
    min_copies = F.floor(expected_copies).cast("int")
    round_up_bitmap_df = build_bitmap(
        plan_df.filter(F.col("copies") > min_copies), cell, row_id
    )
    return (
        join_lookup(sized_df, F.broadcast(targets_df), "source")
        .join(round_up_bitmap_df, cell == F.col("cell"), "left")
        .withColumn("copies", min_copies + is_set(F.col("bits"), row_id).cast("int"))
        .select("document", "source", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Emit each input row once per copy assigned by ``plan_mix``, preserving all columns."""
    exploded_copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return (
        plan_mix(docs, **options)
        .select("document", exploded_copies)
        .select("document.*")
    )


def _with_row_number(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row ``number`` per group without sorting a whole group in a single task."""
    numbered_df = with_running_totals(
        df.withColumn("one", F.lit(1)), partition_by, order_by, ["one"]
    )
    return numbered_df.select(*df.columns, F.col("running_one").alias("number"))


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none below zero")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), w)
            for name, w in zip(weights, values)
        )
        return sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    sources_df = sources_df.withColumn("unnamed", F.col("source").isNull())
    weight = F.get(F.lit(values), ((F.col("number") - 1) % len(values)).cast("int"))
    ranked_df = _with_row_number(sources_df, [], ["unnamed", "source"])
    return ranked_df.select("source", "source_size", weight.alias("weight"))


def _compute_target_size(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    max_size = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight > max_size
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return F.least(max_size, words_per_weight * weight)
        words_per_weight = next_words_per_weight
