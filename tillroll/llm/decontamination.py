"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as an *anchor*. Identical
windows select the same anchor, so joining document anchors to benchmark anchors finds every shared
window. Each match is then extended word by word in both directions, so the result is exact
regardless of hash collisions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.arrays import (
    NORMALIZING_TRANSLATION,
    TokenizedTexts,
    is_run_start,
    iter_text_chunks,
    window_hashes,
)
from tillroll.llm.bloom import BloomFilter, build_filter
from tillroll.llm.documents import KEY_COLUMNS, select_key_and_text, without
from tillroll.operators.joins import join_lookup
from tillroll.scratch import materialize

# Low enough that the join cost is dominated by true matches rather than false positives.
_PREFILTER_ERROR_RATE = 1e-4

_ANCHOR_TYPE = pa.struct(
    {
        "reach": pa.int32(),
        "fingerprint": pa.int64(),
        "at": pa.int32(),
        "before": pa.binary(),
        "onward": pa.binary(),
    }
)
_WINNOW_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "anchors": pa.list_(_ANCHOR_TYPE)}
)


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return each input row's key, ``n_words`` and overlap with the benchmark texts.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. A benchmark item's
    windows are its sequences of ``window`` consecutive words, or the whole item if it is shorter.

    - ``hit_words``, ``n_hit``: the positions and count of the words in any matching window.
    - ``item_ids``: the distinct ``item_id`` values of those windows, in ascending order.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match.

    Null and empty texts have no words in either input. Items with a null id still match but are
    omitted from ``item_ids``. Document ids may be null, duplicate rows get identical results, other
    columns are ignored, and an empty benchmark matches nothing. The benchmark can be any size:
    tasks receive only a bounded-size Bloom filter, which prunes non-matching anchors before the
    join.
    """
    items_df = benchmark_df.select(
        "item_id", _winnow_column("text", window).alias("found")
    )
    items_df = items_df.select("item_id", "found.n_words", F.inline("found.anchors"))
    items_df = materialize(items_df, "benchmark-anchors")
    counts_by_window_size = dict(items_df.groupBy("reach").count().collect())
    prefilter = build_filter(
        items_df.select("fingerprint"),
        sum(counts_by_window_size.values()),
        _PREFILTER_ERROR_RATE,
    )
    winnow_result = _winnow_column(
        "text", window, sorted(counts_by_window_size), prefilter
    ).alias("found")
    doc_anchors_df = materialize(
        select_key_and_text(docs)
        .select(*KEY_COLUMNS, winnow_result)
        .select(*KEY_COLUMNS, "found.*"),
        "anchors",
    )
    matches_df = _match_anchors(
        doc_anchors_df.select(*KEY_COLUMNS, F.inline("anchors")), items_df, window
    )
    n_hit = F.size("hit_words").cast("long")
    return (
        join_lookup(doc_anchors_df.drop("anchors"), matches_df, *KEY_COLUMNS)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return without(
        docs, find_contamination(docs, benchmark_df, **options).where("contaminated")
    )


def winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum of ``width`` hashes from each start."""
    min_hashes = hashes[starts]
    offsets = np.zeros(len(starts), np.int64)
    for offset in range(1, width):
        candidates = hashes[offset:][starts]
        offsets = np.where(candidates < min_hashes, offset, offsets)
        min_hashes = np.minimum(min_hashes, candidates)
    positions = starts + offsets
    return positions[is_run_start(positions)]


def _match_anchors(
    doc_anchors_df: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Join document anchors to benchmark anchors and keep matches that extend to a full window."""
    # Items from the same template share anchors and context, so group them to compare only once.
    min_match_length = F.least("n_words", F.lit(window)).alias("needed")
    item_anchors_df = (
        items_df.groupBy("reach", "fingerprint", "before", "onward", min_match_length)
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )
    left_match_length = _common_prefix_length(
        F.reverse(_split_words("before")), F.reverse(_split_words("item_before"))
    )
    right_match_length = _common_prefix_length(
        _split_words("onward"), _split_words("item_onward")
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    return (
        join_lookup(
            doc_anchors_df, item_anchors_df, "reach", "fingerprint", how="inner"
        )
        .withColumns(
            {
                "start": F.col("at") - left_match_length,
                "stop": F.col("at") + right_match_length,
            }
        )
        .where(F.col("stop") - F.col("start") >= F.col("needed"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_sorted_union(F.sequence("start", F.col("stop") - 1)).alias(
                "hit_words"
            ),
            collect_sorted_union(F.col("item_ids")).alias("item_ids"),
        )
    )


def _split_words(column_name: str) -> Column:
    return F.array_remove(F.split(F.col(column_name).cast("string"), " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _winnow_column(
    text_column: str,
    window: int,
    window_sizes: Sequence[int] | None = None,
    prefilter: BloomFilter | None = None,
) -> Column:
    """Return a struct column with each text's ``n_words`` and ``anchors``.

    An anchor's ``reach`` is the size, in words, of the window it was selected from. Benchmark items
    use the full ``window``; shorter items round down to a power of two to limit the number of
    distinct sizes. Documents are winnowed once for each of ``window_sizes``, keeping only the
    anchors that pass ``prefilter``.
    """

    def winnow_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            TokenizedTexts(chunk, NORMALIZING_TRANSLATION)
            for chunk in iter_text_chunks(texts)
        )
        chunk_results = (
            _winnow_texts(words, window, window_sizes, prefilter) for words in chunks
        )
        return pa.concat_arrays(
            [pa.array(rows, _WINNOW_RESULT_TYPE) for rows in chunk_results]
        )

    return F.arrow_udf(winnow_batch, from_arrow_type(_WINNOW_RESULT_TYPE))(text_column)


def _winnow_texts(
    words: TokenizedTexts,
    window: int,
    window_sizes: Sequence[int] | None,
    prefilter: BloomFilter | None,
) -> list[dict]:
    rows = [{"n_words": count, "anchors": []} for count in words.counts.tolist()]
    power_of_two = 2 ** np.log2(words.counts.clip(1)).astype(np.int64)
    text_window_sizes = np.where(words.counts >= window, window, power_of_two)
    word_hashes = words.hashes()
    for window_size in (
        set(text_window_sizes.tolist()) if window_sizes is None else window_sizes
    ):
        kgram_size = (window_size + 1) // 2
        hashes = window_hashes(word_hashes, kgram_size).view(np.int64)
        positions = winnow(
            hashes, words.window_starts(window_size), window_size - kgram_size + 1
        )
        if prefilter is None:
            positions = positions[
                text_window_sizes[words.text_of(positions)] == window_size
            ]
        else:
            positions = positions[prefilter.may_hold(hashes[positions])]
        for position, text_index, *context in _iter_anchor_contexts(
            words, positions, window - kgram_size, window
        ):
            rows[text_index]["anchors"].append(
                (window_size, hashes[position], *context)
            )
    return rows


def _iter_anchor_contexts(
    words: TokenizedTexts, positions: np.ndarray, left_size: int, right_size: int
) -> Iterator[tuple]:
    """Yield each anchor's position, text index, offset in that text, and left and right context."""
    text_indices = words.text_of(positions)
    bounds = (
        positions,
        text_indices,
        words.firsts[text_indices],
        words.firsts[text_indices + 1],
    )
    for position, text_index, start, end in zip(
        *(values.tolist() for values in bounds)
    ):
        left_context = words.stretch(max(position - left_size, start), position)
        yield position, text_index, position - start, left_context, words.stretch(
            position, min(position + right_size, end)
        )
