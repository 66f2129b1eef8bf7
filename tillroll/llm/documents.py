"""Shared helpers for corpus operators: tokenization and joining findings back to documents.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Ids may be null or
duplicated, so findings use ``KEY_COLUMNS`` as the join key: the id plus a hash of the text.
"""

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import WHITESPACE_TRANSLATION
from tillroll.llm.bitmaps import MAX_CELLS, build_bitmap, is_set
from tillroll.operators.joins import join_lookup
from tillroll.scratch import materialize

KEY_COLUMNS = ("doc_id", "text_key")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# These Bloom filter parameters give a false positive rate of about 1 in 200.
_KEYS_PER_CELL = 4
_BITS_PER_KEY = 4


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the ``words`` in the text."""
    return F.size(words(text)).cast("long")


def word_digest(text: Column | str) -> Column:
    """Return ``n_words`` and the hex ``sha256`` digest of the ``words`` joined by single spaces.

    Collapsing whitespace in a Python worker is much cheaper than matching every word with a regex.
    """

    def compute_digest(text: pa.Scalar) -> tuple[int, str]:
        normalized = (text.as_py() or b"").translate(WHITESPACE_TRANSLATION).strip()
        while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
            normalized = collapsed
        return (
            normalized.count(b" ") + bool(normalized),
            hashlib.sha256(normalized).hexdigest(),
        )

    def compute_batch_digests(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"n_words": pa.int64(), "sha256": pa.string()})
        return pa.array(map(compute_digest, texts.cast(pa.large_binary())), result_type)

    return F.arrow_udf(compute_batch_digests, "struct<n_words: long, sha256: string>")(
        text
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``KEY_COLUMNS`` and ``text`` to avoid conflicts with other input columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )


def only(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``findings`` on the document key, preserving all columns."""
    keys_df = _distinct_keys(findings)
    candidates_df, _ = _prefilter_by_keys(docs, keys_df)
    return _join_on_keys(candidates_df, keys_df, "left_semi")


def without(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``findings`` on the document key, preserving all columns."""
    keys_df = _distinct_keys(findings)
    candidates_df, unmatched_df = _prefilter_by_keys(docs, keys_df)
    return unmatched_df.union(_join_on_keys(candidates_df, keys_df, "left_anti"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``docs`` to ``findings``, nesting each input row in a ``document`` struct.

    The output also has ``KEY_COLUMNS`` and the columns of ``findings``, which are null for
    unmatched rows. ``findings`` must have at most one row per key and is read more than once.
    """
    columns = [
        F.struct("*").alias("document"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
    ]
    candidates_df, unmatched_df = (
        df.select(*columns) for df in _prefilter_by_keys(docs, findings)
    )
    return join_lookup(candidates_df, findings, *KEY_COLUMNS).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text, choosing the retained row deterministically."""
    counts_df = select_key_and_text(docs).groupBy(*KEY_COLUMNS).count()
    duplicate_keys_df = materialize(
        counts_df.filter(F.col("count") > 1), "repeated-rows"
    )
    if duplicate_keys_df.isEmpty():
        return docs
    deduplicated_df = (
        only(docs, duplicate_keys_df)
        .select(F.struct("*").alias("row"))
        .groupBy("row.doc_id", F.xxhash64("row.text"))
        .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
        .select("row.*")
    )
    return without(docs, duplicate_keys_df).union(deduplicated_df)


def _distinct_keys(findings: DataFrame) -> DataFrame:
    # Materialize so Spark knows the size and can broadcast a small key set, not shuffle the text.
    return materialize(findings.select(*KEY_COLUMNS).distinct(), "document-keys")


def _prefilter_by_keys(
    docs: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidate matches and definite non-matches without shuffling either.

    Only candidates need the exact join, which shuffles their text when ``keys_df`` is too large to
    broadcast. The Bloom filter's size is capped, so additional keys raise its false positive rate.
    """
    n_cells = min(1 + keys_df.count() // _KEYS_PER_CELL, MAX_CELLS)

    def get_cell_and_positions(doc_id: Column, text_key: Column) -> list[Column]:
        key_hash = F.xxhash64(doc_id.cast("long"), text_key)
        positions = (F.shiftright(key_hash, 6 * bit) for bit in range(_BITS_PER_KEY))
        return [F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_cells, *positions]

    bitmap_df = build_bitmap(
        keys_df, *get_cell_and_positions(keys_df["doc_id"], keys_df["text_key"])
    )
    cell, *positions = get_cell_and_positions(docs["doc_id"], F.xxhash64(docs["text"]))
    join_conditions = [
        cell == bitmap_df["cell"],
        *(is_set(bitmap_df["bits"], position) for position in positions),
    ]
    return docs.join(bitmap_df, join_conditions, "left_semi"), docs.join(
        bitmap_df, join_conditions, "left_anti"
    )


def _join_on_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    same_id = docs["doc_id"].eqNullSafe(keys_df["doc_id"])
    return docs.join(
        keys_df, same_id & (F.xxhash64(docs["text"]) == keys_df["text_key"]), how
    )
