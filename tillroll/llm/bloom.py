"""Bloom filters built with Spark and probed on executors, plus a cascade for exact membership."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import Workspace

# Maximum size of one filter (32 MB), both when collected to the driver and when held by each task.
MAX_BITS = 2**28

_SPARK_HASH_SEED = 42
_DEEP_ERROR_RATE = 1 / 64
_MAX_LEVELS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    cells: np.ndarray
    probes: int

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask marking the hashes that the filter might contain."""
        hashes = hashes.view(np.int64)
        candidates = np.arange(len(hashes))
        for probe in range(self.probes):
            start = hashes[candidates] & 2**32 - 1
            stride = hashes[candidates] >> 32 & 2**32 - 1
            positions = (start + probe * stride) % (64 * len(self.cells))
            candidates = candidates[
                self.cells[positions >> 6] >> (positions & 63) & 1 == 1
            ]
        mask = np.zeros(len(hashes), bool)
        mask[candidates] = True
        return mask


def build_filter(hashes: DataFrame, n_items: int, error_rate: float) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of ``n_items`` longs.

    The size is capped at ``MAX_BITS``, at the cost of a higher false positive rate.
    """
    n_cells = min(bits_needed(n_items, error_rate), MAX_BITS) // 64
    optimal_probes = min(
        64 * n_cells / max(n_items, 1) * math.log(2), -math.log2(error_rate)
    )
    n_probes = max(round(optimal_probes), 1)
    start = F.col("hash").bitwiseAND(2**32 - 1)
    stride = F.shiftrightunsigned("hash", 32)
    positions = F.array(
        *((start + probe * stride) % (64 * n_cells) for probe in range(n_probes))
    )
    nonzero_cells = (
        hashes.toDF("hash")
        .select(F.explode(positions).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return BloomFilter(cells, n_probes)


def bits_needed(n_items: int, error_rate: float) -> int:
    """Return the filter size in bits for ``n_items`` at the given false positive rate."""
    return max(math.ceil(-n_items * math.log(error_rate) / math.log(2) ** 2), 256)


@dataclass(frozen=True)
class BloomFilterCascade:
    """Exact membership test for keys in a known universe (Larisch et al., "CRLite", 2017).

    Level 0 stores the member keys, level 1 the non-members that match level 0, level 2 the members
    that match level 1, and so on until a level has no false positives. A key is a member if it
    matches an odd number of consecutive levels. Keys outside the universe may be misclassified.
    """

    levels: Sequence[BloomFilter]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a mask marking the keys that are members."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for depth, bloom_filter in enumerate(self.levels):
            candidates = candidates[
                bloom_filter.may_hold(_hash_keys(keys.take(candidates), depth))
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member

    def holds_any(self, keys: Column) -> Column:
        """Check whether an array column contains at least one member key."""

        def contains_any(key_lists: pa.Array) -> pa.Array:
            matched_rows = key_lists.value_parent_indices().to_numpy()[
                self.holds(key_lists.flatten())
            ]
            return pa.array(np.bincount(matched_rows, minlength=len(key_lists)) > 0)

        return F.arrow_udf(contains_any, "boolean")(keys)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, error_rate: float
) -> BloomFilterCascade:
    """Build a Bloom filter cascade from two DataFrames with a string ``key`` column.

    ``error_rate`` is the false positive rate of level 0. The universe is scanned once and may
    contain duplicate keys. Only the keys that match level 0 are shuffled.
    """
    with Workspace() as workspace:
        levels = [
            build_filter(
                members_df.select(_hash_column(0)), members_df.count(), error_rate
            )
        ]
        matched_df = _filter_candidate_keys(universe_df, levels[0], 0).subtract(
            members_df
        )
        false_positives_df, previous_df = (
            workspace.materialize(matched_df, "cascade"),
            members_df,
        )
        while count := false_positives_df.count():
            depth = len(levels)
            if depth == _MAX_LEVELS:
                raise ValueError(
                    f"{_MAX_LEVELS} filters cannot tell so many keys apart"
                )
            levels.append(
                build_filter(
                    false_positives_df.select(_hash_column(depth)),
                    count,
                    _DEEP_ERROR_RATE,
                )
            )
            matched_df = workspace.replace(
                previous_df,
                _filter_candidate_keys(previous_df, levels[depth], depth),
                "cascade",
            )
            false_positives_df, previous_df = matched_df, false_positives_df
    return BloomFilterCascade(levels)


def _filter_candidate_keys(
    keys: DataFrame, bloom_filter: BloomFilter, depth: int
) -> DataFrame:
    return keys.mapInArrow(
        lambda batches: (
            batch.filter(bloom_filter.may_hold(_hash_keys(batch[0], depth)))
            for batch in batches
        ),
        "key string",
    )


def _hash_column(depth: int) -> Column:
    """Hash ``key`` salted with the level's depth, so that no two keys collide on every level."""
    return F.xxhash64(F.concat(F.lit(f"{depth}:"), "key"))


def _hash_keys(keys: pa.Array, depth: int) -> np.ndarray:
    """Compute the same hash as ``_hash_column`` for an Arrow array within a task."""
    salted = (
        b"%d:%b" % (depth, key) for key in keys.cast(pa.large_binary()).to_pylist()
    )
    return np.fromiter(
        (xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED) for key in salted), np.uint64
    )
