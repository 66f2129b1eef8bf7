"""SimHash near-duplicate detection with exact search by the generalised pigeonhole principle.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Distinct fingerprints
are indexed by each bit partition and probe that index as planned by ``pigeonhole``. Buckets are
verified in tiles of bounded size, and tasks emit a spanning forest instead of all matching pairs.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import pigeonhole
from tillroll.llm.arrays import concat_ranges
from tillroll.llm.documents import (
    KEY_COLUMNS,
    select_key_and_text,
    deduplicate_by_key,
    without,
)
from tillroll.llm.pigeonhole import BITS, SearchPlan
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.scratch import Workspace, materialize

_SEED = 42
_ROW_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**19


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return each input row's key, ``fingerprint`` and near-duplicate group.

    Fingerprints match if they differ in at most ``max_distance`` bits, and each group is a connected
    component of matches. ``component_id`` is the group's smallest ``doc_id``, and ``is_first`` marks
    one key with that id. Null and blank texts have fingerprint zero and are matched normally. Rows
    with a null id are matched too, but ``component_id`` is null only if the group has no other id.
    Duplicate rows get identical results, other columns are ignored, and empty input returns no
    rows. ``tile_size`` does not affect the result.
    """
    fingerprints_df = select_key_and_text(docs).select(
        *KEY_COLUMNS, fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY_COLUMNS)
    with Workspace() as workspace:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first")
        )
        distinct_df = workspace.materialize(distinct_df, "classes")
        components = hamming_components(
            distinct_df.select("fingerprint"), max_distance, tile_size
        )
        matched = distinct_df.join(components, "fingerprint")
        representatives = matched.groupBy("component").agg(
            F.min("first").alias("first")
        )
        merged = (
            join_lookup(components, representatives, "component")
            .drop("component")
            .unionByName(distinct_df)
        )
        groups = merged.groupBy("fingerprint").agg(F.min("first").alias("first"))
        groups = materialize(groups, "groups")
    return join_lookup(fingerprints_df, groups, "fingerprint").select(
        *KEY_COLUMNS,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return without(deduplicate_by_key(docs), groups.filter(~F.col("is_first")))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lower-cased, words are split on ASCII whitespace, and every occurrence of a shingle is counted.
    A text shorter than a shingle is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array((_simhash(text, shingle_words) for text in encoded), pa.int64())

    return F.arrow_udf(compute_fingerprints, "long")(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _ROW_BATCH_SIZE):
        bit_counts += _bit_matrix(hashes[start : start + _ROW_BATCH_SIZE]).sum(
            axis=0, dtype=np.int32
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def plan_search(fingerprints_df: DataFrame, distance: int) -> SearchPlan:
    """Choose bit partitions and measure their skew over an entire non-empty ``fingerprint`` table."""

    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = _bit_matrix(fingerprints).astype(np.float64)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *cooccurrence, total = _sum_counts(
        fingerprints_df, count_bit_pairs, BITS**2 + 1
    ).tolist()
    n_partitions = pigeonhole.partition_count(total, distance)
    partitions = pigeonhole.group_bits(
        np.reshape(cooccurrence, (BITS, BITS)), total, n_partitions
    )
    chunks = [pigeonhole.split_histogram_bits(bits) for bits in partitions]
    sizes = [2 ** len(bits) for bits in itertools.chain(*chunks)]

    def count_values(fingerprints: np.ndarray) -> np.ndarray:
        values = (
            pigeonhole.extract_bits(fingerprints, bits)
            for bits in itertools.chain(*chunks)
        )
        return np.concatenate(
            [np.bincount(v, minlength=size) for v, size in zip(values, sizes)]
        )

    histograms = iter(
        np.split(
            _sum_counts(fingerprints_df, count_values, sum(sizes)), np.cumsum(sizes)
        )
    )
    shares = [
        [pigeonhole.neighbour_shares(next(histograms), distance) for _ in p]
        for p in chunks
    ]
    return SearchPlan(distance, total, partitions, shares)


def _sum_counts(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``size`` counts over all fingerprints, pre-aggregating in each task before the shuffle."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "n": totals[indices]})

    aggregated = (
        fingerprints_df.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return totals


def hamming_components(
    fingerprints_df: DataFrame, distance: int, tile_size: int
) -> DataFrame:
    """Label each distinct ``fingerprint`` that has a match with its ``component`` representative."""
    if fingerprints_df.isEmpty():
        return fingerprints_df.withColumn("component", F.col("fingerprint"))
    plan = plan_search(fingerprints_df, distance)

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].to_numpy()
            index = (
                (plan.buckets(i, values), values) for i in range(len(plan.partitions))
            )
            for is_probe, entries in ((False, index), (True, plan.probes(values))):
                for buckets, fingerprints in entries:
                    columns = [buckets, fingerprints, np.full(len(buckets), is_probe)]
                    yield pa.record_batch(columns, ["bucket", "fingerprint", "seeks"])

    entries_df = fingerprints_df.mapInArrow(
        generate_entries, "bucket long, fingerprint long, seeks boolean"
    )
    with Workspace() as workspace:
        tiles = _build_tiles(
            workspace.materialize(entries_df, "index-and-probes"), tile_size
        )
        edges = tiles.mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, distance), "a long, b long"
        )
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _build_tiles(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket's candidate pairs into tiles, one per row.

    A tile pairs query fingerprints (``seekers``) with indexed fingerprints (``members``), with up
    to roughly ``tile_size`` of each.
    """
    bucket_sizes = (
        entries_df.groupBy("bucket")
        .agg(
            F.count_if("seeks").alias("n_seekers"),
            F.count_if(~F.col("seeks")).alias("n_members"),
            (F.min("fingerprint") < F.max("fingerprint")).alias("mixed"),
        )
        .filter("mixed and n_seekers > 0 and n_members > 0")
    )
    n_salts = F.ceil(F.expr("if(seeks, n_seekers, n_members)") / tile_size)
    grouped = (
        join_lookup(entries_df, bucket_sizes, "bucket", how="inner")
        .groupBy("bucket", "seeks", F.pmod(F.xxhash64("fingerprint"), n_salts))
        .agg(F.collect_list("fingerprint").alias("strip"))
    )
    queries = grouped.filter("seeks").select("bucket", F.col("strip").alias("seekers"))
    candidates = grouped.filter("not seeks").select(
        "bucket", F.col("strip").alias("members")
    )
    return queries.join(candidates, "bucket").drop("bucket").hint("rebalance")


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each query with its tile's candidates, a bounded number of pairs at a time."""
    for batch in batches:
        queries, candidates = (column.flatten().to_numpy() for column in batch.columns)
        n_queries, n_candidates = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        offsets = np.repeat(np.cumsum(n_candidates) - n_candidates, n_queries)
        counts = np.repeat(n_candidates, n_queries)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
        )
        for indices in np.split(np.arange(len(queries)), split_points):
            a = np.repeat(queries[indices], counts[indices])
            b = candidates[concat_ranges(offsets[indices], counts[indices])]
            # Each matching pair is found in both directions, so keep only one.
            is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
            yield pa.record_batch(
                _spanning_forest(a[is_match], b[is_match]), ["a", "b"]
            )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
