"""Query planning for Hamming-distance search using the generalised pigeonhole principle.

Split the 64 bits into ``m`` partitions with thresholds of at least -1 that sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold of at
least one partition. Every such allocation finds all neighbours, so each fingerprint uses the one
with the fewest expected candidates (Qin et al., "GPH: Similarity search in Hamming space", 2018).
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 32

_HISTOGRAM_BITS = 16


def partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count. Larger corpora get fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        cost_per_probe = PROBE_COST + n_fingerprints / 2**width
        allocations = [(distance + 1 + i) // n_partitions for i in range(n_partitions)]
        return cost_per_probe * sum(
            _hamming_ball_size(width, units - 1) for units in allocations
        )

    return min(range(2, max(distance + 1, 2) + 1), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, total: int, n_partitions: int
) -> list[list[int]]:
    """Group correlated bits into ``n_partitions`` partitions of roughly equal width.

    ``cooccurrence[i, j]`` is the number of fingerprints, out of ``total``, with both bits set.
    Concentrating skew in a few partitions lets fingerprints in hot buckets probe the others instead.
    """
    means = cooccurrence.diagonal() / total
    std = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence / total - np.outer(means, means)) / np.outer(
        std, std
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            best_index = (
                correlation[np.ix_(unassigned, group or unassigned)]
                .sum(axis=1)
                .argmax()
            )
            group.append(unassigned.pop(best_index))
        groups.append(group)
    return groups


def split_histogram_bits(bits: Sequence[int]) -> list[list[int]]:
    """Split a partition's bits into chunks narrow enough for an exact histogram."""
    chunks = np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
    return [chunk.tolist() for chunk in chunks]


def extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def neighbour_shares(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return, at ``[d, value]``, the fraction of a histogram exactly ``d`` bits from ``value``."""
    shares = np.zeros((distance + 1, len(histogram)), np.float32)
    shares[0] = histogram / histogram.sum()
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        shares[1:] += shares[:-1, values ^ 1 << bit]
    return shares


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find minimum-cost thresholds, indexed ``[partition, fingerprint]``, by dynamic programming.

    ``costs[p, u, f]`` is the cost of threshold ``u - 1`` in partition ``p`` for fingerprint ``f``.
    Each fingerprint's ``u`` values must sum to the maximum ``u``, which is the distance plus one.
    """
    n_partitions, n_units, n_fingerprints = costs.shape
    min_costs = np.full((n_units, n_fingerprints), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for partition, partition_costs in enumerate(costs):
        for units in reversed(range(n_units)):
            totals = min_costs[units::-1] + partition_costs[: units + 1]
            choices[partition, units], min_costs[units] = totals.argmin(
                axis=0
            ), totals.min(axis=0)
    thresholds = np.empty((n_partitions, n_fingerprints), np.int64)
    remaining = np.full(n_fingerprints, n_units - 1)
    for partition in reversed(range(n_partitions)):
        allocated = choices[partition, remaining, np.arange(n_fingerprints)]
        thresholds[partition], remaining = allocated - 1, remaining - allocated
    return thresholds


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the ``neighbour_shares`` of each of their histogram chunks.

    The plan's size is independent of the corpus: at most 4 MB for a distance of 3.
    """

    distance: int
    n_fingerprints: int
    partitions: Sequence[Sequence[int]]
    shares: Sequence[Sequence[np.ndarray]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the threshold for each partition and fingerprint."""
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for partition, bits in enumerate(self.partitions):
            n_probes = np.array(
                [
                    [_hamming_ball_size(len(bits), radius)]
                    for radius in range(self.distance + 1)
                ]
            )
            costs[partition, 1:] = PROBE_COST * n_probes + self._candidates(
                partition, fingerprints
            )
        return allocate_thresholds(costs)

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of bucket keys to probe, paired with their query fingerprints."""
        for partition, thresholds in enumerate(self.thresholds(fingerprints)):
            bit_masks = [
                1 << position for position in range(len(self.partitions[partition]))
            ]
            for radius in range(thresholds.max(initial=-1) + 1):
                queries = fingerprints[thresholds >= radius]
                base_buckets = self.buckets(partition, queries)
                for flip_masks in itertools.combinations(bit_masks, radius):
                    yield base_buckets ^ sum(flip_masks), queries

    def buckets(self, partition: int, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's bucket key in the given partition's index."""
        return partition << BITS // 2 | extract_bits(
            fingerprints, self.partitions[partition]
        )

    def _candidates(self, partition: int, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts per ``[threshold, fingerprint]``, assuming independent chunks."""
        counts = np.zeros((self.distance + 1, len(fingerprints)))
        counts[0] = self.n_fingerprints
        chunks = split_histogram_bits(self.partitions[partition])
        for bits, shares in zip(chunks, self.shares[partition]):
            query_shares = shares[:, extract_bits(fingerprints, bits)]
            for distance in reversed(range(self.distance + 1)):
                counts[distance] = (
                    counts[distance::-1] * query_shares[: distance + 1]
                ).sum(axis=0)
        return counts.cumsum(axis=0)


def _hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))
