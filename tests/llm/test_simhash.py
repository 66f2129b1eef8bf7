import itertools
import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split
from tests.support import assert_same_rows
from tillroll.llm import pigeonhole
from tillroll.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
    plan_search,
)


def make_fingerprints_df(spark, unsigned: list[int]):
    signed = np.array(sorted(set(unsigned)), np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(zip(signed), "fingerprint long").coalesce(2)


def test_groups_match_brute_force(spark, scalable_steps_only):
    rng = random.Random(0)
    rows = [*EDGE_CASE_ROWS, (999, generate_text(99, 70_000))]
    for cluster in range(8):
        words = split(generate_text(cluster, 300))
        for variant in range(12):
            rows.append((12 * cluster + (variant + 5) % 12, " ".join(words)))
            words[rng.randrange(len(words))] = "changed"
    expected = brute_force.near_duplicates(rows)
    assert (
        len({component_id for _, _, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 20
    )
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )


@pytest.mark.parametrize(
    ("distance", "n_partitions"), [(3, 4), (3, 3), (3, 2), (5, 4), (0, 2)]
)
def test_components_are_exact_for_chains_and_skewed_buckets(
    spark, monkeypatch, distance, n_partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: n_partitions)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(24) << 40 for _ in range(700)]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            flipped_bits = rng.sample(
                range(64), rng.choice([distance, distance, distance + 1])
            )
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    actual = {}
    for node, component_id in hamming_components(
        make_fingerprints_df(spark, fingerprints), distance, 40
    ).collect():
        actual.setdefault(component_id, set()).add(node % 2**64)
    expected = brute_force.hamming_groups(fingerprints, distance).values()
    assert set(map(frozenset, actual.values())) == {
        group for group in expected if len(group) > 1
    }


def test_correlated_bits_share_a_partition_that_search_skips(spark):
    rng = random.Random(2)
    correlated_bits = list(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(4000)
    ]
    plan = plan_search(make_fingerprints_df(spark, fingerprints), distance=3)
    assert sorted(plan.partitions[0]) == correlated_bits
    thresholds = plan.thresholds(np.array(fingerprints, np.uint64).view(np.int64))
    assert (thresholds[0] == -1).all() and (thresholds.max(axis=0) == 1).all()
    assert (thresholds.sum(axis=0) == 3 - len(plan.partitions) + 1).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(3).random((3, 5, 200))
    candidates = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        best = min(candidates, key=lambda units: costs[range(3), units, i].sum())
        assert tuple(thresholds + 1) == best


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(10**power, 3) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    docs = documents(
        spark,
        [(7, a), (3, a.upper()), (3, a), (3, a), (None, a), (3, b), (None, c)] * 2,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        [(row.doc_id, row.text.lower()) for row in deduped_df.collect()],
        [(3, a.lower()), (3, b.lower()), (None, c.lower())],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
