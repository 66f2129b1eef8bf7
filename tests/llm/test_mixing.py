import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.support import assert_same_rows
from tillroll.llm.mixing import mix_sources, plan_mix


def make_source_docs(spark, rows):
    """Create a documents DataFrame from (ID, source, word count) tuples."""
    doc_rows = (
        (doc_id, source, None if n is None else "w " * n) for doc_id, source, n in rows
    )
    return table(spark, doc_rows, "doc_id long, source string, text string")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 100, "a": 1000, "empty": None, "é": 400, "\U0001f600": 600, None: 900}
    plan = plan_mix(
        make_source_docs(spark, [(1, source, n) for source, n in sizes.items()])
    )
    # The weights are 3, 1, 2, 3, 1, 2. Of the 4500-word budget, the three capped sources get
    # 200, 0 and 800.
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(
        {"B": 200, "a": 875, "empty": 0, "é": 800, "\U0001f600": 875, None: 1750}
    )


def test_each_source_is_within_one_document_of_target(
    spark, small_slices, scalable_steps_only
):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", "d", None], [10, 4, 4, 1, 3], k=600)
    rows = [
        (n, source, int(rng.paretovariate(1.2) * 10))
        for n, source in enumerate(sources)
    ]
    rows += [(None, "hot", 7)] * 200 + [
        (601, "b", 0),
        (602, "b", None),
        (603, "long", 100_000),
    ]
    by_source = defaultdict(list)
    for row in plan_mix(make_source_docs(spark, rows), total_share=0.3).collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for docs in by_source.values():
        sampling_rate = docs[0].target / docs[0].source_size
        assert {doc.copies for doc in docs} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(doc.copies for doc in docs) - sampling_rate * len(docs)) < 1
        sampled_words = sum(doc.copies * doc["size"] for doc in docs)
        assert abs(sampled_words - docs[0].target) < max(doc["size"] for doc in docs)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_source_docs(spark, [(n // 2, "ab"[n % 3 == 0], 5) for n in range(120)])
    mixed_df = mix_sources(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert abs(mixed_df.count() - 180) <= 1
    assert_same_rows(mixed_df, mix_sources(docs.repartition(7)))
    assert Counter(mixed_df.collect()) != Counter(mix_sources(docs, seed=1).collect())


def test_longest_texts_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_source_docs(spark, [(n, "only", n) for n in range(1, 401)]).repartition(
        8
    )
    rows = (
        mix_sources(docs, total_share=1)
        .select("doc_id", F.spark_partition_id())
        .collect()
    )
    long_doc_counts = Counter(
        partition_id for doc_id, partition_id in rows if doc_id > 300
    )
    assert long_doc_counts.total() == 100 and max(long_doc_counts.values()) < 75


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_source_docs(spark, [(1, "a", 10), (2, None, 10), (3, "c", 10)])
    mixed_df = mix_sources(docs, weights={"a": 1, None: 2}, total_share=1)
    assert sorted(row.doc_id for row in mixed_df.collect()) == [1, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_source_docs(spark, [])).collect() == []
