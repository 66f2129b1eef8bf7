"""Check that results join back to documents without a corpus shuffle, even with broadcasts off."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import assert_same_rows
from tillroll.llm.documents import select_key_and_text, only, without
from tillroll.llm.mixing import mix_sources, plan_mix
from tillroll.llm.substrings import cut_repeated_passages

TEXTS = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(200)]
TEXT_BYTES = sum(len(text) for _, text in TEXTS)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def collect_with_shuffle_bytes(df: DataFrame) -> tuple[list[tuple], int]:
    """Collect the (doc_id, text) rows and return them with the total bytes shuffled."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    rows = [(row.doc_id, row.text) for row in df.collect()]
    return rows, sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    ("select", "expected"), [(only, TEXTS[:10]), (without, TEXTS[10:])]
)
def test_filtering_shuffles_little_beyond_matched_texts(spark, select, expected):
    lookup_df = select_key_and_text(documents(spark, TEXTS[:10]))
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        select(documents(spark, TEXTS), lookup_df)
    )
    assert_same_rows(rows, expected)
    assert 0 < shuffle_bytes < TEXT_BYTES / 5


def test_substring_dedup_shuffles_little_beyond_modified_texts(spark):
    docs = documents(spark, [*TEXTS, (500, f"mine {TEXTS[0][1]}")])
    rows, shuffle_bytes = collect_with_shuffle_bytes(cut_repeated_passages(docs))
    assert_same_rows(rows, [*TEXTS, (500, "mine")])
    assert shuffle_bytes < TEXT_BYTES / 5


def test_mixing_does_not_shuffle_text(spark):
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in TEXTS]
    docs = table(spark, rows, "doc_id long, text string, source string")
    mix, shuffle_bytes = collect_with_shuffle_bytes(mix_sources(docs, weights=[1]))
    assert set(mix) == set(TEXTS) and len(mix) == 300
    assert shuffle_bytes < TEXT_BYTES / 100


@pytest.mark.parametrize(
    "bound", ["bitmaps.MAX_CELLS", "mixing._MAX_BROADCAST_SOURCES"]
)
def test_mix_is_unchanged_when_broadcast_limit_is_exceeded(spark, monkeypatch, bound):
    rows = [
        (*row, ["a", "b", None][i % 3])
        for i, row in enumerate([*TEXTS, *EDGE_CASE_ROWS])
    ]
    docs = table(spark, rows, "doc_id long, text string, source string")
    broadcast_df = plan_mix(docs)
    monkeypatch.setattr(f"tillroll.llm.{bound}", 1)
    shuffled_df = plan_mix(docs)
    assert shuffled_df.dtypes == broadcast_df.dtypes
    assert Counter(shuffled_df.collect()) == Counter(broadcast_df.collect())


@pytest.mark.parametrize(("id_type", "max_cells"), [("int", 1000), ("long", 1)])
def test_filtering_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, id_type, max_cells
):
    monkeypatch.setattr("tillroll.llm.documents.MAX_CELLS", max_cells)
    matched_rows = [*TEXTS[:50], *EDGE_CASE_ROWS[:2], *EDGE_CASE_ROWS[-3:-1]]
    unmatched_rows = [
        *TEXTS[50:],
        *EDGE_CASE_ROWS[2:-3],
        EDGE_CASE_ROWS[-1],
        (None, None),
    ]
    docs = table(spark, matched_rows + unmatched_rows, f"doc_id {id_type}, text string")
    lookup_df = select_key_and_text(documents(spark, matched_rows + matched_rows))
    assert_same_rows(only(docs, lookup_df).select("doc_id", "text"), matched_rows)
    assert_same_rows(without(docs, lookup_df).select("doc_id", "text"), unmatched_rows)
