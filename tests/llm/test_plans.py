"""Validate corpus plans on the stored tables against brute-force results and held-out labels."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpus import split
from tests.support import assert_same_rows
from tillroll.llm import plans


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def test_archived_pages(spark, data_dir):
    pages = sorted(read_table_rows(data_dir, "pages", "page_id", "html"))
    first_id_by_html, expected = {}, []
    for page_id, html in pages:
        size = len((html or "").encode())
        is_revisit = (
            size >= 100 and first_id_by_html.setdefault(html, page_id) < page_id
        )
        type_and_ref = (
            ("revisit", first_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append((page_id, size, sha256(html or ""), *type_and_ref))
    assert_same_rows(plans.archived_pages(spark, data_dir), expected)


def test_quality_verdicts_match_held_out_labels(spark, data_dir, texts):
    verdicts = {
        row.doc_id: row for row in plans.quality_verdicts(spark, data_dir).collect()
    }
    assert all(
        verdicts[doc_id][1:6] == brute_force.quality_metrics(text)
        for doc_id, text in texts
    )
    confusion = Counter(
        (quality, verdicts[doc_id].kept)
        for doc_id, quality in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if not verdicts[doc_id].base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_toxicity_on_held_out_documents(spark, data_dir):
    scores = {
        row.doc_id: row for row in plans.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    confusion = Counter(
        (toxic, scores[doc_id].predicted)
        for doc_id, toxic in read_table_rows(data_dir, "labels", "doc_id", "toxic")
        if scores[doc_id].held_out
    )
    assert confusion[1, 1] >= 0.7 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.03 * confusion[0, 0]


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            len(split(text)),
            len(split(text)) - len(deduped_words),
            sha256(" ".join(deduped_words)),
        )
        for (doc_id, text), deduped_words in zip(
            texts, brute_force.deduplicate_words(texts, 20)
        )
    ]
    assert_same_rows(
        plans.repeated_passages(spark, data_dir).drop("longest_repeat"), expected
    )


def test_near_duplicates(spark, data_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.near_duplicates(texts)
    ]
    assert_same_rows(plans.near_duplicates(spark, data_dir), expected)


def test_source_mix(spark, data_dir, texts):
    mix = plans.source_mix(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in mix], [(doc_id, len(split(text))) for doc_id, text in texts]
    )
    word_budget = 1.5 * sum(row["size"] for row in mix)
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(
        word_budget
    )
    assert sum(row.taken for row in mix) == pytest.approx(word_budget, rel=0.03)
    assert all(row.taken <= 2 * row["size"] for row in mix)


def test_chat_perspectives(spark, data_dir):
    turns = read_table_rows(data_dir, "conversations", "conv_id", "role")
    turn_counts = Counter(conv_id for conv_id, _ in turns)
    assert_same_rows(
        plans.chat_perspectives(spark, data_dir).select(
            "conv_id", "perspective", "n_turns"
        ),
        {
            (conv_id, role, turn_counts[conv_id])
            for conv_id, role in turns
            if role != "system"
        },
    )


def test_benchmark_contamination(spark, data_dir, texts):
    reference_rows = brute_force.contamination(
        texts, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, n_words, hit_positions, item_ids in reference_rows:
        digest = sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                20 * len(hit_positions) >= n_words > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(plans.benchmark_contamination(spark, data_dir), expected)
