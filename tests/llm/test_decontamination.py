import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split, table
from tests.support import assert_same_rows
from tillroll.llm import bloom
from tillroll.llm.decontamination import drop_contaminated, find_contamination, winnow


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("screen_bits", [bloom.MAX_BITS, 64])
def test_matches_brute_force_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, screen_bits, scalable_steps_only
):
    monkeypatch.setattr(bloom, "MAX_BITS", screen_bits)
    rng = random.Random(0)
    items = [
        (length, generate_text(length, length)) for length in [*range(1, 16), 30, 60]
    ]
    items += [
        (70, " ".join(rng.choices("ab", k=40))),
        (71, "a " * 20),
        (72, "äö ẞ"),
        (73, "ÄÖ ẞ"),
    ]
    items += [
        (80, None),
        (81, "?!"),
        (None, generate_text(82, 20)),
        (83, items[-6][1]),
        items[3],
    ]
    rows = [*EDGE_CASE_ROWS, (500, " ".join(rng.choices("aab", k=5000)))]
    rows += [(501, generate_text(501, 200_000) + " " + items[15][1].upper())]
    for doc_id in range(150):
        excerpt = split(rng.choice(items)[1])[rng.choice([0, 0, 1, 9]) :][
            : rng.randint(10, 20)
        ]
        rows.append(
            (
                doc_id,
                "-".join([*"x" * rng.randrange(3), *excerpt, *"y" * rng.randrange(3)]),
            )
        )
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids"),
        brute_force.contamination(rows, items),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (1, f"{item} {generate_text(2, 248)}"),
        (None, item),
        (4, None),
    ]
    docs = documents(spark, rows)
    cleaned_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(cleaned_df.select("doc_id", "text"), [rows[1], rows[3]])


@given(st.lists(st.integers(0, 5), min_size=7, max_size=60), st.integers(1, 7))
def test_winnowing_selects_leftmost_minimum_per_window(values, width):
    starts = np.arange(len(values) - width + 1)
    expected = {
        min(range(start, start + width), key=values.__getitem__) for start in starts
    }
    assert winnow(np.array(values), starts, width).tolist() == sorted(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "contaminated"), [(1, 0, False)]
    )
