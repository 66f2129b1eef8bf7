import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split, table
from tests.support import assert_same_rows
from tillroll.llm.substrings import cut_repeated_passages, remove_repeated_passages
from tillroll.scratch import Workspace


def generate_overlapping_texts(seed: int) -> list[tuple]:
    """Generate texts from variable-length excerpts of shared texts or a two-word vocabulary."""
    rng = random.Random(seed)
    base_texts = [split(generate_text(i, 120)) for i in range(4)]
    rows = []
    for doc_id in rng.sample(range(500), 40):
        excerpts = [
            rng.choice(base_texts)[rng.randrange(100) :][: rng.randint(1, 45)]
            for _ in range(4)
        ]
        rows.append((doc_id, "\n".join(map(" ".join, excerpts))))
    return [*rows, *((600 + n, " ".join(rng.choices("ab", k=1500))) for n in range(3))]


@pytest.mark.parametrize("window", [1, 13, 20])
def test_matches_brute_force_with_many_small_blocks(spark, window, scalable_steps_only):
    rows = [
        *generate_overlapping_texts(window),
        *EDGE_CASE_ROWS,
        (950, "a row without an id " * 5),
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window, False, block_bytes=2000
    )
    assert_same_rows(
        [
            (row.document.doc_id, split(row.text), row.n_removed)
            for row in cleaned_df.collect()
        ],
        [
            (doc_id, deduped_words, len(split(text)) - len(deduped_words))
            for (doc_id, text), deduped_words in zip(
                rows, brute_force.deduplicate_words(rows, window)
            )
        ],
    )


def test_doubles_window_until_no_repeats_and_preserves_whitespace(spark):
    base_words = [f"w{i}" for i in range(200)]
    rows = [
        (1, " ".join(base_words)),
        (2, "own\n\nstart " + "\t".join(base_words[:90]) + "\nown  end\n"),
        (3, "mine\n" + " ".join(base_words[100:120]) + " "),
        (4, " ".join(base_words[150:169])),
        (5, None),
        (6, " ".join(base_words[30:55] + base_words[5:27])),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert {
        row.document.doc_id: (
            row.text,
            list(map(tuple, row.removed_spans)),
            row.longest_repeat,
        )
        for row in cleaned_df.collect()
    } == {
        1: (rows[0][1], [], 80),
        2: ("own\n\nstart own  end\n", [(2, 92)], 80),
        3: ("mine", [(1, 21)], 20),
        4: (rows[3][1], [], 0),
        5: (None, [], 0),
        6: ("", [(0, 47)], 20),
    }


def test_duplicates_are_not_materialized_at_every_level(spark, monkeypatch):
    passage_sizes = []
    original_replace = Workspace.replace

    def spy_replace(*args):
        passages = original_replace(*args)
        passage_sizes.extend(len(row.words or b"") for row in passages.collect())
        return passages

    monkeypatch.setattr(Workspace, "replace", spy_replace)
    rows = [
        (doc_id, f"own{doc_id} {generate_text(doc_id % 2, 700)}") for doc_id in range(6)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), block_bytes=8000)
    assert_same_rows(
        cleaned_df.select("document.doc_id", "n_removed", "longest_repeat"),
        [(doc_id, 0 if doc_id < 2 else 700, 640) for doc_id in range(6)],
    )
    assert 0 < sum(passage_sizes) < 3 * sum(len(text) for _, text in rows)


@pytest.mark.parametrize("window", [3, 20])
def test_matches_brute_force_with_duplicates_ties_and_similar_words(spark, window):
    base_words = split(generate_text(7, 170))
    shared_prefix = generate_text(8, 45)
    rows = [
        *((doc_id, " ".join(base_words)) for doc_id in (12, 10, 11, None)),
        (5, " ".join(base_words[60:105])),
        (20, "  ".join(base_words[:85])),
        (21, " ".join([*base_words[:79], "changed", *base_words[80:]])),
        *((doc_id, f"{shared_prefix} end{n}") for n, doc_id in enumerate([30, 30, 31])),
        (40, f"{generate_text(9, 40)} between {generate_text(9, 40)}"),
        *(
            (50 + n, " ".join(f"same-head{n}-same-tail{i}" for i in range(50)))
            for n in range(2)
        ),
        *((60 + n, "too short") for n in range(2)),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=1500
    )
    deduped_words = brute_force.deduplicate_words(rows, window)
    repeat_lengths = brute_force.longest_repeat_lengths(rows, window)
    assert_same_rows(
        [
            (row.document.doc_id, split(row.text), row.longest_repeat)
            for row in cleaned_df.collect()
        ],
        [
            (doc_id, *expected)
            for (doc_id, _), *expected in zip(rows, deduped_words, repeat_lengths)
        ],
    )


def test_preserves_columns_and_removes_repeat_at_end_of_long_text(spark):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 150_000)
    rows = [
        (1, shared_text, None),
        (2, f"{long_text} {shared_text}", 0),
        (4, None, None),
        (5, "", 0),
    ]
    duplicates = [(doc_id, shared_text, 7) for doc_id in range(10, 300)]
    docs = table(spark, rows + duplicates, "doc_id long, text string, n_chars long")
    cleaned_df = cut_repeated_passages(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars", "n_removed"),
        [
            (*row, "my n_removed")
            for row in [rows[0], (2, long_text, len(long_text)), *rows[2:]]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
