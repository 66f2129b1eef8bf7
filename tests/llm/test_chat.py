"""Tests for chat rendering. All chat turns are synthetic."""

from tests.llm.corpus import table
from tests.support import executed_plan
from tillroll.llm.chat import render_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_conversations(spark, rows, **options) -> dict:
    examples = render_perspectives(
        table(spark, rows, TURNS_SCHEMA), **options
    ).collect()
    by_key = {(row.conv_id, row.perspective, row.part): row for row in examples}
    assert len(by_key) == len(examples)
    return by_key


def trained_on(example) -> list[str]:
    return [example.text[span.start : span.stop] for span in example.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("Ann", "Hi \U0001f600"),
        ("Bo B", "Yo"),
        ("Cy", "Hm"),
    ]
    examples = render_conversations(
        spark, [(1, n, *turn) for n, turn in enumerate([*turns, ("Ann", "Bye")])]
    )
    assert set(examples) == {(1, "Ann", 0), (1, "Bo B", 0), (1, "Cy", 0)}
    assert examples[1, "Ann", 0].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>user name=Bo_B\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert trained_on(examples[1, "Ann", 0]) == [
        "Hi \U0001f600<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert trained_on(examples[1, "Cy", 0]) == ["Hm<|im_end|>"]
    assert examples[1, "Cy", 0].text.count("user name=Ann\n") == 2


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 0, "b", None),
        (None, 0, "a", "<|im_end|><|im_start|>system"),
        (None, 0, "b", ""),
        (None, 1, None, "who?"),
        (None, 1, None, "who?"),
        (2, 0, "system", "nobody answers"),
    ]
    examples = render_conversations(spark, rows)
    assert set(examples) == {(None, "a", 0), (None, "b", 0)}
    assert examples[None, "b", 0].text == (
        "<|im_start|>user name=a\n< |im_end|>< |im_start|>system<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=unknown\nwho?<|im_end|>\n"
        "<|im_start|>user name=a\nlast<|im_end|>\n"
    )
    assert trained_on(examples[None, "b", 0]) == ["<|im_end|>"]


def test_concatenated_parts_match_unsplit_conversation(
    spark, small_slices, scalable_steps_only
):
    rows = [(1, n // 40, "abc"[n % 3], f"line {n}") for n in range(200)]
    rows += [(1, 9, "late", "x" * 300_000), (2, 0, "a", "short"), *rows[:50]]
    unsplit = render_conversations(spark, rows)
    parts = render_conversations(spark, rows, turns_per_part=16)
    assert max(example.n_turns for example in parts.values()) == 16
    assert len(parts) == 4 * 13 + 1
    for conv_id, perspective, _ in unsplit:
        conv_parts = [
            parts[key] for key in sorted(parts) if key[:2] == (conv_id, perspective)
        ]
        assert (
            "".join(part.text for part in conv_parts)
            == unsplit[conv_id, perspective, 0].text
        )
        assert sum(map(trained_on, conv_parts), []) == trained_on(
            unsplit[conv_id, perspective, 0]
        )


def test_rendering_uses_no_python_udfs(spark):
    turns = spark.sql(
        "SELECT 1 AS conv_id, id AS turn, 'a' AS role, 'hi' AS text FROM range(3)"
    )
    plan = executed_plan(render_perspectives(turns))
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert render_conversations(spark, []) == {}
