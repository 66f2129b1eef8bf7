import base64

import pytest

from tests.llm.corpus import table
from tests.support import assert_same_rows, stop_before_write
from tillroll.llm.token_counts import (
    Tokenizer,
    TokenCountStore,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)


def counts(spark, *rows):
    schema = "source string, lang string, tokenizer string, n_tokens long, n_bytes long"
    return table(spark, rows, schema)


def test_counts_tokens_without_truncating_text(spark, tmp_path):
    # Synthetic BPE vocabulary: all 256 single bytes plus two merges.
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab", b" ab"]
    lines = (
        b"%b %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "tiny.tiktoken").write_bytes(b"".join(lines))
    texts = [
        (1, "ab ab abc"),
        (1, "ab ab abc"),
        (2, "é"),
        (3, ""),
        (None, None),
        (5, " ab" * 10**5),
    ]
    rows = [(doc_id, text, None, "en") for doc_id, text in texts]
    docs_df = table(spark, rows, "doc_id long, text string, source string, lang string")
    tokenizer = Tokenizer.load("tiny", str(tmp_path))
    assert_same_rows(
        count_tokens(docs_df, tokenizer).select("doc_id", "n_tokens", "n_bytes"),
        [
            (1, 4, 9),
            (1, 4, 9),
            (2, 2, 2),
            (3, 0, 0),
            (None, 0, 0),
            (5, 10**5, 3 * 10**5),
        ],
    )
    assert count_tokens(docs_df.limit(0), tokenizer).collect() == []


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    a = ("web", "en", "v1", 10, 40)
    b = ("web", "de", "v1", 5, 20)
    c = (None, None, "v1", None, 3)
    batches = {
        0: build_insert_deltas(counts(spark, a, a, b, c, ("web", "en", "v2", 8, 40))),
        1: build_delete_deltas(counts(spark, a)),
        4: build_insert_deltas(counts(spark)),
        5: build_update_deltas(
            counts(spark, a, b), counts(spark, (*a[:3], 12, 40), ("web", "nl", *b[2:]))
        ),
        7: build_insert_deltas(counts(spark, c)),
    }
    for batch_id, deltas_df in batches.items():
        store = TokenCountStore(spark, str(tmp_path), snapshot_every=2)
        assert store.commit(batch_id, deltas_df)
    v2_totals = ("web", "en", "v2", 1, 8, 40)
    assert_same_rows(
        store.totals(),
        [
            (*a[:3], 1, 12, 40),
            ("web", "nl", "v1", 1, 5, 20),
            (*c[:3], 2, 0, 6),
            v2_totals,
        ],
    )
    assert_same_rows(
        store.totals(as_of=0),
        [(*a[:3], 2, 20, 80), (*b[:3], 1, 5, 20), (*c[:3], 1, 0, 3), v2_totals],
    )


def test_batch_is_committed_exactly_once_despite_write_failures(
    spark, tmp_path, monkeypatch
):
    store = TokenCountStore(spark, str(tmp_path), snapshot_every=1)
    assert store.totals().collect() == []
    deltas_df = build_insert_deltas(counts(spark, ("web", "en", "v1", 10, 40)))
    for write_number in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            stop_before_write(patch, write_number)
            store.commit(3, deltas_df)
    assert not store.commit(3, deltas_df)
    with pytest.raises(ValueError, match="other changes"):
        store.commit(3, deltas_df.union(deltas_df))
    with pytest.raises(ValueError, match="out of order"):
        store.commit(2, deltas_df)
    assert_same_rows(store.totals(), [("web", "en", "v1", 1, 10, 40)])
