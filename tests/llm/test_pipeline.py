import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, split, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, texts, items):
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return docs


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 600) for doc_id in range(30)}
    item = generate_text(50, 40)
    unique_text = generate_text(51, 100)
    dirty_rows = [
        *((40 + n, " | ".join(split(generate_text(40 + n, 200)))) for n in range(4)),
        (60, clean_texts[0]),
        (61, clean_texts[1] + " Indeed."),
        (2, clean_texts[2]),
        (62, f"{unique_text} {' '.join(split(clean_texts[3])[120:180])}"),
        (63, f"{generate_text(52, 100)} {item}"),
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_rows, *EDGE_CASE_ROWS],
        [(1, item)],
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    assert {(row.doc_id, row.text) for row in rows} == {
        *clean_texts.items(),
        (62, unique_text),
    }
    assert all(row.n_chars == len(row.text) and row.kept == "my kept" for row in rows)
    assert len(rows) == pytest.approx(1.5 * 31, abs=0.5)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
