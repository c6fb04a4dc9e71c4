from itertools import pairwise

import pytest

import corpus_pipeline
from feedloom.runtime import materialize_to_scratch
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def outputs(spark):
    """Collect the input rows and each stage's output. The email address is synthetic."""
    texts = {n: generate_text(n, 200) for n in range(30)} | {
        **{30: None, 31: "", 32: generate_text(32, 200).upper()},
        **{33: generate_text(3, 200), 34: generate_text(4, 200) + " more"},
        **{
            35: generate_text(35, 200) + " jo@example.com",
            36: generate_text(36, 20_000),
        },
    }
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    rows += [rows[0], (None, generate_text(37, 200), None, None, None)]
    docs_df = with_extra_columns(table(spark, rows, SCHEMA), "kept", "spans")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_to_scratch(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [{row.doc_id for row in rows} for rows in outputs.values()]
    assert [before - after for before, after in pairwise(ids)] == [
        {30, 31, 32},
        {3},
        {34},
        set(),
        set(),
    ]
    assert len(outputs["exact_dedup"]) == len(ids[2])


def test_preserves_columns_and_redacts_pii(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(outputs[name][0].asDict()) == list(outputs["input"][0].asDict())
        assert_extra_columns_preserved(outputs[name], "kept", "spans")
    input_texts = {row.doc_id: row.text for row in outputs["input"]}
    assert [
        row.text for row in outputs["pii"] if row.text != input_texts[row.doc_id]
    ] == [generate_text(35, 200) + " [EMAIL]"]
    assert all(row.n_chars == len(row.text) for row in outputs["pii"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
