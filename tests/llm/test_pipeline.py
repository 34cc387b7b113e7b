"""Each pipeline stage applies its transformation, and clean documents pass through unchanged."""

import pyarrow.parquet as pq

import corpus_pipeline
from lakepost.workspace import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df, replace_words, generate_text


def test_each_stage_produces_expected_output(spark):
    clean_text = generate_text(200, 0)
    long_text = generate_text(20_000, 1)
    # The email address is fictitious.
    pii_text = f"{generate_text(30, 2)} jane@mail.example.org"
    texts = [
        (1, clean_text),
        (1, clean_text),
        (2, replace_words(clean_text, 50)),
        (3, pii_text),
        (4, long_text),
    ]
    texts += [
        (None, generate_text(30, 3)),
        (5, None),
        (6, ""),
        (7, "12 + 34"),
        (8, "λόγος"),
    ]
    docs_df = make_documents_df(spark, texts, lang=["xx"] * 4 + [None] * 6)
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage_fn(spark, [docs_df, *results.values()][-1], "unused"), name
        )
    *filtered_dfs, packed_df = results.values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert (
        collect_sorted_rows(results["language_id"]) == collect_sorted_rows(docs_df)[:6]
    )
    expected_texts = {
        None: texts[5][1],
        1: clean_text,
        3: f"{generate_text(30, 2)} [EMAIL]",
        4: long_text,
    }
    assert collect_sorted_rows(results["near_dedup"], "doc_id") == [
        (doc_id,) for doc_id in expected_texts
    ]
    assert collect_sorted_rows(results["pii"], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert {row.doc_id for row in packed_df.collect()} == set(expected_texts)


def test_empty_corpus_produces_no_sequences(spark, data_dir, tmp_path):
    schema = pq.read_table(f"{data_dir}/documents.parquet").schema
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
