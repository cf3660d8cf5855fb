"""Tests for each stage of the corpus pipeline. The email address is fictitious."""

from collections import Counter

import pytest

import corpus_pipeline
from kinfold.storage.scratch import stage
from tests.llm.corpus import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EMAIL_ADDRESS = "kim.roe@mail.example.org"


def test_stage_output_propagates_downstream(spark, tmp_path):
    rows = [(n, generate_text(n, 100), "xx", "bulk") for n in range(10, 19)]
    rows += [
        (
            1,
            f"Home | News | Sport\n{generate_text(1, 97)} Write to {EMAIL_ADDRESS}.",
            "xx",
            "books",
        ),
        (2, " | ".join(generate_text(2).split()), "xx", "books"),
        (20, generate_text(10, 100), "xx", "books"),
        (21, generate_text(11, 100) + " Also this.", "xx", "books"),
    ]
    docs_df = create_documents_df(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        rows_by_stage[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert sorted(id_counts["quality_rules"]) == [1, *range(10, 19), 20, 21]
    assert (
        sorted(id_counts["jaccard_join"])
        == sorted(id_counts["pii_surrogates"])
        == [1, *range(10, 19)]
    )
    assert (id_counts["source_mixing"][1], id_counts["source_mixing"].total()) == (
        3,
        10,
    )
    assert id_counts["packing"] == id_counts["source_mixing"]
    book_row = min(rows_by_stage["source_mixing"])
    assert (
        book_row.text.startswith(generate_text(1, 97))
        and EMAIL_ADDRESS not in book_row.text
        and "@" in book_row.text
    )
    assert book_row.n_chars == len(book_row.text)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), docs_df)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", [4]),
        ("jaccard_join", [10]),
        ("pii_surrogates", [13]),
        # Three copies each of three web rows, the long text, and any short texts with a lower hash.
        ("source_mixing", range(10, 16)),
    ],
)
def test_stage_handles_edge_case_rows_and_returns_document_schema(
    spark, name, rows_left
):
    transform = dict(corpus_pipeline.STAGES)[name]
    docs_df = create_documents_df(spark, make_edge_case_rows())
    result_df = transform(
        spark,
        with_conflicting_columns(
            docs_df, "kept", "clean_text", "copies", "copy", "digest"
        ),
        "",
    )
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.count() in rows_left


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
