"""Tests for language identification on held-out documents and two synthetic languages."""

import pytest

from kinfold.llm import language, queries
from kinfold.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.llm.corpus import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

NORTH = "skr ulf grim tor hav ik".split()
SOUTH = "ma li no sa re bo".split()


@pytest.fixture(scope="module")
def labelled():
    rows = [(n, generate_text(n, 60, SOUTH), "south", "web") for n in range(40)]
    rows += [(100 + n, generate_text(n, 60, NORTH), "north", "web") for n in range(30)]
    return [
        *rows,
        (200, None, "void", None),
        (201, "123", "void", None),
        (202, "abc", None, None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_model(create_documents_df(spark, labelled))


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs_df = queries.read_documents(spark, f"{data_dir}/sf0.01")
    predictions_df = queries.document_languages(spark, f"{data_dir}/sf0.01").filter(
        "held_out"
    )
    rows = collect_sorted_rows(
        predictions_df.join(docs_df, "doc_id"), "lang", "lang_pred"
    )
    assert len(rows) > 150
    assert sum(label == prediction for label, prediction in rows) > 0.97 * len(rows)


def test_training_sample_is_bounded_and_ignores_ids_order_and_duplicates(
    spark, labelled, model
):
    reordered_rows = [(None, *row[1:]) for row in reversed(labelled * 2)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, reordered_rows), "excerpt", "place", "count"
    )
    assert fit_language_model(docs_df) == model
    assert list(model.dictionaries) == ["south", "north"]
    small_model = fit_language_model(docs_df, rows_per_language=3, excerpt_chars=10)
    assert {len(content) for content in small_model.dictionaries.values()} == {32}


def test_rejects_low_margins_and_breaks_ties_by_language_frequency(spark, model):
    texts = [
        generate_text("a", 30, NORTH),
        generate_text("b", 40_000, SOUTH),
        "q",
        "12 + 3!",
        None,
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert collect_sorted_rows(
        predictions_df, "doc_id", "best_lang", "accepted_lang", "score"
    ) == [
        (0, "north", "north", pytest.approx(1)),
        (1, "south", "south", pytest.approx(1)),
        (2, "south", "und", 0.5),
        (3, "und", "und", 0),
        (4, "und", "und", 0),
    ]


def test_handles_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "score", "fields"
    )
    actual = collect_sorted_rows(
        identify_languages(docs_df, model), "score", "fields", "`odd.name`"
    )
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and fields == odd_name == "mine"
        for score, fields, odd_name in actual
    )


def test_handles_empty_training_and_prediction_input(spark, model):
    assert fit_language_model(documents(spark, [])) == LanguageModel({})
    predictions_df = identify_languages(documents(spark, ["word"]), LanguageModel({}))
    assert collect_sorted_rows(predictions_df, "best_lang", "score") == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_raises_when_model_exceeds_size_limit(spark, labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        fit_language_model(create_documents_df(spark, labelled))
