"""Tests for line-level cleaning on handwritten pages and for base metrics against brute force."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from kinfold.llm import queries
from kinfold.llm.quality import LINE_RULES, broken_rule, clean_documents
from tests.llm.corpus import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import apply_column_function, get_executed_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_CASES = {
    "A plain sentence, with a comma.": None,
    "It ends here. And then it is cut off in the": None,
    "“Is that so?” Yes!": None,
    "这是一个句子。": None,
    "Prices rose by 5% at R&D firms in the last year.": None,
    " \t": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "« Back to top": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Somebody Ltd.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
    f"{generate_text(1, 19)} A privacy policy is mentioned. {generate_text(2, 19)}": None,
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_returns_first_violated_rule_for_each_line(spark):
    assert apply_column_function(spark, broken_rule, LINE_CASES) == LINE_CASES


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "c#", "😀", "d e", " ", " ", " ", "\n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows = make_edge_case_rows() + [
        (100 + i, text, None, None) for i, text in enumerate(texts)
    ]
    cleaned_df = clean_documents(
        with_conflicting_columns(
            create_documents_df(spark, rows), "kept", "n_words", "fields"
        )
    )
    actual = collect_sorted_rows(
        cleaned_df, "doc_id", *METRIC_COLUMNS, "fields", "`odd.name`"
    )
    expected = [
        (doc_id, *compute_expected_metrics(text), "mine", "mine")
        for doc_id, text, *_ in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_removes_failed_lines_and_rejects_documents_over_removal_threshold(spark):
    body = generate_text(0)
    menu = "Home | News | Sport"
    repeated_line = "This line comes back again."
    text_at_threshold = f"{body[:598]} .\n" + "x" * 399
    cases = [
        (f"{body}\n\nNo.\nNo.\n", f"{body}\n\nNo.\nNo.\n", True),
        (
            f"{menu}\n{repeated_line}\n{body}\n{repeated_line}\nAll rights reserved.",
            f"{repeated_line}\n{body}",
            True,
        ),
        (text_at_threshold, text_at_threshold[:600], True),
        (text_at_threshold + "x", text_at_threshold[:600], False),
        ("Too short.", "Too short.", False),
        (None, "", False),
    ]
    cleaned_df = clean_documents(documents(spark, [text for text, _, _ in cases]))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            cleaned_df, "doc_id", "text", "clean_text", "kept"
        )
    ] == cases
    count_columns = [f"n_{rule}_lines" for rule in (*LINE_RULES, "repeated")]
    assert collect_sorted_rows(cleaned_df.where("doc_id = 1"), *count_columns) == [
        (1, 1, 0, 1)
    ]


@pytest.mark.parametrize("quality", [0, 1])
def test_quality_filter_matches_labels(spark, data_dir, quality):
    labels_df = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where(
        f"quality = {quality}"
    )
    results_df = queries.quality_verdicts(spark, f"{data_dir}/sf0.01").where(
        "NOT base_failed"
    )
    pass_rate = (
        results_df.join(labels_df, "doc_id")
        .agg(avg(col("kept").cast("int")))
        .first()[0]
    )
    assert pass_rate == pytest.approx(quality, abs=0.02)


def test_cleaning_runs_in_one_pass_without_shuffles_or_udfs(spark, data_dir):
    filtered_df = clean_documents(
        queries.read_documents(spark, f"{data_dir}/sf0.001")
    ).where("kept")
    plan = get_executed_plan(filtered_df.select("clean_text"))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
    assert plan.count("xxhash64") == 1
    assert clean_documents(documents(spark, [])).isEmpty()
