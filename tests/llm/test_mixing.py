"""Tests for source mixing against hand-computed targets and a full-sort reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from kinfold.llm import mixing
from kinfold.llm.mixing import (
    mix_sources,
    named_weights,
    explode_copies,
    cyclic_weights,
)
from tests.llm.corpus import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def test_caps_targets_and_redistributes_excess(spark):
    source_sizes = {"B": 10, "a": 600, "z": 330, "é": 20, None: 40}
    rows = [
        (len(source or "") * 1000 + n, "word " * 5, None, source)
        for source, size in source_sizes.items()
        for n in range(size // 5)
    ]
    mixed_df = mix_sources(create_documents_df(spark, rows), cyclic_weights([5, 2, 1]))
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        expr("sum(size * copies)")
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 40, 120, 120),
        ("B", 10, 30, 30),
        ("a", 600, pytest.approx(790 * 2 / 3), 525),
        ("z", 330, pytest.approx(790 / 3), 265),
        ("é", 20, 60, 60),
    ]
    assert explode_copies(mixed_df).count() == 200


def test_threshold_samples_match_hash_sort_and_are_nested_across_budgets(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 > 0, 'hot', string(id % 2)) AS source",
        "id % 97 AS tokens",
    )
    weights = named_weights({"hot": 1, "0": 1})
    mixed_df = mix_sources(docs_df, weights, [0.1, 0.5, 5], size=col("tokens"), seed=7)
    sample_hash = shiftrightunsigned(xxhash64("doc_id", lit(7)), 64 - mixing.HASH_BITS)
    mixed_pdf = mixed_df.withColumn("draw", sample_hash).toPandas()

    for _, group in (
        mixed_pdf[mixed_pdf["size"] > 0]
        .sort_values("draw")
        .groupby(["budget", "source"])
    ):
        full_epochs, remainder = divmod(
            int(group.target.iloc[0] + 0.5), group.source_size.iloc[0]
        )
        in_partial_epoch = 2 * group["size"].cumsum() - group["size"] <= 2 * remainder
        assert (group.copies == full_epochs + in_partial_epoch).all()
    copies = mixed_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.1] <= copies[0.5]).all() and (copies[0.5] <= copies[5]).all()
    assert set(copies[5]) == {0, 3}
    assert not mixed_pdf[mixed_pdf.source == "1"].copies.any()


def test_computes_sizes_for_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "key", "plan", "size", "draw"
    )
    mixed_table = mix_sources(docs_df, cyclic_weights([5, 2, 1])).toArrow()
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert Counter(collect_sorted_rows(mixed_table, "doc_id", "size")) == Counter(
        expected_sizes
    )
    assert set(collect_sorted_rows(mixed_table, "key", "plan", "draw", "odd.name")) == {
        ("mine",) * 4
    }
    assert all(
        copies <= 3 * bool(size)
        for size, copies in collect_sorted_rows(mixed_table, "size", "copies")
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_text_yields_no_copies(spark, texts):
    mixed_df = mix_sources(documents(spark, texts), cyclic_weights([1]))
    assert collect_sorted_rows(mixed_df, "target", "copies") == [(0, 0)] * len(texts)


@pytest.mark.parametrize("weights", [[], [0], [2, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="positive weight"):
        cyclic_weights(weights)
